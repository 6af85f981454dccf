"""Tests for the scoring endpoint's JSON protocol against a pure Python reference implementation."""

import json
import math
from itertools import batched

import pytest

from grainmill.layout import GRAINS
from grainmill.plans import inference
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at,
    append_input_file,
    read_input,
    to_records,
    to_sorted_tuples,
)


def test_decoded_rows_match_reference(spark, any_data):
    validations = brute_force.validate_requests(any_data)
    expected = [
        (request_id, row_no, v.origin, row)
        for request_id, v in validations.items()
        for row_no, row in enumerate(v.rows)
    ]
    assert_same_rows(inference.decode_requests(spark, any_data), expected)


def test_rejected_requests_are_reported_and_quarantined(spark, any_data, tmp_path):
    rejected = {
        request_id: v
        for request_id, v in brute_force.validate_requests(any_data).items()
        if v.reason
    }
    assert_same_rows(
        inference.request_error_report(spark, any_data, tmp_path),
        [
            (
                request_id,
                v.request["job"],
                v.request["instance"],
                v.reason,
                v.first_bad_row,
            )
            for request_id, v in rejected.items()
        ],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "request_id", "body"
    )
    assert_same_rows(
        quarantine_df,
        [(request_id, v.request["body"]) for request_id, v in rejected.items()],
    )


def test_responses_are_strict_json(spark, any_data):
    validations = brute_force.validate_requests(any_data)
    responses = to_sorted_tuples(inference.encode_responses(spark, any_data))
    assert sorted(request_id for request_id, *_ in responses) == sorted(validations)
    for request_id, status, body in responses:
        validation, response = validations[request_id], brute_force.parse_strict_json(
            body
        )
        if validation.reason:
            assert (status, list(response)) == (500, ["error"]) and response["error"]
        else:
            assert status == 200
            assert response == {
                "classes": validation.bundle["classes"],
                "predictions": validation.predictions(),
                "probabilities": [
                    pytest.approx([1 - p, p], abs=1e-12)
                    for p in validation.probabilities()
                ],
            }


def test_values_near_overflow_produce_valid_probabilities(spark, odd, tmp_path):
    rows = [[sign * 1.7e308 * (-1) ** i for i in range(7)] for sign in (1, -1)]
    append_input_file(tmp_path, "model_bundles", read_input(odd, "model_bundles"))
    append_input_file(
        tmp_path,
        "scoring_requests",
        [(1, at(0), "job", "instance", 7, json.dumps({"instances": rows}))],
    )
    response = brute_force.parse_strict_json(
        inference.encode_responses(spark, tmp_path).first().response
    )
    assert sorted(response["probabilities"]) == [[0, 1], [1, 0]]


@pytest.mark.usefixtures("many_tasks")
def test_batched_requests_round_trip_exactly(spark, any_data):
    features_by_id = {
        g["grain_id"]: [g[name] for name in GRAINS.features]
        for g in to_records(read_input(any_data, "grains"))
    }
    valid_ids = sorted(
        grain_id
        for grain_id, values in features_by_id.items()
        if all(x is not None and math.isfinite(x) for x in values)
    )
    batches = sorted(inference.encode_requests(spark, any_data).collect())
    assert [(row.batch_no, tuple(row.grain_ids)) for row in batches] == list(
        enumerate(batched(valid_ids, 5))
    )
    for row in batches:
        data = [features_by_id[grain_id] for grain_id in row.grain_ids]
        assert json.loads(row.body) == {
            "dataframe_split": {"columns": list(GRAINS.features), "data": data}
        }
