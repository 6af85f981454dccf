"""Tests for model selection in batch inference and for parity between batch and endpoint scoring."""

import pytest
from pyspark.sql import functions as F

from grainmill.errors import MissingInputError
from grainmill.layout import GRAINS, MODEL_NAME
from grainmill.models import stored
from grainmill.operators import requests
from grainmill.plans.inference import batch_inference, compare_bundles
from grainmill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    append_input_file,
    read_input,
    to_sorted_tuples,
)


@pytest.mark.parametrize(
    ("history", "expected"),
    [
        (
            [(1, "Production", 1), (2, "Production", 2), (3, "Staging", 3)],
            (2, "registry"),
        ),
        (
            [(1, "Production", 1), (2, "Production", 2), (2, "Archived", 2)],
            (1, "registry"),
        ),
        ([(1, "Production", 1), (2, "Production", 99)], (7, "fallback")),
        ([(1, "Production", None)], (7, "fallback")),
        ([], (7, "fallback")),
    ],
)
def test_uses_production_version_or_falls_back_to_latest_bundle(
    spark, odd, history, expected, tmp_path
):
    for table_name in ("grains", "model_bundles"):
        append_input_file(tmp_path, table_name, read_input(odd, table_name))
    for i, (version, stage, bundle_id) in enumerate(history):
        append_input_file(
            tmp_path,
            "registry_events",
            [(i, MODEL_NAME, version, stage, "run", bundle_id, at(0))],
        )
    batch_inference(spark, tmp_path, tmp_path / "out")
    predictions_df = spark.read.parquet(f"{tmp_path}/out/predictions")
    assert to_sorted_tuples(
        predictions_df.select("bundle_id", "model_source").distinct()
    ) == [expected]


def test_scoring_without_model_raises_missing_input_error(spark, odd, tmp_path):
    append_input_file(
        append_input_file(tmp_path, "grains", read_input(odd, "grains")),
        "model_bundles",
        [],
    )
    with pytest.raises(MissingInputError, match="no model bundle"):
        batch_inference(spark, tmp_path)


def test_request_scoring_matches_batch_scoring(spark, sample):
    grains_df = read_table(spark, sample, "grains")
    bundles_df = read_table(spark, sample, "model_bundles")
    model = stored.get_latest_model(bundles_df)
    batches_df = requests.build_request_batches(
        model.scaler.transform(grains_df), "grain_id", GRAINS.features
    )
    requests_df = batches_df.withColumns(
        {"request_id": F.col("batch_no"), "bundle_id": F.lit(model.bundle_id)}
    )

    responses_df = requests.score_request_bodies(
        requests_df, bundles_df, len(GRAINS.features)
    )
    expected_df = (
        model.score(grains_df).select("grain_id", "probability", "predicted").dropna()
    )
    actual_df = responses_df.select(
        F.inline(F.arrays_zip("grain_ids", "probabilities", "predictions"))
    )
    assert_same_rows(actual_df, to_sorted_tuples(expected_df))
