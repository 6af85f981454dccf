"""Tests for rates and histogram quantiles: hand-computed cases and series too dense for slot-based aggregation."""

import random

import pytest
from grainmill.operators.rates import estimate_bucket_quantile
from grainmill.plans.metrics import counter_rate
from grainmill.sources.tables import create_local_dataframe
from tests.support import INF, assert_same_rows, at, append_input_file


def _make_samples(instance: str, readings: list[tuple[float, float]]) -> list[tuple]:
    return [
        ("job", instance, "prediction_total", {}, at(offset_s), at(offset_s), value)
        for offset_s, value in readings
    ]


@pytest.mark.parametrize(
    ("readings", "increase", "stretch"),
    [
        pytest.param(
            [(50, 100), (150, 110), (250, 120)],
            20,
            300 / 200,
            id="stretched to both edges",
        ),
        pytest.param([(50, 100), (150, 3), (250, 8)], 8, 300 / 200, id="reset"),
        pytest.param(
            [(140, 100), (150, 110), (160, 120)],
            20,
            30 / 20,
            id="half a step beyond a short life",
        ),
        pytest.param(
            [(50, 1), (150, 11), (250, 21)],
            20,
            260 / 200,
            id="never stretched below zero",
        ),
        pytest.param(
            [(0, 5), (100, 50), (300, 60), (300, 70)],
            20,
            300 / 200,
            id="window edges and equal times",
        ),
    ],
)
def test_extrapolated_rate_at_single_tick(spark, readings, increase, stretch, tmp_path):
    rates_df = counter_rate(
        spark,
        append_input_file(tmp_path, "metric_samples", _make_samples("a:1", readings)),
    )
    actual = rates_df.filter(f"tick = TIMESTAMP_NTZ '{at(300)}'").first()
    assert (actual.increase, actual.rate) == pytest.approx(
        (increase, increase * stretch / 300)
    )


def test_estimates_quantiles_from_buckets(spark):
    histograms = {
        "inside a bucket": ({1.0: 90, 3.0: 100, INF: 100}, 2.0),
        "in the first": ({1.0: 100, INF: 100}, 0.95),
        "in the infinite one": ({1.0: 10, 3.0: 20, INF: 100}, 3.0),
        "falling amounts": ({1.0: 90, 2.0: 10, 3.0: 100, INF: 50}, 2.5),
        "no calls": ({1.0: 0, INF: 0}, None),
        "no infinite bucket": ({1.0: 10}, None),
        "no finite bucket": ({INF: 10}, None),
    }
    rows = [
        (name, *bucket)
        for name, (buckets, _) in histograms.items()
        for bucket in buckets.items()
    ]
    estimates_df = estimate_bucket_quantile(
        create_local_dataframe(spark, rows, "name string, le double, amount bigint"),
        ["name"],
        0.95,
    )
    assert_same_rows(
        estimates_df.drop("total"),
        [(name, expected) for name, (_, expected) in histograms.items()],
    )
