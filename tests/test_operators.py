"""Tests for operators shared across jobs."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from grainmill.functions.clock import (
    EVALUATION_SCHEDULE,
    epoch_micros,
    from_epoch_micros,
)
from grainmill.operators import lookup, ordered, quantiles
from grainmill.operators.moments import compute_feature_moments
from grainmill.plans.call_log import latency_p95_exact
from grainmill.sources.tables import create_local_dataframe
from tests import brute_force
from tests.support import assert_same_rows, at, to_sorted_tuples


def test_timestamp_conversions_are_exact_for_edge_cases(spark):
    timestamps = [
        datetime(1, 1, 2),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        at(0),
        at(0.000001),
        datetime(2026, 3, 8, 2, 30),
    ]
    timestamps += [
        datetime(2026, 11, 1, 1, 30, 0, 999999),
        datetime(9999, 1, 1, 0, 0, 29, 999999),
    ]
    df = create_local_dataframe(spark, [(ts,) for ts in timestamps], "ts timestamp_ntz")
    micros = epoch_micros("ts")
    tick = EVALUATION_SCHEDULE.time_of(EVALUATION_SCHEDULE.tick_of("ts"))
    expected = [
        (
            (ts - brute_force.EPOCH) // timedelta.resolution,
            ts,
            brute_force.ticks_covering(ts)[0],
        )
        for ts in timestamps
    ]
    assert_same_rows(
        df.select(micros.alias("micros"), from_epoch_micros(micros), tick), expected
    )


@pytest.mark.usefixtures("many_tasks")
def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(3000).select("id", F.least(F.col("id") % 7, F.lit(2)).alias("key"))
    numbered_df = ordered.add_row_numbers(
        ordered.add_group_row_numbers(df, ["key"], ["id"], "place"),
        [F.desc("id")],
        "overall",
    )
    ids_by_key = {
        key: [i for i in range(3000) if min(i % 7, 2) == key] for key in range(3)
    }
    expected = [
        (i, key, row_number, 2999 - i)
        for key, ids in ids_by_key.items()
        for row_number, i in enumerate(ids)
    ]
    assert_same_rows(numbered_df.select("id", "key", "place", "overall"), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(2000).select(
        "id", F.nullif(F.least(F.col("id") % 9, F.lit(3)), F.lit(0)).alias("key")
    )
    lookup_df = create_local_dataframe(
        spark, [(2, "rare"), (3, "hot"), (8, "unused")], "key bigint, name string"
    )
    assert_same_rows(
        lookup.salted_join(skewed_df, lookup_df, ["key"], ["id"], how),
        to_sorted_tuples(skewed_df.join(lookup_df, "key", how)),
    )


def test_quantiles_are_exact_for_clustered_and_extreme_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "PARTS_PER_PASS", 16)
    rng = random.Random(0)
    probabilities = [0, 0.25, 0.5, 0.999, 1]
    columns = {
        "crowded": [1 + i * 2**-52 for i in range(998)] + [-1e12, 1e12],
        "two_values": [0.0, 1.0] * 500,
        "skewed": [rng.lognormvariate(0, 3) for _ in range(1000)],
        "extreme": [-1.7e308, 1.7e308] + [rng.random() for _ in range(998)],
    }
    df = create_local_dataframe(
        spark,
        zip(*columns.values(), strict=True),
        ", ".join(f"{name} double" for name in columns),
    )
    actual = quantiles.compute_exact_quantiles(
        df, compute_feature_moments(df, list(columns)), probabilities
    )
    assert actual == {
        name: pytest.approx(np.quantile(values, probabilities), rel=1e-15)
        for name, values in columns.items()
    }
