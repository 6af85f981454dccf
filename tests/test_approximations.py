"""Tests that approximate jobs stay within their error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from grainmill.plans.call_log import latency_quantiles_approx
from grainmill.plans.evaluation import roc_auc_approx
from grainmill.plans.exploration import describe_features_approx
from grainmill.streaming.call_log import stream_latency_p95
from tests.brute_force import is_within_rank_error, read_measured_calls, ticks_covering
from tests.support import to_records, sample_data_dir


@pytest.fixture(params=["large", "odd", "empty"])
def data(request):
    """Return an input directory. The largest sample is included because sketches are exact on small inputs."""
    return (
        sample_data_dir("sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def test_hourly_latency_quantiles_are_within_rank_error(spark, data):
    latencies_by_hour = defaultdict(list)
    for call in read_measured_calls(data):
        latencies_by_hour[
            call["job"], call["finished_at"].replace(minute=0, second=0, microsecond=0)
        ].append(call["latency_s"])
    for row in to_records(latency_quantiles_approx(spark, data)):
        latencies = latencies_by_hour.pop((row["job"], row["hour_start"]))
        assert (row["n"], row["max_latency"]) == (len(latencies), max(latencies))
        assert all(
            is_within_rank_error(
                row[f"p{percentile}"], latencies, percentile / 100, 0.002
            )
            for percentile in (50, 95, 99)
        )
    assert not latencies_by_hour


def test_streaming_latency_p95_is_within_rank_error(spark, data):
    latencies_by_window = defaultdict(list)
    for call in read_measured_calls(data):
        if call["logged_at"] - call["finished_at"] <= timedelta(minutes=10):
            for tick in ticks_covering(call["finished_at"]):
                latencies_by_window[call["job"], tick].append(call["latency_s"])
    for row in to_records(stream_latency_p95(spark, data)):
        latencies = latencies_by_window.pop((row["job"], row["tick"]))
        assert row["n"] == len(latencies) and is_within_rank_error(
            row["p95"], latencies, 0.95, 0.01
        )
    assert not latencies_by_window
