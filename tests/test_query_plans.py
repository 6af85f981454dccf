"""Tests for physical plan properties that determine how jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame

from grainmill.jobs import all_jobs
from grainmill.operators import latency, panes
from grainmill.sources.scratch import materialize
from grainmill.sources.tables import read_table

# Maximum shuffles per job after its last materialization, including shuffles of aggregated rows.
SHUFFLE_BUDGETS = {
    "apply_stored_scaler": 0,
    "clean_grains": 1,
    "decode_requests": 1,
    "encode_responses": 1,
    "filter_metric_pages": 1,
    "latency_histogram": 2,
    "last_prediction_gauges": 2,
    "notification_history": 2,
    "request_rates": 3,
    "counter_rate": 1,
    "bucket_rates": 2,
    "histogram_p95": 3,
    "roc_auc": 5,
    "alert_summary": 8,
}


@pytest.fixture
def unstored_panes(monkeypatch):
    """Disable materialization of pane aggregates so the source scan stays in the plan."""
    monkeypatch.setattr(panes, "materialize", lambda df: df)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SHUFFLE_BUDGETS)
def test_jobs_stay_distributed_and_in_the_jvm(spark, sample, plan_of, name):
    plan = plan_of(all_jobs()[name](spark, sample))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= SHUFFLE_BUDGETS[name]
    )
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython", plan
    )


@pytest.mark.usefixtures("unstored_panes")
def test_regular_scrapes_are_aggregated_into_panes_with_one_shuffle(
    spark, sample, plan_of
):
    plan = plan_of(all_jobs()["counter_rate"](spark, sample))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        == SHUFFLE_BUDGETS["counter_rate"] + 1
    )
    assert not re.search(r"hashpartitioning\(.*\bts#", plan)


@pytest.mark.usefixtures("unstored_panes")
def test_metric_and_job_filters_are_pushed_down(spark, sample, plan_of):
    assert re.search(
        r"PushedFilters: .*In\(metric",
        plan_of(all_jobs()["counter_rate"](spark, sample)),
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(job",
        plan_of(all_jobs()["select_series"](spark, sample)),
    )


@pytest.mark.parametrize(
    ("name", "unused"),
    [
        ("counter_rate", "label_set"),
        ("request_rates", "latency_s"),
        ("roc_auc", "predicted"),
    ],
)
@pytest.mark.usefixtures("unstored_panes")
def test_unused_columns_are_pruned(spark, sample, plan_of, name, unused):
    assert unused not in plan_of(all_jobs()[name](spark, sample))


def test_request_bodies_are_parsed_once(spark, sample, plan_of):
    assert (
        plan_of(all_jobs()["encode_responses"](spark, sample)).count("parseJson") == 1
    )


@pytest.mark.parametrize(
    "name", ["counter_increase", "target_availability", "trial_history"]
)
def test_blockwise_windows_scan_input_once(spark, sample, plan_of, name):
    result_df = all_jobs()[name](spark, sample)
    result_df.collect()
    final_plan = plan_of(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_exact_latency_percentile_searches_only_candidate_values(
    spark, sample, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(latency, "materialize", materialize_spy)
    input_files = set(all_jobs()["latency_p95_exact"](spark, sample).inputFiles())
    all_latencies_df, _, candidates_df = materialized_dfs
    assert input_files >= set(candidates_df.inputFiles()) and input_files.isdisjoint(
        all_latencies_df.inputFiles()
    )
    assert candidates_df.count() < all_latencies_df.count() / 2
