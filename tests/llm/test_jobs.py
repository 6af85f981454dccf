"""End-to-end tests for the corpus jobs, their CLI and their shared helpers."""

import runpy
import sys

import duckdb
import pytest
from pyspark.sql import functions as F

from grainmill.jobs import discover_jobs
from grainmill.llm import jobs
from grainmill.llm.corpus import bounded_sample
from grainmill.statements import sql_statements
from tests.support import (
    assert_same_rows,
    append_input_file,
    simulate_executor_loss,
    read_input,
    to_sorted_tuples,
)

JOBS = discover_jobs(jobs)
STATEMENTS = sql_statements([jobs.__package__])


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, sample, name, tmp_path):
    documents = read_input(sample, "documents").select(["doc_id", "text"])
    edge_case_rows = [
        {"doc_id": -i, "text": text}
        for i, text in enumerate([None, "", "\n a\t\x0bb \r\n"], 1)
    ]
    append_input_file(tmp_path, "documents", documents)
    data_dir = append_input_file(
        tmp_path, "documents", documents.from_pylist(edge_case_rows, documents.schema)
    )
    with duckdb.connect() as connection:
        connection.from_arrow(read_input(data_dir, "documents")).create("documents")
        assert_same_rows(
            JOBS[name](spark, data_dir),
            connection.sql(STATEMENTS[name]).to_arrow_table(),
        )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(spark, empty_corpus, name):
    assert JOBS[name](spark, empty_corpus).toArrow().num_rows == 0


@pytest.mark.parametrize(
    "name", ["dedup_lines", "find_contamination", "group_near_duplicates"]
)
def test_result_is_unchanged_after_executor_loss(spark, sample, name):
    result_df = JOBS[name](spark, sample)
    expected = to_sorted_tuples(result_df)
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)


def test_cli_runs_job_and_writes_result(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr("grainmill.cli.build_session", lambda master: spark)
    monkeypatch.setattr(
        sys,
        "argv",
        [
            "corpus",
            "scan_licenses",
            sample,
            "--result-dir",
            str(tmp_path),
            "--show",
            "0",
        ],
    )
    with pytest.raises(SystemExit) as exc_info:
        runpy.run_module(jobs.__package__, run_name="__main__")
    assert exc_info.value.code == 0
    assert (
        read_input(tmp_path, "scan_licenses").num_rows
        == read_input(sample, "documents").num_rows
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5_000)
    sampled_rows = to_sorted_tuples(bounded_sample(df, ["id"], 100))
    assert len(sampled_rows) == 100 and sampled_rows == to_sorted_tuples(
        bounded_sample(df.repartition(7, -F.col("id")), ["id"], 100)
    )
    assert bounded_sample(df, ["id"], 5_000).count() == 5_000


def test_duplicate_keys_do_not_reduce_sample_size(spark):
    skewed_df = spark.range(50_000).select(F.least("id", F.lit(200)).alias("key"))
    assert bounded_sample(skewed_df, ["key"], 100).distinct().count() == 100
    assert bounded_sample(skewed_df, ["key"], 201).count() == 50_000
