"""Tests for readers, writers and the shared scratch directory."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from grainmill.errors import ConfigurationError
from grainmill.session import run_concurrently
from grainmill.sources.scratch import materialize, scratch_scope, get_shared_dir
from grainmill.sources.sinks import overwrite_time_range
from grainmill.sources.tables import create_local_dataframe, read_table
from tests.support import at, to_sorted_tuples


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    def create_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    existing_file = create_scratch_file()
    with scratch_scope(spark), ThreadPoolExecutor(1) as other_job_pool:
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, [create_scratch_file]),
        ]
        other_job_file = other_job_pool.submit(create_scratch_file).result()
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
            for file in scoped_files
        )
    assert (
        existing_file.exists()
        and other_job_file.exists()
        and not any(file.exists() for file in scoped_files)
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_overwrite_time_range_preserves_rows_outside_range(spark, tmp_path):
    def write(version: str, hours: list[int]) -> None:
        df = create_local_dataframe(
            spark,
            [(at(3600 * hour), version) for hour in hours],
            "ts timestamp_ntz, version string",
        )
        overwrite_time_range(df, f"{tmp_path}/table", "ts")

    write("old", [0, 2, 4, 30, 52, 54, 80])
    write("new", [3, 53])
    expected = [
        (0, "old"),
        (2, "old"),
        (3, "new"),
        (53, "new"),
        (54, "old"),
        (80, "old"),
    ]
    actual_df = spark.read.parquet(f"{tmp_path}/table").drop("day")
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        (at(3600 * hour), version) for hour, version in expected
    )


def test_overwrite_time_range_preserves_rows_with_other_keys(spark, tmp_path):
    for job, hours in (("a", [0, 30, 60]), ("b", [1, 31]), ("b", [0, 60])):
        df = create_local_dataframe(
            spark,
            [(at(3600 * hour), job) for hour in hours],
            "ts timestamp_ntz, job string",
        )
        overwrite_time_range(df, f"{tmp_path}/table", "ts", ["job"])
    expected = [
        (at(3600 * hour), job)
        for job, hours in (("a", [0, 30, 60]), ("b", [0, 60]))
        for hour in hours
    ]
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/table").drop("day")
    ) == to_sorted_tuples(expected)


def test_read_table_drops_undeclared_partition_columns(spark, sample, tmp_path):
    posts_df = read_table(spark, sample, "webhook_posts")
    posts_df.write.parquet(f"{tmp_path}/webhook_posts.parquet/landed=1")
    assert to_sorted_tuples(
        read_table(spark, tmp_path, "webhook_posts")
    ) == to_sorted_tuples(posts_df)
