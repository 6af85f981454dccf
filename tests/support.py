"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grainmill.sources.schemas import SCHEMAS

NAN, INF = math.nan, math.inf

# Half an hour before midnight, and three hours before the daylight saving gap in the test time zone.
START = datetime(2026, 3, 7, 23, 30)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`. `START` is aligned to a tick."""
    return START + timedelta(seconds=seconds)


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, using the schema of the named input table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_input_file(
    data_dir: Path | str, table_name: str, rows: pa.Table | Iterable[Sequence]
) -> str:
    """Append a Parquet file with a later modification time than the table's earlier files, and return `data_dir`."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"part-{file_index:03}.parquet"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows),
        file_path,
    )
    os.utime(file_path, (1_800_000_000 + file_index,) * 2)
    return str(data_dir)


def read_input(data_dir: Path | str, table_name: str) -> pa.Table:
    """Read an input table with PyArrow, bypassing Spark."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet")


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            if (Path(data_dir) / f"{table_name}.parquet").exists():
                connection.from_arrow(read_input(data_dir, table_name)).create(
                    table_name
                )
        return connection.sql(query).to_arrow_table()


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate losing the only executor by discarding all shuffle output and cached blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def to_records(rows: DataFrame | pa.Table) -> list[dict]:
    """Convert a DataFrame or Arrow table to a list of dictionaries."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return table.to_pylist(maps_as_pydicts="strict")


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert rows to a sorted list of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame | pa.Table):
        rows = [record.values() for record in to_records(rows)]

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, value)
            for value in row
            if not isinstance(value, float | list | dict)
        ]
        return repr(exact_values), [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return type(a) is type(b) and a == b


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing doubles with a relative tolerance of 1e-9."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pa.Table):
        assert (
            actual.column_names == expected.column_names
        ), f"{actual.column_names} != {expected.column_names}"
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    differences = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows, strict=False)
        if not _is_close(a, b)
    ]
    assert (
        len(actual_rows) == len(expected_rows) and not differences
    ), f"{len(actual_rows)} rows against {len(expected_rows)} expected; first differences: {differences[:2]}"
