"""Batch and streaming readers. A data directory stores each table as `<name>.parquet`."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from grainmill.layout import Layout
from grainmill.sources import files
from grainmill.sources.schemas import SCHEMAS
from grainmill.sources.scratch import materialize


def _table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return files.require_path(spark, f"{data_dir}/{name}.parquet", f"table '{name}'")


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Drop columns added by partition discovery, whose values could differ between duplicate rows."""
    return df.select(StructType.fromDDL(SCHEMAS[name]).names)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data directory."""
    return files.exists(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return _select_declared_columns(
        spark.read.schema(SCHEMAS[name]).parquet(_table_path(spark, data_dir, name)),
        name,
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    path = _table_path(spark, data_dir, name)
    if not files.is_directory(spark, path):
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _select_declared_columns(reader.parquet(path), name)


def read_parquet(
    spark: SparkSession, path: str, schema: str | StructType | None = None
) -> DataFrame:
    """Read Parquet files from any path, inferring the schema if none is given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(files.require_path(spark, path, "Parquet table"))


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if files.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return create_local_dataframe(spark, [], schema)


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType, multi_line: bool = False
) -> DataFrame:
    """Read CSV files whose header must match the schema. Empty and malformed values become null.

    `multi_line` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    return spark.read.csv(
        files.require_path(spark, path, "CSV table"),
        schema=schema,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=multi_line,
    )


def read_feature_table(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    keys: Sequence[str] = (),
    parquet: bool = False,
) -> tuple[DataFrame, Layout]:
    """Read a CSV or Parquet feature table. The last column is the label; the rest, except `keys`, are features.

    Without a `schema`, column names come from the CSV header: features are doubles and other columns are strings.
    CSV input is materialized so that it is parsed only once.
    """
    if not parquet and not schema:
        *columns, label = spark.read.csv(
            files.require_path(spark, path, "CSV table"), header=True, escape='"'
        ).columns
        fields = [
            StructField(name, StringType() if name in keys else DoubleType())
            for name in columns
        ]
        schema = StructType([*fields, StructField(label, StringType())])
    df = (read_parquet if parquet else read_csv)(spark, path, schema)
    layout = Layout.of(df, keys)
    column_types = dict.fromkeys(layout.features, "double") | {layout.label: "string"}
    typed_df = df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in column_types.items()}
    )
    return (typed_df if parquet else materialize(typed_df)), layout


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as one per feature, without triggering a Spark job."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
