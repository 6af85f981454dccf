"""Batch writers. Each overwrites its target, so jobs can be rerun safely."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainmill.sources import files
from grainmill.sources.scratch import materialize

CSV_ROWS_PER_FILE = 1_000_000


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back to avoid recomputing `df`."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV table. Every file has a header, and leading and trailing whitespace is preserved."""
    df.write.option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_lines(df: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as UTF-8 text files, overwriting `path`."""
    df.write.mode("overwrite").text(path)


def overwrite_time_range(
    df: DataFrame, path: str, time_col: str, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the time range covered by `df` in a table partitioned by day, and return the new rows.

    Existing rows outside the range are preserved, as are those with no match in `df` on `key_cols`, if given.
    Only the affected day partitions are rewritten.
    """
    spark = df.sparkSession
    new_df = df.withColumn("day", F.col(time_col).cast("date"))
    if not files.exists(spark, path):
        return write_table(new_df, path, ["day"]).drop("day")

    new_df = materialize(new_df)
    min_ts, max_ts = new_df.agg(
        F.min(time_col).cast("string"), F.max(time_col).cast("string")
    ).first()
    start = F.lit(min_ts).cast("timestamp_ntz")
    end = F.lit(max_ts).cast("timestamp_ntz")
    day = F.col("day")
    day_bounds = (start.cast("date"), end.cast("date"))
    existing_df = spark.read.schema(new_df.schema).parquet(path)
    in_range = F.col(time_col).between(start, end)
    retained_df = existing_df.filter(day.isin(*day_bounds) & ~in_range)
    if key_cols:
        overlap_df = existing_df.filter(day.between(*day_bounds) & in_range)
        retained_df = retained_df.unionByName(
            overlap_df.join(
                new_df.select(*key_cols).distinct(), list(key_cols), "left_anti"
            )
        )
    merged_df = new_df.unionByName(materialize(retained_df))
    stale_days = (
        existing_df.filter(day.between(*day_bounds))
        .select(day)
        .distinct()
        .subtract(merged_df.select(day).distinct())
    )
    for (stale_day,) in stale_days.collect():
        write_table(df.limit(0), f"{path}/day={stale_day}")
    merged_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy="day"
    )
    return new_df.drop("day")
