"""Streaming ingestion of scrapes, samples, run log entries and notifications."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.functions.clock import epoch_hour
from grainmill.functions.numeric import is_finite
from grainmill.operators import notifications, pages, run_log, series
from grainmill.session import run_concurrently
from grainmill.sources.scratch import cached, resolve_output_dir
from grainmill.sources.sinks import write_lines, write_table
from grainmill.sources.sizing import use_small_splits, count_input_splits
from grainmill.streaming.runner import CATCH_UP, Pace
from grainmill.streaming.segments import SegmentedTable
from grainmill.streaming.sinks import BATCH, Ledger, read_stored

STORED_SERIES_KEYS = [*series.COUNTER_KEYS, "le"]

# Target table for each kind of run log entry. Any other kind is routed to OTHER_ENTRIES.
ENTRY_TABLES = {"param": "params", "metric": "metrics", "tag": "tags"}
OTHER_ENTRIES = "other_entries"


def sample_ledger(output_path: str) -> Ledger:
    """Return the ledger of scraped samples in a stream's output directory."""
    return Ledger(f"{output_path}/metric_samples.parquet", "scrape_id", "ts")


def get_new_samples(ledger: Ledger, scrapes_df: DataFrame, batch_id: int) -> DataFrame:
    """Parse samples from pages not yet in the ledger. Pages arrive at scrape time, so no sample is late."""
    return pages.parse_samples(
        ledger.unseen(scrapes_df, batch_id, "scraped_at")
    ).withColumn("ingested_at", F.col("ts"))


def ingest_scrapes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Append each scraped page's samples to the sample table exactly once, plus an `up` sample per scrape.

    The table is `metric_samples.parquet`, so batch and streaming jobs on samples can use `out_dir` as `data_dir`.
    """
    output_path = resolve_output_dir(spark, out_dir, "scrapes")
    ledger = sample_ledger(output_path)
    scrapes_df = pace.read(spark, data_dir, "scrape_pages")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.append(get_new_samples(ledger, batch_df, batch_id), batch_id)

    pace.run_batches(scrapes_df, process_batch, output_path)
    return read_stored(spark, ledger.path, pages.parse_samples(scrapes_df).schema)


def _deduplicate_by_max_value(samples: DataFrame) -> DataFrame:
    """Keep the maximum value per series and timestamp.

    Repartition first: duplicates are rare, so map-side aggregation would buffer every row for almost no benefit.
    """
    return series.readings(
        samples.repartition(count_input_splits(samples), *STORED_SERIES_KEYS, "ts"),
        STORED_SERIES_KEYS,
    )


def upsert_metric_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert incoming samples into `samples`, keeping the maximum value per series and timestamp.

    Each micro-batch writes only its own samples. Returns a summary of the table per series and day.
    """
    output_path = resolve_output_dir(spark, out_dir, "sample-store")
    stream_df = (
        pace.read(spark, data_dir, "metric_samples")
        .filter(is_finite("sample_value"))
        .select(
            *series.COUNTER_KEYS, series.label("le").alias("le"), "ts", "sample_value"
        )
    )
    samples_table = SegmentedTable(
        f"{output_path}/samples",
        stream_df.schema,
        _deduplicate_by_max_value,
        epoch_hour("ts"),
    )
    with use_small_splits(spark):
        pace.run_batches(stream_df, samples_table.merge, output_path)
        stored_df = samples_table.read(spark)
    return stored_df.groupBy(
        *STORED_SERIES_KEYS, F.col("ts").cast("date").alias("day")
    ).agg(
        F.count("*").alias("n_samples"),
        F.sum("sample_value").alias("value_sum"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max_by("sample_value", "ts").alias("last_value"),
    )


def upsert_run_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert each run's latest values into the `params`, `metrics` and `tags` tables.

    An older entry never overwrites a newer one, even if it arrives later. Each micro-batch writes only its own entries.
    """
    output_path = resolve_output_dir(spark, out_dir, "run-log")
    stream_df = pace.read(spark, data_dir, "run_log").select(
        *run_log.ENTRY_KEY, "entry_id", "text_value", "number_value", "logged_at"
    )
    table_filters = {
        name: F.col("entry_kind") == kind for kind, name in ENTRY_TABLES.items()
    }
    table_filters[OTHER_ENTRIES] = ~F.col("entry_kind").isin(*ENTRY_TABLES)
    tables = {
        name: SegmentedTable(
            f"{output_path}/{name}", stream_df.schema, run_log.current_entries
        )
        for name in table_filters
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as entries_df:
            upserts = [
                partial(tables[name].merge, entries_df.filter(condition), batch_id)
                for name, condition in table_filters.items()
            ]
            run_concurrently(batch_df.sparkSession, upserts)

    pace.run_batches(stream_df, process_batch, output_path)
    return reduce(DataFrame.union, [table.read(spark) for table in tables.values()])


def log_notifications(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Append every received notification to the text files in `log` and to the `entries` table."""
    output_path = resolve_output_dir(spark, out_dir, "notification-log")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.sortWithinPartitions("received_at", "post_id")
        ) as entries_df:
            write_table(entries_df, f"{output_path}/entries/{BATCH}={batch_id}")
            text_df = entries_df.select(
                F.concat_ws("\n", F.lit(""), "header", "logged_text")
            )
            write_lines(text_df, f"{output_path}/log/{BATCH}={batch_id}")

    stream_df = notifications.format_log_entries(
        pace.read(spark, data_dir, "webhook_posts")
    )
    pace.run_batches(stream_df, process_batch, output_path)
    return read_stored(spark, f"{output_path}/entries", stream_df.schema)
