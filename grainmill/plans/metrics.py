"""Rates, quantiles and dashboard data from scraped metric pages and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.functions.clock import EVALUATION_SCHEDULE
from grainmill.operators import dashboard, pages, rates, series
from grainmill.operators.exporter import (
    ERRORS_METRIC,
    LATENCY_BUCKET_METRIC,
    PREDICTIONS_METRIC,
)
from grainmill.sources.scratch import resolve_output_dir
from grainmill.sources.sinks import write_table
from grainmill.sources.tables import read_table

COUNTERS = (PREDICTIONS_METRIC, ERRORS_METRIC)
MAIN_JOB = "sorter-main"


def filter_metric_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter scraped pages to the service's own metric families, dropping runtime and process metrics."""
    successful_scrapes = read_table(spark, data_dir, "scrape_pages").filter(
        pages.was_answered()
    )
    return pages.keep_families(successful_scrapes).distinct()


def select_series(
    spark: SparkSession, data_dir: str, *, job: str = MAIN_JOB
) -> DataFrame:
    """Return the latest value of each series for a job, keeping only the `+Inf` bucket of histograms."""
    matcher = (F.col("job") == job) & series.label("le").isin("+Inf", "")
    return series.select(read_table(spark, data_dir, "metric_samples"), matcher).drop(
        "job"
    )


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert counter samples to increases, adjusting for counter resets caused by restarts."""
    return series.compute_counter_increases(
        read_table(spark, data_dir, "metric_samples"), COUNTERS
    )


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-second counter rates over five minutes every 30 seconds, extrapolated to the window boundaries."""
    windowed_rates = rates.compute_counter_rates(
        read_table(spark, data_dir, "metric_samples"), COUNTERS
    )
    return windowed_rates.select(
        *series.COUNTER_KEYS,
        EVALUATION_SCHEDULE.time_of().alias("tick"),
        "n_samples",
        "increase",
        "rate",
    )


def bucket_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute latency bucket rates, summed across instances by job and upper bound."""
    windowed_rates = rates.bucket_rates(
        read_table(spark, data_dir, "metric_samples"), LATENCY_BUCKET_METRIC
    )
    return windowed_rates.select(
        "job", EVALUATION_SCHEDULE.time_of().alias("tick"), "le", "n_instances", "rate"
    )


def histogram_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's p95 latency every 30 seconds from its scraped histogram buckets."""
    estimates = rates.histogram_quantile(
        read_table(spark, data_dir, "metric_samples"), LATENCY_BUCKET_METRIC, 0.95
    )
    return estimates.select(
        "job",
        EVALUATION_SCHEDULE.time_of().alias("tick"),
        F.col("total").alias("total_rate"),
        F.col("quantile").alias("p95"),
    )


def target_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed and missed five-second scrapes per target."""
    return series.availability(read_table(spark, data_dir, "metric_samples"))


def refresh_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the five dashboard panels and overwrite the `panels` table, partitioned by panel."""
    panels = dashboard.panels(read_table(spark, data_dir, "metric_samples"))
    return write_table(
        panels,
        f"{resolve_output_dir(spark, out_dir, 'dashboard')}/panels",
        partition_by=["panel"],
    )
