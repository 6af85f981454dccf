"""Current parameters, metrics and tags of training runs, derived from the append-only run log.

The latest entry per key wins, ordered by `logged_at`, then `entry_id`. It is selected with `max_by`,
which partially aggregates before the shuffle and is unaffected by duplicate rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmill.functions.numeric import finite_or_null
from grainmill.operators.evaluation import TEST_METRICS
from grainmill.operators.ordered import add_group_row_numbers

ENTRY_KEY = ("run_id", "entry_kind", "entry_key")
LEADERBOARD_METRICS = (*TEST_METRICS, "best_cv_accuracy")


def _recency() -> Column:
    return F.struct("logged_at", "entry_id")


def _is_entry(kind: str, key: str) -> Column:
    return (F.col("entry_kind") == kind) & (F.col("entry_key") == key)


def current_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each run, kind and key."""
    value_columns = [name for name in entries.columns if name not in ENTRY_KEY]
    latest = F.max_by(F.struct(*value_columns), _recency())
    return (
        entries.groupBy(*ENTRY_KEY)
        .agg(latest.alias("entry"))
        .select(*ENTRY_KEY, "entry.*")
    )


def get_latest_accuracy(entries: DataFrame) -> DataFrame:
    """Return each run's latest test accuracy entry, with its value as `accuracy`."""
    latest = current_entries(
        entries.filter(_is_entry("metric", "accuracy")).drop("text_value", "experiment")
    )
    return latest.select(
        "run_id",
        "model_name",
        "logged_at",
        "entry_id",
        F.col("number_value").alias("accuracy"),
    )


def get_run_experiments(entries: DataFrame) -> DataFrame:
    """Return the experiment that each run last logged to."""
    return entries.groupBy("run_id").agg(
        F.max_by("experiment", _recency()).alias("experiment")
    )


def get_latest_metrics(entries: DataFrame) -> DataFrame:
    """Return the latest `value` per `run_id` and `metric`."""
    metric_entries = entries.filter(F.col("entry_kind") == "metric")
    latest = current_entries(
        metric_entries.select(*ENTRY_KEY, "logged_at", "entry_id", "number_value")
    )
    return latest.select(
        "run_id",
        F.col("entry_key").alias("metric"),
        F.col("number_value").alias("value"),
    )


def merge_metrics(*tables: DataFrame) -> DataFrame:
    """Merge tables with the `get_latest_metrics` schema. Later tables take precedence per run and metric."""
    merged = tables[0].withColumn("priority", F.lit(0))
    for priority, table in enumerate(tables[1:], start=1):
        merged = merged.unionByName(table.withColumn("priority", F.lit(priority)))
    return merged.groupBy("run_id", "metric").agg(
        F.max_by("value", "priority").alias("value")
    )


def build_leaderboard(
    entries: DataFrame, metrics: Sequence[str] = LEADERBOARD_METRICS
) -> DataFrame:
    """Pivot metrics to one row per run and rank runs within each experiment by the first metric."""

    def get_latest_value(value_column: str, kind: str, key: str) -> Column:
        return F.max_by(value_column, F.when(_is_entry(kind, key), _recency()))

    runs = entries.groupBy("run_id").agg(
        F.max_by("experiment", _recency()).alias("experiment"),
        F.min("logged_at").alias("started_at"),
        *[
            finite_or_null(get_latest_value("number_value", "metric", name)).alias(name)
            for name in metrics
        ],
        get_latest_value("text_value", "tag", "best_family").alias("best_family"),
    )
    ranked = add_group_row_numbers(
        runs, ["experiment"], [F.desc(metrics[0]), "started_at", "run_id"], "position"
    )
    position = F.when(F.col(metrics[0]).isNotNull(), F.col("position") + 1)
    return ranked.select(*runs.columns, position.alias("position"))
