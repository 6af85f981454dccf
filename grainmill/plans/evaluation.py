"""Evaluation of training runs from their stored test-set predictions."""

from pyspark.sql import DataFrame, SparkSession

from grainmill.layout import POSITIVE_VARIETY
from grainmill.operators import evaluation, run_log
from grainmill.operators.evaluation import AUC_TOLERANCE, TEST_METRICS
from grainmill.sources import files
from grainmill.sources.scratch import materialize, resolve_output_dir
from grainmill.sources.sinks import write_table
from grainmill.sources.tables import read_parquet, read_table

RUN_KEYS = ["run_id"]


def _read_unique_predictions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read each run's distinct predictions, selecting only the required columns before deduplicating."""
    return (
        read_table(spark, data_dir, "holdout_scores")
        .select(*RUN_KEYS, "example_id", "actual", *columns)
        .distinct()
    )


def evaluate_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    positive: str = POSITIVE_VARIETY,
) -> DataFrame:
    """Compute every run's test metrics and upsert them into the `run_metrics` table.

    The table has one value per run and metric. Computed values take precedence, followed by logged
    values, then existing ones.
    """
    log_entries = read_table(spark, data_dir, "run_log")
    predictions = _read_unique_predictions(spark, data_dir, "predicted", "probability")
    report = materialize(
        evaluation.compute_classification_metrics(predictions, RUN_KEYS, positive)
    )

    computed_metrics = report.unpivot(RUN_KEYS, list(TEST_METRICS), "metric", "value")
    merged = run_log.merge_metrics(
        run_log.get_latest_metrics(log_entries), computed_metrics
    )
    path = f"{resolve_output_dir(spark, out_dir, 'evaluation')}/run_metrics"
    if files.exists(spark, path):
        merged = materialize(
            run_log.merge_metrics(read_parquet(spark, path, merged.schema), merged)
        )
    write_table(merged, path)
    return report.join(
        run_log.get_run_experiments(log_entries), RUN_KEYS, "left"
    ).select(*RUN_KEYS, "experiment", *report.columns[1:])


def roc_auc(
    spark: SparkSession, data_dir: str, *, positive: str = POSITIVE_VARIETY
) -> DataFrame:
    """Compute the exact ROC AUC of every run, regardless of its size. Tied pairs count as 0.5."""
    return evaluation.roc_auc(
        _read_unique_predictions(spark, data_dir, "probability"), RUN_KEYS, positive
    )


def roc_auc_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    positive: str = POSITIVE_VARIETY,
    tolerance: float = AUC_TOLERANCE,
) -> DataFrame:
    """Estimate the ROC AUC of every run within a guaranteed tolerance, without sorting its scores."""
    return evaluation.approximate_roc_auc(
        _read_unique_predictions(spark, data_dir, "probability"),
        RUN_KEYS,
        positive,
        tolerance,
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix over the sorted classes of all runs, including zero-count cells."""
    return evaluation.confusion_matrix(
        _read_unique_predictions(spark, data_dir, "predicted"), RUN_KEYS
    )


def roc_and_precision_curves(
    spark: SparkSession, data_dir: str, *, positive: str = POSITIVE_VARIETY
) -> DataFrame:
    """Compute every point on each run's ROC and precision-recall curves."""
    return evaluation.curves(
        _read_unique_predictions(spark, data_dir, "probability"), RUN_KEYS, positive
    )


def weighted_metrics_log_loss(
    spark: SparkSession, data_dir: str, *, positive: str = POSITIVE_VARIETY
) -> DataFrame:
    """Compute each run's class-weighted precision, recall and F1, and its log loss."""
    return evaluation.compute_weighted_metrics(
        _read_unique_predictions(spark, data_dir, "predicted", "probability"),
        RUN_KEYS,
        positive,
    )
