"""Baseline and tuning workflows, including run tracking, artifact storage and model registration."""

import logging
import math
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from grainmill.errors import UnusableDataError
from grainmill.models import search
from grainmill.models.bundle import Bundle
from grainmill.models.dataset import Dataset
from grainmill.models.examples import (
    MAX_ROWS_PER_TASK,
    MIN_ROWS_PER_TASK,
    cached_examples,
)
from grainmill.models.space import FOREST, Candidate
from grainmill.models.trial_trees import MAX_TRAIN_ROWS
from grainmill.models.validation import (
    Classifier,
    ValidationResult,
    best_trial_index,
    fit,
)
from grainmill.operators import evaluation, trials
from grainmill.operators.labels import get_binary_classes
from grainmill.operators.registry import ACCURACY_THRESHOLD, PRODUCTION, STAGING
from grainmill.operators.splitting import sample, stratified_folds
from grainmill.session import run_concurrently
from grainmill.sources.sinks import write_table
from grainmill.sources.tables import create_local_dataframe
from grainmill.sources.tracking import Run

log = logging.getLogger(__name__)

BASELINE = Candidate(FOREST, {"n_estimators": 300, "max_depth": 12})


@dataclass(frozen=True)
class WorkflowResult:
    """The output of a training workflow.

    `predictions` holds the scored rows and `test` holds the test metrics. `model_version` is None if the
    model was not registered.
    """

    predictions: DataFrame
    test: Row
    model_version: int | None


def _build_bundle(
    data: Dataset,
    classes: tuple[str, str],
    candidate: Candidate,
    classifier: Classifier,
) -> Bundle:
    sample_rows = sample(data.test, data.layout).select(*data.layout.features).collect()
    return Bundle(
        candidate.family,
        classes,
        data.scaler,
        classifier,
        [list(row) for row in sample_rows],
    )


def train(data: Dataset, candidate: Candidate) -> Bundle:
    """Fit one candidate on the train rows. Fails unless the data has exactly two classes."""
    classes = get_binary_classes(data.rows, data.layout.label)
    with cached_examples(data.train, data.layout, classes) as examples:
        return _build_bundle(data, classes, candidate, fit(examples, candidate))


def train_best(
    data: Dataset,
    n_trials: int,
    strategy: search.Strategy,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> tuple[Bundle, list[ValidationResult]]:
    """Tune with stratified cross-validation, then refit the best candidate on the full training set."""
    classes = get_binary_classes(data.rows, data.layout.label)
    with cached_examples(
        stratified_folds(data.train, data.layout), data.layout, classes
    ) as examples:
        results = search.search(examples, n_trials, strategy, max_train_rows)
        best = results[best_trial_index(results)]
        if best.score == -math.inf:
            raise UnusableDataError(
                "every trial failed; there may be too few rows to cross-validate"
            )
        return (
            _build_bundle(
                data,
                classes,
                best.candidate,
                fit(examples, best.candidate, best.fold_model),
            ),
            results,
        )


def feature_importances(data: Dataset, bundle: Bundle) -> DataFrame:
    """Return a tree ensemble's feature importances in ascending order, with a 1-based `position`."""
    ranked = sorted(
        zip(data.layout.features, bundle.classifier.importances(), strict=True),
        key=itemgetter(1),
    )
    rows = [
        (feature, importance, position)
        for position, (feature, importance) in enumerate(ranked, start=1)
    ]
    return create_local_dataframe(
        data.rows.sparkSession, rows, "feature string, importance double, position int"
    )


def _repartition_for_scoring(df: DataFrame, estimated_rows: int) -> DataFrame:
    """Repartition mid-sized inputs across all cores, as forest scoring is slow even for a few files of data."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if MIN_ROWS_PER_TASK < estimated_rows < parallelism * MAX_ROWS_PER_TASK
        else df
    )


def _save_and_evaluate(
    run: Run, bundle: Bundle, data: Dataset, df: DataFrame
) -> tuple[DataFrame, dict[str, Row]]:
    """Save the model, score `df`, log the test metrics, and return the predictions and per-split metrics."""
    spark, layout = df.sparkSession, data.layout
    if bundle.family == FOREST:
        df = _repartition_for_scoring(df, data.train_size)
    scored = bundle.score_standardized(df).select(
        *layout.keys,
        F.col(layout.label).alias("actual"),
        "split",
        "probability",
        "predicted",
    )
    predictions, _ = run_concurrently(
        spark,
        [
            lambda: write_table(scored, run.artifact_path("predictions")),
            lambda: bundle.save(spark, run.model_path),
        ],
    )
    classes = create_local_dataframe(
        spark, enumerate(bundle.classes), "label_code int, label string"
    )
    matrix = evaluation.confusion_matrix(
        predictions.filter(F.col("split") == "test"), ["split"], classes
    )
    metric_rows, _ = run_concurrently(
        spark,
        [
            evaluation.compute_classification_metrics(
                predictions, ["split"], bundle.classes[1]
            ).collect,
            lambda: write_table(
                matrix.drop("split"), run.artifact_path("confusion_matrix")
            ),
        ],
    )
    metrics_by_split = {row.split: row for row in metric_rows}
    run.log_metrics(
        {name: metrics_by_split["test"][name] for name in evaluation.TEST_METRICS}
    )
    return predictions, metrics_by_split


def _try_to_register(
    run: Run, registry: DataFrame | None, stage: str | None
) -> int | None:
    """Register the model and return its version, or log a warning and return None on failure.

    The saved model is still useful even if the registry cannot be read or written.
    """
    try:
        if registry is not None:
            run.tracker.adopt_registry(registry)
        return run.register(stage)
    except Exception:
        log.warning("run %s was not registered", run.run_id, exc_info=True)
        return None


def run_baseline(
    data: Dataset,
    run: Run,
    registry: DataFrame | None = None,
    forest: Candidate = BASELINE,
) -> WorkflowResult:
    """Train the baseline forest, log its parameters, metrics and artifacts, and register it regardless of accuracy.

    Version numbering continues from `registry`, which the run's tracker merges into its own history.
    """
    bundle = train(data, forest)
    run.log_params({**forest.params, **bundle.classifier.settings()})
    run.set_tags({"stage": STAGING})
    predictions, metrics_by_split = _save_and_evaluate(run, bundle, data, data.rows)

    positive_class = bundle.classes[1]
    train_predictions = predictions.filter(F.col("split") == "train")
    weighted, *_ = run_concurrently(
        data.rows.sparkSession,
        [
            evaluation.compute_weighted_metrics(
                train_predictions, ["split"], positive_class
            )
            .drop("split", "n")
            .first,
            lambda: write_table(
                evaluation.curves(predictions, ["split"], positive_class),
                run.artifact_path("curves"),
            ),
            lambda: write_table(
                feature_importances(data, bundle),
                run.artifact_path("feature_importances"),
            ),
        ],
    )
    train_metrics = {
        name: metrics_by_split["train"][name] for name in ("accuracy", "roc_auc")
    } | weighted.asDict()
    run.log_metrics(
        {f"training_{name}": value for name, value in train_metrics.items()}
    )
    return WorkflowResult(
        predictions, metrics_by_split["test"], _try_to_register(run, registry, None)
    )


def run_tuning(
    data: Dataset,
    run: Run,
    registry: DataFrame | None = None,
    n_trials: int = search.TRIALS,
    strategy: search.Strategy = search.uniform,
    min_accuracy: float = ACCURACY_THRESHOLD,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> tuple[WorkflowResult, list[ValidationResult]]:
    """Select, refit, evaluate and save the best model, and promote it to Production if it meets `min_accuracy`."""
    bundle, results = train_best(data, n_trials, strategy, max_train_rows)
    best = results[best_trial_index(results)]
    run.log_params(
        {
            trials.BEST_PREFIX + name: value
            for name, value in best.candidate.params.items()
        }
    )
    if best.candidate.family == FOREST:
        run.log_params({"fitted_leaf_size": best.candidate.leaf_size})
    run.log_metrics({"best_cv_accuracy": best.score})
    run.set_tags({"best_family": best.candidate.family})
    trial_table = write_table(
        search.trial_table(data.rows.sparkSession, results),
        run.artifact_path("trials.parquet"),
    )
    write_table(trials.history(trial_table), run.artifact_path("trial_history"))

    predictions, metrics_by_split = _save_and_evaluate(
        run, bundle, data, data.rows.filter(F.col("split") == "test")
    )
    test_metrics = metrics_by_split["test"]
    if test_metrics.accuracy < min_accuracy:
        log.info(
            "test accuracy %.4f is below the gate of %s; the model is not promoted",
            test_metrics.accuracy,
            min_accuracy,
        )
        return WorkflowResult(predictions, test_metrics, None), results
    return (
        WorkflowResult(
            predictions, test_metrics, _try_to_register(run, registry, PRODUCTION)
        ),
        results,
    )
