"""Jobs that train, compare and tune models on the grains dataset.

The jobs require exactly two varieties, and the second in sorted order is the positive class. Jobs
that accept `prepared_dir` can instead train on the tables written there by a preprocessing job.
"""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.functions.numeric import all_finite
from grainmill.layout import GRAINS, MODEL_NAME
from grainmill.models import search, workflow
from grainmill.models.bundle import Bundle
from grainmill.models.dataset import Dataset, materialize_clean_rows
from grainmill.models.examples import cached_examples
from grainmill.models.space import BOOSTING, LOGISTIC, Candidate
from grainmill.models.trial_trees import MAX_TRAIN_ROWS
from grainmill.models.validation import (
    CONCURRENT_FITS,
    ValidationResult,
    best_trial_index,
    cross_validate,
    fit,
)
from grainmill.operators.evaluation import TEST_METRICS
from grainmill.operators.labels import get_binary_classes
from grainmill.operators.registry import ACCURACY_THRESHOLD
from grainmill.operators.scaling import Scaler
from grainmill.operators.splitting import NUM_FOLDS, stratified_folds
from grainmill.sources.scratch import resolve_output_dir
from grainmill.sources.tables import has_table, create_local_dataframe, read_table
from grainmill.sources.tracking import Tracker

DEFAULT_DATASET_ID = 545
MAX_CLASSES = 100
BOOSTED_TREES = Candidate(
    BOOSTING,
    {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 3, "subsample": 0.8},
)


def _prepare_grains_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    return Dataset.prepare(read_table(spark, data_dir, "grains"), GRAINS)


def _load_training_data(
    spark: SparkSession, data_dir: str, prepared_dir: str | None
) -> Dataset:
    return (
        Dataset.load(spark, prepared_dir)
        if prepared_dir
        else _prepare_grains_dataset(spark, data_dir)
    )


def _read_registry_events(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return (
        read_table(spark, data_dir, "registry_events")
        if has_table(spark, data_dir, "registry_events")
        else None
    )


def train_baseline_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    prepared_dir: str | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Train and evaluate the baseline random forest, log the run and register a new model version.

    `out_dir` is a tracking directory; the registry in `data_dir` is merged into its registry. Returns
    the prediction for every clean grain.
    """
    dataset = _load_training_data(spark, data_dir, prepared_dir)
    tracker = Tracker(spark, resolve_output_dir(spark, out_dir, "tracking"))
    with tracker.start_run(model_name, f"{model_name}/baseline") as run:
        run.set_tags({"dataset": prepared_dir or "grains"})
        result = workflow.run_baseline(
            dataset, run, _read_registry_events(spark, data_dir)
        )
    predictions = result.predictions.withColumnRenamed("actual", GRAINS.label)
    return predictions.withColumn(
        "model_version", F.lit(result.model_version).cast("long")
    )


def tune_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    prepared_dir: str | None = None,
    model_name: str = MODEL_NAME,
    n_trials: int = search.TRIALS,
    strategy: str = search.DEFAULT_STRATEGY,
    gate: float = ACCURACY_THRESHOLD,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Tune three model families, refit the best candidate, and promote it if its test accuracy is at least `gate`.

    `out_dir` is a tracking directory, and `strategy` is 'adaptive' or 'uniform'. Tree-based trials are fitted
    on a stratified sample of at most `max_train_rows` training rows and scored on full folds; the best trial
    is refitted on the full training set. Returns one row per trial.
    """
    search_strategy = search.get_strategy(spark, strategy)
    dataset = _load_training_data(spark, data_dir, prepared_dir)
    tracker = Tracker(spark, resolve_output_dir(spark, out_dir, "tracking"))
    with tracker.start_run(model_name, f"{model_name}/tuning") as run:
        run.set_tags({"dataset": prepared_dir or "grains", "strategy": strategy})
        registry = _read_registry_events(spark, data_dir)
        result, trials = workflow.run_tuning(
            dataset, run, registry, n_trials, search_strategy, gate, max_train_rows
        )

    best_so_far = list(accumulate((trial.score for trial in trials), max))
    is_best = F.col("trial_no") == best_trial_index(trials)
    return search.trial_table(spark, trials).select(
        "trial_no",
        "model_family",
        "params",
        "cv_accuracy",
        F.lit(best_so_far)[F.col("trial_no")].alias("best_so_far"),
        is_best.alias("is_best"),
        F.when(is_best, result.test.accuracy).alias("test_accuracy"),
        F.when(is_best, result.test.accuracy >= gate).alias("promoted"),
    )


def retrain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset_id: int = DEFAULT_DATASET_ID,
    n_trials: int = search.TRIALS,
    prepared_dir: str | None = None,
    run_id: str | None = None,
    model_name: str = MODEL_NAME,
    strategy: str = search.DEFAULT_STRATEGY,
    gate: float = ACCURACY_THRESHOLD,
    max_train_rows: int = MAX_TRAIN_ROWS,
) -> DataFrame:
    """Run automated retraining on saved train and test tables, and return a one-row summary.

    The tables are read from `prepared_dir`, or first built from the grains if it is omitted. `dataset_id`
    only tags the run. A scheduler that has already started a run can pass `run_id` to resume it.
    Uses the same hyperparameter search as `tune_and_promote`.
    """
    search_strategy = search.get_strategy(spark, strategy)
    tracking_dir = resolve_output_dir(spark, out_dir, "tracking")
    if prepared_dir is None:
        prepared_dir = f"{tracking_dir}/prepared"
        _prepare_grains_dataset(spark, data_dir).save(prepared_dir)
    dataset = Dataset.load(spark, prepared_dir)
    with Tracker(spark, tracking_dir).start_run(
        model_name, f"{model_name}/retraining", run_id
    ) as run:
        run.set_tags({"dataset_id": dataset_id, "strategy": strategy})
        registry = _read_registry_events(spark, data_dir)
        result, trials = workflow.run_tuning(
            dataset, run, registry, n_trials, search_strategy, gate, max_train_rows
        )

    best_trial = trials[best_trial_index(trials)]
    test_metrics = result.test
    metrics = [test_metrics[name] for name in ("tp", "fp", "fn", "tn", *TEST_METRICS)]
    promotion = (test_metrics.accuracy >= gate, result.model_version)
    return create_local_dataframe(
        spark,
        [
            (
                dataset_id,
                n_trials,
                *dataset.sizes(),
                best_trial.candidate.family,
                best_trial.score,
                *metrics,
                *promotion,
            )
        ],
        """dataset_id int, n_trials int, train_rows bigint, test_rows bigint, best_family string,
           best_cv_accuracy double, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double,
           precision double, recall double, f1 double, roc_auc double, promoted boolean, model_version bigint""",
    )


def retrain_entry_point(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run routine retraining by calling `retrain` with 20 trials."""
    return retrain(spark, data_dir, out_dir, n_trials=20)


def _fit_on_all_grains(
    spark: SparkSession, data_dir: str, c: float
) -> tuple[Bundle, int]:
    grains = materialize_clean_rows(read_table(spark, data_dir, "grains"), GRAINS)
    classes = get_binary_classes(grains, GRAINS.label)
    scaler = Scaler.fit(grains, GRAINS.features)
    with cached_examples(scaler.transform(grains), GRAINS, classes) as examples:
        return (
            Bundle(
                LOGISTIC, classes, scaler, fit(examples, Candidate(LOGISTIC, {"C": c}))
            ),
            examples.n,
        )


def fit_logistic_regression(
    spark: SparkSession, data_dir: str, *, c: float = 1.0
) -> DataFrame:
    """Fit L2 logistic regression to convergence on all clean, standardized grains and return its weights."""
    bundle, n_rows = _fit_on_all_grains(spark, data_dir, c)
    model = bundle.classifier
    terms = zip(
        (*GRAINS.features, "intercept"), (*model.weights, model.intercept), strict=True
    )
    rows = [(term, weight, n_rows, model.objective) for term, weight in terms]
    return create_local_dataframe(
        spark, rows, "term string, weight double, n bigint, objective double"
    )


def model_bundle_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a trained model to `bundle`, reload it, and score the raw grains with both models."""
    path = f"{resolve_output_dir(spark, out_dir, 'bundle')}/bundle"
    trained_bundle, _ = _fit_on_all_grains(spark, data_dir, c=1.0)
    trained_bundle.save(spark, path)
    loaded_bundle = Bundle.load(spark, path)

    grains = read_table(spark, data_dir, "grains").filter(all_finite(GRAINS.features))
    scored_df = trained_bundle.score(grains).withColumnRenamed(
        "probability", "probability_before"
    )
    return loaded_bundle.score(scored_df.drop("predicted")).select(
        "grain_id",
        F.lit(loaded_bundle.family).alias("model_family"),
        F.lit(list(loaded_bundle.classes)).alias("classes"),
        "probability_before",
        F.col("probability").alias("probability_after"),
        "predicted",
    )


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees with 80% row subsampling per tree, and score every clean grain."""
    dataset = _prepare_grains_dataset(spark, data_dir)
    scored_df = workflow.train(dataset, BOOSTED_TREES).score_standardized(dataset.rows)
    return scored_df.select("grain_id", "variety", "split", "probability", "predicted")


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their importance in the baseline random forest."""
    dataset = _prepare_grains_dataset(spark, data_dir)
    return workflow.feature_importances(
        dataset, workflow.train(dataset, workflow.BASELINE)
    )


def cross_validate_families(
    spark: SparkSession, data_dir: str, *, concurrent_fits: int = CONCURRENT_FITS
) -> DataFrame:
    """Cross-validate the smallest candidate of each model family on the same five folds of all clean grains.

    Supports up to 100 varieties, but boosting is binary-only, so its folds are reported as failed with more than two.
    Each concurrent fit (up to `concurrent_fits`) caches its own copy of the data.
    """
    grains = stratified_folds(
        materialize_clean_rows(read_table(spark, data_dir, "grains"), GRAINS), GRAINS
    )
    classes = [
        name
        for (name,) in grains.select(GRAINS.label)
        .distinct()
        .orderBy(GRAINS.label)
        .take(MAX_CLASSES + 1)
    ]
    if 2 <= len(classes) <= MAX_CLASSES:
        with cached_examples(
            Scaler.fit(grains, GRAINS.features).transform(grains), GRAINS, classes
        ) as examples:
            cv_results = cross_validate(
                examples, search.CHEAPEST_CANDIDATES, concurrent_fits=concurrent_fits
            )
    else:
        fold_sizes = list(
            grains.agg(
                *[F.count_if(F.col("fold") == fold) for fold in range(NUM_FOLDS)]
            ).first()
        )
        cv_results = [
            ValidationResult(candidate, fold_sizes, [None] * NUM_FOLDS)
            for candidate in search.CHEAPEST_CANDIDATES
        ]
    rows = [
        (
            result.candidate.family,
            fold,
            result.fold_sizes[fold],
            result.hits[fold],
            result.accuracies[fold],
            result.score,
        )
        for result in cv_results
        for fold in range(NUM_FOLDS)
    ]
    schema = "model_family string, fold int, n_rows bigint, correct bigint, accuracy double, mean_accuracy double"
    return create_local_dataframe(spark, rows, schema)


def tune_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the regularization strength of logistic regression, then refit and evaluate the best model."""
    dataset = _prepare_grains_dataset(spark, data_dir)
    grid = search.REGULARIZATION_GRID
    bundle, trials = workflow.train_best(
        dataset, len(grid), search.fixed_list_strategy(grid)
    )
    is_correct = (F.col("predicted") == F.col(GRAINS.label)).cast("double")
    accuracy = bundle.score_standardized(dataset.test).agg(F.avg(is_correct)).first()[0]
    best_idx = best_trial_index(trials)
    sizes = dataset.sizes()
    return create_local_dataframe(
        spark,
        [
            (
                i,
                trial.candidate.params["C"],
                *sizes,
                trial.score,
                i == best_idx,
                accuracy if i == best_idx else None,
            )
            for i, trial in enumerate(trials)
        ],
        """candidate int, c double, train_rows bigint, test_rows bigint, cv_accuracy double,
           is_best boolean, test_accuracy double""",
    )
