"""Hyperparameter search history and results, from a table with one row per study and trial."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmill.functions.numeric import floor_div
from grainmill.operators.ordered import (
    BLOCK,
    running_count,
    running_max,
    with_running_aggregates,
)

COMPLETE, FAILED = "COMPLETE", "FAIL"
BEST_PREFIX = "best_"

# Trial numbers are 32-bit, so this bounds both the rows per block and the blocks per study.
TRIALS_PER_BLOCK = 65_536


def has_score() -> Column:
    """Return a predicate for scored trials. Negative infinity, which marks a failed fit, counts as a score."""
    return F.col("cv_accuracy").isNotNull() & ~F.isnan("cv_accuracy")


def history(trials: DataFrame) -> DataFrame:
    """Return each scored trial with its position, the running best score, and whether it set a new best."""
    score = F.col("cv_accuracy")
    previous_best = F.col("best_before")
    scored = (
        trials.filter(has_score())
        .select("study_id", "trial_no", "cv_accuracy")
        .distinct()
        .withColumn(BLOCK, floor_div(F.col("trial_no").cast("long"), TRIALS_PER_BLOCK))
    )
    aggregates = {"position": running_count(), "best_before": running_max(score)}
    return with_running_aggregates(
        scored, ["study_id"], ["trial_no"], aggregates
    ).select(
        "study_id",
        "trial_no",
        F.col("position").cast("int"),
        "cv_accuracy",
        F.greatest(previous_best, score).alias("best_so_far"),
        (previous_best.isNull() | (score > previous_best)).alias("improved"),
    )


def best_trials(trials: DataFrame) -> DataFrame:
    """Return each study's best completed trial with its logged parameters, breaking ties by earliest trial."""
    state = F.col("trial_state")
    score = F.col("cv_accuracy")
    ranking_key = F.when(
        (state == COMPLETE) & has_score(),
        F.struct(score, -F.col("trial_no").cast("long")),
    )
    best_trial = F.max_by(
        F.struct("trial_no", "model_family", "cv_accuracy", "params"), ranking_key
    )
    # Duplicate rows cannot change the best trial, so the parameter maps are excluded from deduplication.
    best_per_study = (
        trials.groupBy("study_id")
        .agg(best_trial.alias("best"))
        .filter(F.col("best").isNotNull())
    )
    counts = (
        trials.select(
            "study_id",
            "trial_no",
            ((state == FAILED) | (score == -math.inf)).alias("failed"),
        )
        .distinct()
        .groupBy("study_id")
        .agg(F.count("*").alias("n_trials"), F.count_if("failed").alias("n_failed"))
    )
    params = F.coalesce("best.params", F.create_map().cast("map<string,string>"))
    return best_per_study.join(counts, "study_id").select(
        "study_id",
        "best.trial_no",
        F.col("best.model_family").alias("best_family"),
        F.col("best.cv_accuracy").alias("best_cv_accuracy"),
        F.transform_keys(
            params, lambda key, _: F.concat(F.lit(BEST_PREFIX), key)
        ).alias("best_params"),
        "n_trials",
        "n_failed",
    )
