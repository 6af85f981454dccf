"""Tests for training jobs, including run logging and model persistence, registration and serving."""

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from grainmill.errors import UnusableDataError
from grainmill.layout import GRAINS, MODEL_NAME
from grainmill.models import search
from grainmill.models.dataset import Dataset
from grainmill.models.space import BOOSTING, FOREST, Candidate
from grainmill.plans import training
from grainmill.plans.end_to_end import run_end_to_end
from grainmill.statements import sql_statements
from tests.support import (
    at,
    append_input_file,
    read_input,
    to_records,
    run_sql,
    sample_data_dir,
)

SMALL_FOREST = Candidate(FOREST, {"n_estimators": 8, "max_depth": 3})
SMALL_BOOSTING = Candidate(
    BOOSTING, {"n_estimators": 3, "learning_rate": 0.3, "max_depth": 2}
)


@pytest.fixture(scope="module")
def data():
    """Return the directory of a dataset large enough for meaningful accuracy estimates."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def grains(data):
    """Return the feature matrix and positive-class mask for the cleaned grains."""
    clean_table = run_sql(sql_statements()["clean_grains"], data)
    return (
        np.column_stack([clean_table[name] for name in GRAINS.features]),
        np.array(clean_table["variety"]) == "Toskal",
    )


@pytest.fixture(scope="module")
def bar(grains):
    """Return the minimum required accuracy, slightly below that of the best decision stump."""
    features, is_positive = grains
    correct_counts = (
        np.cumsum(np.where(is_positive[np.argsort(features, axis=0)], -1, 1), axis=0)
        + is_positive.sum()
    )
    return (
        max(correct_counts.max(), len(features) - correct_counts.min()) / len(features)
        - 0.03
    )


@pytest.fixture(scope="module")
def small_dataset(spark, sample):
    return Dataset.prepare(spark.read.parquet(f"{sample}/grains.parquet"), GRAINS)


def _next_version(data_dir: str) -> int:
    events = to_records(read_input(data_dir, "registry_events"))
    return (
        max(
            event["model_version"]
            for event in events
            if event["model_name"] == MODEL_NAME
        )
        + 1
    )


def _test_accuracy(predictions: list[dict], expected_count: int) -> float:
    test_rows = [row for row in predictions if row["split"] == "test"]
    assert (len(predictions), len(test_rows)) == (
        expected_count,
        math.ceil(expected_count / 5),
    )
    assert all(
        (row["predicted"] == "Toskal") == (0.5 < row["probability"] <= 1)
        for row in predictions
    )
    return sum(row["predicted"] == row["variety"] for row in test_rows) / len(test_rows)


def test_training_requires_exactly_two_classes(spark, odd, empty):
    for data_dir in (odd, empty):
        with pytest.raises(UnusableDataError, match="exactly two classes"):
            training.train_baseline_forest(spark, data_dir)
    folds = to_records(training.cross_validate_families(spark, empty))
    assert len(folds) == 15 and {
        (row["correct"], row["mean_accuracy"]) for row in folds
    } == {(None, -math.inf)}


@pytest.mark.slow
def test_predictive_feature_has_highest_importance(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (i, 1.0, i % 2 + rng.random(), *rng.choices([0.0, 1.0], k=5), "AB"[i % 2])
        for i in range(300)
    ]
    importances = to_records(
        training.forest_feature_importance(
            spark, append_input_file(tmp_path, "grains", rows)
        )
    )
    assert (
        importances[0]["feature"],
        importances[0]["importance"],
        importances[-1]["feature"],
    ) == ("area", 0, "perimeter")


@pytest.mark.slow
def test_retraining_logs_trials_and_gates_promotion_on_accuracy(
    spark, sample, tmp_path
):
    result = training.retrain_entry_point(spark, sample, tmp_path).first()
    assert (result.dataset_id, result.n_trials, result.promoted) == (
        545,
        20,
        result.accuracy >= 0.92,
    )
    assert result.model_version == (_next_version(sample) if result.promoted else None)
    trials_df = spark.read.parquet(f"{tmp_path}/runs/*/trials.parquet")
    assert (
        trials_df.count() == 20
        and trials_df.agg(F.max("cv_accuracy")).first()[0]
        == result.best_cv_accuracy
        > 0.9
    )
