"""Tests for estimators, cross-validation and model bundles on small tables with known results."""

import math
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.errors import UnusableDataError
from grainmill.layout import Layout
from grainmill.models import logistic, trees, workflow
from grainmill.models.bundle import Bundle
from grainmill.models.dataset import Dataset
from grainmill.models.examples import cached_examples
from grainmill.models.space import BOOSTING, FOREST, LOGISTIC, Candidate
from grainmill.models.validation import cross_validate
from grainmill.sources.tables import create_local_dataframe
from tests.support import NAN, assert_same_rows, to_records, to_sorted_tuples

LAYOUT = Layout(("id",), ("signal", "noise", "constant"), "kind")
CLASSES = ("no", "yes")
SCHEMA = "id bigint, signal double, noise double, constant double, kind string"
SMALL_MODELS = [
    Candidate(FOREST, {"n_estimators": 12, "max_depth": 4}),
    Candidate(
        BOOSTING,
        {"n_estimators": 4, "learning_rate": 0.3, "max_depth": 2, "subsample": 0.8},
    ),
    Candidate(LOGISTIC, {"C": 1.0}),
]


@pytest.fixture(scope="module")
def table(spark):
    """Build a DataFrame whose `kind` label matches the sign of `signal` in about 94% of rows."""
    rng = random.Random(0)
    signals = [rng.gauss(0, 1) for _ in range(4000)]
    rows = [
        (i, x, float(rng.randrange(3)), 5.0, CLASSES[x + rng.gauss(0, 0.2) > 0])
        for i, x in enumerate(signals)
    ]
    return create_local_dataframe(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def examples(table):
    with cached_examples(
        table.withColumn("fold", (F.col("id") % 5).cast("int")), LAYOUT, CLASSES
    ) as cached:
        yield cached


@pytest.fixture(scope="module")
def dataset(table):
    return Dataset.prepare(table, LAYOUT)


def test_logistic_fits_match_spark_ml(examples):
    problems = [logistic.Problem(0.1), logistic.Problem(10.0, held_out=2)]
    for problem, model in zip(
        problems, logistic.fit_logistic(examples, problems), strict=True
    ):
        train_df = examples.rows.filter(~F.col("fold").eqNullSafe(problem.held_out))
        estimator = LogisticRegression(
            regParam=1 / (problem.c * train_df.count()),
            standardization=False,
            tol=1e-12,
        )
        expected = estimator.fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
        assert model.weights == pytest.approx(list(expected.coefficients), abs=1e-4)
        assert model.intercept == pytest.approx(expected.intercept, abs=1e-4)


def test_logistic_fit_converges_on_separable_data(spark):
    rows = [(i, 50.0 * (i - 4.5), float(i % 2), 0.0, CLASSES[i > 4]) for i in range(10)]
    with cached_examples(
        create_local_dataframe(spark, rows, SCHEMA), LAYOUT, CLASSES
    ) as separable_examples:
        (model,) = logistic.fit_logistic(separable_examples, [logistic.Problem(10.0)])
    features = np.array([row[1:4] for row in rows])
    signs = np.sign([row[1] for row in rows])
    margins = signs * (features @ model.weights + model.intercept)
    assert model.weights == pytest.approx(
        10 * (signs / (1 + np.exp(margins))) @ features, abs=1e-5
    )
    assert model.objective == pytest.approx(
        np.square(model.weights).sum() / 2 + 10 * np.logaddexp(0, -margins).sum()
    )


def test_failed_fit_does_not_affect_other_candidates(examples):
    too_deep = Candidate(FOREST, {"n_estimators": 2, "max_depth": 99})
    failed, overflowed, *succeeded = cross_validate(
        examples, [too_deep, Candidate(LOGISTIC, {"C": 1e308}), *SMALL_MODELS]
    )
    assert (
        (failed.hits, failed.score)
        == (overflowed.hits, overflowed.score)
        == ([None] * 5, -math.inf)
    )
    assert all(
        0.9 < result.score < 0.96 and result.fold_sizes == [800] * 5
        for result in succeeded
    )


def test_fold_with_single_class_training_data_is_skipped(table):
    folds_df = table.withColumn(
        "fold", F.when(F.col("kind") == "yes", 0).otherwise(F.col("id") % 5).cast("int")
    )
    with cached_examples(folds_df, LAYOUT, CLASSES) as imbalanced_examples:
        (result,) = cross_validate(imbalanced_examples, SMALL_MODELS[-1:])
    assert [hits is None for hits in result.hits] == [True, False, False, False, False]
    assert result.score == -math.inf


def test_cross_validation_propagates_cluster_errors(examples, monkeypatch):
    def raise_executor_lost(*_):
        raise ConnectionError("executor lost")

    monkeypatch.setattr(trees._ForestEstimator, "fit", raise_executor_lost)
    with pytest.raises(ConnectionError):
        cross_validate(examples, SMALL_MODELS[:1])


def test_only_boosting_fails_on_multiclass_data(table):
    multiclass_df = table.withColumn(
        "kind", F.when(F.col("signal") > 1, "very").otherwise(F.col("kind"))
    )
    folds_df = multiclass_df.withColumn("fold", (F.col("id") % 2).cast("int"))
    with cached_examples(
        folds_df, LAYOUT, ("no", "very", "yes")
    ) as multiclass_examples:
        forest_score, boosting_score, logistic_score = (
            result.score
            for result in cross_validate(multiclass_examples, SMALL_MODELS, folds=2)
        )
    assert forest_score > 0.9 and logistic_score > 0.9 and boosting_score == -math.inf


@pytest.mark.parametrize(
    "candidate", SMALL_MODELS, ids=lambda candidate: candidate.family
)
def test_bundle_round_trip_preserves_scores_on_raw_rows(
    spark, dataset, candidate, tmp_path
):
    trained = workflow.train(dataset, candidate)
    trained.save(spark, str(tmp_path))
    loaded = Bundle.load(spark, str(tmp_path))
    raw_df = create_local_dataframe(
        spark,
        [(1, -2.0, 0.0, 5.0, None), (2, 2.0, 1.0, 5.0, None), (3, NAN, 1.0, 5.0, None)],
        SCHEMA,
    )

    assert (loaded.family, tuple(loaded.classes), len(loaded.fallback_rows)) == (
        candidate.family,
        CLASSES,
        5,
    )
    assert to_sorted_tuples(loaded.score(raw_df).select("id", "predicted")) == [
        (1, "no"),
        (2, "yes"),
        (3, None),
    ]
    assert_same_rows(loaded.score(raw_df), to_sorted_tuples(trained.score(raw_df)))
    with pytest.raises(UnusableDataError, match="noise"):
        loaded.score(raw_df.drop("noise"))


def test_forest_has_expected_tree_count_and_feature_importances(dataset):
    bundle = workflow.train(dataset, SMALL_MODELS[0])
    forest = bundle.classifier.model
    importances = to_records(workflow.feature_importances(dataset, bundle))
    assert (forest.getNumTrees, forest.getSeed()) == (12, 42)
    assert [(row["position"], row["feature"]) for row in importances] == [
        (1, "constant"),
        (2, "noise"),
        (3, "signal"),
    ]
    assert importances[0]["importance"] == 0 and sum(
        row["importance"] for row in importances
    ) == pytest.approx(1)
    assert (
        workflow.train(dataset, SMALL_MODELS[0]).classifier.importances()
        == bundle.classifier.importances()
    )


def forest_probabilities(spark: SparkSession, path: str) -> DataFrame:
    data = Dataset.prepare(spark.read.parquet(path), LAYOUT)
    return (
        workflow.train(data, SMALL_MODELS[0])
        .score_standardized(data.rows)
        .select("id", "probability")
    )


@pytest.mark.slow
def test_forest_is_deterministic_across_core_counts(spark, table, tmp_path):
    table.write.parquet(input_path := f"{tmp_path}/table")
    single_core_script = f"""
from grainmill.session import build_session
from tests.test_models import forest_probabilities
spark = build_session("local[1]", {{"spark.sql.shuffle.partitions": "3", "spark.checkpoint.dir": "{tmp_path}/scratch"}})
forest_probabilities(spark, "{input_path}").write.parquet("{tmp_path}/scored")
"""
    subprocess.run(
        [sys.executable, "-c", single_core_script],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=600,
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/scored")
    ) == to_sorted_tuples(forest_probabilities(spark, input_path))
