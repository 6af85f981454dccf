"""Tests for cross-validating tree models on per-cell counts, the training path for large tables."""

import math

import pytest
from pyspark.sql import functions as F

from grainmill.models import trees
from grainmill.models.examples import cached_examples
from grainmill.models.space import BOOSTING, FOREST, Candidate
from grainmill.models.validation import cross_validate
from tests.test_cell_forest import CLASSES, LAYOUT, as_large, grid_table

TREE_CANDIDATES = [
    Candidate(FOREST, {"n_estimators": 20, "max_depth": 3}),
    Candidate(BOOSTING, {"n_estimators": 3, "learning_rate": 0.3, "max_depth": 2}),
    Candidate(FOREST, {"n_estimators": 2, "max_depth": 99}),
]


def test_large_folds_are_fitted_on_cells_and_scored_on_all_rows(spark, monkeypatch):
    with cached_examples(grid_table(spark), LAYOUT, CLASSES) as examples:
        row_results = cross_validate(examples, TREE_CANDIDATES, folds=2)
        as_large(monkeypatch)
        forest, boosting, too_deep = cross_validate(examples, TREE_CANDIDATES, folds=2)
        scored_df = trees.fit_trees(examples, TREE_CANDIDATES[0], 1).with_probability(
            examples.rows.filter("fold = 1")
        )
        assert (
            forest.hits[1]
            == scored_df.filter("(probability > 0.5) = (label = 1)").count()
        )
    assert forest.score == pytest.approx(row_results[0].score, abs=0.02)
    assert boosting.hits == row_results[1].hits and too_deep.hits == row_results[
        2
    ].hits == [None, None]


def test_cell_forest_supports_multiclass(spark, monkeypatch):
    as_large(monkeypatch)
    df = grid_table(spark).withColumn("kind", F.floor(F.col("x") / 4).cast("string"))
    with cached_examples(df, LAYOUT, ("0", "1", "2")) as multiclass_examples:
        assert [
            result.score
            for result in cross_validate(
                multiclass_examples, TREE_CANDIDATES[:2], folds=2
            )
        ] == [1, -math.inf]
