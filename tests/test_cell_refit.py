"""Tests that the best candidate from a search on a large table is refitted on per-cell counts."""

import pytest

from grainmill.models import search, workflow
from grainmill.models.bundle import Bundle
from grainmill.models.dataset import Dataset
from grainmill.models.space import BOOSTING, FOREST, Candidate
from tests.test_cell_forest import LAYOUT, as_large, grid_table

BEST_CANDIDATES = [
    Candidate(
        FOREST,
        {
            "n_estimators": 5,
            "max_depth": 30,
            "min_samples_leaf": 2,
            "max_features": "log2",
        },
    ),
    Candidate(
        BOOSTING,
        {"n_estimators": 2, "learning_rate": 0.3, "max_depth": 8, "subsample": 0.6},
    ),
]


@pytest.fixture(scope="module")
def data(spark):
    return Dataset.prepare(
        grid_table(spark).selectExpr("id", "x + id / 1e4 AS x", "y", "kind"), LAYOUT
    )


@pytest.mark.parametrize(
    "winner", BEST_CANDIDATES, ids=lambda candidate: candidate.family
)
def test_best_candidate_refit_keeps_tree_count_and_depth(
    spark, data, winner, tmp_path, monkeypatch
):
    as_large(monkeypatch)
    bundle, (trial,) = workflow.train_best(
        data, 1, search.fixed_list_strategy([winner])
    )
    bundle.save(spark, str(tmp_path))
    loaded = Bundle.load(spark, str(tmp_path))
    fitted_trees = loaded.classifier.trees.value
    assert (
        len(fitted_trees) == winner.params["n_estimators"]
        and min(tree.depth for tree in fitted_trees) >= 8
    )
    assert (
        loaded.score_standardized(data.train).filter("predicted = kind").count()
        / data.train_size
        > trial.score
    )
