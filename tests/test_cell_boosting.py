"""Tests for gradient boosting on per-cell counts, the training path for large tables."""

import numpy as np
import pytest

from grainmill.models import cell_boosting, validation
from grainmill.models.cells import Block
from grainmill.models.examples import cached_examples
from grainmill.models.space import BOOSTING, Candidate
from tests.test_cell_forest import CLASSES, LAYOUT, as_large, grid_table


def test_cell_boosting_matches_spark_ml(spark, monkeypatch):
    monkeypatch.setattr(cell_boosting, "ROUNDS_PER_CACHE", 2)
    monkeypatch.setattr(cell_boosting, "ROUNDS_PER_CHECKPOINT", 4)
    candidate = Candidate(
        BOOSTING, {"n_estimators": 8, "learning_rate": 0.2, "max_depth": 3}
    )
    with cached_examples(grid_table(spark), LAYOUT, CLASSES) as examples:
        row_model = validation.fit(examples, candidate)
        as_large(monkeypatch)
        cell_model = validation.fit(examples, candidate)
        expected, actual = (
            sorted(model.with_probability(examples.rows).collect())
            for model in (row_model, cell_model)
        )
    assert [row.probability for row in actual] == pytest.approx(
        [row.probability for row in expected], abs=1e-9
    )
    assert cell_model.importances() == pytest.approx(row_model.importances(), abs=1e-9)


def test_each_round_subsamples_cell_rows_independently():
    state = Block(
        0, np.zeros((1, 1), np.uint8), np.array([1]), np.array([100_000])
    ), np.zeros(1)
    sample_sizes = [
        cell_boosting._level_histograms(tree_index, 0.8, [], [], state)[0].sum()
        for tree_index in range(5)
    ]
    assert (
        sample_sizes == pytest.approx([80_000] * 5, rel=0.01)
        and len(set(sample_sizes)) == 5
    )
