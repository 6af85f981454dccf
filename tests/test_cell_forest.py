"""Tests for random forests fitted on per-cell counts, the training path for large tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from grainmill.layout import Layout
from grainmill.models import cell_forest, trees, validation
from grainmill.models.binned import to_bins
from grainmill.models.cells import Block, counted_cells
from grainmill.models.examples import cached_examples
from grainmill.models.space import FOREST, Candidate
from grainmill.sources.tables import create_local_dataframe

LAYOUT = Layout(("id",), ("x", "y"), "kind")
CLASSES = ("no", "yes")


def grid_table(spark):
    """Build a DataFrame of 3,000 rows on a 12x12 grid, with noisy labels and five folds."""
    rng = np.random.default_rng(0)
    points = rng.integers(0, 12, (3000, 2)).astype(float).tolist()
    rows = [
        (i, x, y, CLASSES[x * y + 20 * rng.normal() > 30], i % 5)
        for i, (x, y) in enumerate(points)
    ]
    return create_local_dataframe(
        spark, rows, "id bigint, x double, y double, kind string, fold int"
    )


def as_large(monkeypatch):
    """Force the large-table training path and fail the test on any row-based tree fit."""
    monkeypatch.setattr(trees, "MAX_SPARK_ML_ROWS", 0)
    for estimator_cls in (trees._ForestEstimator, trees._BoostingEstimator):
        monkeypatch.setattr(
            estimator_cls, "fit", lambda *_: pytest.fail("fitted row by row")
        )


@pytest.fixture(scope="module")
def examples(spark):
    with cached_examples(grid_table(spark), LAYOUT, CLASSES) as cached:
        yield cached


@pytest.mark.parametrize(("depth", "cells_per_part"), [(4, 1000), (9, 1000), (9, 60)])
def test_cell_forest_matches_spark_ml(examples, depth, cells_per_part, monkeypatch):
    monkeypatch.setattr(cell_forest, "CELLS_PER_PART", cells_per_part)
    candidate = Candidate(
        FOREST, {"n_estimators": 2, "max_depth": depth, "min_samples_leaf": 25}
    )
    row_model = trees.TreeEnsemble(
        trees.build_estimator(candidate).setBootstrap(False).fit(examples.vectors())
    )
    scored = row_model.with_probability(examples.rows).toArrow()
    with counted_cells(examples) as cells:
        fitted_trees, importances = cell_forest.grow_forest(
            cells, candidate, lambda block, _: block.counts
        )
    bins = to_bins(np.array(scored["features"].to_pylist()), cells.edges)
    assert len(fitted_trees) == 2 and importances == pytest.approx(
        row_model.importances(), abs=1e-9
    )
    assert fitted_trees[1].outputs(bins)[:, 1] == pytest.approx(
        scored["probability"].to_numpy(), abs=1e-9
    )


@pytest.mark.parametrize("n_rows", [1, 5, 63, 64, 10_000])
def test_bootstrap_samples_rows_instead_of_whole_cells(n_rows):
    block = Block(0, None, None, np.full(400_000, n_rows))
    sampled_counts = cell_forest.bootstrap(block, 0)
    assert (sampled_counts.mean(), sampled_counts.var()) == pytest.approx(
        (n_rows, n_rows), rel=0.01
    )
    assert np.mean(sampled_counts == 0) == pytest.approx(np.exp(-n_rows), abs=0.003)
    assert (sampled_counts == cell_forest.bootstrap(block, 0)).all() and (
        sampled_counts != cell_forest.bootstrap(block, 1)
    ).any()


def test_large_table_is_fitted_on_cell_counts_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(
        trees._ForestEstimator, "fit", lambda *_: pytest.fail("fitted row by row")
    )
    x = F.sin("id")
    candidate = Candidate(FOREST, {"n_estimators": 3, "max_depth": 8})
    df = spark.range(60_000).withColumns(
        {"x": x, "y": F.lit(1.0), "kind": F.when(x > 0, "yes").otherwise("no")}
    )
    with cached_examples(df, LAYOUT, CLASSES) as large_examples:
        assert validation.fit(large_examples, candidate).importances() == [1, 0]
        with counted_cells(large_examples) as cells:
            counts = np.concatenate(
                cells.blocks.map(lambda block: block.counts).collect()
            )
    assert counts.sum() == 60_000 and len(counts) <= 33
