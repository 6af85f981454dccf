"""Tests that results are recomputed identically after all executor state is lost."""

import pytest

from grainmill.jobs import all_jobs
from grainmill.layout import GRAINS
from grainmill.models.dataset import Dataset
from grainmill.models.examples import cached_examples
from grainmill.models.space import FOREST, Candidate
from grainmill.models.validation import fit
from grainmill.sources.tables import read_table
from tests.support import assert_same_rows, simulate_executor_loss, to_sorted_tuples


@pytest.mark.parametrize(
    "name",
    [
        "preprocess_grains",
        "stratified_folds",
        "encode_requests",
        "roc_auc",
        "run_leaderboard",
        "histogram_p95",
    ],
)
@pytest.mark.usefixtures("many_tasks")
def test_result_is_unchanged_after_executor_loss(spark, sample, name):
    result_df = all_jobs()[name](spark, sample)
    baseline = to_sorted_tuples(result_df)
    simulate_executor_loss(spark)
    assert_same_rows(result_df, baseline)


def test_forest_fit_is_reproducible_after_cache_loss(spark, sample):
    dataset = Dataset.prepare(read_table(spark, sample, "grains"), GRAINS)
    forest = Candidate(FOREST, {"n_estimators": 4, "max_depth": 4})
    with cached_examples(dataset.train, GRAINS, ("Arvena", "Toskal")) as examples:
        baseline = fit(examples, forest).importances()
        simulate_executor_loss(spark)
        assert fit(examples, forest).importances() == baseline
