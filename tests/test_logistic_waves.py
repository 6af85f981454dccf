"""Tests that each wave of search trials warm-starts from the logistic regression fits of earlier waves."""

from grainmill.models import logistic, search
from grainmill.models.examples import cached_examples
from grainmill.models.space import LOGISTIC, Candidate
from grainmill.models.validation import cross_validate
from tests.test_cell_forest import CLASSES, LAYOUT, grid_table


def test_warm_start_matches_cold_start_in_fewer_passes(spark, monkeypatch):
    candidates = [
        Candidate(LOGISTIC, {"C": c}) for c in (-1.0, 0.5, 2.0, 0.1, 10.0, 0.0)
    ]
    passes = []
    original_derivatives = logistic._derivatives
    monkeypatch.setattr(search, "TRIALS_PER_WAVE", 3)
    monkeypatch.setattr(
        logistic,
        "_derivatives",
        lambda *args: passes.append(1) or original_derivatives(*args),
    )
    with cached_examples(grid_table(spark), LAYOUT, CLASSES) as examples:
        cold_start_trials = cross_validate(examples, candidates[:3]) + cross_validate(
            examples, candidates[3:]
        )
        cold_start_passes = len(passes)
        passes.clear()
        warm_start_trials = search.search(
            examples, len(candidates), search.fixed_list_strategy(candidates)
        )
    assert [trial.hits for trial in warm_start_trials] == [
        trial.hits for trial in cold_start_trials
    ]
    assert len(passes) < cold_start_passes
