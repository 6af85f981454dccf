"""Tests for the hyperparameter search space, search strategies and adaptive trial proposals."""

import random
from collections import Counter

import pytest

from grainmill.errors import ConfigurationError
from grainmill.models import search
from grainmill.models.space import BOOSTING, FOREST, LOGISTIC, SEARCH_SPACE, Candidate
from grainmill.models.validation import ValidationResult
from grainmill.plans.tracking import adaptive_trial_proposals
from tests.support import append_input_file, read_input, to_records, to_sorted_tuples

DIMENSIONS = [
    dimension for params in SEARCH_SPACE.values() for dimension in params.values()
]


def assert_in_space(family: str, params: dict[str, str]) -> None:
    assert set(params) == set(SEARCH_SPACE[family])
    for name, dimension in SEARCH_SPACE[family].items():
        value = dimension.parse(params[name])
        assert (
            value in dimension.names
            if dimension.names
            else dimension.low <= value <= dimension.high
        )


def _simulate_search(
    strategy: search.Strategy, scores: dict[str, float], n_trials: int
) -> list[Candidate]:
    """Return the candidates a strategy proposes when each model family has a fixed score."""
    rng, trials = random.Random(42), []
    while len(trials) < n_trials:
        batch = strategy(
            trials, min(search.TRIALS_PER_WAVE, n_trials - len(trials)), rng
        )
        trials += [
            ValidationResult(
                candidate, [1000], [round(1000 * scores[candidate.family])]
            )
            for candidate in batch
        ]
    return [trial.candidate for trial in trials]


@pytest.mark.parametrize("dimension", DIMENSIONS)
def test_unit_interval_maps_to_full_dimension_range(dimension):
    assert (dimension.at(0), dimension.at(1)) == (
        dimension.names or (dimension.low, dimension.high)
    )
    for value in map(dimension.at, (0, 0.3, 0.5, 1)):
        assert (
            dimension.at(dimension.place_of(value))
            == dimension.parse(str(value))
            == value
        )


def test_regularization_strength_uses_log_scale():
    assert SEARCH_SPACE[LOGISTIC]["C"].at(0.5) == 1


@pytest.mark.parametrize("name", ["uniform", "adaptive"])
def test_strategies_stay_in_search_space_and_try_multiple_configs_per_family(
    spark, name
):
    candidates = _simulate_search(
        search.get_strategy(spark, name),
        {FOREST: 0.9, BOOSTING: 0.91, LOGISTIC: 0.92},
        20,
    )
    config_counts = Counter(
        family
        for family, _ in {
            (candidate.family, str(candidate.params)) for candidate in candidates
        }
    )
    assert len(candidates) == 20 and all(
        config_counts[family] >= 3 for family in SEARCH_SPACE
    )
    for candidate in candidates:
        assert_in_space(candidate.family, candidate.text_params())


@pytest.mark.parametrize("leader", [FOREST, BOOSTING])
def test_default_strategy_allocates_most_trials_to_best_family(spark, leader):
    strategy = search.get_strategy(spark, search.DEFAULT_STRATEGY)
    scores = dict.fromkeys(SEARCH_SPACE, 0.93)
    candidates = _simulate_search(strategy, scores | {leader: 0.95}, 20)
    assert [candidate.family for candidate in candidates].count(leader) > 10


def test_trial_table_reports_effective_leaf_size(spark):
    forest = Candidate(FOREST, {"min_samples_split": 8, "min_samples_leaf": 1})
    trials = [
        ValidationResult(candidate, [1], [1])
        for candidate in (forest, Candidate(LOGISTIC, {"C": 1.0}))
    ]
    assert to_sorted_tuples(
        search.trial_table(spark, trials).select("trial_no", "leaf_size")
    ) == [(0, 4), (1, None)]


def test_unknown_strategy_is_rejected(spark):
    with pytest.raises(ConfigurationError):
        search.get_strategy(spark, "exhaustive")


def test_every_study_gets_a_valid_next_trial(spark, any_data):
    latest_trials = (
        read_input(any_data, "trials")
        .group_by("study_id")
        .aggregate([("trial_no", "max")])
    )
    proposals = to_records(adaptive_trial_proposals(spark, any_data))
    assert to_sorted_tuples(
        (row["study_id"], row["trial_no"] - 1) for row in proposals
    ) == to_sorted_tuples(latest_trials)
    for row in proposals:
        assert_in_space(row["model_family"], row["params"])


def test_proposals_favour_high_scoring_params_and_are_deterministic(spark, tmp_path):
    rng, rows = random.Random(1), []
    for study_id in range(100):
        for trial_no, candidate in enumerate(search.uniform([], 40, rng)):
            in_optimal_region = (
                candidate.family == BOOSTING
                and candidate.params["learning_rate"] > 0.08
            )
            score = 0.8 + 0.1 * in_optimal_region + rng.random() / 100
            rows.append(
                (
                    study_id,
                    trial_no,
                    candidate.family,
                    candidate.text_params(),
                    score,
                    "COMPLETE",
                )
            )

    proposals = to_records(
        adaptive_trial_proposals(
            spark, append_input_file(tmp_path / "once", "trials", rows)
        )
    )
    learning_rates = [
        float(row["params"]["learning_rate"])
        for row in proposals
        if row["model_family"] == BOOSTING
    ]
    assert sum(rate > 0.08 for rate in learning_rates) > 80
    rerun_df = adaptive_trial_proposals(
        spark, append_input_file(tmp_path / "twice", "trials", rows[::-1] + rows[:500])
    )
    assert to_sorted_tuples(rerun_df) == to_sorted_tuples(
        row.values() for row in proposals
    )
