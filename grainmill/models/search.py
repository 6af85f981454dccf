"""Cross-validated search over model families and their hyperparameters.

Trials run in batches (waves). A strategy proposes a whole batch from the results so far, and the
batch's fits then run concurrently on the cluster.
"""

import logging
import random
from collections.abc import Callable, Sequence
from functools import partial
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession

from grainmill.errors import ConfigurationError
from grainmill.models.examples import Examples
from grainmill.models.logistic import LogisticModel
from grainmill.models.proposals import propose_trials
from grainmill.models.space import (
    BOOSTING,
    FOREST,
    LOGISTIC,
    MODEL_SEED,
    SEARCH_SPACE,
    Candidate,
)
from grainmill.models.trial_trees import MAX_TRAIN_ROWS, TrialTrainer
from grainmill.models.validation import (
    ValidationResult,
    best_trial_index,
    cross_validate,
)
from grainmill.operators.trials import COMPLETE
from grainmill.sources.schemas import SCHEMAS
from grainmill.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

# Given the completed trials, a strategy proposes at least one and at most the requested number of candidates.
Strategy = Callable[[Sequence[ValidationResult], int, random.Random], list[Candidate]]

TRIALS = 40
TRIALS_PER_WAVE = 10
DEFAULT_STRATEGY = "adaptive"

# The smallest model in each family.
CHEAPEST_CANDIDATES = (
    Candidate(
        FOREST,
        {
            "n_estimators": 200,
            "max_depth": 6,
            "min_samples_split": 2,
            "min_samples_leaf": 1,
            "max_features": "sqrt",
        },
    ),
    Candidate(
        BOOSTING,
        {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 3, "subsample": 1.0},
    ),
    Candidate(LOGISTIC, {"C": 1.0}),
)

REGULARIZATION_GRID = tuple(
    Candidate(LOGISTIC, {"C": 10 ** (step / 2 - 1)}) for step in range(5)
)


def uniform(
    done: Sequence[ValidationResult], count: int, rng: random.Random
) -> list[Candidate]:
    """Select families round-robin and sample their parameters uniformly over the search space."""
    families = islice(cycle(SEARCH_SPACE), len(done), len(done) + count)
    return [
        Candidate(
            family,
            {
                name: dimension.at(rng.random())
                for name, dimension in SEARCH_SPACE[family].items()
            },
        )
        for family in families
    ]


def adaptive(
    spark: SparkSession,
    done: Sequence[ValidationResult],
    count: int,
    rng: random.Random,
) -> list[Candidate]:
    """Start with a `uniform` batch, then favour high-scoring families and regions regardless of training cost."""
    if not done:
        return uniform(done, count, rng)
    candidates = []
    for row in sorted(
        propose_trials(trial_table(spark, done), count, rng.getrandbits(30)).collect()
    ):
        params = {
            name: SEARCH_SPACE[row.model_family][name].parse(text)
            for name, text in row.params.items()
        }
        candidates.append(Candidate(row.model_family, params))
    return candidates


def fixed_list_strategy(candidates: Sequence[Candidate]) -> Strategy:
    """Return a strategy that tries the candidates in order, as in a grid search. Requires one candidate per trial."""
    return lambda done, count, rng: [candidates[len(done) + i] for i in range(count)]


def get_strategy(spark: SparkSession, name: str) -> Strategy:
    """Look up a search strategy by name: 'uniform' or 'adaptive'."""
    strategies = {"uniform": uniform, "adaptive": partial(adaptive, spark)}
    if name not in strategies:
        raise ConfigurationError(
            f"the search strategy must be one of {list(strategies)}, got {name!r}"
        )
    return strategies[name]


def _logistic_warm_start(done: Sequence[ValidationResult]) -> LogisticModel | None:
    """Return the most regularized logistic model so far, if any.

    Each fit has a unique optimum, so warm-starting does not leak data from the held-out fold.
    """
    fitted = [trial for trial in done if trial.fold_model]
    return (
        min(fitted, key=lambda trial: trial.candidate.params["C"]).fold_model
        if fitted
        else None
    )


def search(
    examples: Examples,
    n_trials: int,
    strategy: Strategy,
    max_train_rows: int = MAX_TRAIN_ROWS,
    seed: int = MODEL_SEED,
) -> list[ValidationResult]:
    """Cross-validate `n_trials` candidates on the examples and return the results in trial order.

    Tree trials are fitted on a stratified sample of at most `max_train_rows` rows, and scored on full folds.
    """
    if n_trials < 1:
        raise ConfigurationError(f"a search needs at least one trial, got {n_trials}")
    rng, done, trainer = random.Random(seed), [], None
    while len(done) < n_trials:
        candidates = strategy(done, min(TRIALS_PER_WAVE, n_trials - len(done)), rng)
        if not trainer and any(
            candidate.family != LOGISTIC for candidate in candidates
        ):
            trainer = TrialTrainer.of(examples, max_train_rows)
        done += cross_validate(
            examples, candidates, trainer, start=_logistic_warm_start(done)
        )
        log.info(
            "%d of %d trials done, best accuracy %.4f",
            len(done),
            n_trials,
            done[best_trial_index(done)].score,
        )
    return done


def trial_table(spark: SparkSession, trials: Sequence[ValidationResult]) -> DataFrame:
    """Convert search results to a trials table with study ID 0, adding the effective `leaf_size` of tree models."""
    rows = [
        (
            0,
            trial_no,
            t.candidate.family,
            t.candidate.text_params(),
            t.score,
            COMPLETE,
            t.candidate.leaf_size,
        )
        for trial_no, t in enumerate(trials)
    ]
    return create_local_dataframe(spark, rows, f"{SCHEMAS['trials']}, leaf_size int")
