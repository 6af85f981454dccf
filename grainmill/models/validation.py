"""Fit and cross-validate candidates from any model family."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import IllegalArgumentException
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from grainmill.errors import ConfigurationError, UnusableDataError
from grainmill.models import logistic, trees
from grainmill.models.cell_ensemble import CellEnsemble
from grainmill.models.examples import Examples
from grainmill.models.space import BOOSTING, LOGISTIC, Candidate
from grainmill.models.trial_trees import TrialTrainer
from grainmill.operators.splitting import NUM_FOLDS
from grainmill.session import run_concurrently
from grainmill.sources.scratch import get_shared_dir

log = logging.getLogger(__name__)

Classifier = logistic.LogisticModel | trees.TreeEnsemble | CellEnsemble

# Correct prediction counts keyed by (candidate index, held-out fold); None for a failed fit.
_CorrectCounts = dict[tuple[int, int], int | None]

# Each fit runs many short jobs sequentially, so concurrent fits keep the executors busy.
CONCURRENT_FITS = 10


def fit(
    examples: Examples,
    candidate: Candidate,
    start: logistic.LogisticModel | None = None,
) -> Classifier:
    """Fit a candidate on all examples, which must have two classes. Logistic fits can warm-start from `start`."""
    if candidate.family != LOGISTIC:
        return trees.fit_trees(examples, candidate)
    (model,) = logistic.fit_logistic(
        examples, [logistic.Problem(candidate.params["C"], start=start)]
    )
    if model is None:
        raise UnusableDataError(
            "the logistic fit has no finite solution; it needs C > 0 and standardized features"
        )
    return model


@dataclass(frozen=True)
class ValidationResult:
    """A candidate's correct prediction count for each fold; None where the fit failed.

    A logistic candidate also keeps one `fold_model` to warm-start its refit.
    """

    candidate: Candidate
    fold_sizes: list[int]
    hits: list[int | None]
    fold_model: logistic.LogisticModel | None = None

    @property
    def accuracies(self) -> list[float | None]:
        """The accuracy on each fold; None for a failed fit or an empty fold."""
        fold_counts = zip(self.hits, self.fold_sizes, strict=True)
        return [
            n_correct / size if n_correct is not None and size else None
            for n_correct, size in fold_counts
        ]

    @property
    def score(self) -> float:
        """The mean accuracy across folds, or negative infinity if any fold's accuracy is missing."""
        return (
            -math.inf
            if None in self.accuracies
            else math.fsum(self.accuracies) / len(self.hits)
        )


def best_trial_index(results: Sequence[ValidationResult]) -> int:
    """Return the index of the highest-scoring trial, choosing the earliest on ties."""
    return max(range(len(results)), key=lambda i: results[i].score)


def _fit_and_count_correct(
    examples: Examples, candidate: Candidate, fold: int
) -> int | None:
    """Fit on all rows outside `fold` and count the correct predictions on that fold.

    Returns None only if the estimator rejects the candidate. Cluster failures are raised, because they
    say nothing about the candidate and must not affect model selection.
    """
    if candidate.family == BOOSTING and len(examples.class_sizes()) > 2:
        return None
    try:
        if candidate.family != LOGISTIC:
            return trees.fit_trees(examples, candidate, fold).held_out_hits(
                examples, fold
            )
        reg_param = 1 / (
            candidate.params["C"] * (examples.n - examples.fold_size(fold))
        )
        estimator = LogisticRegression(
            featuresCol="_vector",
            predictionCol="_predicted",
            regParam=reg_param,
            standardization=False,
        )
        model = estimator.fit(examples.vectors(without_fold=fold))
    except (ConfigurationError, IllegalArgumentException) as exc:
        log.warning("%s cannot be fitted and scores minus infinity: %s", candidate, exc)
        return None
    return (
        model.transform(examples.vectors().filter(F.col("fold") == fold))
        .filter("_predicted = label")
        .count()
    )


def cross_validate(
    examples: Examples,
    candidates: Sequence[Candidate],
    trial_trainer: TrialTrainer | None = None,
    concurrent_fits: int = CONCURRENT_FITS,
    folds: int = NUM_FOLDS,
    start: logistic.LogisticModel | None = None,
) -> list[ValidationResult]:
    """Score the candidates on the same folds. Failed fits and single-class training sets do not stop other fits.

    Binary logistic fits share their passes over the data, and converge faster if `start` is near their solutions.
    Tree models use `trial_trainer` if provided. All other fits run individually, without sampling.
    Boosting fails on more than two classes.
    """
    spark = examples.rows.sparkSession
    is_binary = len(examples.class_sizes()) == 2
    usable_folds = [
        fold
        for fold in range(folds)
        if len(examples.class_sizes(without_fold=fold)) > 1
    ]
    fits = [(i, fold) for i in range(len(candidates)) for fold in usable_folds]
    logistic_fits = [
        (i, fold) for i, fold in fits if candidates[i].family == LOGISTIC and is_binary
    ]
    sampled_fits = [
        (i, fold)
        for i, fold in fits
        if candidates[i].family != LOGISTIC and trial_trainer
    ]
    fold_models = {}

    def evaluate_logistic() -> _CorrectCounts:
        problems = [
            logistic.Problem(candidates[i].params["C"], fold, start)
            for i, fold in logistic_fits
        ]
        models = logistic.fit_logistic(examples, problems)
        fold_models.update(
            (i, model) for (i, _), model in zip(logistic_fits, models, strict=True)
        )
        return dict(
            zip(
                logistic_fits,
                logistic.held_out_hits(examples, problems, models),
                strict=True,
            )
        )

    def evaluate_sampled() -> _CorrectCounts:
        counts = trial_trainer.held_out_hits(
            [(candidates[i], fold) for i, fold in sampled_fits]
        )
        return dict(zip(sampled_fits, counts, strict=True))

    def evaluate_single(i: int, fold: int) -> _CorrectCounts:
        return {(i, fold): _fit_and_count_correct(examples, candidates[i], fold)}

    actions = [
        action
        for action, batch in (
            (evaluate_logistic, logistic_fits),
            (evaluate_sampled, sampled_fits),
        )
        if batch
    ]
    actions += [
        partial(evaluate_single, *fit_key)
        for fit_key in fits
        if fit_key not in logistic_fits + sampled_fits
    ]
    get_shared_dir(spark)
    correct_counts = {}
    for result in run_concurrently(spark, actions, concurrent_fits):
        correct_counts |= result
    sizes = [examples.fold_size(fold) for fold in range(folds)]
    return [
        ValidationResult(
            candidate,
            sizes,
            [correct_counts.get((i, fold)) for fold in range(folds)],
            fold_models.get(i),
        )
        for i, candidate in enumerate(candidates)
    ]
