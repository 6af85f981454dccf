"""L2-regularized logistic regression that fits multiple models in shared passes over the data.

A hyperparameter search needs one model per candidate and fold. Fitted separately with L-BFGS, each
takes about 50 passes. Newton's method takes about 10, shared by all models: each task computes every
model's loss, gradient and Hessian over its partition, and Spark sums the partial results.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmill.functions.linear import log_odds, sigmoid
from grainmill.models.examples import Examples
from grainmill.sources.tables import create_local_dataframe

MAX_ITERATIONS = 2000
RELATIVE_TOLERANCE = 1e-12


class Problem(NamedTuple):
    """An optimization problem: minimize `0.5 * ||weights||^2 + c * loss` over all rows outside fold `held_out`.

    Warm-starting from a `start` model close to the solution saves most of the passes.
    """

    c: float
    held_out: int | None = None
    start: "LogisticModel | None" = None


@dataclass(frozen=True)
class LogisticModel:
    """Fitted weights for standardized features, and the final `objective` value."""

    weights: Sequence[float]
    intercept: float
    objective: float | None = None

    def score(self, features: Sequence[Column]) -> Column:
        """Return the log-odds of the positive class."""
        return log_odds(features, self.weights, self.intercept)

    def with_probability(self, rows: DataFrame) -> DataFrame:
        """Add the positive-class `probability` column, computed from the `features` array."""
        features = [F.col("features")[i] for i in range(len(self.weights))]
        return rows.withColumn("probability", sigmoid(self.score(features)))


def _task_derivatives(
    batches: Iterator[pa.RecordBatch],
    points: np.ndarray,
    held_out: Sequence[int | None],
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's summed loss, gradient and Hessian at each point, flattened to (index, value) rows."""
    n_params = points.shape[1]
    sums = np.zeros((len(points), 1 + n_params + n_params * n_params))
    for batch in batches:
        features = batch["features"].flatten().to_numpy().reshape(-1, n_params - 1)
        signs = 2 * batch["label"].to_numpy() - 1
        signed_features = signs[:, None] * np.column_stack(
            [features, np.ones(len(features))]
        )
        train_by_fold = {
            fold: signed_features[batch["fold"].to_numpy() != fold]
            for fold in set(held_out)
        }
        for point, fold, total in zip(points, held_out, sums, strict=True):
            rows = train_by_fold[fold]
            losses = np.logaddexp(0, -(rows @ point))
            error_probs = -np.expm1(-losses)
            hessian = (rows * (error_probs * (1 - error_probs))[:, None]).T @ rows
            total += np.concatenate(
                [[losses.sum()], -(error_probs @ rows), hessian.ravel()]
            )
    yield pa.RecordBatch.from_pydict(
        {"cell": np.arange(sums.size), "value": sums.ravel()}
    )


def _derivatives(
    examples: Examples, points: np.ndarray, held_out: Sequence[int | None]
) -> np.ndarray:
    # The sums do not depend on `c`, so deduplicate by (point, fold) and share the results across problems.
    keys = list(zip(map(tuple, points.tolist()), held_out, strict=True))
    index_by_key = {key: i for i, key in enumerate(dict.fromkeys(keys))}
    eval_points, folds = zip(*index_by_key, strict=True)
    partial_sums_df = examples.rows.mapInArrow(
        lambda batches: _task_derivatives(batches, np.array(eval_points), folds),
        "cell bigint, value double",
    )
    totals = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return (
        totals["value"]
        .to_numpy()
        .reshape(len(index_by_key), -1)[[index_by_key[key] for key in keys]]
    )


class _NewtonSolver:
    """Damped Newton solver for one problem. The last coordinate is the unpenalized intercept."""

    def __init__(self, problem: Problem, n_features: int) -> None:
        self.problem = problem
        self.penalty = np.append(np.ones(n_features), 0.0)
        start = problem.start
        self.best = self.trial = (
            np.append(start.weights, start.intercept)
            if start
            else np.zeros(n_features + 1)
        )
        self.objective = math.inf
        self.expected_gain = math.inf
        self.has_failed = not 0 < problem.c < math.inf

    @property
    def is_done(self) -> bool:
        return (
            self.has_failed or self.expected_gain < RELATIVE_TOLERANCE * self.objective
        )

    def advance(self, derivatives: np.ndarray) -> None:
        """Accept the trial point and compute the next step, or halve the step if the objective did not improve."""
        if not math.isfinite(self.problem.c * float(np.abs(derivatives).max())):
            self.has_failed = True
            return
        n_params = len(self.trial)
        loss, gradient, hessian = np.split(
            self.problem.c * derivatives, [1, 1 + n_params]
        )
        objective = float(loss[0] + self.penalty @ self.trial**2 / 2)
        if objective >= self.objective:
            self.trial = (self.best + self.trial) / 2
            self.expected_gain /= 2
            return
        gradient = gradient + self.penalty * self.trial
        try:
            step = np.linalg.solve(
                hessian.reshape(n_params, n_params) + np.diag(self.penalty), gradient
            )
        except np.linalg.LinAlgError:
            self.has_failed = True
            return
        self.best, self.objective = self.trial, objective
        self.trial, self.expected_gain = self.best - step, gradient @ step / 2

    def model(self) -> LogisticModel:
        *weights, intercept = self.best.tolist()
        return LogisticModel(weights, intercept, self.objective)


def fit_logistic(
    examples: Examples, problems: Sequence[Problem]
) -> list[LogisticModel | None]:
    """Solve all problems to convergence. A problem with no finite solution yields None without affecting the others.

    Each problem's training rows must contain both classes.
    """
    solvers = [_NewtonSolver(problem, examples.width) for problem in problems]
    for _ in range(MAX_ITERATIONS):
        active = [solver for solver in solvers if not solver.is_done]
        if not active:
            break
        points = np.array([s.trial for s in active])
        held_out = [s.problem.held_out for s in active]
        for solver, derivatives in zip(
            active, _derivatives(examples, points, held_out), strict=True
        ):
            solver.advance(derivatives)
    return [None if solver.has_failed else solver.model() for solver in solvers]


def held_out_hits(
    examples: Examples,
    problems: Sequence[Problem],
    models: Sequence[LogisticModel | None],
) -> list[int | None]:
    """Count each model's correct predictions on its held-out fold in a single pass."""
    models_df = create_local_dataframe(
        examples.rows.sparkSession,
        [
            (i, problems[i].held_out, model.weights, model.intercept)
            for i, model in enumerate(models)
            if model
        ],
        "model int, fold int, weights array<double>, intercept double",
    )
    features, weights = (
        [F.col(name)[i] for i in range(examples.width)]
        for name in ("features", "weights")
    )
    is_correct = (log_odds(features, weights, F.col("intercept")) > 0) == (
        F.col("label") == 1
    )
    counts_df = (
        examples.rows.join(F.broadcast(models_df), "fold")
        .groupBy("model")
        .agg(F.count_if(is_correct))
    )
    correct_counts = dict(counts_df.collect())
    return [
        correct_counts.get(i, 0) if model else None for i, model in enumerate(models)
    ]
