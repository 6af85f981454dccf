"""Logistic regression on sets of hashed features, trained and applied using only built-in Spark expressions.

Each pass over the examples is a single aggregation that computes the loss and the gradient for each bucket. L-BFGS
then updates the weights on the driver, so the data collected and redistributed is bounded by the number of buckets.
"""

import json
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmill.sources import files
from grainmill.sources.scratch import create_scratch_dir

LBFGS_HISTORY_SIZE = 10
# Armijo condition: accept a step if it achieves this fraction of the predicted loss decrease; otherwise halve it.
SUFFICIENT_DECREASE = 1e-4


@dataclass(frozen=True)
class SparseLogistic:
    """Logistic regression model with one weight per hash bucket, over L2-normalized binary features."""

    weights: list[float]
    intercept: float

    def probability(self, buckets: Column) -> Column:
        """Return the probability of label 1 for an array of distinct bucket indices."""
        # from_json is constant-folded into a single array; one literal per weight would bloat the query plan.
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        # Bind the buckets to a lambda argument so that they are evaluated only once.
        return _sigmoid(
            F.transform(
                F.array(buckets), lambda indices: _dot_product(weights, indices)
            )[0]
            + self.intercept
        )


def _feature_value(buckets: Column) -> Column:
    return 1 / F.sqrt(F.greatest(F.size(buckets), F.lit(1)))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _dot_product(weights: Column, buckets: Column) -> Column:
    return F.aggregate(
        buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
    ) * _feature_value(buckets)


def _with_log_odds(examples: DataFrame, params: np.ndarray) -> DataFrame:
    """Compute `log_odds`, passing weights via a file because Spark retains every plan's text, including literals."""
    spark = examples.sparkSession
    path = f"{create_scratch_dir(spark)}/weights.json"
    files.write_text(spark, path, json.dumps({"weights": params.tolist()}))
    with_weights_df = examples.withColumn(
        "weights", spark.read.json(path, "weights array<double>").scalar()
    )
    log_odds = _dot_product(F.col("weights"), F.col("buckets")) + params[-1].item()
    return with_weights_df.select("buckets", "label", log_odds.alias("log_odds"))


def _loss_and_gradient(
    examples: DataFrame, params: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Compute the regularized loss and its gradient in a single pass.

    The intercept is an extra bucket appended to every example, so that bucket's loss is the total log loss.
    """
    intercept_index = len(params) - 1
    buckets = F.col("buckets")
    log_odds = F.col("log_odds")
    label = F.col("label")
    terms_df = _with_log_odds(examples, params).select(
        "buckets",
        (_sigmoid(log_odds) - label).alias("residual"),
        _feature_value(buckets).alias("value"),
        (
            F.greatest(log_odds, F.lit(0.0))
            + F.log1p(F.exp(-F.abs(log_odds)))
            - label * log_odds
        ).alias("loss"),
    )
    gradient_term = F.col("residual") * F.when(
        F.col("bucket") == intercept_index, 1.0
    ).otherwise(F.col("value"))
    by_bucket = terms_df.withColumn(
        "bucket", F.explode(F.array_append(buckets, intercept_index))
    ).groupBy("bucket")
    sums = np.zeros((len(params), 2))
    for bucket, *totals in by_bucket.agg(F.sum(gradient_term), F.sum("loss")).collect():
        sums[bucket] = totals
    penalized = np.append(params[:intercept_index], 0.0)
    return (
        sums[intercept_index, 1] + penalty * (penalized @ penalized) / 2,
        sums[:, 0] + penalty * penalized,
    )


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS search direction from previous (step, gradient difference) pairs."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction


def fit_sparse_logistic(
    examples: DataFrame,
    n_buckets: int,
    penalty: float,
    max_passes: int = 30,
    tolerance: float = 1e-3,
) -> SparseLogistic:
    """Fit an L2-regularized logistic regression on rows of `buckets` and a 0/1 `label`.

    Minimizes the total log loss plus `penalty` / 2 times the sum of squared weights. Training stops after
    `max_passes`, or once the gradient norm falls to `tolerance` times its initial value. If there are no examples,
    all weights remain zero.
    """
    params = np.zeros(n_buckets + 1)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = _loss_and_gradient(examples, params, penalty)
    convergence_threshold = tolerance * np.linalg.norm(gradient)
    step = _lbfgs_direction(gradient, history)
    for _ in range(max_passes - 1):
        if np.linalg.norm(gradient) <= convergence_threshold:
            break
        next_loss, next_gradient = _loss_and_gradient(examples, params + step, penalty)
        if next_loss > loss + SUFFICIENT_DECREASE * (gradient @ step):
            step = step / 2
            continue
        if step @ (gradient_delta := next_gradient - gradient) > 0:
            history.append((step, gradient_delta))
        params = params + step
        loss = next_loss
        gradient = next_gradient
        step = _lbfgs_direction(gradient, history)
    return SparseLogistic(params[:-1].tolist(), params[-1].item())
