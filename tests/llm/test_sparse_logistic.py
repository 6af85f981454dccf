"""Tests for aggregation-based sparse logistic regression, checked against Newton's method on a dense matrix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from grainmill.llm.sparse_logistic import SparseLogistic, fit_sparse_logistic
from tests.llm.support import table

EXAMPLES_SCHEMA = "buckets array<int>, label int"
N_BUCKETS, PENALTY = 8, 0.5


def test_weights_and_probabilities_match_dense_fit(rng):
    # The last bucket is never used, and some examples have no active buckets.
    bucket_lists = [
        rng.sample(range(N_BUCKETS - 1), rng.randrange(4)) for _ in range(200)
    ]
    labels = [
        int(rng.random() < (0.85 if 0 in buckets else 0.25)) for buckets in bucket_lists
    ]
    features = np.zeros((len(bucket_lists), N_BUCKETS + 1))
    for row, buckets in zip(features, bucket_lists, strict=True):
        row[buckets], row[-1] = max(len(buckets), 1) ** -0.5, 1
    ridge = np.diag([PENALTY] * N_BUCKETS + [0])
    coefficients = np.zeros(N_BUCKETS + 1)
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        hessian = (features.T * probabilities * (1 - probabilities)) @ features + ridge
        coefficients -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + ridge @ coefficients
        )

    examples_df = table(list(zip(bucket_lists, labels, strict=True)), EXAMPLES_SCHEMA)
    model = fit_sparse_logistic(examples_df, N_BUCKETS, PENALTY, tolerance=1e-4)
    assert [*model.weights, model.intercept] == pytest.approx(coefficients, abs=5e-3)
    expected = dict(zip(map(tuple, bucket_lists), probabilities, strict=True))
    for buckets, probability in examples_df.select(
        "buckets", model.probability(F.col("buckets"))
    ).collect():
        assert probability == pytest.approx(expected[tuple(buckets)], abs=2e-3)


def test_empty_training_set_yields_zero_weights():
    assert fit_sparse_logistic(
        table([], EXAMPLES_SCHEMA), N_BUCKETS, PENALTY
    ) == SparseLogistic([0.0] * N_BUCKETS, 0.0)
