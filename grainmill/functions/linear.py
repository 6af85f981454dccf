"""Logistic regression scoring with native column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from grainmill.functions.numeric import sum_columns

_HEADROOM = 2.0**32


def log_odds(
    values: Sequence[Column],
    weights: Sequence[Column | float],
    intercept: Column | float,
) -> Column:
    """Return the intercept plus the weighted sum of standardized values.

    Very large finite values could overflow to opposite infinities, which sum to NaN. To avoid this,
    the terms are scaled down before summing. Scaling by a power of two preserves precision.
    """
    terms = [
        value * (weight / _HEADROOM)
        for value, weight in zip(values, weights, strict=True)
    ]
    return sum_columns(terms) * _HEADROOM + intercept


def sigmoid(score: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-score))


def select_class_label(
    is_second_class: Column, classes: Column | Sequence[Column | str]
) -> Column:
    """Return `classes[1]` if the condition is true, `classes[0]` if it is false, and null if it is null."""
    return F.when(is_second_class, classes[1]).when(~is_second_class, classes[0])
