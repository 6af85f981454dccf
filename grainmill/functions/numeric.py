"""Numeric expressions that return the same results with Spark's ANSI mode on or off."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise. Never returns null."""
    return (F.abs(value) < math.inf).eqNullSafe(True)


def all_finite(values: Iterable[Column | str]) -> Column:
    """Return true if all values are finite."""
    return reduce(operator.and_, map(is_finite, values))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns from left to right."""
    return reduce(operator.add, columns)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept '1f', '0x1p3' and 'inf'."""
    return F.when(
        text.rlike(rf"\A{DECIMAL_NUMBER}\z"), finite_or_null(text.try_cast("double"))
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if it is undefined, following the convention for precision and recall."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def seeded_hash(seed: int, *key_columns: Column | str) -> Column:
    """Return a pseudo-random 64-bit integer that depends only on the seed and the key columns.

    Unlike `rand()`, it is deterministic across file layouts and task retries.
    """
    return F.xxhash64(F.lit(seed), *key_columns)


def seeded_uniform(seed: int, *key_columns: Column | str) -> Column:
    """Map `seeded_hash` to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(seeded_hash(seed, *key_columns), 12) + 0.5) / 2.0**52
