"""Pairwise-complete Pearson correlations: each pair uses the rows where both of its values are finite."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainmill.functions.numeric import all_finite
from grainmill.sources.tables import create_local_dataframe


def _pearson(
    comoment: Column, m2_a: Column, m2_b: Column, is_diagonal: Column
) -> Column:
    """Compute the coefficient from centred second moments, clamped to [-1, 1] to absorb rounding error."""
    ratio = F.try_divide(comoment, F.sqrt(m2_a) * F.sqrt(m2_b))
    return (
        F.when(is_diagonal, 1.0)
        .when(F.abs(ratio) > 1, F.signum(ratio))
        .otherwise(ratio)
    )


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute `n` and `corr` for every ordered pair of features in a single pass.

    `corr` is null where either feature is constant over the pair's rows.
    """
    pairs = list(combinations_with_replacement(features, 2))
    double_cols = {name: F.col(name).cast("double") for name in features}
    stack_args = [
        arg
        for i, (a, b) in enumerate(pairs)
        for arg in (F.lit(i), double_cols[a], double_cols[b])
    ]
    moments = (
        df.select(F.stack(F.lit(len(pairs)), *stack_args).alias("pair", "a", "b"))
        .filter(all_finite(["a", "b"]))
        .groupBy("pair")
        .agg(
            F.count("*").alias("n"),
            ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("both_vary"),
            F.covar_pop("a", "b").alias("product"),
            F.var_pop("a").alias("square_a"),
            F.var_pop("b").alias("square_b"),
        )
    )
    matrix = create_local_dataframe(
        df.sparkSession,
        [
            (i, *cell)
            for i, (a, b) in enumerate(pairs)
            for cell in sorted({(a, b), (b, a)})
        ],
        "pair int, feature_a string, feature_b string",
    )
    is_diagonal = F.col("feature_a") == F.col("feature_b")
    corr = _pearson(F.col("product"), F.col("square_a"), F.col("square_b"), is_diagonal)
    return matrix.join(moments, "pair", "left").select(
        "feature_a",
        "feature_b",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.when(F.col("both_vary"), corr).alias("corr"),
    )


def most_correlated_features(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """For each feature, find the other with the highest absolute correlation. Ties go to the earlier column."""
    column_order = F.array_position(F.lit(list(features)), F.col("feature_b"))
    sort_key = F.struct(F.round(F.abs("corr"), 9), -column_order)
    return (
        matrix.filter(
            (F.col("feature_a") != F.col("feature_b")) & F.col("corr").isNotNull()
        )
        .groupBy(F.col("feature_a").alias("feature"))
        .agg(
            F.max_by("feature_b", sort_key).alias("closest_feature"),
            F.max_by("corr", sort_key).alias("closest_corr"),
        )
    )


class _PairMoments(NamedTuple):
    """Square matrices whose entry [a, b] is a statistic of position a over the rows where a and b are finite."""

    n: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    product: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def empty(cls, width: int) -> "_PairMoments":
        return cls(
            *(
                np.full((width, width), initial)
                for initial in (0.0, 0.0, 0.0, 0.0, np.inf, -np.inf)
            )
        )

    def add(self, values: np.ndarray) -> None:
        """Accumulate a batch using masked matrix products and the Chan et al. update, skipping non-finite values."""
        is_present = np.isfinite(values)
        mask = is_present.astype(float)
        # Centre on the medians to avoid catastrophic cancellation in the sums of squares, even with outliers.
        medians = np.ma.median(np.ma.masked_invalid(values), axis=0).filled(0.0)
        centred = np.where(is_present, values - medians, 0.0)
        count, sums = mask.T @ mask, centred.T @ mask
        offset = sums / np.maximum(count, 1)
        n = np.maximum(self.n + count, 1)
        delta = medians[:, None] + offset - self.mean
        weight = self.n * count / n
        self.n[:] += count
        self.mean[:] += delta * (count / n)
        self.square[:] += (
            (centred * centred).T @ mask - sums * offset + weight * delta * delta
        )
        self.product[:] += (
            centred.T @ centred - sums * offset.T + weight * delta * delta.T
        )

        for extrema, ufunc, identity in (
            (self.low, np.minimum, np.inf),
            (self.high, np.maximum, -np.inf),
        ):
            filled = np.where(is_present, values, identity)
            batch_extrema = ufunc.reduce(filled)
            for b, has_b in enumerate(is_present.T):
                pair_extrema = (
                    batch_extrema
                    if has_b.all()
                    else ufunc.reduce(filled[has_b], initial=identity)
                )
                extrema[:, b] = ufunc(extrema[:, b], pair_extrema)


def _pad_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.full((len(vectors), width), np.nan)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    return matrix


_PER_SIDE_STATS = ("mean", "square", "low", "high")
_PARTIAL_SCHEMA = (
    "position_a int, position_b int, n double, product double, "
    + ", ".join(f"{name}_{side} double" for name in _PER_SIDE_STATS for side in "ab")
)


def _partition_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row of moments per pair. Each batch costs four matrix products, regardless of missing values."""
    moments = _PairMoments.empty(width)
    for batch in batches:
        if width and batch.num_rows:
            moments.add(_pad_vectors(batch.column(0), width))

    a, b = (indices.astype(np.int32) for indices in np.triu_indices(width))
    columns = {
        "position_a": a,
        "position_b": b,
        "n": moments.n[a, b],
        "product": moments.product[a, b],
    }
    for name in _PER_SIDE_STATS:
        columns |= {
            f"{name}_a": getattr(moments, name)[a, b],
            f"{name}_b": getattr(moments, name)[b, a],
        }
    yield pa.RecordBatch.from_pydict(columns)


def vector_correlations(df: DataFrame, vector_col: str) -> DataFrame:
    """Compute `n` and `corr` for every pair of positions a <= b in an array column.

    Each partition is reduced to centred moments using matrix products, and Spark merges these per
    pair, so the shuffle size does not grow with the number of rows in a partition.
    """
    width = df.agg(F.max(F.array_size(vector_col))).first()[0] or 0
    partials = df.select(F.col(vector_col).cast("array<double>")).mapInArrow(
        lambda batches: _partition_moments(batches, width), _PARTIAL_SCHEMA
    )
    pair_keys = ["position_a", "position_b"]
    n = F.col("n")
    pair_window = Window.partitionBy(*pair_keys)

    def subtract_pooled_mean(mean: Column) -> Column:
        return mean - F.try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )

    delta_a = F.col("shift_a")
    delta_b = F.col("shift_b")
    corr = _pearson(
        F.sum(F.col("product") + n * delta_a * delta_b),
        F.sum(F.col("square_a") + n * delta_a * delta_a),
        F.sum(F.col("square_b") + n * delta_b * delta_b),
        F.col("position_a") == F.col("position_b"),
    )
    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    return (
        partials.withColumns(
            {
                f"shift_{side}": subtract_pooled_mean(F.col(f"mean_{side}"))
                for side in "ab"
            }
        )
        .groupBy(*pair_keys)
        .agg(F.sum(n).cast("long").alias("n"), F.when(both_vary, corr).alias("corr"))
    )
