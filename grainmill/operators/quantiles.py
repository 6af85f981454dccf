"""Exact quantiles without sorting the data or collecting a group's values in a single task.

Spark's `percentile` keeps every distinct value of a group in one task's memory. This module instead refines
histogram *cells*: ranges from `low` to `high` that contain `size` of a group's `n` values, with `before`
values below them. Each pass splits the cells, counts the values in each subrange, and keeps the subranges
that contain a target rank.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainmill.operators.lookup import materialize_lookup
from grainmill.operators.moments import Moments, unpivot_finite_values
from grainmill.sources.tables import create_local_dataframe

# Cells with more values than this are split into this many equal-width ranges; the rest are split by distinct value.
PARTS_PER_PASS = 8192


def _contains_rank(rank: Column) -> Column:
    return (rank - F.col("before")).between(0, F.col("size") - 1)


def _place(level: Column) -> Column:
    """Return the zero-based fractional rank of the quantile at `level`."""
    return (F.col("n") - 1) * level


def contains_quantile(levels: Sequence[float]) -> Column:
    """Return true for cells containing either of the two values used to interpolate a requested quantile."""
    prev_rank = F.col("before") - 1
    next_rank = F.col("before") + F.col("size")
    has_target = F.exists(
        F.lit(list(levels)),
        lambda level: (_place(level) > prev_rank) & (_place(level) < next_rank),
    )
    return has_target & (F.col("size") > 0)


def _needs_split() -> Column:
    return (F.col("size") > PARTS_PER_PASS) & (F.col("low") < F.col("high"))


def _split_cells(
    cell_values: DataFrame, keys: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Run one refinement pass: split each cell and keep the subranges that contain a target rank."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    scale = F.when(high - low == math.inf, 0.5).otherwise(1.0)
    bin_index = F.floor(
        (value * scale - low * scale) / (high * scale - low * scale) * PARTS_PER_PASS
    )
    cell_window = Window.partitionBy(*keys, "before").orderBy("part")
    return (
        cell_values.groupBy(
            *keys,
            "n",
            "before",
            F.when(_needs_split(), bin_index).otherwise(value).alias("part")
        )
        .agg(
            F.sum("copies").alias("size"),
            (F.min(value) + 0.0).alias("low"),
            (F.max(value) + 0.0).alias("high"),
        )
        .withColumn(
            "before", F.col("before") + F.sum("size").over(cell_window) - F.col("size")
        )
        .filter(contains_quantile(levels))
        .drop("part")
    )


def _interpolate_quantile(level: Column) -> Column:
    rank = _place(level)
    lower, upper = (
        F.max(F.when(_contains_rank(r), F.col("low")))
        for r in (F.floor(rank), F.ceil(rank))
    )
    fraction = rank % 1
    return F.when(
        upper - lower == math.inf, lower * (1 - fraction) + upper * fraction
    ).otherwise(lower + (upper - lower) * fraction)


def search_quantiles(
    cells: DataFrame,
    join_values: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    levels: Sequence[float],
    cell_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's `n` and `quantile` at every `level` by refining materialized cells that contain them.

    `join_values` joins cells to their group's values, returning each `value` with its frequency in `copies`.
    It may rely on the `cell_cols` of the initial cells, which are preserved across passes.
    """

    def refine_cells(parent_cells: DataFrame) -> DataFrame:
        cell_values = join_values(parent_cells).filter(
            F.col("value").between(F.col("low"), F.col("high"))
        )
        return _split_cells(cell_values, [*keys, *cell_cols], levels)

    while not cells.filter(_needs_split()).isEmpty():
        cells = materialize_lookup(refine_cells(cells))
    final_cells = refine_cells(cells).withColumn(
        "level", F.explode(F.lit(list(levels)))
    )
    return final_cells.groupBy(*keys, "n", "level").agg(
        _interpolate_quantile(F.col("level")).alias("quantile")
    )


def compute_exact_quantiles(
    rows: DataFrame, moments: Sequence[Moments], levels: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles for each feature that has finite values. Each pass covers all features and levels."""
    values = unpivot_finite_values(rows, [m.feature for m in moments])
    initial_cells = create_local_dataframe(
        rows.sparkSession,
        [
            (position, m.n, 0, m.n, m.low, m.high)
            for position, m in enumerate(moments)
            if m.n
        ],
        "position int, n bigint, before bigint, size bigint, low double, high double",
    )

    def join_values(cells: DataFrame) -> DataFrame:
        # Safe to broadcast: there are at most two cells per feature and level.
        return values.join(F.broadcast(cells), "position").withColumn(
            "copies", F.lit(1)
        )

    quantiles_df = search_quantiles(initial_cells, join_values, ["position"], levels)
    quantiles = {
        (row.position, row.level): row.quantile for row in quantiles_df.collect()
    }
    return {
        m.feature: [quantiles[position, level] for level in levels]
        for position, m in enumerate(moments)
        if m.n
    }
