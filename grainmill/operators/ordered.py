"""Row numbers and running aggregates over groups of any size.

A standard window function sorts an entire group in one task. This module splits each group into
contiguous *blocks* that are scanned independently. Only one summary row per block is combined across
blocks, giving each block the aggregate of all preceding ones (a parallel prefix scan).
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from grainmill.operators import lookup
from grainmill.sources.scratch import materialize

BLOCK = "_block"

# `monotonically_increasing_id` stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results can be merged across consecutive blocks."""

    value: Column
    block_summary: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum, which is 0 for an empty frame."""
    return RunningAggregate(
        value, F.sum(value), F.sum, lambda a, b: F.coalesce(a + b, a, b, F.lit(0))
    )


def running_count() -> RunningAggregate:
    """Define a running row count."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum, which is null for an empty frame."""
    return RunningAggregate(value, F.max(value), F.max, F.greatest)


def latest(value: Column, order_by: str) -> RunningAggregate:
    """Define a running last value over non-null values in ascending `order_by`; null for an empty frame."""
    return RunningAggregate(
        value, F.max_by(value, order_by), F.last, lambda a, b: F.coalesce(b, a)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    folds: Mapping[str, RunningAggregate],
    totals: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add aggregate columns: `folds` over the group's preceding rows, and `totals` over the entire group.

    `df` must have non-null `keys` and a `BLOCK` column that is non-decreasing along `order_by`: either
    derived from the data, such as the hour of a timestamp, or added by `materialize_range_blocks`.
    """
    totals = totals or {}
    block_keys = [*keys, BLOCK]
    # A nullable block column would add a null filter to one side of the join, preventing scan reuse.
    df = df.fillna(0, [BLOCK])
    group_window = Window.partitionBy(*keys)
    preceding_blocks = group_window.orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    summaries = df.groupBy(*block_keys).agg(
        *[agg.block_summary.alias(name) for name, agg in {**folds, **totals}.items()]
    )
    cross_block_aggs = summaries.select(
        *block_keys,
        *[
            agg.aggregate(F.col(name)).over(preceding_blocks).alias(name)
            for name, agg in folds.items()
        ],
        *[
            agg.aggregate(F.col(name)).over(group_window).alias(name)
            for name, agg in totals.items()
        ],
    )
    within_block_aggs = {
        f"_{name}": agg.aggregate(agg.value).over(preceding_rows)
        for name, agg in folds.items()
    }
    return (
        df.withColumns(within_block_aggs)
        .join(cross_block_aggs, block_keys)
        .withColumns(
            {
                name: agg.combine(F.col(name), F.col(f"_{name}"))
                for name, agg in folds.items()
            }
        )
        .drop(*within_block_aggs)
    )


def with_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition on `order_by` into evenly sized blocks, and add the partition ID as `BLOCK`.

    The boundaries are sampled, so they adapt to any distribution but may change each time the result is evaluated.
    """
    return df.repartitionByRange(*order_by).withColumn(BLOCK, F.spark_partition_id())


def materialize_range_blocks(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Materialize `with_range_blocks` so the boundaries are stable in plans that read the rows more than once."""
    return materialize(with_range_blocks(df, order_by))


def add_group_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add zero-based row numbers within each group, ordered by `order_by`."""
    blocks = materialize_range_blocks(df, [*keys, *order_by])
    return with_running_aggregates(
        blocks, keys, order_by, {name: running_count()}
    ).drop(BLOCK)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add global zero-based row numbers with one distributed sort on `order_by`. Only block sizes are collected."""
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    blocks = materialize(
        with_range_blocks(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(name, row_index)
    )
    sizes = dict(blocks.groupBy(BLOCK).count().collect())
    offsets = accumulate(
        (sizes.get(block, 0) for block in range(max(sizes, default=0))), initial=0
    )
    offset_array = F.from_json(F.lit(str(list(offsets))), "array<bigint>")
    return blocks.withColumn(name, offset_array[F.col(BLOCK)] + F.col(name)).drop(BLOCK)


def add_lookup_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Number a lookup table's rows on the driver if it is small, otherwise fall back to `add_row_numbers`."""
    arrow_table = lookup.collect_if_small(df.orderBy(*order_by))
    if arrow_table is None:
        return add_row_numbers(df, order_by, name)
    numbered = arrow_table.append_column(
        name, pa.array(np.arange(arrow_table.num_rows))
    )
    schema = StructType([*df.schema, StructField(name, LongType())])
    return df.sparkSession.createDataFrame(numbered, schema)
