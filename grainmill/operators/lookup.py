"""Joins against lookup tables, such as a label list, that are usually but not surely small."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainmill.sources.scratch import materialize

MAX_LOCAL_ROWS = 10_000
MAX_LOCAL_BYTES = 16 << 20
MAX_ROW_BYTES = 16 << 10
NUM_SALTS = 1024


def collect_if_small(table: DataFrame) -> pa.Table | None:
    """The table's rows in their order, or None if they are too many or too large to hold.

    A row beyond `MAX_ROW_BYTES` is not even fetched, so finding out is bounded too.
    """
    row = F.struct("*")
    fitting = F.when(F.octet_length(F.to_json(row)) <= MAX_ROW_BYTES, row)
    head = (
        table.limit(MAX_LOCAL_ROWS + 1)
        .select(fitting)
        .toArrow()
        .column(0)
        .combine_chunks()
    )
    if len(head) > MAX_LOCAL_ROWS or head.null_count or head.nbytes > MAX_LOCAL_BYTES:
        return None
    return pa.Table.from_struct_array(head)


def materialize_lookup(table: DataFrame) -> DataFrame:
    """Compute a lookup table for repeated use: in memory if it proves small, else as a table."""
    if table.isLocal():
        return table
    rows = collect_if_small(table)
    return (
        materialize(table)
        if rows is None
        else table.sparkSession.createDataFrame(rows, table.schema)
    )


def broadcast_if_small(settled: DataFrame) -> DataFrame:
    """A result of `settle`, marked for broadcasting if it has proved small."""
    return F.broadcast(settled) if settled.isLocal() else settled


def sum_column(settled: DataFrame, name: str) -> int:
    """The sum of a column of counts. A table in memory is added up without starting a job."""
    parts = settled.select(name) if settled.isLocal() else settled.agg(F.sum(name))
    return sum(part or 0 for (part,) in parts.collect())


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a table with one row per key, without sending a frequent key to one task.

    The lookup is broadcast if it proves small, and otherwise joined as in `salted_join`.
    """
    lookup = materialize_lookup(lookup)
    if lookup.isLocal():
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, spread_by, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """An inner or left join that spreads each key's rows by the hash of the `spread_by` columns.

    A lookup row is copied only to the salts that its key really has, so rare keys cost little.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALTS)))
    copies = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(copies, [*on, "_salt"], how).drop("_salt")
