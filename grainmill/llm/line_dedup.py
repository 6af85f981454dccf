"""Line-level deduplication to remove boilerplate shared by many documents."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmill.llm.corpus import (
    DOCUMENT_KEY,
    join_derived_columns,
    select_keyed_texts,
    store,
)
from grainmill.llm.texts import ascii_lower
from grainmill.operators.skew import n_rows, join_skewed


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    lines = (
        select_keyed_texts(documents)
        .filter(F.col("doc_id").isNotNull())
        .select(*DOCUMENT_KEY, F.posexplode(_split_lines()))
    )
    trimmed = F.btrim("col", F.lit(string.whitespace))
    line_hash = F.unhex(F.md5(ascii_lower(trimmed)))
    return lines.filter(F.length(trimmed) >= min_chars).select(
        *DOCUMENT_KEY, "pos", line_hash.alias("line_hash")
    )


def _remove_lines(drop_positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), drop_positions
        )
        return F.array_join(
            F.transform(keep_positions, lambda position: lines[position]), "\n"
        )

    # Pass the lines as an argument so the text is split once, rather than once per retained line.
    return F.transform(F.array(_split_lines()), join_remaining_lines)[0]


def drop_common_lines(
    documents: DataFrame, min_documents: int = 5, min_chars: int = 40
) -> DataFrame:
    """Deduplicate lines found in at least `min_documents` documents, keeping each in the one with the largest id.

    Comparison ignores surrounding whitespace and ASCII case. Lines shorter than `min_chars` code points are
    always kept. Aggregations and joins use only 128-bit line hashes and positions, not the line text.

    Returns every row with the cleaned `text`, the original `n_lines`, and `n_dropped`. Null or empty text counts
    as one line and is unchanged. Rows with the same id count as one document, and rows with a null id are neither
    counted nor modified. Other columns are preserved unless overwritten by an output column. Long texts are not
    truncated, and empty input returns no rows.
    """
    hashed_lines = store(_hash_lines(documents, min_chars))
    common_lines = (
        hashed_lines.groupBy("line_hash")
        .agg(
            n_rows(),
            F.count_distinct("doc_id").alias("n_documents"),
            F.max("doc_id").alias("keeper"),
        )
        .filter(F.col("n_documents") >= min_documents)
    )
    lines_to_drop = (
        join_skewed(hashed_lines, store(common_lines), ["line_hash"])
        .filter(F.col("doc_id") != F.col("keeper"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("pos").alias("positions"))
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        is_unchanged = match.isNull()
        drop_positions = match["positions"]
        return {
            "text": F.when(is_unchanged, F.col("text")).otherwise(
                _remove_lines(drop_positions)
            ),
            "n_lines": F.size(_split_lines()).cast("long"),
            "n_dropped": F.when(is_unchanged, 0)
            .otherwise(F.size(drop_positions))
            .cast("long"),
        }

    return join_derived_columns(documents, lines_to_drop, build_output_columns)
