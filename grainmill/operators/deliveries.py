"""Validate landed CSV files, given as one row per line, and match feature rows to their labels.

A delivery consists of a 'features' and a 'targets' file, whose rows match by position only. Files
are processed in blocks of lines, so that a single large file is distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainmill.functions.barrier import evaluate_once
from grainmill.functions.numeric import parse_decimal

# Line numbers are right-shifted by this many bits, giving 65,536 line numbers per block.
BLOCK_BITS = 16
MISSING_CELLS = ("", "NA", "NaN")
MISSING_LABEL = "NA"

_FILE_KEY = ["delivery_id", "file_kind"]
_BLOCK_KEY = [*_FILE_KEY, "block"]


def _is_features_file() -> Column:
    return F.col("file_kind") == "features"


def _content_lines(lines: DataFrame) -> DataFrame:
    """Return the trimmed, non-empty, deduplicated lines of feature and target files."""
    return (
        lines.filter(
            F.col("file_kind").isin("features", "targets")
            & F.col("line_no").isNotNull()
        )
        .select(
            *_FILE_KEY, "line_no", F.btrim("line_text", F.lit(" \r")).alias("line_text")
        )
        .filter(F.col("line_text") != "")
        .distinct()
        .withColumn("block", F.shiftright("line_no", BLOCK_BITS))
    )


def _block_metadata(content: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each block's line offset within its file, along with the file's header metadata.

    `places` holds the 1-based position of each feature's first column, or 0 if the header lacks it.
    `all_places` holds the position of every column named after a feature.
    """
    file_window = Window.partitionBy(*_FILE_KEY).orderBy("block")
    header = F.transform(
        F.split(F.first("first_line").over(file_window), ","), lambda cell: F.trim(cell)
    )
    feature_positions = F.transform(
        "header", lambda name, i: F.when(name.isin(*features), i + 1)
    )
    return (
        content.groupBy(*_BLOCK_KEY)
        .agg(
            F.count("*").alias("n_lines"),
            F.min("line_no").alias("first_line_no"),
            F.min_by("line_text", "line_no").alias("first_line"),
        )
        .withColumn("header", header)
        .select(
            *_BLOCK_KEY,
            (F.sum("n_lines").over(file_window) - F.col("n_lines")).alias(
                "lines_before"
            ),
            F.first("first_line_no").over(file_window).alias("header_line_no"),
            F.size("header").alias("width"),
            F.array(
                *[F.array_position("header", name).cast("int") for name in features]
            ).alias("places"),
            F.array_compact(feature_positions).alias("all_places"),
        )
    )


def _with_cells(content: DataFrame, block_metadata: DataFrame) -> DataFrame:
    """Split feature lines into `cells`, and set `is_ragged` where the cell count differs from the header's."""
    cells = F.when(_is_features_file(), F.split("line_text", ","))
    df = evaluate_once(
        content.join(block_metadata.hint("shuffle_hash"), _BLOCK_KEY), "cells", cells
    )
    return df.withColumn(
        "is_ragged", _is_features_file() & (F.size("cells") != F.col("width"))
    )


def _cell_at(position: Column) -> Column:
    return F.when(~F.col("is_ragged"), F.trim(F.get("cells", position - 1)))


def assemble(lines: DataFrame, features: Sequence[str], label_col: str) -> DataFrame:
    """Return one row per delivery and data row position, with nulls for missing or unparseable values."""
    content = _content_lines(lines)
    numbered = content.withColumn(
        "place", F.row_number().over(Window.partitionBy(*_BLOCK_KEY).orderBy("line_no"))
    )
    partial_rows = (
        _with_cells(numbered, _block_metadata(content, features))
        .filter(F.col("line_no") > F.col("header_line_no"))
        .select(
            "delivery_id",
            (F.col("lines_before") + F.col("place") - 1).alias("row_no"),
            *[
                _cell_at(F.col("places")[i]).alias(name)
                for i, name in enumerate(features)
            ],
            F.when(
                ~_is_features_file() & (F.col("line_text") != MISSING_LABEL),
                F.col("line_text"),
            ).alias(label_col),
        )
        .withColumns({name: parse_decimal(F.col(name)) for name in features})
    )
    return partial_rows.groupBy("delivery_id", "row_no").agg(
        *[F.max(name).alias(name) for name in (*features, label_col)]
    )


def validate_lines(lines: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return validation results for every content line. Only invalid lines keep their `line_text`."""
    content = _content_lines(lines)
    is_data = F.col("line_no") > F.col("header_line_no")
    feature_cells = F.transform(
        "all_places", lambda position: F.when(is_data, _cell_at(position))
    )
    missing_cells = F.filter("checked", lambda cell: cell.isin(*MISSING_CELLS))
    bad_cells = F.filter(
        "checked",
        lambda cell: ~cell.isin(*MISSING_CELLS) & parse_decimal(cell).isNull(),
    )
    validation_results = (
        _with_cells(content, _block_metadata(content, features))
        .withColumn("checked", feature_cells)
        .select(
            *_FILE_KEY,
            "line_no",
            "line_text",
            is_data.alias("is_data"),
            "is_ragged",
            (len(features) - F.size(F.array_remove("places", 0))).alias(
                "missing_columns"
            ),
            F.size(missing_cells).alias("missing_cells"),
            F.size(bad_cells).alias("bad_cells"),
        )
    )
    is_invalid = F.col("is_ragged") | (F.col("bad_cells") > 0)
    return validation_results.withColumn(
        "line_text", F.when(is_invalid, F.col("line_text"))
    )


def select_invalid_lines(validation_results: DataFrame) -> DataFrame:
    """Select ragged rows and rows with unparseable cells for quarantine."""
    error_type = F.when(F.col("is_ragged"), "ragged_row").otherwise("bad_cells")
    invalid_lines = validation_results.filter(F.col("line_text").isNotNull())
    return invalid_lines.select(
        "delivery_id", "line_no", error_type.alias("fault"), "line_text"
    )


def summarize_deliveries(
    lines: DataFrame, validation_results: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Aggregate validation results per delivery, including deliveries without any content."""
    totals = validation_results.groupBy("delivery_id").agg(
        F.count_if(F.col("is_data") & _is_features_file()).alias("feature_rows"),
        F.count_if(F.col("is_data") & ~_is_features_file()).alias("target_rows"),
        F.max(F.when(_is_features_file(), F.col("missing_columns"))).alias(
            "missing_columns"
        ),
        F.count_if("is_ragged").alias("ragged_rows"),
        F.sum("missing_cells").alias("missing_cells"),
        F.sum("bad_cells").alias("bad_cells"),
    )
    row_counts_match = (F.col("feature_rows") == F.col("target_rows")) & (
        F.col("feature_rows") > 0
    )
    error_count = F.col("missing_columns") + F.col("ragged_rows") + F.col("bad_cells")
    return (
        lines.select("delivery_id")
        .distinct()
        .join(totals, "delivery_id", "left")
        .fillna({"missing_columns": len(features)})
        .fillna(0)
        .withColumn("is_valid", row_counts_match & (error_count == 0))
    )
