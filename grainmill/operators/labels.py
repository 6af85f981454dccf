"""Integer encoding of class labels. The label index is a DataFrame, so it supports any cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainmill.errors import UnusableDataError
from grainmill.layout import Layout
from grainmill.operators.lookup import sum_column, join_lookup
from grainmill.operators.ordered import add_lookup_row_numbers


def build_label_index(df: DataFrame, label_col: str) -> DataFrame:
    """Return the distinct non-null labels with a zero-based `label_code` assigned in code point order."""
    distinct_labels = (
        df.select(label_col).filter(F.col(label_col).isNotNull()).distinct()
    )
    indexed = add_lookup_row_numbers(distinct_labels, [label_col], "label_code")
    return indexed.withColumn("label_code", F.col("label_code").cast("int"))


def encode(df: DataFrame, label_index: DataFrame, layout: Layout) -> DataFrame:
    """Add `label_code`, which is null for labels missing from the index."""
    return join_lookup(df, label_index, [layout.label], layout.identity, "left")


def decode(
    df: DataFrame, label_index: DataFrame, layout: Layout, output_col: str
) -> DataFrame:
    """Map `label_code` back to its label and add it as `output_col`."""
    label_lookup = label_index.select(
        "label_code", F.col(layout.label).alias(output_col)
    )
    return join_lookup(
        df, label_lookup, ["label_code"], layout.keys or layout.features, "left"
    )


def get_binary_classes(df: DataFrame, label_col: str) -> tuple[str, str]:
    """Return the (negative, positive) classes in code point order. Raises unless there are exactly two."""
    classes = [
        row[0] for row in df.select(label_col).distinct().orderBy(label_col).take(3)
    ]
    if len(classes) != 2:
        raise UnusableDataError(
            f"training needs exactly two classes; the first ones found are {classes}"
        )
    return classes[0], classes[1]


def class_counts(df: DataFrame, label_col: str) -> DataFrame:
    """Count the rows in each class."""
    return (
        df.filter(F.col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(F.count("*").alias("n_rows"))
    )


def class_distribution(df: DataFrame, label_col: str, key_col: str) -> DataFrame:
    """Return each class's row count, share of labelled rows, and index in first-seen and sorted order."""
    first_key_col = f"first_{key_col}"
    classes = (
        df.filter(F.col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(F.count("*").alias("n_rows"), F.min(key_col).alias(first_key_col))
    )
    classes = add_lookup_row_numbers(classes, [first_key_col], "seen_position")
    classes = add_lookup_row_numbers(classes, [label_col], "sorted_position")
    labelled_count = sum_column(classes, "n_rows")
    return classes.select(
        label_col,
        "n_rows",
        (F.col("n_rows") / labelled_count).alias("share"),
        first_key_col,
        F.col("seen_position").cast("int"),
        F.col("sorted_position").cast("int"),
    )
