"""Remove incomplete and duplicate rows from a feature table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmill.functions.numeric import all_finite
from grainmill.layout import Layout


def is_complete(layout: Layout) -> Column:
    """True for rows with a label and only finite features."""
    return all_finite(layout.features) & F.col(layout.label).isNotNull()


def clean(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Drop incomplete rows and deduplicate on features and label, recording each group's size in `copies`.

    The row with the lowest key is kept. Duplicates are partially aggregated before the shuffle, so
    a very large group costs no more than a small one.
    """
    groups = raw_df.filter(is_complete(layout)).groupBy(*layout.features, layout.label)
    group_size = F.count("*").alias("copies")
    if not layout.keys:
        return groups.agg(group_size)

    key = F.struct(*layout.keys) if len(layout.keys) > 1 else F.col(layout.keys[0])
    # Grouping normalizes -0.0 to 0.0, so preserve the retained row's signed zeros separately.
    signed_zeros = [
        F.min_by(F.when(F.col(name) == 0, F.col(name)), key) for name in layout.features
    ]
    return groups.agg(
        *[F.min_by(name, key).alias(name) for name in layout.keys],
        F.array(*signed_zeros).alias("_zeros"),
        group_size,
    ).select(
        *layout.keys,
        *[
            F.coalesce(F.col("_zeros")[i], F.col(name)).alias(name)
            for i, name in enumerate(layout.features)
        ],
        layout.label,
        "copies",
    )


def audit(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Return a single-row summary that counts every raw row as incomplete, duplicate or clean."""
    is_complete_row = is_complete(layout)
    # Null out the values of incomplete rows so they collapse into three groups before the shuffle.
    groups = raw_df.groupBy(
        (~all_finite(layout.features)).alias("_no_feature"),
        F.col(layout.label).isNull().alias("_no_label"),
        *[
            F.when(is_complete_row, F.col(name)).alias(name)
            for name in (*layout.features, layout.label)
        ],
    ).agg(F.count("*").alias("_size"))
    group_size = F.col("_size")
    is_incomplete = F.col("_no_feature") | F.col("_no_label")

    def sum_if(condition: Column, row_count: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, row_count)), F.lit(0))

    return groups.agg(
        sum_if(F.lit(True), group_size).alias("raw_rows"),
        sum_if(F.col("_no_feature"), group_size).alias("missing_feature_rows"),
        sum_if(F.col("_no_label"), group_size).alias("missing_label_rows"),
        sum_if(is_incomplete, group_size).alias("incomplete_rows"),
        sum_if(~is_incomplete, group_size - 1).alias("duplicate_rows"),
        F.count_if(~is_incomplete).alias("clean_rows"),
    )
