"""Deterministic splits, folds and samples with exact sizes.

Rows are ordered by a seeded hash of their identity columns, so results depend only on the data,
not on row order, file layout or cluster size.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainmill.errors import ConfigurationError
from grainmill.functions.numeric import seeded_hash
from grainmill.layout import Layout
from grainmill.operators.labels import class_counts
from grainmill.operators.lookup import sum_column, join_lookup, materialize_lookup
from grainmill.operators.ordered import add_lookup_row_numbers, add_row_numbers

TEST_FRACTION = 0.2
NUM_FOLDS = 5
SPLIT_SEED = 10
SAMPLE_SIZE = 5
SAMPLE_SEED = 0


def _lot(layout: Layout, seed: int) -> Column:
    """Return a row's pseudorandom sort key. The identity columns break ties on rare hash collisions."""
    return F.struct(
        seeded_hash(seed, *layout.identity).alias("_hash"), *layout.identity
    )


def allocate_train_quotas(
    class_sizes: DataFrame, label: str, test_share: float
) -> DataFrame:
    """Allocate training quotas to classes in proportion to `n_rows`, using the largest remainder method."""
    if not 0 < test_share < 1:
        raise ConfigurationError(
            f"the test share must lie between 0 and 1, got {test_share}"
        )
    class_sizes = materialize_lookup(class_sizes)
    total = sum_column(class_sizes, "n_rows") or 1
    n_train = total - math.ceil(total * Fraction(str(test_share)))
    # The product of two row counts can overflow 64 bits.
    numerator = F.col("n_rows").cast("decimal(18,0)") * F.lit(n_train).cast(
        "decimal(18,0)"
    )
    base_quotas = class_sizes.select(
        label,
        F.call_function("div", numerator, F.lit(total)).alias("_whole"),
        (numerator % total).alias("_rest"),
    )
    ranked = add_lookup_row_numbers(base_quotas, [F.desc("_rest"), label], "_rank")
    n_unallocated = n_train - sum_column(ranked, "_whole")
    return ranked.select(
        label,
        (F.col("_whole") + (F.col("_rank") < n_unallocated).cast("long")).alias(
            "quota"
        ),
    )


def stratified_split(
    df: DataFrame,
    layout: Layout,
    test_share: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add `split` ('train' or 'test') with exact per-class quotas. The input must be cleaned and materialized.

    The full table is never shuffled. Row counts per hash range bucket identify the bucket in which
    each class reaches its quota. Only that bucket is sorted, to find the last training row, whose
    sort key is then used as the cutoff for every row in the class.
    """
    label = layout.label
    class_sizes = materialize_lookup(class_counts(df, label))
    # Using about sqrt(n) buckets of about sqrt(n) rows each keeps both sorts small.
    bucket_bits = sum_column(class_sizes, "n_rows").bit_length() // 2 + 1
    with_sort_key = df.withColumn("_lot", _lot(layout, seed))
    bucketed = with_sort_key.select(
        label, "_lot", F.shiftright("_lot._hash", 64 - bucket_bits).alias("_slice")
    )

    bucket_window = Window.partitionBy(label).orderBy("_slice")
    bucket_counts = (
        bucketed.groupBy(label, "_slice")
        .agg(F.count("*").alias("_size"))
        .withColumn("_before", F.sum("_size").over(bucket_window) - F.col("_size"))
    )
    boundary_buckets = (
        bucket_counts.join(allocate_train_quotas(class_sizes, label, test_share), label)
        .withColumn("_places", F.col("quota") - F.col("_before"))
        .filter(F.col("_places").between(1, F.col("_size")))
        .select(label, "_slice", "_places")
    )
    train_cutoffs = (
        join_lookup(bucketed, boundary_buckets, [label, "_slice"], ["_lot"])
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(label, "_slice").orderBy("_lot")),
        )
        .filter(F.col("_place") == F.col("_places"))
        .select(label, F.col("_lot").alias("_last_lot"))
    )
    split = F.when(F.col("_lot") <= F.col("_last_lot"), "train").otherwise("test")
    with_cutoff = join_lookup(with_sort_key, train_cutoffs, [label], ["_lot"], "left")
    return with_cutoff.select(*df.columns, split.alias("split"))


def stratified_folds(
    df: DataFrame, layout: Layout, n_folds: int = NUM_FOLDS, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a zero-based `fold` such that fold sizes differ by at most one, overall and per class.

    Rows are sorted by class, then by seeded hash, and assigned to folds round-robin.
    """
    if n_folds < 2:
        raise ConfigurationError(
            f"cross-validation needs at least two folds, got {n_folds}"
        )
    hashed = df.withColumn("_hash", seeded_hash(seed, *layout.identity))
    numbered = add_row_numbers(
        hashed, [layout.label, "_hash", *layout.identity], "_place"
    )
    return numbered.select(
        *df.columns, (F.col("_place") % n_folds).cast("int").alias("fold")
    )


def sample(
    df: DataFrame, layout: Layout, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample `size` rows without replacement and number them from 1 as `sample_no`."""
    sampled = df.withColumn("_lot", _lot(layout, seed)).orderBy("_lot").limit(size)
    numbered = add_lookup_row_numbers(sampled, ["_lot"], "_place")
    return numbered.select(
        (F.col("_place") + 1).cast("int").alias("sample_no"), *df.columns
    )
