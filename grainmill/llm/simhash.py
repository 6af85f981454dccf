"""Near-duplicate detection using 64-bit SimHash fingerprints and pigeonhole blocking.

If two fingerprints differ in at most d bits and are split into d + 1 blocks, at least one block must match, so only
fingerprints that share a block are bucketed together and compared. Oversized buckets, caused by a large corpus or
many near-duplicates, are split again on the bits that still vary within them. The pigeonhole principle holds at
every level, so bucket sizes are bounded without missing any matching pair.
"""

from functools import partial, reduce
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from grainmill.errors import ConfigurationError
from grainmill.llm.components import connected_components
from grainmill.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    select_unique_documents,
    store,
)
from grainmill.llm.texts import apply_row_udf, apply_text_udf, split_on_whitespace
from grainmill.operators.skew import n_rows, join_skewed

SEED = 42
MAX_BUCKET = 1024


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = split_on_whitespace(text.lower())
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def fingerprint(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute the SimHash as a bigint: the bits set in more than half of the XXH64 hashes of the word shingles.

    A-Z is lowercased. A text shorter than `shingle_words` is a single shingle, and a text without words yields zero.
    """
    return apply_text_udf(
        partial(_fingerprint, shingle_words=shingle_words), "bigint", text
    )


def _block_masks(bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits of `bits` round-robin across `n_blocks` masks."""
    bit_masks = F.expr("transform(sequence(0, 63), bit -> shiftleft(1L, bit))")
    set_bits = F.filter(bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, index: index % n_blocks == block)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), build_mask)


def _split_buckets(bucketed_df: DataFrame) -> DataFrame:
    """Assign each fingerprint to one sub-bucket per mask in `masks`."""
    exploded_df = bucketed_df.select(
        "bucket", "fingerprint", F.explode("masks").alias("mask")
    )
    block = F.col("fingerprint").bitwiseAND(F.col("mask"))
    return exploded_df.select(
        F.xxhash64("bucket", "mask", block).alias("bucket"), "fingerprint"
    )


def _build_candidate_buckets(distinct_df: DataFrame, n_blocks: int) -> DataFrame:
    """Build buckets of at most `MAX_BUCKET` `fingerprints` such that every near-duplicate pair shares a bucket."""
    initial_masks = (
        distinct_df.sparkSession.range(1)
        .select(_block_masks(F.lit(-1), n_blocks))
        .first()[0]
    )
    masks = F.array(*(F.lit(mask).cast("long") for mask in initial_masks))
    bucketed_df = _split_buckets(
        distinct_df.select(
            F.lit(0).alias("bucket"), "fingerprint", masks.alias("masks")
        )
    )
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    small_bucket_dfs = []
    while True:
        sizes_df = store(
            bucketed_df.groupBy("bucket")
            .agg(n_rows(), varying_bits)
            .filter("n_rows > 1")
        )
        small_bucket_dfs.append(
            join_skewed(
                bucketed_df, sizes_df.filter(F.col("n_rows") <= MAX_BUCKET), ["bucket"]
            )
        )
        oversized_df = sizes_df.filter(F.col("n_rows") > MAX_BUCKET)
        if oversized_df.isEmpty():
            break
        oversized_df = oversized_df.select(
            "bucket", "n_rows", _block_masks(F.col("varying"), n_blocks).alias("masks")
        )
        bucketed_df = store(
            _split_buckets(join_skewed(bucketed_df, oversized_df, ["bucket"]))
        )
    return (
        reduce(DataFrame.union, small_bucket_dfs)
        .groupBy("bucket")
        .agg(F.collect_set("fingerprint").alias("fingerprints"))
    )


def _spanning_edges(bucket: list[int], max_distance: int) -> list[tuple[int, int]]:
    """Check Hamming distances within a bucket and link each fingerprint to the smallest in its connected component."""
    fingerprints = np.sort(np.array(bucket, np.int64))
    adjacency = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance
    )
    roots, next_roots = np.arange(len(fingerprints)), adjacency.argmax(axis=1)
    while (next_roots != roots).any():
        roots = next_roots[next_roots]
        next_roots = np.where(adjacency, roots, len(roots)).min(axis=1)
    return [
        (a, b)
        for a, b in zip(
            fingerprints[roots].tolist(), fingerprints.tolist(), strict=True
        )
        if a != b
    ]


def group_fingerprints(distinct_df: DataFrame, max_distance: int = 3) -> DataFrame:
    """Add a connected `component` ID to a materialized DataFrame of distinct `fingerprint` values.

    Two fingerprints are linked if their Hamming distance is at most `max_distance`.
    """
    if not 0 <= max_distance <= MAX_BUCKET.bit_length() - 1:
        raise ConfigurationError(
            f"max_distance must be between 0 and {MAX_BUCKET.bit_length() - 1}"
        )
    find_edges = partial(_spanning_edges, max_distance=max_distance)
    bucket_edges = apply_row_udf(
        find_edges, "array<struct<a: bigint, b: bigint>>", "fingerprints"
    )
    edges_df = _build_candidate_buckets(distinct_df, max_distance + 1).select(
        F.inline(bucket_edges)
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    clustered_df = distinct_df.join(components_df, "fingerprint", "left")
    return clustered_df.withColumn("component", F.coalesce("component", "fingerprint"))


def _rank() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)


def _materialize_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    return store(
        select_keyed_texts(documents).select(
            *DOCUMENT_KEY, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint with its row count (`n_copies`), `first` document by rank and `component`."""
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.count("*").alias("n_copies"), F.min(_rank()).alias("first")
    )
    return group_fingerprints(store(distinct_df), max_distance)


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Transitively group documents whose fingerprints differ in at most `max_distance` bits.

    Returns each row's `doc_id`, `text_hash` and `fingerprint`, the smallest ID in its group as `component_id`, and
    an `is_first` flag marking the group's representative document. Texts without words have fingerprint zero and are
    grouped like any other. Null IDs sort last, so `component_id` is null only if every ID in the group is null;
    ties on ID go to the smaller text hash. Other columns are ignored. Long texts are not truncated, and empty input
    produces an empty result.
    """
    fingerprints_df = _materialize_fingerprints(documents, shingle_words)
    clustered_df = store(_cluster_fingerprints(fingerprints_df, max_distance))
    representatives_df = store(
        clustered_df.groupBy("component").agg(n_rows(), F.min("first").alias("first"))
    )
    lookup_df = join_skewed(
        clustered_df.drop("first"), representatives_df, ["component"]
    ).withColumnRenamed("n_copies", "n_rows")
    return join_skewed(fingerprints_df, store(lookup_df), ["fingerprint"]).select(
        *DOCUMENT_KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (_rank() == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group in `near_duplicate_groups`: the representative, with all its columns."""
    clustered_df = _cluster_fingerprints(
        _materialize_fingerprints(documents, shingle_words), max_distance
    )
    representatives_df = clustered_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    return select_unique_documents(
        documents, representatives_df.select("first.doc_id", "first.text_hash")
    )
