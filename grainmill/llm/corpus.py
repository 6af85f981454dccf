"""Helpers for reading and materializing corpus tables, keying documents, and joining results back to them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainmill.functions.barrier import evaluate_once
from grainmill.sources.scratch import materialize
from grainmill.sources.tables import read_parquet

# Composite key that identifies a document in intermediate tables.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Maps a row's result struct to named output columns.
Derivation = Callable[[Column], dict[str, Column]]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `benchmark` or `pages` table."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to the shared scratch directory and let Spark clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and `text`."""
    return documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )


def _temp_column_name(df: DataFrame) -> str:
    return "_" * max(map(len, df.columns)) + "result"


def _expand_struct(df: DataFrame, name: str, derive: Derivation | None) -> DataFrame:
    result = F.col(name)
    columns = (
        derive(result)
        if derive
        else {field: result[field] for field in df.schema[name].dataType.names}
    )
    return df.withColumns(columns).drop(name)


def with_derived_columns(
    df: DataFrame, result: Column, derive: Derivation | None = None
) -> DataFrame:
    """Evaluate `result` once per row and add the columns derived from it, defaulting to its struct fields."""
    temp_name = _temp_column_name(df)
    return _expand_struct(evaluate_once(df, temp_name, result), temp_name, derive)


def join_by_key(documents: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Join documents to `results_df` on `DOCUMENT_KEY`, packing its columns into a struct with an unused name."""
    temp_name = _temp_column_name(documents)
    result = F.col(temp_name)
    join_condition = F.col("doc_id").eqNullSafe(result["doc_id"]) & (
        F.xxhash64("text") == result["text_hash"]
    )
    return documents.join(
        results_df.select(F.struct("*").alias(temp_name)), join_condition, how
    )


def join_derived_columns(
    documents: DataFrame, results_df: DataFrame, derive: Derivation
) -> DataFrame:
    """Left join `results_df` and add columns derived from the matching row, which is null for unmatched documents."""
    joined_df = join_by_key(documents, results_df, "left")
    return _expand_struct(joined_df, joined_df.columns[-1], derive)


def select_unique_documents(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row per document listed in `keys_df`, which must be unique on `DOCUMENT_KEY`.

    Rows are partially deduplicated before the only shuffle.
    """
    # Non-null join keys let the join reuse the window's partitioning, which a null-safe join would not.
    doc_id = F.col("doc_id").cast("long")
    id_columns = [
        doc_id.isNull().alias("unnamed"),
        F.coalesce(doc_id, F.lit(0)).alias("id"),
    ]
    join_keys = keys_df.select(*id_columns, "text_hash")
    packed_df = documents.select(
        *id_columns, F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    ranked_df = packed_df.withColumn(
        "copy", F.row_number().over(Window.partitionBy(join_keys.columns).orderBy("id"))
    )
    return (
        ranked_df.filter("copy = 1").join(join_keys, join_keys.columns).select("row.*")
    )


def bounded_sample(
    df: DataFrame, key_columns: Sequence[str], max_keys: int
) -> DataFrame:
    """Sample the rows of at most `max_keys` distinct keys by hash, so the result is independent of file layout."""
    key_hash = F.pmod(F.xxhash64(F.lit("sample"), *key_columns), F.lit(1 << 62))
    # Prefiltering keeps the final top-k small regardless of the partition count. The fraction is based on distinct
    # keys rather than rows; otherwise a hot key would cause too few keys to be sampled.
    n_keys = df.agg(F.approx_count_distinct(key_hash)).first()[0]
    prefiltered_df = df.filter(
        key_hash <= (1 << 62) * min(1.0, 4 * max_keys / max(n_keys, 1))
    )
    lowest_hashes = (
        prefiltered_df.select(key_hash.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(max_keys)
    )
    return df.filter(key_hash <= F.lit(lowest_hashes.agg(F.max("draw")).first()[0]))


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label_column: str, max_ids: int
) -> DataFrame:
    """Return `doc_id`, `text` and a binary `label` for the documents of at most `max_ids` labelled ids.

    Labels other than 0 and 1, labels with a null id, and ids with conflicting labels are ignored.
    """
    label = F.col(label_column).try_cast("double")
    valid_df = labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sampled_df = bounded_sample(materialize(consistent_df), ["doc_id"], max_ids)
    return documents.select("doc_id", "text").join(F.broadcast(sampled_df), "doc_id")
