"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Each stage consumes the previous stage's output and is checkpointed to Parquet before the next one starts, so losing
an executor never requires recomputing more than one stage.

All stages process texts without truncation, treat null text as empty, pass extra columns through, and return empty
output for empty input. Duplicate rows get identical results, except that the SimHash stage keeps only one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.llm.corpus import read_corpus_table, store
from grainmill.llm.decontamination import drop_contaminated
from grainmill.llm.jobs import build_domain_mixture
from grainmill.llm.line_dedup import drop_common_lines
from grainmill.llm.quality import QualityFilter
from grainmill.llm.simhash import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned quality rules, including those with null or empty text."""
    return QualityFilter.fit(docs, read_corpus_table(spark, sf_dir, "labels")).keep(
        docs
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute `n_chars` for modified texts. No rows are dropped."""
    cleaned_df = drop_common_lines(
        docs.select("doc_id", "text", F.expr("struct(* EXCEPT (text)) AS others"))
    )
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("others.n_chars")
    )
    updated_columns = {"text": F.col("text"), "n_chars": n_chars}
    return cleaned_df.select(
        *(
            updated_columns.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target token weight of each predicted language.

    Adds `rate` and `copy_no`, overwriting any existing columns with those names.
    """
    return build_domain_mixture(docs).resample(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, returning its columns plus `rate` and `copy_no`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
