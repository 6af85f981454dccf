"""Job entry points, one per operator. Each processes a full table in a data directory and returns per-row results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.errors import ConfigurationError
from grainmill.llm.corpus import read_corpus_table
from grainmill.llm.decontamination import build_index, search_index
from grainmill.llm.domains import DomainClassifier
from grainmill.llm.language import LanguageIdentifier
from grainmill.llm.licenses import find_licenses, parse_templates
from grainmill.llm.line_dedup import drop_common_lines
from grainmill.llm.mixing import Mixture, fit_mixture
from grainmill.llm.quality import BASE_COUNTS, QualityFilter
from grainmill.llm.simhash import near_duplicate_groups
from grainmill.llm.substring_dedup import remove_repeats
from grainmill.llm.toxicity import ToxicityModel
from grainmill.llm.url_filter import UrlClassifier, UrlRule, apply_rules, classify_urls
from grainmill.sources import files
from grainmill.sources.tables import read_parquet

BASE_LICENSE_TEMPLATES = ("mit-mention", "apache-2-mention", "cc-by-nc-mention")
URL_RULES = (
    "block net/",
    "allow example.net/en/",
    "block example.com/de/",
    "allow org/fr/",
)
LANGUAGE_WEIGHTS = ("en=0.4", "de=0.2", "fr=0.2", "es=0.2")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def dedup_lines(
    spark: SparkSession, data_dir: str, min_documents: int = 5, min_chars: int = 40
) -> DataFrame:
    """Deduplicate long lines shared by many documents. Return per-document counts and a hash of the cleaned text."""
    cleaned = drop_common_lines(
        read_corpus_table(spark, data_dir, "documents"), min_documents, min_chars
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def dedup_substrings(
    spark: SparkSession, data_dir: str, min_words: int = 20
) -> DataFrame:
    """Remove passages that duplicate earlier text. Return per-document counts and a hash of the cleaned text.

    Whitespace is normalized to single spaces before hashing, so the hash does not depend on formatting.
    """
    cleaned = remove_repeats(read_corpus_table(spark, data_dir, "documents"), min_words)
    digest = F.sha2(
        F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")),
        256,
    )
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def scan_licenses(
    spark: SparkSession, data_dir: str, templates_path: str | None = None
) -> DataFrame:
    """Label each document with the licences it mentions or quotes.

    Exact mentions of the base licences (MIT, Apache 2 and CC BY-NC) are also reported with a count and positions.
    `templates_path` points to a JSON file to use instead of the bundled templates.
    """
    templates = parse_templates(
        templates_path and files.read_text(spark, templates_path, "licence templates")
    )
    base_notices = F.filter(
        "notices", lambda notice: notice["template"].isin(*BASE_LICENSE_TEMPLATES)
    )
    return find_licenses(
        read_corpus_table(spark, data_dir, "documents"), templates
    ).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["start"]).alias("first_word"),
        F.array_max(base_notices["start"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_notices["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def score_toxicity(
    spark: SparkSession, data_dir: str, max_train_rows: int = 100_000
) -> DataFrame:
    """Score every document for toxicity, holding out the labels of 20% of ids for testing.

    The classifier is fitted on at most `max_train_rows` of the remaining labelled documents.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    model = ToxicityModel.fit(
        documents,
        read_corpus_table(spark, data_dir, "labels").filter(~is_held_out),
        max_train_rows,
    )
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join("cues", ",").alias("cues"),
    )


def find_contamination(
    spark: SparkSession, data_dir: str, window: int = 10, slop: int = 2
) -> DataFrame:
    """Return each document's count of words that overlap the benchmark and a hash of the matched item ids.

    Inexact matches, which allow up to `slop` intervening words, are counted separately as `n_near_matches`.
    """
    index = build_index(read_corpus_table(spark, data_dir, "documents"))
    return (
        search_index(
            index, read_corpus_table(spark, data_dir, "benchmark"), window, slop
        )
        .per_document()
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("item_ids").cast("long").alias("n_items"),
            F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
            F.size(F.filter("matches", lambda match: ~match["exact"]))
            .cast("long")
            .alias("n_near_matches"),
        )
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 25% of ids from training for testing."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    predictions = LanguageIdentifier.fit(documents.filter(~is_held_out)).predict(
        documents
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def filter_urls(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[str] = URL_RULES,
    labelled_path: str | None = None,
    max_train_rows: int = 20_000,
) -> DataFrame:
    """Allow or block each page using the longest matching URL rule, falling back to a classifier.

    The classifier is trained on at most `max_train_rows` rows of the (`url`, `verdict`) Parquet table at
    `labelled_path`. If no path is given, it is trained on pages labelled by the rules and generalizes to similar URLs.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    parsed_rules = [UrlRule.parse(rule) for rule in rules]
    labelled = (
        read_parquet(spark, labelled_path)
        if labelled_path
        else apply_rules(pages, parsed_rules)
    )
    classified_pages = classify_urls(
        pages, parsed_rules, UrlClassifier.fit(labelled, max_train_rows)
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )


def build_domain_mixture(
    documents: DataFrame,
    domain_column: str = "lang",
    weights: Sequence[str] = LANGUAGE_WEIGHTS,
    token_share: float = 1.0,
    max_rate: float = 4.0,
    max_train_rows: int = 20_000,
) -> Mixture:
    """Train a domain classifier on documents labelled in `domain_column`, then fit sampling rates for all documents."""
    try:
        target_weights = {
            domain: float(weight)
            for domain, weight in (pair.rsplit("=", 1) for pair in weights)
        }
    except ValueError as exc:
        raise ConfigurationError(f"weights are written like 'en=0.4': {exc}") from exc
    labelled = documents.select("doc_id", "text", F.col(domain_column).alias("domain"))
    classifier = DomainClassifier.fit(labelled, list(target_weights), max_train_rows)
    return fit_mixture(documents, classifier, target_weights, token_share, max_rate)


def mix_domains(
    spark: SparkSession,
    data_dir: str,
    domain_column: str = "lang",
    weights: Sequence[str] = LANGUAGE_WEIGHTS,
    token_share: float = 1.0,
    max_rate: float = 4.0,
    max_train_rows: int = 20_000,
) -> DataFrame:
    """Compute per-document sampling rates and copy counts to match each domain's target share of tokens.

    Domains are predicted from the text by a classifier fitted on at most `max_train_rows` labelled documents.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    rates = build_domain_mixture(
        documents, domain_column, weights, token_share, max_rate, max_train_rows
    ).rates
    max_posterior = F.array_max("posteriors").alias("posterior")
    return rates.select(
        "doc_id", "n_tokens", "domain", max_posterior, "rate", "n_copies"
    )


def judge_quality(
    spark: SparkSession, data_dir: str, max_train_rows: int = 100_000
) -> DataFrame:
    """Evaluate each document against fixed and learned quality rules, reporting any learned rule that rejects it.

    The rules are learned from at most `max_train_rows` labelled documents.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    quality_filter = QualityFilter.fit(
        documents, read_corpus_table(spark, data_dir, "labels"), max_train_rows
    )
    return quality_filter.judge(documents).select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "rule"
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )
