"""Soft membership of documents in domains, by naive Bayes over hashed words, in built-in expressions only."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmill.errors import ConfigurationError
from grainmill.llm.corpus import DOCUMENT_KEY, bounded_sample, select_keyed_texts, store

# Together these bound the broadcast weights at about 35 MB.
N_BUCKETS = 1 << 16
MAX_DOMAINS = 64
SMOOTHING = 0.5


def _word_buckets(rows: DataFrame, *kept: Column | str) -> DataFrame:
    """One row per piece of each `text`, with its `pos` and, if it is a word, its `bucket`. Every text has a piece."""
    pieces = rows.select(
        *kept, F.posexplode(F.split(F.coalesce("text", F.lit("")), r"\s+"))
    )
    return pieces.withColumn(
        "bucket", F.when(F.col("col") != "", F.pmod(F.hash("col"), N_BUCKETS))
    ).drop("col")


@dataclass(frozen=True)
class DomainClassifier:
    """The log priors of `domains`, and a table with their `log_probabilities` per word `bucket`.

    A last domain None, if present, stands for all labels that were not asked for.
    """

    domains: list[str | None]
    log_priors: list[float]
    weights: DataFrame

    @classmethod
    def fit(
        cls, labelled: DataFrame, domains: Sequence[str], max_train_rows: int = 20_000
    ) -> "DomainClassifier":
        """Learn from rows of `doc_id`, `text` and `domain`, or from a sample by hash of `max_train_rows` ids.

        Rows without a domain or without words are ignored, and a domain without any example is left out.
        """
        if len(domains) > MAX_DOMAINS:
            raise ConfigurationError(f"at most {MAX_DOMAINS} domains can be mixed")
        sample = bounded_sample(
            labelled.filter(F.col("domain").isNotNull()), ["doc_id"], max_train_rows
        )
        label = F.col("domain").cast("string")
        counts = store(
            _word_buckets(
                sample.filter(F.col("text").rlike(r"\S")),
                F.when(label.isin(*domains), label).alias("domain"),
            )
            .groupBy("domain", "bucket")
            .agg(
                F.count("bucket").alias("n_words"),
                F.count_if(F.col("pos") == 0).alias("n_documents"),
            )
        )
        sizes = {
            name: size
            for name, *size in counts.groupBy("domain")
            .sum("n_words", "n_documents")
            .collect()
        }
        known = [name for name in (*domains, None) if name in sizes]

        def log_probability(name: str | None) -> Column:
            seen = F.sum(
                F.when(
                    F.col("domain").eqNullSafe(F.lit(name)), F.col("n_words")
                ).otherwise(0)
            )
            return F.log((seen + SMOOTHING) / (sizes[name][0] + SMOOTHING * N_BUCKETS))

        log_probabilities = (
            F.array(*map(log_probability, known))
            .cast("array<double>")
            .alias("log_probabilities")
        )
        weights = (
            counts.filter(F.col("bucket").isNotNull())
            .groupBy("bucket")
            .agg(log_probabilities)
        )
        n_documents = sum(size[1] for size in sizes.values())
        return cls(
            known,
            [math.log(sizes[name][1] / n_documents) for name in known],
            store(weights),
        )

    def memberships(self, documents: DataFrame) -> DataFrame:
        """Per document its `n_rows`, the `n_tokens` of its whole text, and its `posteriors` in domain order.

        Words are far from independent, so their evidence is divided by the square root of their number. Short
        and mixed texts thus belong to several domains, and a text without words gets the priors. Each task adds
        up its own words, so one row per document is shuffled.
        """
        numbers = range(len(self.domains))
        sums = F.array(
            *(
                F.coalesce(F.sum(F.col("log_probabilities")[number]), F.lit(0.0))
                for number in numbers
            )
        )
        n_rows = F.count_if(F.col("pos") == 0)
        n_tokens = (F.count("bucket") / n_rows).cast("long")
        totals = (
            _word_buckets(select_keyed_texts(documents), *DOCUMENT_KEY)
            .join(F.broadcast(self.weights), "bucket", "left")
            .groupBy(*DOCUMENT_KEY)
            .agg(n_rows.alias("n_rows"), n_tokens.alias("n_tokens"), sums.alias("sums"))
        )
        damping = F.col("n_rows") * F.sqrt(F.greatest("n_tokens", F.lit(1)))
        joint = F.array(
            *(
                F.col("sums")[number] / damping + self.log_priors[number]
                for number in numbers
            )
        )
        odds = F.transform("joint", lambda value: F.exp(value - F.array_max("joint")))
        posteriors = F.transform(
            "odds",
            lambda value: value / F.aggregate("odds", F.lit(0.0), lambda a, b: a + b),
        )
        return (
            totals.withColumn("joint", joint.cast("array<double>"))
            .withColumn("odds", odds)
            .select(*DOCUMENT_KEY, "n_rows", "n_tokens", posteriors.alias("posteriors"))
        )
