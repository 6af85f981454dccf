"""Judging URLs by block and allow rules, and by a classifier where no rule fits.

Parsing, rules, features, gradients and scores are all built-in expressions: judging is one pass without a shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmill.errors import ConfigurationError
from grainmill.llm.corpus import bounded_sample, store
from grainmill.llm.sparse_logistic import SparseLogistic, fit_sparse_logistic
from grainmill.llm.texts import ascii_lower

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
EXAMPLES_PER_TASK = 5_000


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and its subdomains, on the paths that start with `path`."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, line: str) -> "UrlRule":
        """Read a rule such as 'block example.com/ads/'."""
        verdict, _, target = line.strip().partition(" ")
        host, slash, rest = target.strip().partition("/")
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ConfigurationError(
                f"a URL rule is 'allow' or 'block', a space, and a host with a path: '{line}'"
            )
        return cls(verdict, host.encode().lower().decode(), slash + rest)

    def fits(self, host: Column, path: Column) -> Column:
        """Whether the rule applies."""
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(
            self.path
        )


def split_urls(pages: DataFrame) -> DataFrame:
    """Add the `host`, with A-Z lower-cased, and the `path` of each `url`. Both are empty if it has no '://'."""
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", part)
        for part in (1, 2)
    )
    return pages.withColumns({"host": ascii_lower(host), "path": path})


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add `host`, `path`, the longest fitting `rule` and its `verdict`; of equally long rules one that blocks."""
    ordered = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    )
    host, path = F.col("host"), F.col("path")
    outcomes = [
        F.when(rule.fits(host, path), F.lit([rule.host + rule.path, rule.verdict]))
        for rule in ordered
    ]
    outcome = F.coalesce(*outcomes, F.lit(None).cast("array<string>"))
    return split_urls(pages).withColumns({"rule": outcome[0], "verdict": outcome[1]})


def _ngram_buckets(n_buckets: int) -> Column:
    """The distinct buckets of the character n-grams of `host` and `path`, with marks at their ends."""

    def of(part: str, length: int) -> Column:
        # A lookahead yields overlapping n-grams in linear time, which cutting substrings would not.
        grams = F.regexp_extract_all(
            F.concat(F.lit("^"), part, F.lit("$")), F.lit(f"(?s)(?=(.{{{length}}}))")
        )
        return F.transform(
            grams, lambda gram: F.pmod(F.hash(F.lit(part), gram), n_buckets)
        )

    return F.array_distinct(
        F.concat(
            *(of(part, length) for part in ("host", "path") for length in NGRAM_LENGTHS)
        )
    )


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression on the n-gram buckets that a URL has, scaled to unit length."""

    model: SparseLogistic

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_train_rows: int = 20_000,
        n_buckets: int = 1 << 14,
        penalty: float = 0.1,
    ) -> "UrlClassifier":
        """Learn from rows of `url` and `verdict`, or from a sample by hash of `max_train_rows` distinct ones.

        Rows with another verdict than 'allow' or 'block' are ignored. A table that lacks one of the two teaches
        nothing about the difference, and gives a classifier that allows everything.
        """
        usable = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
            "url", "verdict"
        )
        sample = bounded_sample(usable, usable.columns, max_train_rows).distinct()
        label = (F.col("verdict") == BLOCK).cast("int").alias("label")
        examples = store(
            split_urls(sample).select(label, _ngram_buckets(n_buckets).alias("buckets"))
        )
        n_all, n_blocked = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if not 0 < n_blocked < n_all:
            return cls(SparseLogistic([0.0], -math.inf))
        return cls(
            fit_sparse_logistic(
                examples.coalesce(math.ceil(n_all / EXAMPLES_PER_TASK)),
                n_buckets,
                penalty,
            )
        )

    def block_probability(self) -> Column:
        """The chance that the URL with a row's `host` and `path` should be blocked."""
        return self.model.probability(_ngram_buckets(len(self.model.weights)))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], classifier: UrlClassifier
) -> DataFrame:
    """Add each `url`'s `host`, `path`, fitting `rule`, blocking `score` and `verdict`.

    A rule's verdict stands; without one, a score above one half blocks. A null or malformed URL has an empty host
    and path and is scored as such. Every row is judged by its own whole URL, so repeated rows agree. Other columns
    pass through, unless a result column has their name. An empty table gives an empty result.
    """
    scored = apply_rules(pages, rules).withColumn(
        "score", classifier.block_probability()
    )
    return scored.withColumn(
        "verdict",
        F.coalesce("verdict", F.when(F.col("score") > 0.5, BLOCK).otherwise(ALLOW)),
    )
