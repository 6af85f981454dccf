"""Quality filtering with two fixed rules and a decision list learned from labelled documents."""

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmill.llm.corpus import with_derived_columns, labelled_texts
from grainmill.llm.decision_list import Rule, first_matching_rule, learn_rules
from grainmill.llm.texts import apply_text_udf, split_on_whitespace

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each character count field to the ASCII characters it counts.
_CHARACTER_COUNTS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!?",
    "n_stops": b".,;:",
}
_COUNTS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_CHARACTER_COUNTS,
)


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by trigrams that occur more than once in the text."""
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int32, len(trigrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, [True] * 3))


def _compute_text_counts(text: bytes) -> dict[str, int]:
    words = split_on_whitespace(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode(errors="replace")),
        "n_distinct_words": len(set(words)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
    } | {
        name: len(text) - len(text.translate(None, chars))
        for name, chars in _CHARACTER_COUNTS.items()
    }


def _text_counts_column() -> Column:
    return apply_text_udf(
        _compute_text_counts, ", ".join(f"{name} bigint" for name in _COUNTS)
    )


def _fails_base_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _statistics(counts: Column) -> dict[str, Column]:
    """Return the feature columns available to learned rules."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "symbol_share": safe_ratio("n_symbols", "word_chars"),
        "capital_share": safe_ratio("n_capitals", "word_chars"),
        "digit_share": safe_ratio("n_digits", "word_chars"),
        "repeat_word_share": safe_ratio("n_repeat_words", "n_words"),
        "distinct_word_share": safe_ratio("n_distinct_words", "n_words"),
        "duplicate_line_share": safe_ratio("n_dup_lines", "n_lines"),
        "exclamations_per_word": safe_ratio("n_exclamations", "n_words"),
        "stops_per_word": safe_ratio("n_stops", "n_words"),
        "chars_per_word": safe_ratio("word_chars", "n_words"),
        "words_per_line": safe_ratio("n_words", "n_lines"),
        "n_words": counts["n_words"],
    }


@dataclass(frozen=True)
class QualityFilter:
    """Document filter with ordered `rules`, each of which rejects the documents it matches."""

    rules: list[Rule]

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_train_rows: int = 100_000
    ) -> "QualityFilter":
        """Learn rules from (`doc_id`, `quality`) labels, where 0 is low quality and 1 is high quality.

        Rules are fitted on features from a hash-based sample of at most `max_train_rows` labelled documents. Duplicate
        texts count as one example. Null labels are excluded, as are texts that fail the fixed rules, since these never
        reach the learned rules. No rules are learned unless both classes are present.
        """
        features = _statistics(F.col("counts")) | {
            "base_failed": _fails_base_rules(F.col("counts"))
        }
        examples = (
            labelled_texts(documents, labels, "quality", max_train_rows)
            .select(
                (F.col("label") == 0).alias("positive"),
                _text_counts_column().alias("counts"),
            )
            .distinct()
            .select(
                "positive", *(column.alias(name) for name, column in features.items())
            )
        )
        train_pdf = (
            examples.orderBy(F.xxhash64(*examples.columns))
            .limit(max_train_rows)
            .toArrow()
            .to_pandas()
        )
        return cls(
            learn_rules(
                train_pdf[~train_pdf["base_failed"]].drop(columns="base_failed")
            )
        )

    def _verdict(self, counts: Column) -> dict[str, Column]:
        base_failed = _fails_base_rules(counts)
        matched_rule = F.when(
            ~base_failed, first_matching_rule(self.rules, _statistics(counts))
        )
        return {
            "base_failed": base_failed,
            "kept": ~base_failed & matched_rule.isNull(),
            "rule": matched_rule,
        }

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add each row's full-text `BASE_COUNTS`, `base_failed`, `kept`, and any learned `rule` that rejects it.

        The fixed rules reject texts with fewer than `MIN_WORDS` words (including null or empty texts) or with more
        than `MAX_REPEAT_PERCENT` percent of their words in repeated trigrams. If several learned rules match, the first
        is reported. Only `text` is read. Other columns are preserved unless overwritten by an output column. Duplicate
        rows get identical results, and empty input returns no rows.
        """
        return with_derived_columns(
            documents,
            _text_counts_column(),
            lambda counts: {name: counts[name] for name in BASE_COUNTS}
            | self._verdict(counts),
        )

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return the rows that `judge` marks as `kept`, preserving the input schema."""
        return documents.where(self._verdict(_text_counts_column())["kept"])
