"""Licence notice detection using a positional index of each template's rarest required word.

Template words are weighted by their inverse document frequency (IDF) in the scanned corpus. The rarest required
word in each template is its anchor, and each occurrence in a document gives a candidate start position. The
template's postings are then intersected with the document's, relative to that start, and its key phrases verified.
"""

import json
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmill.errors import ConfigurationError
from grainmill.llm.corpus import with_derived_columns
from grainmill.llm.texts import apply_text_udf, normalize_and_tokenize

_NOTICE_TYPE = "struct<start: bigint, template: string, label: string, score: double>"


@dataclass(frozen=True)
class Template:
    """A tokenized licence notice and the word ranges that a document must match exactly."""

    name: str
    label: str
    words: list[bytes]
    key_phrases: list[range]

    @classmethod
    def of(
        cls, name: str, label: str, text: str, key_phrases: Sequence[str] = ()
    ) -> "Template":
        """Build a template from its text. Without `key_phrases`, the entire text must match."""
        words = normalize_and_tokenize(text.encode())
        spans = []
        for phrase in key_phrases or [text]:
            phrase_words = normalize_and_tokenize(phrase.encode())
            start = next(
                (
                    i
                    for i in range(len(words))
                    if phrase_words and words[i : i + len(phrase_words)] == phrase_words
                ),
                None,
            )
            if start is None:
                raise ConfigurationError(
                    f"template '{name}' does not contain the words of '{phrase}'"
                )
            spans.append(range(start, start + len(phrase_words)))
        return cls(name, label, words, spans)


def parse_templates(templates_json: str | None = None) -> list[Template]:
    """Parse templates from a JSON list. Defaults to the bundled opening passages and names of common licences."""
    templates_json = templates_json or resources.files(__package__).joinpath(
        "license_templates.json"
    ).read_text("utf-8")
    return [Template.of(**fields) for fields in json.loads(templates_json)]


class _TemplateIndex:
    """Index of templates keyed by their highest-IDF required word, which every matching document must contain."""

    def __init__(
        self,
        templates: Sequence[Template],
        idf: dict[bytes, float],
        min_score: float,
        drift: int,
    ):
        self.idf = idf
        self.min_score = min_score
        self.drift = drift
        self.entries = defaultdict(list)
        for template in templates:
            candidates = [
                (idf[template.words[offset]], offset)
                for phrase in template.key_phrases
                for offset in phrase
            ]
            _, anchor_offset = max(candidates)
            self.entries[template.words[anchor_offset]].append(
                (template, anchor_offset)
            )

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return a document's word count and the licence notices found in it."""
        words = normalize_and_tokenize(text)
        anchor_words = self.entries.keys() & words
        if not anchor_words:
            return len(words), []
        postings = defaultdict(list)
        for position, word in enumerate(words):
            if word in self.idf:
                postings[word].append(position)

        notices = []
        for word in anchor_words:
            for template, anchor_offset in self.entries[word]:
                for position in postings[word]:
                    start = position - anchor_offset
                    score = self._coverage(template, start, postings)
                    if score >= self.min_score and self._has_key_phrases(
                        template, start, anchor_offset, words
                    ):
                        notices.append(
                            (max(start, 0), template.name, template.label, score)
                        )
        return len(words), sorted(notices)

    def _coverage(
        self, template: Template, start: int, postings: dict[bytes, list[int]]
    ) -> float:
        """Return the IDF-weighted fraction of template words found within `drift` of their expected positions."""
        matched_idf = total_idf = 0.0
        for expected_pos, word in enumerate(template.words, start):
            positions = postings.get(word, ())
            total_idf += self.idf[word]
            if bisect_left(positions, expected_pos - self.drift) < bisect_left(
                positions, expected_pos + self.drift + 1
            ):
                matched_idf += self.idf[word]
        return matched_idf / total_idf

    def _has_key_phrases(
        self, template: Template, start: int, anchor_offset: int, words: list[bytes]
    ) -> bool:
        for phrase in template.key_phrases:
            # Allow no drift for the phrase containing the anchor word, to avoid counting one occurrence repeatedly.
            drift = 0 if anchor_offset in phrase else self.drift
            positions = range(
                max(start + phrase.start - drift, 0), start + phrase.start + drift + 1
            )
            if template.words[phrase.start : phrase.stop] not in (
                words[i : i + len(phrase)] for i in positions
            ):
                return False
        return True


def inverse_document_frequencies(
    documents: DataFrame, vocabulary: set[bytes]
) -> dict[bytes, float]:
    """Compute the smoothed IDF of each vocabulary word over all rows. Collects one count per word to the driver."""
    # Add an empty sentinel token to every document to get the total document count in the same pass.
    doc_terms = apply_text_udf(
        lambda text: [b"", *vocabulary.intersection(normalize_and_tokenize(text))],
        "array<string>",
    )
    counts = dict(
        documents.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word.decode(), 0)))
        for word in vocabulary
    }


def find_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    min_score: float = 0.7,
    drift: int = 4,
) -> DataFrame:
    """Add `n_words`, licence `notices` ordered by start position, their sorted `labels`, and the highest `score`.

    A match requires all of a template's key phrases and IDF-weighted word coverage of at least `min_score`, with each
    word within `drift` words of its expected position. Matching ignores punctuation and ASCII case. All overlapping
    notices are reported, so no tie-breaking is needed. Null or empty text has no notices and scores 0. Each row is
    scanned individually, with or without an id. Other columns are preserved unless overwritten by an output column.
    Long texts are not truncated, and empty input returns no rows.
    """
    templates = parse_templates() if templates is None else templates
    idf = inverse_document_frequencies(
        documents, {word for template in templates for word in template.words}
    )
    scan_result = apply_text_udf(
        _TemplateIndex(templates, idf, min_score, drift).scan,
        f"struct<n: bigint, notices: array<{_NOTICE_TYPE}>>",
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        notices = result["notices"]
        return {
            "n_words": result["n"],
            "notices": notices,
            "labels": F.sort_array(F.array_distinct(notices["label"])),
            "score": F.coalesce(F.array_max(notices["score"]), F.lit(0.0)),
        }

    return with_derived_columns(documents, scan_result, build_output_columns)
