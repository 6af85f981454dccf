"""Exact substring deduplication using seed-and-extend matching.

1. In every window of `min_words` words, the half-window n-gram with the smallest hash is selected as an anchor
   (winnowing). Identical windows select identical anchors, and only about one word in six starts an anchor.
2. Each later occurrence of an anchor is joined to its earliest occurrence. This yields one seed per occurrence
   and avoids an all-pairs join.
3. Seeds are extended word by word in both directions against an excerpt of the source document.
4. A window around a seed that no extension covers differs from the earliest occurrence, but may still match
   another uncovered window. These few windows are joined on a 128-bit hash, so no duplicate is missed.
5. Contiguous matches are merged into maximal duplicate spans.
"""

import re
from dataclasses import dataclass
from itertools import batched
from operator import eq, indexOf

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from grainmill.errors import ConfigurationError
from grainmill.llm.corpus import (
    DOCUMENT_KEY,
    join_derived_columns,
    select_keyed_texts,
    store,
)
from grainmill.llm.texts import apply_text_udf, split_on_whitespace
from grainmill.operators.skew import n_rows, join_skewed

# Source documents are joined to seeds in blocks of this many words, rather than in full.
BLOCK_WORDS = 64

# The base of the rolling hash, and its multiplicative inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)

_SOURCE_KEY = ("source_id", "source_hash")
_MATCH_TYPE = "struct<source_id: bigint, source_hash: bigint, start: int, end: int, source_start: int>"


@dataclass(frozen=True)
class _Matcher:
    """Per-document steps of seed-and-extend matching."""

    window: int

    @property
    def reach(self) -> int:
        """Maximum distance, in words, from the start of a window to its anchor."""
        return self.window // 2

    def anchors(self, text: bytes) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the hashes and positions of the anchors selected by winnowing."""
        words = split_on_whitespace(text)
        if len(words) < self.window:
            return None
        ngram_hashes = _rolling_hashes(words, self.window - self.reach)
        positions = _winnow(ngram_hashes, self.reach + 1)
        return ngram_hashes[positions], positions

    def excerpts(self, text: bytes, blocks: list[dict]) -> list[dict]:
        """Extract the requested blocks, with enough context to cover the windows around their anchors."""
        words = split_on_whitespace(text)
        for block in blocks:
            block_start = block["block"] * BLOCK_WORDS
            block["offset"] = max(0, block_start - self.reach)
            block["excerpt"] = b" ".join(
                words[block["offset"] : block_start + BLOCK_WORDS + self.window - 1]
            )
        return blocks

    def extend(
        self, text: bytes, candidates: list[dict]
    ) -> tuple[list[tuple], list[tuple]]:
        """Extend seeds and return the matches, plus the hash and position of each seeded window left uncovered."""
        words = split_on_whitespace(text)
        n_windows = len(words) - self.window + 1
        seeded = np.zeros(n_windows, bool)
        covered = bytearray(n_windows)
        matches = set()
        for candidate in candidates:
            source_words = split_on_whitespace(candidate["excerpt"])
            offset = candidate["offset"]
            for position, source_position in batched(
                map(int, candidate["seeds"].split()), 2
            ):
                seed_windows = slice(max(0, position - self.reach), position + 1)
                if 0 not in covered[seed_windows]:
                    continue
                seeded[seed_windows] = True
                shift = source_position - offset - position
                start, end = _maximal_common_span(words, source_words, position, shift)
                if (n_covered := end - start - self.window + 1) > 0:
                    covered[start : start + n_covered] = b"\x01" * n_covered
                    matches.add(
                        (
                            candidate["source_id"],
                            candidate["source_hash"],
                            start,
                            end,
                            start + shift + offset,
                        )
                    )
        uncovered_starts = np.flatnonzero(
            seeded & ~np.frombuffer(covered, bool)
        ).tolist()
        return list(matches), [
            (xxh3_128_digest(b" ".join(words[i : i + self.window])), i)
            for i in uncovered_starts
        ]


def _rolling_hashes(words: list[bytes], length: int) -> np.ndarray:
    """Compute a rolling hash over the bytes of each n-gram of `length` words.

    Collisions are harmless: they only add seeds that fail to extend.
    """
    text = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    boundaries = np.flatnonzero(text == ord(" "))
    prefix_sums = (np.full(len(text), _HASH_BASE, np.uint64).cumprod() * text).cumsum()[
        boundaries
    ]
    inverse_powers = np.full(len(text), _HASH_BASE_INVERSE, np.uint64).cumprod()[
        boundaries[:-length]
    ]
    return ((prefix_sums[length:] - prefix_sums[:-length]) * inverse_powers).view(
        np.int64
    )


def _winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window of size `width`.

    Only the upper 32 bits are compared, and ties go to the first position.
    """
    minima = hashes >> 32 << 32 | np.arange(len(hashes))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    selected = np.zeros(len(hashes), bool)
    selected[minima & 0xFFFFFFFF] = True
    return np.flatnonzero(selected).astype(np.int32)


def _maximal_common_span(
    words: list[bytes], source_words: list[bytes], position: int, shift: int
) -> tuple[int, int]:
    """Return the longest span [start, end) around `position` where `words[i]` equals `source_words[i + shift]`."""

    def count_matching_words(start: int, end: int, direction: int) -> int:
        span = words[start:end]
        source_span = source_words[start + shift : end + shift]
        return (
            len(span)
            if span == source_span
            else indexOf(map(eq, span[::direction], source_span[::direction]), False)
        )

    min_start = max(0, -shift)
    max_end = min(len(words), len(source_words) - shift)
    return position - count_matching_words(
        min_start, position, -1
    ), position + count_matching_words(position, max_end, 1)


def _join_earliest(occurrences_df: DataFrame) -> DataFrame:
    """Join each later occurrence of an `anchor` to its earliest occurrence. Expects materialized input."""
    location = F.struct(*DOCUMENT_KEY, "position")
    earliest_df = (
        occurrences_df.groupBy("anchor")
        .agg(n_rows(), F.min(location).alias("earliest"))
        .filter("n_rows > 1")
    )
    return (
        join_skewed(occurrences_df, store(earliest_df), ["anchor"])
        .filter(location != F.col("earliest"))
        .select(*DOCUMENT_KEY, "position", "earliest.*")
        .toDF(*DOCUMENT_KEY, "position", *_SOURCE_KEY, "source_position")
    )


def _find_seeds(texts_df: DataFrame, matcher: _Matcher) -> DataFrame:
    """Return one row per document and source block, with the position pairs of their shared anchors.

    The pairs are serialized as one string, which Python reads many times faster than an Arrow list of numbers.
    """
    anchors = apply_text_udf(
        matcher.anchors, "struct<anchor: array<bigint>, position: array<int>>"
    )
    occurrences_df = (
        texts_df.select(*DOCUMENT_KEY, anchors.alias("anchors"))
        .select(*DOCUMENT_KEY, "anchors.*")
        .select(*DOCUMENT_KEY, F.inline(F.arrays_zip("anchor", "position")))
    )
    pairs = F.sort_array(F.collect_set(F.struct("position", "source_position")))
    serialized_pairs = F.transform(
        pairs, lambda pair: F.concat_ws(" ", pair["position"], pair["source_position"])
    )
    return (
        _join_earliest(store(occurrences_df))
        .groupBy(
            *DOCUMENT_KEY,
            *_SOURCE_KEY,
            F.floor(F.col("source_position") / BLOCK_WORDS).alias("block"),
        )
        .agg(F.array_join(serialized_pairs, " ").alias("seeds"))
    )


def _extend_seeds(
    texts_df: DataFrame, seeds_df: DataFrame, matcher: _Matcher
) -> DataFrame:
    """Return the `matches` and `uncovered` windows for each document that has seeds."""
    requested_blocks_df = (
        seeds_df.groupBy(*_SOURCE_KEY, "block")
        .agg(n_rows())
        .groupBy(*_SOURCE_KEY)
        .agg(F.collect_list(F.struct("block", "n_rows")).alias("blocks"))
    )
    excerpt_schema = (
        "struct<block: bigint, n_rows: bigint, offset: int, excerpt: binary>"
    )
    excerpts = apply_text_udf(
        matcher.excerpts, f"array<{excerpt_schema}>", "text", "blocks"
    )
    excerpts_df = (
        texts_df.toDF(*_SOURCE_KEY, "text")
        .join(requested_blocks_df, list(_SOURCE_KEY))
        .select(*_SOURCE_KEY, F.inline(excerpts))
    )

    candidate = F.struct(*_SOURCE_KEY, "offset", "excerpt", "seeds")
    candidates_df = (
        join_skewed(seeds_df, store(excerpts_df.distinct()), [*_SOURCE_KEY, "block"])
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(candidate)).alias("partners"))
    )
    result_schema = f"struct<matches: array<{_MATCH_TYPE}>, uncovered: array<struct<anchor: binary, position: int>>>"
    extended = apply_text_udf(matcher.extend, result_schema, "text", "partners")
    return (
        texts_df.join(candidates_df, list(DOCUMENT_KEY))
        .select(*DOCUMENT_KEY, extended.alias("extended"))
        .select(*DOCUMENT_KEY, "extended.*")
    )


def _merge_matches(matches_df: DataFrame) -> DataFrame:
    """Merge matches that are contiguous in both texts, and drop those contained in another match."""

    def max_preceding_end(window_spec: Window) -> Column:
        return F.coalesce(
            F.max("end").over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(-1),
        )

    alignment_key = [*DOCUMENT_KEY, *_SOURCE_KEY, "shift"]
    alignment_window = Window.partitionBy(*alignment_key).orderBy("start", "end")
    merged_df = (
        matches_df.distinct()
        .withColumn("shift", F.col("source_start") - F.col("start"))
        .repartition(*DOCUMENT_KEY)
        .withColumn("opens", F.col("start") > max_preceding_end(alignment_window))
        .withColumn("chain", F.count_if("opens").over(alignment_window))
        .groupBy(*alignment_key, "chain")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("source_start").alias("source_start"),
        )
    )
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        "start", F.desc("end"), *_SOURCE_KEY, "source_start"
    )
    flagged_df = merged_df.withColumn(
        "reaches_on", F.col("end") > max_preceding_end(document_window)
    )
    return flagged_df.filter("reaches_on").select(
        *DOCUMENT_KEY, "start", "end", "source_id", "source_start"
    )


def find_repeats(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Find spans of at least `min_words` words that also occur earlier in the same text or in one with a smaller ID.

    Each row maps words [`start`, `end`) of the document identified by `doc_id` and `text_hash` to a match in
    `source_id` beginning at word `source_start`. Together, the spans cover exactly the duplicated windows; they may
    overlap, but none is contained in another. Words are split on ASCII whitespace and compared without normalization.
    """
    if min_words < 1:
        raise ConfigurationError("min_words must be at least 1")
    matcher = _Matcher(min_words)
    texts_df = select_keyed_texts(documents).filter(F.col("doc_id").isNotNull())
    extended_df = store(
        _extend_seeds(texts_df, store(_find_seeds(texts_df, matcher)), matcher)
    )
    window_matches_df = _join_earliest(
        extended_df.select(*DOCUMENT_KEY, F.inline("uncovered"))
    ).select(
        *DOCUMENT_KEY,
        *_SOURCE_KEY,
        F.col("position").alias("start"),
        (F.col("position") + min_words).alias("end"),
        F.col("source_position").alias("source_start"),
    )
    return _merge_matches(
        extended_df.select(*DOCUMENT_KEY, F.inline("matches")).unionByName(
            window_matches_df
        )
    )


def _remove_spans(
    text: bytes, repeats: list[dict] | None
) -> tuple[bytes | None, int, int]:
    if not repeats:
        return None, len(split_on_whitespace(text)), 0
    words = re.findall(rb"\S+\s*", text)
    for span in repeats:
        words[span["start"] : span["end"]] = [b""] * (span["end"] - span["start"])
    return b"".join(words), len(words), words.count(b"")


def remove_repeats(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove the duplicate spans found by `find_repeats`, preserving the whitespace after each remaining word.

    Returns every row with its deduplicated `text`, original word count `n_words`, `n_removed` and `repeats`. Null,
    empty and short texts are unchanged. Duplicate rows count as one document and are not matched against each other.
    Rows with a null ID are neither compared nor modified. If two texts share an ID, the one with the smaller hash is
    treated as earlier. Other columns are preserved unless an output column has the same name. Long texts are not
    truncated, and empty input produces an empty result.
    """
    span = F.struct("start", "end", "source_id", "source_start")
    repeats_df = (
        find_repeats(documents, min_words)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(span)).alias("all"))
    )

    def build_output_columns(matches: Column) -> dict[str, Column]:
        deduped = apply_text_udf(
            _remove_spans,
            "struct<text: binary, n_words: bigint, n_removed: bigint>",
            "text",
            matches["all"],
        )
        return {
            "text": F.coalesce(deduped["text"].cast("string"), "text"),
            "n_words": deduped["n_words"],
            "n_removed": deduped["n_removed"],
            "repeats": F.coalesce(matches["all"], F.array()),
        }

    return join_derived_columns(documents, store(repeats_df), build_output_columns)
