"""Detect benchmark contamination in training documents using a positional inverted index.

The index is partitioned by document into shards of about `SHARD_WORDS` words, so even the most frequent term's
posting list fits in a single task. Each phrase is routed only to the shards that contain its rarest term.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from grainmill.errors import ConfigurationError
from grainmill.functions.barrier import evaluate_once
from grainmill.llm.corpus import DOCUMENT_KEY, join_by_key, select_keyed_texts, store
from grainmill.llm.texts import apply_text_udf, normalize_and_tokenize, utf8

SHARD_WORDS = 1_000_000
MAX_BROADCAST_BYTES = 32 << 20

# Tokens are never empty, so the empty term is reserved for the row listing a shard's documents and start offsets.
_DIRECTORY_TERM = b""
_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "text_hash": pa.int64(), "n_words": pa.int64()}
)
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.binary(),
        "n_postings": pa.int32(),
        "postings": pa.list_(pa.int32()),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)
_MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.string(),
        "exact": pa.bool_(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


def _build_shard_index(
    shard: int, documents: list[tuple], doc_tokens: list[pa.Array]
) -> Iterator[pa.RecordBatch]:
    """Yield the directory row and the term rows for one shard."""
    doc_offsets = np.cumsum([0, *map(len, doc_tokens)], dtype=np.int32)
    yield pa.record_batch(
        [[shard], [_DIRECTORY_TERM], [len(doc_offsets)], [doc_offsets], [documents]],
        _INDEX_SCHEMA,
    )

    encoded = pa.concat_arrays(doc_tokens).dictionary_encode()
    terms = encoded.dictionary
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions_by_term = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(
        np.int32
    )
    counts = np.bincount(term_ids).astype(np.int32)
    postings = pa.ListArray.from_arrays(
        np.concatenate([[0], counts.cumsum()]), positions_by_term
    )
    null_documents = pa.nulls(len(terms), pa.list_(_DOCUMENT_TYPE))
    yield pa.record_batch(
        [np.full(len(terms), shard), terms, counts, postings, null_documents],
        _INDEX_SCHEMA,
    )


def _index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    documents, doc_tokens, shard_size = [], [], 0
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            row_id, doc_id, text_hash, text = (cell.as_py() for cell in row)
            doc_tokens.append(pa.array(normalize_and_tokenize(text), pa.binary()))
            documents.append((doc_id, text_hash, len(doc_tokens[-1])))
            shard_size += max(len(doc_tokens[-1]), 10)
            if shard_size >= SHARD_WORDS:
                yield from _build_shard_index(row_id, documents, doc_tokens)
                documents, doc_tokens, shard_size = [], [], 0
    if documents:
        yield from _build_shard_index(row_id, documents, doc_tokens)


def build_index(documents: DataFrame) -> DataFrame:
    """Build an inverted index of sorted `postings` per `shard` and `term`, without a shuffle.

    Save the result as a table to search multiple benchmarks without rescanning the texts.
    """
    keyed_df = select_keyed_texts(documents).select(
        F.monotonically_increasing_id().alias("row"),
        *DOCUMENT_KEY,
        utf8("text").alias("text"),
    )
    return keyed_df.mapInArrow(_index_partition, from_arrow_schema(_INDEX_SCHEMA))


def _intersect_postings(
    posting_lists: list[np.ndarray], slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last positions of in-order phrase matches with at most `slop` intervening words.

    Each posting list is padded with sentinel positions far before and after the shard to keep searches in bounds.
    """
    rarest_idx, *other_indices = sorted(
        range(len(posting_lists)), key=lambda i: len(posting_lists[i])
    )
    candidates = posting_lists[rarest_idx][1:-1]
    for i in other_indices:
        lower_bound = candidates + (i - rarest_idx - slop)
        candidates = candidates[
            posting_lists[i][posting_lists[i].searchsorted(lower_bound)]
            <= lower_bound + 2 * slop
        ]
        if not len(candidates):
            return candidates, candidates
    first = last = candidates
    for postings in reversed(posting_lists[:rarest_idx]):
        first = postings.take(postings.searchsorted(first) - 1, mode="clip")
    for postings in posting_lists[rarest_idx + 1 :]:
        last = postings.take(postings.searchsorted(last, "right"), mode="clip")
    within_slop = last - first < len(posting_lists) + slop
    return first[within_slop], last[within_slop]


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _search_shard(phrases: pa.Table, shard: pa.Table, slop: int) -> pa.Table:
    if not phrases.num_rows:
        return _MATCHES_SCHEMA.empty_table()
    terms = shard["term"].to_pylist()
    padded = (
        np.concatenate([[-(1 << 40)], postings.values.to_numpy(), [1 << 40]])
        for postings in shard["postings"]
    )
    term_postings = dict(zip(terms, padded, strict=True))
    offsets = term_postings[_DIRECTORY_TERM][1:-1]
    documents = shard["documents"][terms.index(_DIRECTORY_TERM)].as_py()

    spans_by_key = defaultdict(list)
    for item_id, phrase in zip(
        phrases["item_id"].to_pylist(), phrases["phrase"].to_pylist(), strict=True
    ):
        tokens = phrase.split()
        if not all(token in term_postings for token in tokens):
            continue
        for first, last in zip(
            *_intersect_postings([term_postings[token] for token in tokens], slop),
            strict=True,
        ):
            doc_idx = offsets.searchsorted(first, "right") - 1
            if last < offsets[doc_idx + 1]:
                start, end = int(first - offsets[doc_idx]), int(
                    last + 1 - offsets[doc_idx]
                )
                spans_by_key[doc_idx, item_id, end - start == len(tokens)].append(
                    (start, end)
                )

    matches = [
        documents[doc_idx]
        | {"item_id": item_id, "exact": is_exact, "start": start, "end": end}
        for (doc_idx, item_id, is_exact), spans in spans_by_key.items()
        for start, end in _merge_spans(spans)
    ]
    return pa.Table.from_pylist(matches, _MATCHES_SCHEMA)


def _phrase_terms(benchmark: DataFrame, window: int) -> DataFrame:
    """Split benchmark items into n-grams of `window` words and explode them to (`item_id`, `phrase`, `term`) rows."""

    def extract_ngrams(text: bytes) -> list[tuple[bytes, list[bytes]]]:
        tokens = normalize_and_tokenize(text)
        starts = range(max(len(tokens) - window, 0) + 1) if tokens else ()
        return [
            (b" ".join(tokens[start : start + window]), tokens[start : start + window])
            for start in starts
        ]

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    ngrams = evaluate_once(
        items,
        "windows",
        apply_text_udf(
            extract_ngrams, "array<struct<phrase: binary, terms: array<binary>>>"
        ),
    )
    return ngrams.select("item_id", F.inline("windows")).select(
        "item_id", "phrase", F.explode("terms").alias("term")
    )


def _words_covered(matches: Column) -> Column:
    """Count the words in the union of the match spans, which must be sorted by start position."""

    def add_span(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["end"])
        n_words = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(n_words.alias("words"), end.alias("end"))

    return F.aggregate(
        matches,
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end")),
        add_span,
    )["words"]


@dataclass(frozen=True)
class Overlap:
    """Results of searching an index for benchmark text.

    `documents` contains the `doc_id`, `text_hash` and `n_words` of every indexed row. `matches` has one row per
    word span [`start`, `end`) in a document, formed by merging overlapping phrase matches for one `item_id`.
    `exact` distinguishes verbatim matches from proximity matches with intervening words.
    """

    documents: DataFrame
    matches: DataFrame

    def per_document(self) -> DataFrame:
        """Return each indexed row with all `matches`, plus the word count (`n_hit`) and sorted `item_ids` of exact ones."""
        match = F.struct("start", "end", "item_id", "exact")
        key = F.struct(*DOCUMENT_KEY).alias("key")
        matches_by_doc = self.matches.groupBy(key).agg(
            F.sort_array(F.collect_set(match)).alias("matches")
        )
        matches = F.coalesce("matches", F.array())
        exact_matches = F.filter(matches, lambda x: x["exact"])
        return (
            self.documents.select(key, "n_words")
            .join(matches_by_doc, "key", "left")
            .select(
                "key.doc_id",
                "n_words",
                _words_covered(exact_matches).alias("n_hit"),
                F.sort_array(
                    F.array_distinct(F.array_compact(exact_matches["item_id"]))
                ).alias("item_ids"),
                matches.alias("matches"),
            )
        )


def search_index(
    index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> Overlap:
    """Search the index for every n-gram of `window` words in the benchmark's (`item_id`, `text`) rows.

    An item shorter than `window` is a single phrase, and an item with no words is skipped. A proximity match allows
    up to `slop` intervening words. Matching ignores punctuation and ASCII case. Duplicate items count once; an item
    with a null id still matches but is omitted from `item_ids`. Documents with a null id are searched normally.
    Duplicate rows get the same result, and null text is treated as empty. Other columns are ignored. Long texts are
    not truncated, and an empty corpus or benchmark produces no matches.
    """
    if window < 1 or slop < 0:
        raise ConfigurationError("window must be at least 1, and slop at least 0")
    phrase_terms = store(_phrase_terms(benchmark, window))
    directory_term_df = index.sparkSession.range(1).select(
        F.lit(_DIRECTORY_TERM).alias("term")
    )
    vocabulary = store(phrase_terms.select("term").distinct().union(directory_term_df))
    can_broadcast = (
        vocabulary.agg(F.sum(F.length("term") + 32)).first()[0] <= MAX_BROADCAST_BYTES
    )
    if not can_broadcast:
        # A retried task may produce different shard boundaries, so materialize the index before shuffling it.
        index = store(index)
    postings = store(
        index.join(
            F.broadcast(vocabulary) if can_broadcast else vocabulary,
            "term",
            "left_semi",
        )
    )

    frequencies = store(
        postings.groupBy("term").agg(F.sum("n_postings").alias("frequency"))
    )
    rarest_terms = (
        phrase_terms.join(
            F.broadcast(frequencies) if can_broadcast else frequencies, "term", "left"
        )
        .groupBy("item_id", "phrase")
        .agg(
            F.min(F.struct(F.coalesce("frequency", F.lit(0)), "term"))["term"].alias(
                "term"
            )
        )
    )
    shard_queries = (
        postings.select("term", F.col("shard").alias("visited"))
        .join(rarest_terms, "term")
        .drop("term")
    )
    matches = (
        shard_queries.groupBy("visited")
        .cogroup(postings.groupBy("shard"))
        .applyInArrow(
            lambda phrases, shard: _search_shard(phrases, shard, slop),
            from_arrow_schema(_MATCHES_SCHEMA),
        )
    )
    return Overlap(
        postings.where(F.col("term") == F.lit(_DIRECTORY_TERM)).select(
            F.inline("documents")
        ),
        store(matches),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents matched by `search_index`, preserving all columns. Rows with null or empty text are kept."""
    matches = search_index(build_index(documents), benchmark, window, slop).matches
    return join_by_key(documents, matches.select(*DOCUMENT_KEY).distinct(), "left_anti")
