"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainmill.errors import UnusableDataError
from grainmill.llm.corpus import with_derived_columns
from grainmill.llm.counting import count_features
from grainmill.llm.texts import utf8

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16
# Together with the bucket count, this limits the broadcast matrix to 64 MB.
MAX_LANGUAGES = 256
# Number of characters hashed per chunk, and of non-zero counts scored per batch.
PIECE = 1 << 18

_NON_LETTER_PATTERN = regex.compile(r"[^\p{L}\p{M} ]+")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

SparseRow = tuple[np.ndarray, np.ndarray]


def _ngram_counts(text: bytes) -> SparseRow:
    """Return n-gram hash buckets and counts for the lowercased words, or empty arrays if the text has no letters."""
    normalized = " ".join(
        _NON_LETTER_PATTERN.sub(" ", text.decode(errors="replace").lower()).split()
    )
    if not any(map(str.isalpha, normalized)):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    code_points = np.frombuffer(f" {normalized} ".encode("utf-32-le"), np.uint32)
    chunk_counts = []
    for start in range(0, len(code_points), PIECE):
        hashes = np.zeros(min(PIECE, len(code_points)), np.uint32)
        ngram_buckets = []
        for offset in range(MAX_NGRAM_LENGTH):
            shifted_chunk = code_points[start + offset : start + offset + PIECE]
            hashes = (hashes[: len(shifted_chunk)] + shifted_chunk) * _HASH_MULTIPLIER
            ngram_buckets.append(hashes >> (32 - BUCKET_BITS))
        chunk_counts.append(
            np.unique(np.concatenate(ngram_buckets), return_counts=True)
        )
    buckets, counts = zip(*chunk_counts, strict=True)
    return np.concatenate(buckets), np.concatenate(counts)


def _sparse_batches(rows: Iterable[SparseRow]) -> Iterator[list[SparseRow]]:
    batch, n_nonzero = [], 0
    for row in rows:
        batch.append(row)
        n_nonzero += len(row[0])
        if n_nonzero >= PIECE:
            yield batch
            batch, n_nonzero = [], 0
    if batch:
        yield batch


def _posteriors(
    batch: list[SparseRow], log_priors: np.ndarray, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute language posteriors for a batch of sparse counts. Rows with no n-grams get all zeros."""
    buckets, counts = map(np.concatenate, zip(*batch, strict=True))
    lengths = np.array([len(row[0]) for row in batch])
    starts = (lengths.cumsum() - lengths)[lengths > 0]
    posteriors = np.zeros((len(batch), len(log_priors)))
    if len(starts):
        log_joint = (
            np.stack(
                [
                    np.add.reduceat(row[buckets] * counts, starts)
                    for row in log_probabilities
                ],
                1,
            )
            + log_priors
        )
        odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        posteriors[lengths > 0] = odds / odds.sum(axis=1, keepdims=True)
    return posteriors


@dataclass(frozen=True)
class LanguageIdentifier:
    """Naive Bayes model with sorted `languages`, their log priors, and their log probabilities per n-gram bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, smoothing: float = 0.1) -> "LanguageIdentifier":
        """Fit on n-gram counts from the full `text` of rows with a non-null `lang`. Rows are not deduplicated."""
        labelled = documents.select(F.col("lang").cast("string"), "text").filter(
            F.col("lang").isNotNull()
        )
        doc_counts = dict(
            sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise UnusableDataError(
                f"more than {MAX_LANGUAGES} different values of lang"
            )
        if not doc_counts:
            return cls([], np.empty(0), np.empty((0, 1 << BUCKET_BITS), np.float32))
        lang_index = F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
        counts = (
            count_features(
                labelled, lang_index, _ngram_counts, (len(doc_counts), 1 << BUCKET_BITS)
            )
            + smoothing
        )
        log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        return cls(
            list(doc_counts),
            np.log(np.array(list(doc_counts.values())) / sum(doc_counts.values())),
            log_probabilities,
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add the most likely language of each row's full `text` as `lang_pred`, and its posterior as `score`.

        The result is 'und' with score 0 if the text is null or has no letters, or if the model has no languages. Ties
        resolve to the first language in sorted order. Only `text` is read; input columns are preserved unless
        overwritten by an output column. Duplicate rows get identical results, and empty input returns no rows.
        """
        if not self.languages:
            return documents.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        languages = self.languages
        log_priors = self.log_priors
        broadcast_log_probs = documents.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            predictions = [
                (
                    languages[posterior.argmax()] if posterior.any() else UNDETERMINED,
                    posterior.max(),
                )
                for batch in _sparse_batches(
                    _ngram_counts(text.as_py()) for text in texts
                )
                for posterior in _posteriors(
                    batch, log_priors, broadcast_log_probs.value
                )
            ]
            return pa.array(
                predictions,
                pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
            )

        return with_derived_columns(documents, predict_language(utf8("text")))
