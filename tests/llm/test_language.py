"""Tests for Naive Bayes language identification, including the "und" (undetermined) fallback."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from grainmill.errors import UnusableDataError
from grainmill.llm import jobs, language
from grainmill.llm.language import LanguageIdentifier
from tests.llm.support import SYLLABLES, collect_by_id, generate_text, table
from tests.support import read_input, to_records, sample_data_dir, to_sorted_tuples

LABELLED_SCHEMA = "text string, lang string"


def test_job_accuracy_on_held_out_documents(spark):
    data_dir = sample_data_dir("sf0.01")
    predictions = collect_by_id(jobs.identify_languages(spark, data_dir))
    documents = to_records(read_input(data_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    is_correct = [
        predictions[row["doc_id"]]["lang_pred"] == row["lang"]
        for row in documents
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        len(predictions) == len(documents)
        and sum(is_correct) >= 0.97 * len(is_correct) > 0
    )


def test_predict_handles_edge_cases_and_does_not_truncate_long_texts(rng):
    training_rows = [(generate_text(rng, 200, lang), lang) for lang in SYLLABLES] + [
        (None, "de"),
        ("ñ ñ", None),
        ("", "en"),
    ]
    cases = [
        (generate_text(rng, 8, "fr").upper(), "fr"),
        (
            f"{generate_text(rng, 50_000, 'en')} {generate_text(rng, 90_000, 'es')}",
            "es",
        ),
        *((text, "und") for text in (None, None, "", " 12 + ½ = ?", "😀")),
    ]
    documents_df = table(cases, "text string, expected string").withColumn(
        "score", F.lit("old")
    )
    predictions = to_sorted_tuples(
        LanguageIdentifier.fit(table(training_rows, LABELLED_SCHEMA))
        .predict(documents_df)
        .drop("text")
    )
    assert len(predictions) == len(cases)
    assert all(
        predicted == expected
        and (score == 0 if predicted == "und" else 0.9 < score <= 1)
        for expected, score, predicted in predictions
    )


def test_ngram_counts_are_independent_of_chunk_size(rng, monkeypatch):
    def count_ngrams(text: str) -> Counter:
        return Counter(np.repeat(*language._ngram_counts(text.encode())).tolist())

    text = generate_text(rng, 100, "de")
    unchunked_counts = count_ngrams(text)
    monkeypatch.setattr(language, "PIECE", 7)
    assert count_ngrams(text) == unchunked_counts and unchunked_counts.total() == sum(
        len(text) + 3 - length for length in range(1, 5)
    )


def test_ties_resolve_alphabetically_and_empty_training_set_predicts_und():
    documents_df = table([("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    assert (
        to_sorted_tuples(
            LanguageIdentifier.fit(documents_df)
            .predict(documents_df)
            .drop("text", "lang")
        )
        == [("a", 0.5)] * 2
    )
    assert (
        to_sorted_tuples(
            LanguageIdentifier.fit(documents_df.limit(0))
            .predict(documents_df)
            .select("lang_pred")
        )
        == [("und",)] * 2
    )


def test_fit_rejects_too_many_languages():
    with pytest.raises(UnusableDataError):
        LanguageIdentifier.fit(
            table([("text", str(i)) for i in range(300)], LABELLED_SCHEMA)
        )
