"""Tests that quality counts match a reference implementation and learned rules filter out low-quality documents."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from grainmill.llm.corpus import read_corpus_table
from grainmill.llm.decision_list import Condition, first_matching_rule, learn_rules
from grainmill.llm.quality import BASE_COUNTS, QualityFilter
from tests.llm.support import generate_text, spaced, table
from tests.support import (
    assert_same_rows,
    read_input,
    sample_data_dir,
    to_sorted_tuples,
)


def reference_quality_counts(text: str | None) -> tuple:
    words = spaced(text)
    lines = [line for line in (text or "").split("\n") if spaced(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
        not failed,
    )


def test_base_counts_and_rules_match_reference(sample, rng):
    unique_words = [str(i) for i in range(50)]
    texts = [
        *read_input(sample, "documents")["text"].to_pylist(),
        *(
            None,
            None,
            "",
            "a a a a",
            "é😀 x <b>\x0b|\n \n \nsame\nsame\r\nsame",
            generate_text(rng, 100_000, "fr"),
        ),
        *map(
            " ".join,
            (
                unique_words,
                unique_words[1:],
                unique_words + ["x"] * 50,
                unique_words + ["x"] * 51,
            ),
        ),
    ]
    documents_df = table((None, text) for text in texts).withColumns(
        {"kept": F.lit("old"), "counts": F.lit("mine")}
    )
    result_df = (
        QualityFilter([])
        .judge(documents_df)
        .select(*BASE_COUNTS, "base_failed", "kept", "counts")
    )
    assert_same_rows(
        result_df, [(*reference_quality_counts(text), "mine") for text in texts]
    )
    passing_rows = [
        (None, text, "old", "mine")
        for text in texts
        if reference_quality_counts(text)[-1]
    ]
    assert_same_rows(QualityFilter([]).keep(documents_df), passing_rows)


def test_rules_are_recovered_from_noisy_labels():
    rng = np.random.default_rng(0)
    examples = pd.DataFrame(rng.random((6_000, 4)), columns=list("abcd"))
    true_labels = (examples.a > 0.8) | (examples.b <= 0.3) & (examples.c > 0.6)
    rules = learn_rules(
        examples.assign(positive=true_labels ^ (rng.random(len(true_labels)) < 0.03))
    )
    assert [sorted(condition.statistic for condition in rule) for rule in rules] == [
        ["a"],
        ["b", "c"],
    ]
    thresholds = {
        condition.statistic: condition.threshold for rule in rules for condition in rule
    }
    assert thresholds == pytest.approx({"a": 0.8, "b": 0.3, "c": 0.6}, abs=0.02)


def test_reports_first_matching_rule():
    rules = [
        (Condition("a", True, 5), Condition("b", False, 1)),
        (Condition("a", True, 2),),
    ]
    result_df = table([(6, 1), (6, 2), (2, 0)], "a int, b int").select(
        "*", first_matching_rule(rules, {name: F.col(name) for name in "ab"})
    )
    assert_same_rows(
        result_df, [(6, 1, "a > 5 and b <= 1"), (6, 2, "a > 2"), (2, 0, None)]
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0), (3, None), (None, 1)], [(1, 1), (1, 0), (2, 1)]]
)
def test_learns_no_rules_without_both_classes(rng, labels):
    documents_df = table(
        (doc_id, generate_text(rng, 60 + doc_id)) for doc_id in range(4)
    )
    assert (
        QualityFilter.fit(
            documents_df, table(labels, "doc_id bigint, quality int")
        ).rules
        == []
    )


def test_accuracy_on_held_out_labels(spark):
    documents_df, labels_df = (
        read_corpus_table(spark, sample_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    quality_filter = QualityFilter.fit(
        documents_df, labels_df.where("doc_id % 2 = 0"), max_train_rows=1_000
    )
    held_out_df = quality_filter.judge(
        documents_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    ).where("n_words >= 50")
    pass_rate_by_label = dict(
        to_sorted_tuples(
            held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rate_by_label[0] < 0.03 and pass_rate_by_label[1] > 0.99
