"""Tests for licence detection, which matches notices on rare words and requires their key phrases."""

import pytest
from pyspark.sql import functions as F

from grainmill.errors import ConfigurationError
from grainmill.llm import jobs
from grainmill.llm.licenses import Template, find_licenses, parse_templates
from tests.llm.support import collect_by_id, reference_tokenize, generate_text, table
from tests.support import (
    assert_same_rows,
    append_input_file,
    read_input,
    to_sorted_tuples,
)

MENTIONS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = {
    template.name: b" ".join(template.words).decode() for template in parse_templates()
}


def test_base_scan_matches_brute_force(spark, sample, rng, tmp_path):
    fragments = [
        *MENTIONS,
        "cc by",
        "MIT",
        "license",
        "under the",
        "Apache_License;Version\n2.0",
        "version 20",
        "ccé",
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(60)]
    texts += [None, "", f"{generate_text(rng, 100_000)} CC-BY-NC"]
    rows = [
        *to_sorted_tuples(read_input(sample, "documents").select(["doc_id", "text"])),
        *enumerate(texts),
        (None, "cc by nc"),
    ]

    expected = []
    for doc_id, text in rows + rows[-2:]:
        words = reference_tokenize(text)
        matches = [
            (start, label)
            for phrase, label in MENTIONS.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    result_df = jobs.scan_licenses(
        spark,
        append_input_file(tmp_path, "documents", table(rows + rows[-2:]).toArrow()),
    )
    assert_same_rows(result_df.drop("labels", "score"), expected)
    for base_labels, labels, score in to_sorted_tuples(
        result_df.select("base_labels", "labels", "score")
    ):
        assert set(base_labels.split(",")) - {""} <= set(
            labels.split(",")
        ) and score == float(bool(labels))


def test_edited_notices_match_but_key_phrases_are_mandatory(rng):
    edited_notice = (
        NOTICES["mit-notice"]
        .replace("any person", "anyone")
        .replace("this software", "this fine new library")
    )
    texts = {
        1: f"{generate_text(rng, 30)}\n# {NOTICES['gpl-3-notice'].upper()}",
        2: f"{generate_text(rng, 5)} {edited_notice}",
        3: NOTICES["mit-notice"].replace("free of charge", "for a charge"),
        4: f"free of charge {generate_text(rng, 18)} without restriction",
        5: NOTICES["gpl-2-notice"].replace("gnu general", "gnu lesser general"),
        6: " ".join(sorted(NOTICES["bsd-notice"].split())),
    }
    results_by_id = collect_by_id(
        find_licenses(
            table(texts.items()).withColumns(
                {"score": F.lit("old"), "n": F.lit("mine")}
            )
        )
    )
    assert [results_by_id[doc_id]["labels"] for doc_id in texts] == [
        ["gpl-3"],
        ["mit"],
        [],
        [],
        ["lgpl"],
        [],
    ]
    assert results_by_id[1]["notices"] == [
        {"start": 30, "template": "gpl-3-notice", "label": "gpl-3", "score": 1.0}
    ]
    assert 0.7 < results_by_id[2]["score"] < 1 and results_by_id[2]["n"] == "mine"


def test_each_template_matches_its_own_text_once():
    results_by_id = collect_by_id(find_licenses(table(enumerate(NOTICES.values()))))
    for doc_id, name in enumerate(NOTICES):
        assert [
            notice["template"] for notice in results_by_id[doc_id]["notices"]
        ].count(name) == 1


def test_rejects_key_phrase_missing_from_template():
    with pytest.raises(ConfigurationError):
        Template.of("own", "own", "use as you like", ["no warranty"])
