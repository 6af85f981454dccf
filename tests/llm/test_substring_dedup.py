"""Tests for seed-and-extend substring deduplication, checked against a brute-force sliding-window comparison."""

import pytest
from pyspark.sql import functions as F

from grainmill.llm.substring_dedup import _rolling_hashes, _winnow, remove_repeats
from tests.llm.support import collect_by_id, generate_text, spaced, table
from tests.support import to_records


def deduplicate_by_brute_force(texts: list[str | None], window: int) -> list[list[str]]:
    seen_ngrams, deduplicated = set(), []
    for words in map(spaced, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


@pytest.mark.parametrize("length", [1, 2, 5, 11])
def test_rolling_hashes_identify_ngrams_and_winnowing_selects_window_minima(
    rng, length
):
    words = rng.choices([b"a", b"aa", b"\x00", "é".encode()], k=3_000)
    ngrams = [tuple(words[start : start + length]) for start in range(3_001 - length)]
    hashes = _rolling_hashes(words, length)
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )
    min_hash_positions = {
        start + (hashes[start : start + length] >> 32).argmin()
        for start in range(len(hashes) - length + 1)
    }
    assert _winnow(hashes, length).tolist() == sorted(min_hash_positions)


@pytest.mark.parametrize("window", [7, 20])
@pytest.mark.usefixtures("hot_keys")
def test_matches_brute_force_on_chained_near_duplicates(rng, window):
    texts = [
        generate_text(rng, 300),
        "a " * 200,
        "a b c " * 70,
        None,
        "",
        " \n",
        " ".join(rng.choices("xy", k=2_000)),
    ]
    for _ in range(60):
        words = spaced(rng.choice([text for text in texts if len(spaced(text)) > 100]))[
            rng.randrange(30) :
        ][:400]
        for _ in range(rng.randrange(12)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(3)] = rng.choices(
                ["x", "É", " "], k=rng.randrange(3)
            )
        texts.append(
            "".join(word + rng.choice([" ", "\n", "\t\x0b "]) for word in words)
        )

    results_by_id = collect_by_id(remove_repeats(table(enumerate(texts)), window))
    for doc_id, expected_words in enumerate(deduplicate_by_brute_force(texts, window)):
        row, words = results_by_id[doc_id], spaced(texts[doc_id])
        assert (spaced(row["text"]), row["n_words"], row["n_removed"]) == (
            expected_words,
            len(words),
            len(words) - len(expected_words),
        )
        for start, end, source_id, source_start in map(dict.values, row["repeats"]):
            assert end - start >= window and (source_id, source_start) < (doc_id, start)
            assert (
                words[start:end]
                == spaced(texts[source_id])[source_start:][: end - start]
            )


def test_removes_long_repeat_as_single_span_and_preserves_edge_case_rows():
    shared_passage, single_id_text = (
        " ".join(f"{prefix}{i}" for i in range(n_words))
        for prefix, n_words in (("w", 60_000), ("v", 30))
    )
    rows = [
        (1, f"intro {shared_passage}"),
        (2, f"Title\n\nby me {shared_passage} the\nend"),
        (2, "another text under the same id"),
        (3, single_id_text),
        (3, single_id_text),
        (4, None),
        (None, shared_passage),
    ]
    documents_df = table(rows).withColumns(
        {"start": F.lit("mine"), "n_words": F.lit("replaced")}
    )
    results = to_records(remove_repeats(documents_df))
    (changed_row,) = [row for row in results if row["n_removed"]]
    assert changed_row["text"] == "Title\n\nby me the\nend"
    assert changed_row["repeats"] == [
        {"start": 3, "end": 60_003, "source_id": 1, "source_start": 1}
    ]
    assert (changed_row["start"], changed_row["n_words"]) == ("mine", 60_005)
    unchanged_rows = [
        (row["doc_id"], row["text"]) for row in results if row is not changed_row
    ]
    assert sorted(unchanged_rows, key=repr) == sorted(rows[:1] + rows[2:], key=repr)
