"""Tests for index-based benchmark decontamination, checked against a brute-force scan."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from grainmill.llm import decontamination, jobs
from grainmill.llm.decontamination import build_index, drop_contaminated, search_index
from grainmill.sources.sinks import write_table
from tests.llm.support import collect_by_id, reference_tokenize, generate_text, table
from tests.support import assert_same_rows, read_input, to_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of the four rivers flows north through the old town?"


def scan_by_brute_force(
    documents: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    results = []
    for doc_id, text in documents:
        words = reference_tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids)),
            )
        )
    return results


def test_job_matches_brute_force(spark, sample):
    documents = to_sorted_tuples(
        read_input(sample, "documents").select(["doc_id", "text"])
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in scan_by_brute_force(
            documents, to_sorted_tuples(read_input(sample, "benchmark")), 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        jobs.find_contamination(spark, sample).drop("n_near_matches"), expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, decontamination.MAX_BROADCAST_BYTES])
def test_search_handles_frequent_words_small_shards_and_edge_cases(
    rng, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 150)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)

    def generate_small_vocab_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "b", "É", "é"]) + rng.choice([" ", "_", ".\n"])
            for _ in range(n_words)
        )

    items = [
        (item_id, generate_small_vocab_text(rng.randint(3, 9))) for item_id in range(12)
    ]
    items += [
        items[0],
        (100, items[1][1]),
        (None, generate_small_vocab_text(4)),
        (13, None),
        (14, "?!"),
        (15, "absent words"),
    ]
    documents = [
        (doc_id, generate_small_vocab_text(rng.randrange(60))) for doc_id in range(60)
    ]
    documents += [
        documents[0],
        (1, generate_small_vocab_text(50)),
        (None, generate_small_vocab_text(80)),
        (70, None),
        (71, ""),
        (72, generate_small_vocab_text(30_000)),
    ]
    overlap = search_index(
        build_index(table(documents)), table(items, ITEMS_SCHEMA), window=5
    )
    assert_same_rows(
        overlap.per_document().drop("matches"), scan_by_brute_force(documents, items, 5)
    )


def test_finds_proximity_matches_in_persisted_index(tmp_path):
    documents = [
        (1, f"Quiz: {QUESTION.upper()}"),
        (2, "So which of the four big rivers flows due north through the old mill"),
        (3, "which of the four big wide rivers flows due north through the old mill"),
        (4, "which of the rivers four flows north through the old town"),
        (5, "which of the four rivers"),
        (6, "flows north through the old town"),
    ]
    single_shard_df = table(documents).coalesce(1).sortWithinPartitions("doc_id")
    index_df = write_table(build_index(single_shard_df), str(tmp_path / "index"))
    matches_df = search_index(
        index_df, table([(9, QUESTION)], ITEMS_SCHEMA)
    ).matches.drop("text_hash")
    assert_same_rows(matches_df, [(1, "9", True, 1, 12), (2, "9", False, 1, 13)])


def test_drop_contaminated_preserves_clean_rows_and_input_columns(rng):
    rows = [
        (1, QUESTION),
        (2, generate_text(rng, 50)),
        (3, None),
        (None, f"{generate_text(rng, 9)} {QUESTION}"),
        (2, QUESTION),
    ]
    documents_df = table(rows).withColumn("text_hash", F.lit("mine"))
    assert_same_rows(
        drop_contaminated(documents_df, table([(9, QUESTION)], ITEMS_SCHEMA)),
        [(*row, "mine") for row in rows[1:3]],
    )


def test_empty_benchmark_and_shard_without_words():
    results_by_id = collect_by_id(
        search_index(
            build_index(table([(1, None), (2, "...")])), table([], ITEMS_SCHEMA)
        ).per_document()
    )
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"])
        for row in results_by_id.values()
    ] == [(0, 0, [])] * 2
