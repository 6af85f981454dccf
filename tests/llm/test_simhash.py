"""Tests for SimHash fingerprints, blocking and connected components, checked against all-pairs comparison."""

from collections import defaultdict
from itertools import combinations, pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from grainmill.llm import jobs, simhash
from grainmill.llm.components import connected_components
from tests.llm.support import collect_by_id, lower, generate_text, spaced, table
from tests.support import assert_same_rows, read_input, to_records, to_sorted_tuples


def plain_fingerprint(text: str | None) -> int:
    words = spaced(lower(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(hashes)]
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def groups_by_brute_force(
    fingerprints: dict[int, int], max_distance: int = 3
) -> set[frozenset]:
    group_by_key = {key: frozenset([key]) for key in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= max_distance and b not in group_by_key[a]:
            merged_group = group_by_key[a] | group_by_key[b]
            group_by_key |= dict.fromkeys(merged_group, merged_group)
    return set(group_by_key.values())


def groups_from_pairs(pairs: list[tuple]) -> set[frozenset]:
    members_by_group = defaultdict(list)
    for member, group in pairs:
        members_by_group[group].append(member)
    return set(map(frozenset, members_by_group.values()))


def test_job_matches_brute_force(spark, sample):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in to_records(read_input(sample, "documents"))
    }
    groups = groups_by_brute_force(fingerprints)
    assert len(groups) < len(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in groups
        for doc_id in group
    ]
    assert_same_rows(jobs.group_near_duplicates(spark, sample), expected)


def test_fingerprints_match_reference_on_edge_cases(rng):
    texts = [
        None,
        "",
        " \t",
        "One",
        "one\x0bTWO",
        "a b c d",
        "É é x y z",
        "a a a a a b",
        generate_text(rng, 70_000),
    ]
    results_by_id = collect_by_id(
        table(enumerate(texts)).select("doc_id", simhash.fingerprint().alias("value"))
    )
    assert [
        results_by_id[doc_id]["value"] % 2**64 for doc_id in range(len(texts))
    ] == list(map(plain_fingerprint, texts))


@pytest.mark.usefixtures("hot_keys")
def test_splitting_oversized_buckets_preserves_groups(rng, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_BUCKET", 16)
    varying_bits = [63, *rng.sample(range(63), 27)]
    fingerprints = {
        sum(1 << bit for bit in rng.sample(varying_bits, rng.randint(4, 7))) - 2**63
        for _ in range(900)
    }
    groups_df = simhash.group_fingerprints(
        table([(value,) for value in fingerprints], "fingerprint bigint")
    )
    expected = groups_by_brute_force({value: value for value in fingerprints})
    assert 100 < len(expected) < 800
    assert groups_from_pairs(to_sorted_tuples(groups_df)) == expected


def test_connected_components_on_chain_and_star_graphs():
    edges = [
        *pairwise(range(400)),
        *((1_000, leaf) for leaf in range(1_001, 1_200)),
        (2_000, 2_000),
        (3, 2),
    ]
    components = groups_from_pairs(
        to_sorted_tuples(connected_components(table(edges, "a bigint, b bigint")))
    )
    assert components == {
        frozenset(range(400)),
        frozenset(range(1_000, 1_200)),
        frozenset([2_000]),
    }


def test_drop_near_duplicates_keeps_one_row_per_group(rng):
    text_a, text_b, text_c, text_d = (generate_text(rng, 2_000) for _ in range(4))
    retained_rows = [(1, text_a), (1, text_b), (5, None), (7, text_c), (None, text_d)]
    duplicate_rows = [
        (2, text_a.upper()),
        (3, text_b + " more"),
        (6, ""),
        (7, text_c),
        (None, text_a),
        (None, text_d),
    ]
    documents_df = table(retained_rows + duplicate_rows).withColumns(
        {name: F.lit("mine") for name in ("key", "row", "fingerprint")}
    )
    assert_same_rows(
        simhash.drop_near_duplicates(documents_df),
        [(*row, "mine", "mine", "mine") for row in retained_rows],
    )
