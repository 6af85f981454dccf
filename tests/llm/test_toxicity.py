"""Tests for text deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic test data."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from grainmill.llm import deobfuscation, jobs
from grainmill.llm.toxicity import ToxicityModel
from tests.llm.support import collect_by_id, generate_text, table
from tests.support import assert_same_rows, read_input, to_records, sample_data_dir

LABELS_SCHEMA = "doc_id bigint, toxic int"
OBFUSCATIONS = {
    "idiot": ["1d10t", "i d i o t", "I.D.I.O.T", "idiiiiot", "!d!ot", "id*ot"],
    "stupid": [
        "$tup1d",
        "stuuuupiddd",
        "s-t-u-p-i-d",
        "stu\N{ZERO WIDTH SPACE}pid",
        "5 t u p 1 d",
    ],
    "loser": ["l0s3r", "looooser", "1o5er", "l_o_s_e_r"],
}


@pytest.fixture(scope="module")
def model() -> ToxicityModel:
    rng, texts = random.Random(1), []
    for doc_id in range(300):
        inserted_text = (
            " ".join(rng.choices(list(OBFUSCATIONS), k=rng.randint(1, 2)))
            if doc_id % 5 == 0
            else "in 1984,"
        )
        texts.append(
            f"{generate_text(rng, 30)} {inserted_text} {generate_text(rng, 30)}. {generate_text(rng, 5)}!"
        )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    edge_case_labels = [(None, 1), (0, 1), (1, 1), (2, None), (999, 1)]
    documents_df = table([*enumerate(texts), (0, texts[0]), (300, None), (None, "")])
    return ToxicityModel.fit(
        documents_df, table(labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_restores_obfuscated_words(model):
    cases = [
        (f"the {variant} of", f"the {word} of")
        for word, variants in OBFUSCATIONS.items()
        for variant in variants
    ]
    texts_df = table([case[:1] for case in cases], "text string")
    assert_same_rows(
        texts_df.select("text", deobfuscation.deobfuscate_text(model.deobfuscator)),
        cases,
    )


@pytest.mark.parametrize(
    "text",
    ["", "a", "on the ered an in 1984, thing. of the!", "日本語 😀 é", "1000.33 | ***"],
)
def test_unobfuscated_text_is_unchanged(model, text):
    assert model.deobfuscator.restore(text.encode()) == text


def test_segmented_decoding_finds_global_minimum_cost(model, rng):
    def compute_model_cost(text: str) -> float:
        return model.deobfuscator.surprisals[
            deobfuscation._trigrams(text.encode())[0]
        ].sum(dtype=float)

    for _ in range(40):
        text = "".join(rng.choices("thheeo1 0$.", k=10))
        edit_options = deobfuscation._build_lattice(
            deobfuscation._pad_and_encode(text.encode())[1]
        )[2:-2]
        lattice = [
            [(character, 0.0), ("", deobfuscation._DROP_COSTS[drop_type])][
                : 1 + bool(drop_type)
            ]
            + [
                (letter, deobfuscation.SWAP_COST)
                for letter in deobfuscation.LOOKALIKES.get(character, "")
                if can_swap
            ]
            for character, can_swap, drop_type in zip(
                text, *divmod(edit_options, deobfuscation._SWAPPABLE), strict=True
            )
        ]
        candidates = [
            ("".join(part for part, _ in path), sum(cost for _, cost in path))
            for path in product(*lattice)
        ]
        ranked_candidates = sorted(
            (channel_cost + compute_model_cost(candidate), candidate)
            for candidate, channel_cost in candidates
        )
        best_candidates = [
            candidate
            for cost, candidate in ranked_candidates
            if cost < ranked_candidates[0][0] + 1e-6
        ]
        assert model.deobfuscator.restore(text.encode()) in best_candidates


def test_scores_obfuscated_clean_and_edge_case_texts(model, rng):
    toxic_texts = [
        f"{generate_text(rng, 20)} {variant} {generate_text(rng, 20)}"
        for variants in OBFUSCATIONS.values()
        for variant in variants
    ]
    toxic_texts.append(f"{generate_text(rng, 100_000)} l0ser")
    clean_texts = [
        None,
        "",
        "a" + "1" * 20_000,
        *(generate_text(rng, 60) for _ in range(20)),
    ]
    rows = [(None, text) for text in toxic_texts + clean_texts + toxic_texts[:1]]
    scored_rows = to_records(
        model.score(
            table(rows).withColumns({"score": F.lit("old"), "label": F.lit("mine")})
        )
    )
    assert len(scored_rows) == len(rows)
    assert all(
        (row["score"] >= 0.5) == (row["text"] in toxic_texts) and row["label"] == "mine"
        for row in scored_rows
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_predicts_non_toxic_without_positive_examples(labels):
    documents_df = table([(1, "one text"), (2, "another")])
    scored_df = ToxicityModel.fit(documents_df, table(labels, LABELS_SCHEMA)).score(
        documents_df
    )
    assert all(row["score"] < 0.5 for row in to_records(scored_df))


def test_job_per_class_recall_on_held_out_labels(spark):
    data_dir = sample_data_dir("sf0.1")
    predictions = collect_by_id(jobs.score_toxicity(spark, data_dir))
    held_out_rows = [
        row
        for row in to_records(read_input(data_dir, "labels"))
        if predictions[row["doc_id"]]["held_out"]
    ]
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        is_correct = [
            predictions[row["doc_id"]]["predicted"] == label
            for row in held_out_rows
            if row["toxic"] == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0
