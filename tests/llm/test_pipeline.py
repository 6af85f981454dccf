"""Tests that each pipeline stage removes only the content it targets. The low-quality documents are synthetic."""

from pyspark.sql import functions as F

import corpus_pipeline
from grainmill.llm.corpus import store
from tests.llm.support import SYLLABLES, generate_text, table
from tests.support import append_input_file, to_records

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_pipeline_stages_end_to_end(spark, rng, tmp_path):
    footer = generate_text(rng, 15)
    question = generate_text(rng, 12)
    languages = dict(enumerate(list(SYLLABLES) * 10))
    texts = {
        doc_id: generate_text(rng, 200, lang) for doc_id, lang in languages.items()
    }
    footer_ids = range(5)
    low_quality_ids = range(100, 109)
    too_short_ids = (110, 111, 112)
    duplicate_id = 120
    contaminated_id = 130
    texts |= {doc_id: f"{texts[doc_id]}\n{footer}" for doc_id in footer_ids}
    texts |= {
        doc_id: generate_text(rng, 200).replace(" ", "### ")
        for doc_id in low_quality_ids
    }
    texts |= dict(zip(too_short_ids, (None, "", "few words"), strict=True))
    texts |= {
        duplicate_id: texts[8].replace(" ", "\n"),
        contaminated_id: f"{generate_text(rng, 99)} {question}",
        None: generate_text(rng, 20_000),
    }
    rows = [
        (doc_id, text, languages.get(doc_id), None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id not in low_quality_ids))
        for doc_id in (*range(20), *low_quality_ids)
    ]
    append_input_file(
        tmp_path,
        "labels",
        table([*labels, (21, None)], "doc_id bigint, quality int").toArrow(),
    )
    data_dir = append_input_file(
        tmp_path,
        "benchmark",
        table([(1, question), (2, None)], "item_id bigint, text string").toArrow(),
    )

    extra_columns = dict.fromkeys(
        ("kept", "n_dropped", "others", "fingerprint", "text_hash", "domain"), "mine"
    )
    documents_df = table(rows + rows[9:10], DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit(value) for name, value in extra_columns.items()}
    )
    input_schema = documents_df.dtypes
    stage_outputs = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        documents_df = store(stage(spark, documents_df, data_dir))
        assert documents_df.dtypes[: len(input_schema)] == input_schema and (
            stage_name == "mixing" or documents_df.dtypes == input_schema
        )
        stage_outputs[stage_name] = to_records(documents_df)

    def get_doc_ids(stage_name: str) -> list:
        return sorted((row["doc_id"] for row in stage_outputs[stage_name]), key=str)

    clean_ids = [*languages, None]
    assert (
        get_doc_ids("quality_rules")
        == get_doc_ids("line_dedup")
        == sorted([*clean_ids, 9, duplicate_id, contaminated_id], key=str)
    )
    assert [
        row["doc_id"] for row in stage_outputs["line_dedup"] if footer in row["text"]
    ] == [max(footer_ids)]
    assert get_doc_ids("simhash_dedup") == sorted(
        [*clean_ids, contaminated_id], key=str
    )
    assert get_doc_ids("decontamination") == sorted(clean_ids, key=str)
    assert (
        set(get_doc_ids("mixing")) < set(clean_ids)
        and max(row["copy_no"] for row in stage_outputs["mixing"]) > 1
    )
    assert all(
        row["n_chars"] == len(row["text"]) and row.items() >= extra_columns.items()
        for row in stage_outputs["mixing"]
    )


def test_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
