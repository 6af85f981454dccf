"""Tests for domain mixing, which fits sampling rates so expected token totals match per-domain targets."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainmill.errors import ConfigurationError
from grainmill.llm import jobs
from grainmill.llm.domains import DomainClassifier
from grainmill.llm.mixing import fit_mixture
from tests.llm.support import collect_by_id, generate_text, spaced, table
from tests.support import read_input, to_records, sample_data_dir, to_sorted_tuples


@pytest.fixture(scope="module")
def corpus() -> DataFrame:
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, 100, lang), lang)
        for doc_id, lang in enumerate(["en"] * 70 + ["de"] * 20 + ["fr"] * 10)
    ]
    rows += [
        (
            100 + i,
            f"{generate_text(rng, 20, 'en')} {generate_text(rng, 20, 'de')}",
            None,
        )
        for i in range(20)
    ]
    rows += [
        rows[0],
        (200, None, "en"),
        (201, " ", "de"),
        (None, generate_text(rng, 50), None),
        (202, generate_text(rng, 9_000), None),
    ]
    return table(rows, "doc_id bigint, text string, domain string")


@pytest.fixture(scope="module")
def classifier(corpus: DataFrame) -> DomainClassifier:
    return DomainClassifier.fit(corpus, ["en", "de", "unheard of"])


def test_expected_token_totals_match_targets(corpus, classifier):
    assert classifier.domains == ["en", "de", None]
    mixture = fit_mixture(
        corpus, classifier, {"en": 3, "de": 2, "unheard of": 5}, token_share=0.5
    )
    rates = collect_by_id(mixture.rates)
    rows = to_sorted_tuples(corpus)
    assert all(
        rates[doc_id]["n_tokens"] == len(spaced(text)) for doc_id, text, _ in rows
    )
    assert all(
        0 <= row["rate"] <= 4 and abs(row["n_copies"] - row["rate"]) < 1
        for row in rates.values()
    )
    assert any(0.1 < rates[100 + i]["posteriors"][0] < 0.9 for i in range(20))

    per_row_rates = [rates[doc_id] for doc_id, *_ in rows]
    token_totals = sum(
        row["rate"] * row["n_tokens"] * np.array(row["posteriors"])
        for row in per_row_rates
    )
    assert token_totals / sum(
        row["n_tokens"] for row in per_row_rates
    ) == pytest.approx([0.3, 0.2, 0], abs=1e-3)
    assert list(mixture.expected_tokens.values()) == pytest.approx(token_totals)

    resampled_rows = to_records(
        mixture.resample(
            corpus.withColumns({"rate": F.lit("old"), "n_copies": F.lit("mine")})
        )
    )
    expected = Counter(
        (row["doc_id"], copy_no + 1, "mine")
        for row in per_row_rates
        for copy_no in range(row["n_copies"])
    )
    assert (
        Counter(
            (row["doc_id"], row["copy_no"], row["n_copies"]) for row in resampled_rows
        )
        == expected
    )


def test_infeasible_target_clips_rates_to_bounds(corpus, classifier):
    rates = collect_by_id(fit_mixture(corpus, classifier, {"de": 1}, max_rate=2).rates)
    assert [rates[doc_id]["rate"] for doc_id in (1, 75, 95)] == [0, 2, 0]


def test_rates_are_uniform_without_labels(corpus):
    unlabelled_df = corpus.withColumn("domain", F.lit(None).cast("string"))
    rates_df = fit_mixture(
        unlabelled_df, DomainClassifier.fit(unlabelled_df, ["en"]), {"en": 1}
    ).rates
    assert set(to_sorted_tuples(rates_df.select("domain", "rate", "n_copies"))) == {
        (None, 1.0, 1)
    }


def test_memberships_plan_has_no_python_udfs(corpus, classifier):
    plan = (
        classifier.memberships(corpus)._jdf.queryExecution().executedPlan().toString()
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_rejects_negative_weight(corpus, classifier):
    with pytest.raises(ConfigurationError):
        fit_mixture(corpus, classifier, {"en": -1})


def test_job_matches_target_weights_by_ground_truth_language(spark):
    data_dir = sample_data_dir("sf0.01")
    tokens_by_lang = Counter()
    rates = collect_by_id(jobs.mix_domains(spark, data_dir, max_train_rows=300))
    for row in to_records(read_input(data_dir, "documents")):
        tokens_by_lang[row["lang"]] += rates[row["doc_id"]]["rate"] * len(
            spaced(row["text"])
        )
    token_shares = {
        lang: total / tokens_by_lang.total() for lang, total in tokens_by_lang.items()
    }
    assert token_shares == pytest.approx(
        {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}, abs=0.02
    )
