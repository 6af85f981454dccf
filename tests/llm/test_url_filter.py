"""Tests for rule-based URL filtering with a classifier fallback when no rule matches. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from grainmill.errors import ConfigurationError
from grainmill.llm import jobs
from grainmill.llm.url_filter import UrlClassifier, UrlRule, apply_rules, classify_urls
from tests.llm.support import generate_text, table
from tests.support import assert_same_rows, read_input, to_records, to_sorted_tuples

LABELLED_SCHEMA = "url string, verdict string"


def test_parses_host_and_path_and_applies_longest_matching_rule():
    cases = [
        (
            "http://A.Example.NET/en/Page?x=/#y",
            "a.example.net",
            "/en/Page",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("ftp://net/", "net", "/", "net/", "block"),
        ("http://example.net", "example.net", "", None, None),
        ("http://example.net?to=http://x.org/fr/", "example.net", "", None, None),
        ("http://internet/", "internet", "/", None, None),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, None),
        (
            "://É.example.com/de/a\nb#c",
            "É.example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        ("example.net/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    rules = [UrlRule.parse(line) for line in ("allow example.com/de/", *jobs.URL_RULES)]
    assert_same_rows(
        apply_rules(table([case[:1] for case in cases], "url string"), rules), cases
    )


def test_classifies_held_out_and_edge_case_urls(rng):
    def generate_example() -> tuple[str, str]:
        verdict = rng.choice(["allow", "block"])
        topic = rng.choice(
            ["casino", "pills"] if verdict == "block" else ["library", "garden"]
        )
        host, path = rng.sample([topic, generate_text(rng, 1)], 2)
        return (
            f"https://{generate_text(rng, 1)}{host}.example/{path}/{rng.randrange(999)}",
            verdict,
        )

    training_rows = [generate_example() for _ in range(400)] + [
        (None, "allow"),
        ("http://x/", None),
        ("http://x/", "maybe"),
    ]
    classifier = UrlClassifier.fit(
        table(training_rows, LABELLED_SCHEMA), max_train_rows=300
    )
    held_out_rows = [generate_example() for _ in range(100)]
    long_url = "http://a.example/" + "/" * 200_000 + "casino/pills"
    held_out_rows += [
        held_out_rows[0],
        (long_url, "block"),
        ("http://casino.ok/", "allow"),
    ]
    pages_df = table(held_out_rows, "url string, expected string").withColumns(
        {"host": F.lit(0), "verdict": F.lit(0)}
    )
    predictions = to_records(
        classify_urls(pages_df, [UrlRule.parse("allow ok/")], classifier)
    )
    assert len(predictions) == len(held_out_rows) and all(
        row["verdict"] == row["expected"] for row in predictions
    )


def test_single_class_training_set_allows_all_urls():
    pages_df = table([("http://a/", "block"), (None, "block")], LABELLED_SCHEMA)
    assert (
        to_sorted_tuples(
            classify_urls(pages_df, [], UrlClassifier.fit(pages_df)).select(
                "verdict", "score"
            )
        )
        == [("allow", 0.0)] * 2
    )


def test_job_classifies_every_page_without_python_udfs_or_shuffle(spark, sample):
    result_df = jobs.filter_urls(spark, sample)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    verdicts = [row["verdict"] for row in to_records(result_df)]
    assert len(verdicts) == read_input(sample, "pages").num_rows and set(verdicts) == {
        "allow",
        "block",
    }


def test_rejects_malformed_rule():
    with pytest.raises(ConfigurationError):
        UrlRule.parse("deny example.com/")
