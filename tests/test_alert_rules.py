"""Tests for alert rule definitions and for alert states computed from inputs other than the sample table."""

import json

import pytest

from grainmill.errors import ConfigurationError
from grainmill.plans.alerting import alert_states_from_pages, evaluate_alert_rules
from grainmill.rules import RuleSet
from grainmill.streaming.ingestion import ingest_scrapes
from tests.support import assert_same_rows, at, append_input_file, to_sorted_tuples

RULE = {
    "alert": "Busy",
    "signal": "rate",
    "metric": "prediction_total",
    "comparison": ">=",
    "threshold": 1,
    "hold_s": 30,
    "severity": "info",
    "summary": "Much is being scored",
}


def test_state_writes_are_idempotent_and_include_summaries(spark, odd, tmp_path):
    states = to_sorted_tuples(evaluate_alert_rules(spark, odd, tmp_path))
    evaluate_alert_rules(spark, odd, tmp_path)
    stored_df = spark.read.parquet(f"{tmp_path}/alert_states")
    assert_same_rows(stored_df.drop("summary", "day"), states)
    summaries_df = (
        stored_df.filter("summary IS NOT NULL OR state = 'firing'")
        .select("alert", "state", "summary")
        .distinct()
    )
    assert_same_rows(
        summaries_df,
        [(rule.alert, "firing", rule.summary) for rule in RuleSet.load(spark).rules],
    )


def test_custom_rules_can_share_a_metric(spark, tmp_path):
    quantile_rule = RULE | {"signal": "quantile", "metric": "took", "hold_s": 0}
    rules = [
        RULE,
        RULE | {"alert": "Idle", "comparison": "<"},
        RULE | {"alert": "Elsewhere", "job": "other"},
    ]
    rules += [
        quantile_rule | {"alert": "Median", "level": 0.5},
        quantile_rule | {"alert": "Quartile", "level": 0.25},
    ]
    (path := tmp_path / "rules.json").write_text(
        json.dumps({"step_s": 10, "window_s": 20, "rules": rules})
    )
    series = [("prediction_total", {}), ("took", {"le": "2"}), ("took", {"le": "+Inf"})]
    append_input_file(
        tmp_path,
        "metric_samples",
        [
            ("j", "i", *s, at(t), at(t), 2.0 * t)
            for s in series
            for t in range(5, 100, 5)
        ],
    )

    states_df = evaluate_alert_rules(spark, tmp_path, rules_path=str(path)).filter(
        f"tick = TIMESTAMP_NTZ '{at(60)}'"
    )
    assert_same_rows(
        states_df.select("alert", "instance", "observed", "state"),
        [
            ("Busy", "i", 2.0, "firing"),
            ("Idle", "i", 2.0, "inactive"),
            ("Median", "", 1.0, "firing"),
        ]
        + [("Quartile", "", 0.5, "inactive")],
    )


@pytest.mark.parametrize(
    "rules",
    [
        [],
        [RULE, RULE],
        [RULE | {"signal": "average"}],
        [RULE | {"signal": "quantile"}],
        [RULE | {"level": 0.5}],
        [RULE | {"comparison": "=>"}],
        [RULE | {"hold_s": -1}],
        [RULE | {"unknown": 1}],
        [RULE, RULE | {"alert": "Slow", "signal": "quantile", "level": 0.5}],
    ],
)
def test_invalid_rules_raise_configuration_error(spark, rules, tmp_path):
    (path := tmp_path / "rules.json").write_text(
        json.dumps({"step_s": 30, "window_s": 300, "rules": rules})
    )
    with pytest.raises(ConfigurationError):
        RuleSet.load(spark, str(path))
