"""Small test cases with expected results computed by hand, independently of the jobs' SQL statements."""

import json
import math

import numpy as np
import pytest

from grainmill.jobs import all_jobs
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    at,
    append_input_file,
    to_records,
    to_sorted_tuples,
)

CALLS = [
    (1, at(1), at(2), "j", "i", 500, 7, 0.1, 0.9),
    (2, at(31), at(900), "j", "i", 200, 3, 0.1, 0.8),
    (3, at(31), at(32), "j", "i", 200, None, 0.1, 0.5),
    (3, at(31), at(32), "j", "i", 200, None, 0.1, 0.5),
    (4, at(61), at(62), "j", "i", 200, 2, 0.1, NAN),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that appends rows to an input table and runs a job on it."""
    return lambda job, table, rows: all_jobs()[job](
        spark, append_input_file(tmp_path, table, rows)
    )


def make_samples(
    metric: str, values: dict[float, float], job: str = "j", instance: str = "i"
) -> list[tuple]:
    return [
        (job, instance, metric, {}, at(offset_s), at(offset_s), float(value))
        for offset_s, value in values.items()
    ]


def test_no_data_periods(run):
    rows = make_samples("up", {0: 1, 400: 0, 430: NAN}) + make_samples(
        "prediction_errors_total", {10: 0, 40: 0}
    )
    assert_same_rows(
        run("alert_no_data", "metric_samples", rows),
        [
            ("ExporterDown", "j", "i", at(300), at(390), 4),
            ("HighPredictionErrorRate", "j", "i", at(0), at(30), 2),
            ("HighPredictionErrorRate", "j", "i", at(330), at(390), 3),
        ],
    )


def test_alert_summary(run):
    rows = [
        *make_samples("up", {0: 0}),
        *make_samples("up", {0: 0}, instance="twin"),
        *make_samples("up", {20: 0}, job="later"),
    ]
    summary_df = run(
        "alert_summary", "metric_samples", rows + make_samples("up", {0: 1}, job="well")
    )
    summary_by_tick = {row[0]: row[1:] for row in to_sorted_tuples(summary_df)}
    assert sorted(summary_by_tick) == [at(offset_s) for offset_s in range(0, 301, 30)]
    assert [summary_by_tick[at(offset_s)] for offset_s in (0, 60, 90, 300)] == [
        ("critical", 1, 2, 0, 0, None),
        ("critical", 1, 1, 2, 1, at(0)),
        ("critical", 1, 0, 3, 2, at(0)),
        ("critical", 0, 0, 1, 1, at(30)),
    ]


def test_availability(run):
    rows = make_samples(
        "up", {0: 1, 5: 0, 12.5: 0, 19.5: 0, 25: NAN, 40: 0}
    ) + make_samples("up", {19.5: 1})
    assert_same_rows(
        run("target_availability", "metric_samples", rows),
        [("j", "i", at(0), at(40), 5, 3, 4, 2 / 9, 2)],
    )


def test_counters(run):
    totals = [(0, 1, 1)] * 6 + [(3, 1, 3)] * 6 + [(5, 1, 4)]
    expected = [
        ("j", "i", at(5 + 5 * step), *counts) for step, counts in enumerate(totals)
    ]
    assert_same_rows(run("serving_counters", "serving_log", CALLS), expected)


def test_gauges(run):
    assert_same_rows(
        run("last_prediction_gauges", "serving_log", CALLS).drop("job", "instance"),
        [
            (at(30), None, 0.0, 0.0, 0),
            (at(60), 3, 0.5, 0.5, 1),
            (at(90), 3, 0.5, 0.5, 1),
        ],
    )


def test_leaderboard(run):
    log_entries = [
        ("a", "old", "metric", "accuracy", None, 0.99, 5),
        ("a", "new", "metric", "accuracy", None, 0.90, 6),
        ("b", "new", "metric", "accuracy", None, 0.90, 9),
        ("b", "new", "tag", "best_family", "rf", None, 1),
        ("c", "new", "metric", "accuracy", None, 0.95, 2),
        ("c", "new", "metric", "accuracy", None, NAN, 2),
        ("c", "new", "metric", "f1", None, 0.5, 3),
    ]
    rows = [
        (i, run_id, name, "m", *entry, at(offset_s))
        for i, (run_id, name, *entry, offset_s) in enumerate(log_entries)
    ]
    assert_same_rows(
        run("run_leaderboard", "run_log", rows).drop(
            "precision", "recall", "roc_auc", "best_cv_accuracy"
        ),
        [
            ("a", "new", at(5), 0.9, None, None, 2),
            ("b", "new", at(1), 0.9, None, "rf", 1),
            ("c", "new", at(2), None, 0.5, None, None),
        ],
    )


def test_best_trials(run):
    rows = [
        (1, 0, "lr", {"C": "9"}, 0.99, "FAIL"),
        (1, 1, "lr", {"C": "2"}, 0.9, "COMPLETE"),
        (1, 2, "rf", {}, 0.9, "COMPLETE"),
        (1, 3, "rf", {}, NAN, "COMPLETE"),
        (2, 0, None, None, -INF, "COMPLETE"),
        (3, 0, "lr", {}, None, "RUNNING"),
    ]
    expected = [(1, 1, "lr", 0.9, {"best_C": "2"}, 4, 1), (2, 0, None, -INF, {}, 1, 1)]
    assert_same_rows(run("best_trials", "trials", rows + rows[:1]), expected)


def test_weighted_metrics(run):
    correct_predictions = [
        ("Toskal", "Toskal", 0.8),
        ("Toskal", "Toskal", NAN),
        ("Arvena", "Arvena", 0.5),
    ]
    rows = [
        ("r", i, *prediction)
        for i, prediction in enumerate(
            [*correct_predictions, ("Toskal", "Arvena", 0.0), (None, "Toskal", 0.5)]
        )
    ]
    log_loss = -(math.log(0.8) - 52 * math.log(2) + math.log(0.5)) / 3
    expected = ("r", 4, (3 * 1 + 1 / 2) / 4, 3 / 4, (3 * 4 / 5 + 2 / 3) / 4, log_loss)
    assert_same_rows(
        run("weighted_metrics_log_loss", "holdout_scores", rows), [expected]
    )


def test_box_plot(run):
    areas = [-20.0, 1.0, 2.0, 3.0, 4.0, 5.0, 10.5, 40.0, INF, None]
    rows = [(i, area, *[None] * 7) for i, area in enumerate(areas)]
    assert_same_rows(
        run("boxplot_stats", "grains", rows),
        [("area", 8, 1.75, 3.5, 6.375, 1.0, 10.5, 1, 1)],
    )


def test_unscraped_targets(run, tmp_path):
    append_input_file(
        tmp_path,
        "metric_samples",
        make_samples("up", {50: NAN, 100: 1, 200: 0}) + make_samples("other", {359: 1}),
    )
    intervals = [
        (10, 40),
        (20, 30),
        (40, 100),
        (150, 150),
        (200, 210),
        (215, 220),
        (300, None),
        (320, 330),
    ]
    rows = [
        (i, "j", "i", at(start), end and at(end))
        for i, (start, end) in enumerate(intervals)
    ]
    assert_same_rows(
        run("unscraped_targets", "scrape_targets", rows).drop("job", "instance"),
        [
            (at(10), at(100), 3, at(30), at(90), at(90), "firing"),
            (at(215), at(220), 0, None, None, None, "inactive"),
            (at(300), None, 2, at(300), at(330), None, "pending"),
        ],
    )


def test_all_columns_with_duplicate_header_names_are_validated(run):
    header = "area,perimeter,major_axis,minor_axis,eccentricity,convex_area,extent,area"
    files = {
        "features": [header, "1,2,3,4,5,6,7,junk", "1,2,3,4,5,6,7,NA"],
        "targets": ["variety", "a", "b"],
    }
    rows = [
        (1, kind, line_no, line)
        for kind, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(
        run("validate_csv_files", "delivery_lines", rows),
        [(1, 2, 2, 0, 0, 1, 1, False)],
    )


def test_json_nesting_depth_limit(run, odd, tmp_path, spark):
    bodies = ['{"extra": ' + "[" * depth + "]" * depth + "}" for depth in (500, 1100)]
    spark.read.parquet(f"{odd}/model_bundles.parquet").write.parquet(
        f"{tmp_path}/model_bundles.parquet"
    )
    requests = [(i, at(0), "j", "i", 1, body) for i, body in enumerate(bodies)]
    rejected_df = run("request_error_report", "scoring_requests", requests)
    assert to_sorted_tuples(rejected_df.select("request_id", "reason")) == [
        (1, "not_json")
    ]
    log_df = run(
        "log_notifications",
        "webhook_posts",
        [(i, at(0), body) for i, body in enumerate(bodies)],
    )
    shallow, deep = to_records(log_df.orderBy("post_id"))
    assert shallow["is_json"] and json.loads(shallow["logged_text"]) == json.loads(
        bodies[0]
    )
    assert (deep["is_json"], deep["logged_text"]) == (False, bodies[1])


def test_vector_correlations_use_pairwise_complete_observations(run):
    rng = np.random.default_rng(0)
    values = (
        (1e4 + rng.normal(size=(400, 1)) + rng.normal(size=(400, 6)))
        .astype(np.float32)
        .astype(float)
    )
    values[rng.random(values.shape) < 0.3] = NAN
    correlations = to_records(
        run(
            "wide_correlation_matrix",
            "embeddings",
            [(i, list(row), 0) for i, row in enumerate(values)],
        )
    )
    assert len(correlations) == 21
    for row in correlations:
        pair = values[:, [row["position_a"], row["position_b"]]]
        pair = pair[np.isfinite(pair).all(axis=1)]
        assert (row["n"], row["corr"]) == (
            len(pair),
            pytest.approx(np.corrcoef(pair.T)[0, 1], abs=1e-9),
        )
