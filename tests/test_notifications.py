"""Tests for notification logging and notification history."""

import json
import re

from pyspark.sql import functions as F

from grainmill.operators import notifications
from grainmill.plans.alerting import alert_episodes, notification_history
from grainmill.streaming.ingestion import log_notifications
from tests import brute_force
from tests.support import assert_same_rows, read_input, to_records, to_sorted_tuples


def _extract_indents(text: str) -> list[str]:
    return re.findall(r"\n *", text)


def test_every_post_is_logged(spark, any_data, tmp_path):
    posts = {
        post["post_id"]: post
        for post in to_records(read_input(any_data, "webhook_posts"))
    }
    entries = to_records(log_notifications(spark, any_data, tmp_path))
    log = "".join(file.read_bytes().decode() for file in tmp_path.glob("log/*/*.txt"))

    assert sorted(entry["post_id"] for entry in entries) == sorted(posts)
    assert log.count("===== NOTIFICATION RECEIVED") == len(posts)
    for entry in entries:
        post, text = posts[entry["post_id"]], entry["logged_text"]
        payload = brute_force.parse_strict_json(post["body"])
        assert (
            entry["header"]
            == f"===== NOTIFICATION RECEIVED {post['received_at']:%Y-%m-%dT%H:%M:%S.%f} ====="
        )
        assert f"{entry['header']}\n{text}\n" in log
        assert entry["is_json"] == (payload is not brute_force.NOT_JSON)
        if entry["is_json"]:
            assert json.dumps(json.loads(text)) == json.dumps(payload)
            assert _extract_indents(text) == _extract_indents(
                json.dumps(payload, indent=2)
            )
            assert "\\u00e9" not in text
        else:
            assert text == post["body"]


def test_history_has_one_record_per_occurrence(spark, any_data):
    assert_same_rows(
        notification_history(spark, any_data), brute_force.alert_occurrences(any_data)
    )


def test_alert_episodes_round_trip_through_notifications(spark, odd, tmp_path):
    episodes_df = alert_episodes(spark, odd, tmp_path)
    episodes = to_sorted_tuples(
        episodes_df.select("alert", "job", "instance", "fired_at", "resolved_at")
    )
    posts_df = spark.read.text(f"{tmp_path}/notifications").select(
        F.xxhash64("value").alias("post_id"),
        F.localtimestamp().alias("received_at"),
        F.col("value").alias("body"),
    )
    assert len({alert for alert, *_ in episodes}) == 4
    assert all(
        json.loads(post.body)["alerts"][0]["annotations"]["summary"]
        for post in posts_df.collect()
    )
    actual_df = notifications.extract_alert_occurrences(posts_df).select(
        "alert", "job", "instance", "starts_at", "ends_at"
    )
    assert_same_rows(actual_df, episodes)
