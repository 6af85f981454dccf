"""Tests that streaming results are independent of micro-batch boundaries, restarts and replays."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from grainmill.jobs import all_jobs
from grainmill.rules import RuleSet
from grainmill.statements import sql_statements
from grainmill.streaming.alerting import stream_target_silence
from grainmill.streaming.changes import LiveAlerts
from tests import brute_force
from tests.support import at, append_input_file, read_input, run_sql, to_sorted_tuples


def _split_table(table: pa.Table, num_chunks: int) -> list[pa.Table]:
    chunk_size = -(-table.num_rows // num_chunks)
    return [table.slice(i * chunk_size, chunk_size) for i in range(num_chunks)]


def _delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the sink has written its batch."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def inbox(odd, tmp_path):
    """Create a streaming input directory preloaded with model bundles."""
    return append_input_file(
        tmp_path / "inbox", "model_bundles", read_input(odd, "model_bundles")
    )


def test_null_ingestion_time_fails_stream(spark, inbox):
    append_input_file(
        inbox, "metric_samples", [("job", "a:1", "up", {}, at(0), None, 0.0)]
    )
    with pytest.raises(StreamingQueryException, match="has no ingested_at"):
        all_jobs()["stream_alert_states"](spark, inbox)


def _expected_changes_from_pages(data_dir: str, staging_dir: Path) -> pa.Table:
    """Compute expected alert state changes by running the reference SQL on pages parsed in pure Python."""
    scraped = brute_force.scraped_samples(data_dir)
    samples = [
        (*target, metric, labels, ts, ts, value)
        for _, _, *target, ts, metric, labels, value in scraped
    ]
    statement = f"""
        WITH now AS ({sql_statements()["evaluate_alert_rules"]}),
             earlier AS (SELECT * REPLACE (tick + INTERVAL 30 SECOND AS tick) FROM now)
        SELECT alert, job, instance, tick, coalesce(now.severity, earlier.severity) AS severity,
               coalesce(earlier.state, 'inactive') AS from_state, coalesce(now.state, 'inactive') AS to_state,
               coalesce(now.active_since, earlier.active_since) AS active_since,
               CASE 'firing' WHEN to_state THEN 'firing' WHEN from_state THEN 'resolved' END AS notification
        FROM now FULL JOIN earlier USING (alert, job, instance, tick) WHERE from_state <> to_state"""
    return run_sql(statement, append_input_file(staging_dir, "metric_samples", samples))


def test_resolved_notification_includes_fired_at_from_hours_earlier(
    spark, inbox, tmp_path
):
    recovery_s = 3 * 3600
    output_dir = str(tmp_path / "out")
    rules = RuleSet.load(spark, None)
    scrapes = [
        ("job", "a", "up", {}, at(s), at(s), float(s >= recovery_s))
        for s in range(0, recovery_s + 60, 30)
    ]
    all_jobs()["stream_alert_states"](
        spark, append_input_file(inbox, "metric_samples", scrapes), output_dir
    )
    live_alerts = LiveAlerts(output_dir, rules)
    last_tick = max(
        tick
        for (tick,) in to_sorted_tuples(
            live_alerts.changes(spark).select(rules.schedule.tick_of("tick"))
        )
    )
    notifications_df = live_alerts.notices(spark, last_tick, last_tick).select(
        "notification", "tick", "fired_at"
    )
    assert to_sorted_tuples(notifications_df) == [("resolved", at(recovery_s), at(60))]


def test_scrape_gap_is_reported_before_target_recovers(spark, inbox, tmp_path):
    def ingest_and_get_gaps(*scrapes: tuple[str, int]) -> list[tuple]:
        append_input_file(
            inbox,
            "metric_samples",
            [("job", instance, "up", {}, at(s), at(s), 1.0) for instance, s in scrapes],
        )
        return to_sorted_tuples(
            stream_target_silence(spark, inbox, tmp_path / "out").filter(
                "instance = 'quiet'"
            )
        )

    assert ingest_and_get_gaps(("quiet", 0), ("busy", 60)) == []
    assert ingest_and_get_gaps(("busy", 5000)) == [
        ("job", "quiet", at(0), at(60), None)
    ]
    assert ingest_and_get_gaps(("quiet", 5010)) == [
        ("job", "quiet", at(0), at(60), at(5010))
    ]
