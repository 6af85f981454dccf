"""Streaming alert jobs over scraped samples and pages. They use the same operators as the batch jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.functions.clock import MICROS_PER_SECOND, epoch_micros, from_epoch_micros
from grainmill.operators import silence
from grainmill.operators.alerts import ALERT_KEY
from grainmill.operators.calls import TARGET_KEY
from grainmill.operators.notifications import with_notifications
from grainmill.operators.pages import UP_METRIC
from grainmill.rules import RuleSet
from grainmill.sources.scratch import materialize, resolve_output_dir
from grainmill.sources.sizing import use_small_splits
from grainmill.streaming.announcing import NotificationLog
from grainmill.streaming.changes import LiveAlerts
from grainmill.streaming.ingestion import get_new_samples, sample_ledger
from grainmill.streaming.runner import CATCH_UP, LATENESS_S, Pace, arrived_in_time
from grainmill.streaming.sinks import Carryover, SettlingTable

SILENCES_SCHEMA = "job string, instance string, last_seen timestamp_ntz, down_at timestamp_ntz, back_at timestamp_ntz"


def _timestamp_literal(micros: int | None) -> Column:
    return from_epoch_micros(F.lit(micros).cast("long"))


def stream_alert_states(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules_path: str | None = None,
    lateness_s: int = LATENESS_S,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Evaluate alert rules on the stream and write transitions between inactive, pending and firing to `changes`.

    Each transition is appended once, and retracted if a later sample invalidates it. A micro-batch re-evaluates
    only the ticks that its samples can affect.
    """
    output_path = resolve_output_dir(spark, out_dir, "live-alerts")
    rules = RuleSet.load(spark, rules_path)
    live_alerts = LiveAlerts(output_path, rules)
    stream_df = pace.read(spark, data_dir, "metric_samples").filter(
        F.col("metric").isin(rules.metrics)
    )
    with use_small_splits(spark):
        pace.run_batches(
            stream_df.filter(arrived_in_time("ts", "ingested_at", lateness_s)),
            live_alerts.take,
            output_path,
        )
    return live_alerts.changes(spark)


def stream_scrapes_to_notifications(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules_path: str | None = None,
    more_to_come: bool = False,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest samples from scraped pages, evaluate alert rules, and emit firing and resolved notifications.

    Writes `metric_samples.parquet`, `changes` and `notifications`, and returns the state changes. Late pages
    are never dropped, and an unparseable page counts as a failed scrape. A notification is emitted once a page
    newer than its state change has arrived. When the stream ends, notifications for changes after the last page
    are flushed, unless `more_to_come` indicates that a later run will resume the stream.
    """
    output_path = resolve_output_dir(spark, out_dir, "scrape-alerts")
    rules = RuleSet.load(spark, rules_path)
    ledger = sample_ledger(output_path)
    live_alerts = LiveAlerts(output_path, rules)
    log = NotificationLog(f"{output_path}/notifications", rules)

    def emit_notifications(notifications_df: DataFrame) -> None:
        log.announce(notifications_df.withColumn("until", F.col("tick")))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        samples_df = materialize(get_new_samples(ledger, batch_df, batch_id))
        ledger.append(samples_df, batch_id)
        if ticks := live_alerts.take(samples_df, batch_id):
            start_tick, end_tick = log.period(session, min(ticks), max(ticks))
            emit_notifications(live_alerts.notices(session, start_tick, end_tick))
            log.advance(session, end_tick)

    with use_small_splits(spark):
        pace.run_batches(
            pace.read(spark, data_dir, "scrape_pages"), process_batch, output_path
        )
    changes_df = with_notifications(live_alerts.changes(spark))
    if not more_to_come:
        emit_notifications(changes_df.dropna(subset="notification"))
    return changes_df.select(
        *ALERT_KEY,
        "tick",
        rules.attribute("severity"),
        "from_state",
        "to_state",
        "active_since",
        "notification",
    )


def stream_target_silence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    patience_s: int = silence.SILENCE_TIMEOUT_S,
    lateness_s: int = LATENESS_S,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Write to `silences` each target with no successful scrape for over `patience_s` (default: one minute).

    Event time advances with the samples of all targets, so a silence is reported even if its target never
    reports again. Files must arrive in `ingested_at` order. Data before the watermark (the latest arrival time
    minus the allowed lateness) is then final, and only one such sample per target is retained in state.
    """
    output_path = resolve_output_dir(spark, out_dir, "silences")
    silences_table = SettlingTable(f"{output_path}/silences")
    state = Carryover(f"{output_path}/last_seen")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df, previous_watermark = state.receive(batch_df, batch_id)
        is_before_watermark = F.col("ts") < _timestamp_literal(previous_watermark)
        recent_df = batch_df.unionByName(previous_df.filter(~is_before_watermark))
        retained_df = recent_df.unionByName(
            silence.get_last_heartbeats(previous_df.filter(is_before_watermark)),
            allowMissingColumns=True,
        )
        samples_df = state.hand_on(retained_df, batch_id)
        candidate_watermark = (
            epoch_micros(F.max("ingested_at")) - lateness_s * MICROS_PER_SECOND
        )
        max_event_time, watermark = samples_df.agg(
            epoch_micros(F.max("ts")),
            F.greatest(candidate_watermark, F.lit(previous_watermark)),
        ).first()
        state.mark(batch_df.sparkSession, watermark, batch_id)
        is_final = (F.col("back_at") < _timestamp_literal(watermark)).eqNullSafe(True)
        silences_table.write(
            silence.silences(
                samples_df, _timestamp_literal(max_event_time), patience_s
            ),
            is_final,
            batch_id,
        )

    stream_df = (
        pace.read(spark, data_dir, "metric_samples")
        .filter(
            (F.col("metric") == UP_METRIC)
            & arrived_in_time("ts", "ingested_at", lateness_s)
        )
        .select(*TARGET_KEY, "ts", "ingested_at", "sample_value")
    )
    pace.run_batches(stream_df, process_batch, output_path)
    return silences_table.read(spark, SILENCES_SCHEMA)
