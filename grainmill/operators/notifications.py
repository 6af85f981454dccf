"""Build alert notification payloads, and log and parse received notifications."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainmill.functions.strict_json import indented_json, json_string, with_parsed_json
from grainmill.operators.alerts import ALERT_KEY, FIRING, INACTIVE
from grainmill.rules import RuleSet

RESOLVED = "resolved"

# Formats used by the notification protocol and log entry headers.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
UNSET_END_TIME = "0001-01-01T00:00:00Z"
LOG_HEADER = "===== NOTIFICATION RECEIVED %s ====="
LOG_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_ALERTS_TYPE = """array<struct<
    status: variant, startsAt: variant, endsAt: variant,
    labels: struct<alertname: variant, job: variant, instance: variant>>>"""


def build_notification_json(
    rule_set: RuleSet, starts_at: str, ends_at: str | None = None
) -> Column:
    """Build the JSON payload for a row's alert. The status is resolved if `ends_at` names a column, else firing."""
    status = F.lit(RESOLVED if ends_at else FIRING).alias("status")
    labels = F.struct(
        F.col("alert").alias("alertname"),
        rule_set.attribute("severity"),
        "job",
        F.nullif("instance", F.lit("")).alias("instance"),
    )
    alert = F.struct(
        status,
        labels.alias("labels"),
        F.struct(
            rule_set.attribute("summary"), rule_set.attribute("description")
        ).alias("annotations"),
        _format_time(starts_at, TIME_FORMAT).alias("startsAt"),
        (
            _format_time(ends_at, TIME_FORMAT) if ends_at else F.lit(UNSET_END_TIME)
        ).alias("endsAt"),
    )
    return F.to_json(F.struct(status, F.array(alert).alias("alerts")))


def with_notifications(transitions: DataFrame) -> DataFrame:
    """Add `active_since`, the `notification` to send (if any) and `fired_at` to each alert state transition."""
    from_state = F.col("from_state")
    to_state = F.col("to_state")
    tick = F.col("tick")
    running_window = Window.partitionBy(*ALERT_KEY).orderBy("tick")
    return transitions.withColumns(
        {
            "active_since": F.max(F.when(from_state == INACTIVE, tick)).over(
                running_window
            ),
            "notification": F.when(to_state == FIRING, FIRING).when(
                from_state == FIRING, RESOLVED
            ),
            "fired_at": F.max(F.when(to_state == FIRING, tick)).over(running_window),
        }
    )


def _format_time(timestamp_col: str, pattern: str) -> Column:
    """Format a timestamp with `to_json`, which unlike `date_format` does not depend on the session time zone."""
    serialized = F.to_json(F.array(timestamp_col), {"timestampNTZFormat": pattern})
    return F.btrim(serialized, F.lit('["]'))


def format_log_entries(posts: DataFrame) -> DataFrame:
    """Build each post's `header` and `logged_text`. JSON bodies are pretty-printed; others are left unchanged."""
    return posts.withColumn("indented", indented_json("body")).select(
        "post_id",
        "received_at",
        F.col("indented").isNotNull().alias("is_json"),
        F.format_string(LOG_HEADER, _format_time("received_at", LOG_TIME_FORMAT)).alias(
            "header"
        ),
        F.coalesce("indented", "body").alias("logged_text"),
    )


def _parse_time(value: Column) -> Column:
    text = json_string(value)
    return F.when(
        text.rlike(_TIME_PATTERN), F.rtrim(text, F.lit("Z")).try_cast("timestamp_ntz")
    )


def extract_alert_occurrences(posts: DataFrame) -> DataFrame:
    """Return one row per alert occurrence in `posts`, with its notification counts and end time."""
    is_resolved = F.col("status") == RESOLVED
    parsed_alerts = (
        with_parsed_json(posts, "body", "document")
        .select(
            "post_id",
            "received_at",
            F.inline(F.try_variant_get("document", "$.alerts", _ALERTS_TYPE)),
        )
        .select(
            "post_id",
            "received_at",
            json_string(F.col("status")).alias("status"),
            json_string(F.col("labels.alertname")).alias("alert"),
            F.coalesce(json_string(F.col("labels.job")), F.lit("")).alias("job"),
            F.coalesce(json_string(F.col("labels.instance")), F.lit("")).alias(
                "instance"
            ),
            _parse_time(F.col("startsAt")).alias("starts_at"),
            _parse_time(F.col("endsAt")).alias("ends_at"),
        )
        .filter(F.col("status").isin(FIRING, RESOLVED))
        .dropna(subset=["alert", "starts_at"])
    )
    occurrence_keys = [*ALERT_KEY, "starts_at"]
    return (
        parsed_alerts.groupBy(*occurrence_keys, "post_id", "received_at", "status")
        .agg(F.max("ends_at").alias("ends_at"))
        .groupBy(*occurrence_keys)
        .agg(
            F.count_if(~is_resolved).alias("firing_posts"),
            F.count_if(is_resolved).alias("resolved_posts"),
            F.min("received_at").alias("first_received_at"),
            F.max(F.when(is_resolved, F.col("ends_at"))).alias("ends_at"),
        )
        .withColumn("duration_s", (F.col("ends_at") - F.col("starts_at")).cast("long"))
    )
