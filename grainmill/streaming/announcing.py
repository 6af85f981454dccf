"""Log of the notifications emitted by a streaming job."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.functions.clock import epoch_hour
from grainmill.operators.alerts import ALERT_KEY, FIRING
from grainmill.operators.lookup import materialize_lookup
from grainmill.operators.notifications import build_notification_json
from grainmill.rules import RuleSet
from grainmill.sources import files
from grainmill.streaming.sinks import PART, read_partitions

NOTIFICATIONS_SCHEMA = "alert string, job string, instance string, notification string, tick timestamp_ntz, body string"


@dataclass(frozen=True)
class NotificationLog:
    """An append-only table of JSON notifications. Logged entries are never resent, so replays are idempotent."""

    path: str
    rules: RuleSet

    def period(
        self, spark: SparkSession, first_tick: int, last_tick: int
    ) -> tuple[int, int]:
        """Return the tick range in which notifications may be due after a batch spanning the given ticks.

        The upper bound is the stream's clock: the last tick whose pane has ended. It advances with the rows
        of all targets, so an alert resolves even if its target never reports again.
        """
        clock_path = f"{self.path}/_clock.json"
        clock_tick = (
            files.read_json(spark, clock_path)
            if files.exists(spark, clock_path)
            else first_tick - 1
        )
        return min(first_tick, clock_tick + 1), max(last_tick - 1, clock_tick)

    def advance(self, spark: SparkSession, clock_tick: int) -> None:
        """Record that all notifications due up to this tick have been emitted."""
        files.write_json(spark, f"{self.path}/_clock.json", clock_tick)

    def announce(self, due_df: DataFrame) -> None:
        """Append each alert's `notification` at its `tick`, unless already logged between `tick` and `until`.

        `fired_at` is when the alert started firing. Only the hourly partitions covering those ranges are read.
        """
        spark, due_df = due_df.sparkSession, materialize_lookup(due_df)
        hours_df = due_df.select(
            F.explode(F.sequence(epoch_hour("tick"), epoch_hour("until")))
        ).distinct()
        if not (hours := [hour for (hour,) in hours_df.collect()]):
            return
        logged_df = read_partitions(spark, self.path, NOTIFICATIONS_SCHEMA, hours)
        join_conditions = [
            due_df[key] == logged_df[key] for key in (*ALERT_KEY, "notification")
        ]
        new_df = due_df.join(
            logged_df,
            [*join_conditions, logged_df.tick.between(due_df.tick, due_df.until)],
            "left_anti",
        )
        body = F.when(
            F.col("notification") == FIRING,
            build_notification_json(self.rules, "fired_at"),
        ).otherwise(build_notification_json(self.rules, "fired_at", "tick"))
        messages_df = new_df.select(
            *ALERT_KEY,
            "notification",
            "tick",
            body.alias("body"),
            epoch_hour("tick").alias(PART),
        )
        messages_df.hint("rebalance", PART).write.parquet(
            self.path, mode="append", partitionBy=PART
        )
