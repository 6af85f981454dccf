"""Incremental computation of alert state changes from samples that may arrive out of order.

Readings are stored once. A micro-batch re-aggregates only the panes it touches and re-evaluates only the ticks
those panes can affect: a state change depends on at most one window plus the longest hold duration of history.
"""

import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.functions.clock import epoch_hour
from grainmill.operators import alerts
from grainmill.operators.calls import TARGET_KEY
from grainmill.operators.lookup import broadcast_if_small, materialize_lookup
from grainmill.operators.notifications import with_notifications
from grainmill.operators.panes import summarize_panes
from grainmill.operators.rates import BUCKET_KEYS
from grainmill.rules import RuleSet
from grainmill.sources.sizing import scale_shuffle_partitions, use_small_splits
from grainmill.streaming.segments import SegmentedTable, latest_by, unchanged

# Lookback periods, tried in order, for finding when a resolving alert started firing.
LOOK_BACK_HOURS = (1, 24, 30 * 24, sys.maxsize)

_PANE_KEY_SCHEMA = (
    "le string, job string, instance string, metric string, tick_no bigint"
)
_READINGS_SCHEMA = (
    f"{_PANE_KEY_SCHEMA}, ts timestamp_ntz, sample_value double, revision bigint"
)
_PANES_SCHEMA = f"""{_PANE_KEY_SCHEMA}, first_micros bigint, last_micros bigint, n_samples bigint, first_value double, last_value double,
    increase double, revision bigint"""
_CHANGES_SCHEMA = "alert string, job string, instance string, tick timestamp_ntz, from_state string, to_state string"


def _net_changes(signed: DataFrame) -> DataFrame:
    """Net insertions (+1) against retractions (-1), so a recomputed state change is stored only once."""
    return (
        signed.groupBy(*signed.drop("sign").columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


@dataclass(frozen=True)
class LiveAlerts:
    """Maintains the `readings`, `panes` and `changes` tables in the `out` directory for one rule set."""

    out: str
    rules: RuleSet

    @property
    def _changes(self) -> SegmentedTable:
        return SegmentedTable(
            f"{self.out}/changes",
            f"{_CHANGES_SCHEMA}, sign bigint",
            _net_changes,
            epoch_hour("tick"),
        )

    def changes(self, spark: SparkSession) -> DataFrame:
        """Return all state changes for the samples so far, including those that follow if no more arrive."""
        return self._changes.read(spark).drop("sign")

    def notices(
        self, spark: SparkSession, first_tick: int, last_tick: int
    ) -> DataFrame:
        """Return the state changes in a tick range that require a `notification`, with each alert's `fired_at`.

        The lookback is extended only until every alert's `fired_at` is found.
        """
        schedule = self.rules.schedule
        is_due = F.col("notification").isNotNull() & schedule.tick_of("tick").between(
            first_tick, last_tick
        )
        for lookback_hours in LOOK_BACK_HOURS:
            hours = range(
                schedule.hour_of(first_tick) - lookback_hours,
                schedule.hour_of(last_tick) + 1,
            )
            notifications_df = with_notifications(
                self._changes.read(spark, hours)
            ).filter(is_due)
            due_df = materialize_lookup(
                notifications_df.select(
                    *alerts.ALERT_KEY, "tick", "notification", "fired_at"
                )
            )
            if due_df.filter(F.col("fired_at").isNull()).isEmpty():
                break
        return due_df

    def take(self, samples_df: DataFrame, batch_id: int) -> list[int]:
        """Process a micro-batch of samples and return the ticks of the affected panes."""
        spark = samples_df.sparkSession
        schedule = self.rules.schedule
        partition_hour = epoch_hour(schedule.time_of())
        readings = SegmentedTable(
            f"{self.out}/readings", _READINGS_SCHEMA, unchanged, partition_hour
        )
        panes = SegmentedTable(
            f"{self.out}/panes",
            _PANES_SCHEMA,
            latest_by([*BUCKET_KEYS, "tick_no"], "revision"),
            partition_hour,
        )

        revision = F.lit(batch_id).cast("long")
        rule_samples_df = alerts.select_rule_samples(samples_df, self.rules)
        readings.merge(
            rule_samples_df.withColumns(
                {"tick_no": schedule.tick_of("ts"), "revision": revision}
            ),
            batch_id,
        )
        # Column pruning does not apply to a micro-batch, so use only the stored readings from here on.
        new_readings_df = readings.newest(spark).filter(F.col("revision") == revision)
        with use_small_splits(spark), scale_shuffle_partitions(new_readings_df):
            affected_keys_df = materialize_lookup(
                new_readings_df.select(*TARGET_KEY, "tick_no").distinct()
            )
            ticks = [
                tick
                for (tick,) in affected_keys_df.select("tick_no").distinct().collect()
            ]
            if ticks:
                candidates_df = readings.read(spark, schedule.hours_of(ticks)).filter(
                    F.col("tick_no") >= min(ticks)
                )
                pane_readings_df = candidates_df.join(
                    broadcast_if_small(affected_keys_df),
                    affected_keys_df.columns,
                    "left_semi",
                )
                panes.merge(
                    summarize_panes(pane_readings_df, BUCKET_KEYS, schedule).withColumn(
                        "revision", revision
                    ),
                    batch_id,
                )
                self._changes.merge(
                    self._revisions(panes, affected_keys_df, ticks), batch_id
                )
        return ticks

    def _revisions(
        self, panes: SegmentedTable, affected_keys_df: DataFrame, ticks: list[int]
    ) -> DataFrame:
        """Return recomputed changes (+1) and retractions of stored ones (-1) for ticks the updated panes affect."""
        spark = affected_keys_df.sparkSession
        schedule = self.rules.schedule
        lookback_ticks = self.rules.memory_s // schedule.step_s
        tick_no = F.col("tick_no")
        hours = schedule.hours_of(ticks, lookback_ticks)
        # Job-level rules use an empty instance as their scope.
        scopes_df = affected_keys_df.select(
            "job", F.explode(F.array("instance", F.lit(""))).alias("scope"), "tick_no"
        )
        tick_range_df = materialize_lookup(
            scopes_df.withColumn(
                "ahead",
                F.explode(F.sequence(F.lit(-lookback_ticks), F.lit(lookback_ticks))),
            )
            .groupBy("job", "scope", (tick_no + F.col("ahead")).alias("tick_no"))
            .agg((F.max("ahead") >= 0).alias("can_change"))
        )

        def filter_to_tick_range(
            df: DataFrame, scope: Column, tick: Column, condition: Column
        ) -> DataFrame:
            scoped_df = df.withColumns({"scope": scope, "tick_no": tick})
            return (
                scoped_df.join(
                    broadcast_if_small(tick_range_df), ["job", "scope", "tick_no"]
                )
                .filter(condition)
                .select(df.columns)
            )

        def build_deltas(changes_df: DataFrame, sign: int) -> DataFrame:
            affected_changes_df = filter_to_tick_range(
                changes_df,
                F.col("instance"),
                schedule.tick_of("tick"),
                F.col("can_change"),
            )
            return affected_changes_df.withColumn("sign", F.lit(sign).cast("long"))

        pane_scope = F.when(F.col("metric").isin(self.rules.histograms), "").otherwise(
            F.col("instance")
        )
        required_panes_df = panes.read(
            spark,
            hours,
            lambda df: filter_to_tick_range(df, pane_scope, tick_no, F.lit(True)),
        )
        recomputed_df = alerts.state_changes(
            alerts.evaluate_panes(required_panes_df, self.rules), schedule
        )
        return build_deltas(recomputed_df, 1).unionByName(
            build_deltas(self._changes.read(spark, hours), -1)
        )
