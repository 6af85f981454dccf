"""Heartbeat gap detection for scrape targets, based on their `up` samples.

A target's *heartbeats* are its successful scrapes plus its first sample, regardless of value,
so that a target that never responds is also detected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainmill.functions.clock import period_index, plus_seconds
from grainmill.operators.calls import TARGET_KEY

SILENCE_TIMEOUT_S = 60


def silences(
    up_samples: DataFrame, now: Column, timeout_s: int = SILENCE_TIMEOUT_S
) -> DataFrame:
    """Find every heartbeat that is not followed by another within `timeout_s`, as of `now`.

    Such a gap cannot fit inside a time slot as long as the timeout, so only the first and last
    heartbeat of each slot need to be sorted.
    """
    success_ts = F.when(F.col("sample_value") == 1, F.col("ts"))
    slot_window = Window.partitionBy(*TARGET_KEY).orderBy("slot")
    first_sample_ts = F.when(F.row_number().over(slot_window) == 1, F.col("earliest"))
    return (
        up_samples.groupBy(*TARGET_KEY, period_index("ts", timeout_s).alias("slot"))
        .agg(
            F.min("ts").alias("earliest"),
            F.min(success_ts).alias("first_sign"),
            F.max(success_ts).alias("last_sign"),
        )
        .withColumns(
            {
                "first_sign": F.least("first_sign", first_sample_ts),
                "last_seen": F.greatest("last_sign", first_sample_ts),
            }
        )
        .filter(F.col("last_seen").isNotNull())
        .withColumns(
            {
                "down_at": plus_seconds("last_seen", timeout_s),
                "back_at": F.lead("first_sign").over(slot_window),
            }
        )
        .filter(F.coalesce("back_at", now) > F.col("down_at"))
        .select(*TARGET_KEY, "last_seen", "down_at", "back_at")
    )


def get_last_heartbeats(up_samples: DataFrame) -> DataFrame:
    """Return each target's last heartbeat as a successful sample, the only state needed to detect later gaps."""
    last_heartbeat = F.coalesce(
        F.max(F.when(F.col("sample_value") == 1, F.col("ts"))), F.min("ts")
    )
    return up_samples.groupBy(*TARGET_KEY).agg(
        last_heartbeat.alias("ts"), F.lit(1.0).alias("sample_value")
    )
