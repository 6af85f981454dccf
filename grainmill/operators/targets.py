"""Reconciliation of configured scrape targets with the samples received from them.

A target's config entries and samples are scanned together in time order, in blocks of a few minutes. This
avoids a range join, which would pair each of a target's entries with all of its samples.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainmill.functions.clock import WindowSchedule, period_index
from grainmill.operators.alerts import FIRING, INACTIVE, PENDING
from grainmill.operators.calls import TARGET_KEY
from grainmill.operators.ordered import BLOCK, running_max, with_running_aggregates
from grainmill.operators.series import SECONDS_PER_BLOCK
from grainmill.sources.scratch import materialize

_PERIOD_KEYS = [*TARGET_KEY, "configured_from"]


def _with_time_blocks(df: DataFrame, time_column: str) -> DataFrame:
    return df.withColumn(BLOCK, period_index(time_column, SECONDS_PER_BLOCK))


def merge_configured_periods(entries: DataFrame) -> DataFrame:
    """Merge each target's duplicate, overlapping or adjacent intervals. `configured_to` is null if open-ended."""
    start, end = F.col("valid_from"), F.col("end")
    # An open-ended interval sorts after all bounded ones.
    max_end = F.max(
        F.struct(F.col("valid_to").isNull().alias("is_endless"), "valid_to")
    )
    valid_entries = entries.filter(
        F.col("valid_to").isNull() | (F.col("valid_to") > start)
    )
    intervals = _with_time_blocks(
        valid_entries.groupBy(*TARGET_KEY, start).agg(max_end.alias("end")),
        "valid_from",
    )

    continues_period = (
        F.col("reach.is_endless") | (start <= F.col("reach.valid_to"))
    ).eqNullSafe(True)
    with_max_end = with_running_aggregates(
        intervals, TARGET_KEY, [start], {"reach": running_max(end)}
    )
    with_period_start = with_max_end.withColumn(
        "opens", F.when(~continues_period, start)
    )
    return (
        with_running_aggregates(
            with_period_start,
            TARGET_KEY,
            [start],
            {"opened": running_max(F.col("opens"))},
        )
        .groupBy(*TARGET_KEY, F.coalesce("opens", "opened").alias("configured_from"))
        .agg(F.max(end)["valid_to"].alias("configured_to"))
    )


def find_unscraped_periods(entries: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Return the configured periods that contain no `ts` from their target's `scrapes`."""
    periods = materialize(merge_configured_periods(entries))
    period_starts = periods.select(
        *TARGET_KEY,
        F.col("configured_from").alias("ts"),
        F.struct("configured_from", "configured_to").alias("begins")
    )
    events = period_starts.unionByName(
        scrapes.select(*TARGET_KEY, "ts").distinct(), allowMissingColumns=True
    )
    sort_keys = ["ts", F.col("begins").isNull()]
    scraped_periods = (
        with_running_aggregates(
            _with_time_blocks(events, "ts"),
            TARGET_KEY,
            sort_keys,
            {"period": running_max(F.col("begins"))},
        )
        .filter(
            F.col("begins").isNull()
            & ~(F.col("ts") >= F.col("period.configured_to")).eqNullSafe(True)
        )
        .select(*TARGET_KEY, "period.configured_from")
    )
    return periods.join(scraped_periods.distinct(), _PERIOD_KEYS, "left_anti")


def with_outage_state(
    periods: DataFrame, last_tick: int | None, hold_s: int, schedule: WindowSchedule
) -> DataFrame:
    """Add the alert state, assuming the alert condition is true at every tick of the period up to `last_tick`."""
    first_tick = schedule.tick_of("configured_from")
    n_ticks = F.col("n_ticks")
    hold_ticks = -(-hold_s // schedule.step_s)
    end_tick_exclusive = (
        first_tick
        if last_tick is None
        else F.least(schedule.tick_of("configured_to"), F.lit(last_tick + 1))
    )
    return periods.withColumn(
        "n_ticks", F.greatest(end_tick_exclusive - first_tick, F.lit(0))
    ).withColumns(
        {
            "active_since": F.when(n_ticks > 0, schedule.time_of(first_tick)),
            "last_tick": F.when(
                n_ticks > 0, schedule.time_of(first_tick + n_ticks - 1)
            ),
            "fired_at": F.when(
                n_ticks > hold_ticks, schedule.time_of(first_tick + hold_ticks)
            ),
            "state": F.when(n_ticks > hold_ticks, FIRING)
            .when(n_ticks > 0, PENDING)
            .otherwise(INACTIVE),
        }
    )
