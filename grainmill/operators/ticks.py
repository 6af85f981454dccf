"""Sliding windows and consecutive runs over series with at most one row per tick.

Callers first aggregate their events into panes. The length of a series is then bounded by the tick
interval (2,880 rows a day at 30 seconds), regardless of event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from grainmill.functions.clock import WindowSchedule

_TICKS_PER_ARRAY = 4096


def tick_order_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by tick."""
    return Window.partitionBy(*keys).orderBy("tick_no")


def trailing_window(keys: Sequence[str], schedule: WindowSchedule) -> WindowSpec:
    """Return a window over the last `schedule.panes` ticks, including the current one."""
    return tick_order_window(keys).rangeBetween(1 - schedule.panes, 0)


def explode_to_windows(panes: DataFrame, schedule: WindowSchedule) -> DataFrame:
    """Explode each pane into one row per tick whose window contains it."""
    return panes.withColumn(
        "tick_no",
        F.explode(F.array(*[F.col("tick_no") + i for i in range(schedule.panes)])),
    )


def compute_window_sums(
    panes: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    schedule: WindowSchedule,
) -> DataFrame:
    """Sum pane totals for every window that contains at least one pane."""
    totals = [F.sum(name).alias(name) for name in sum_cols]
    return explode_to_windows(panes, schedule).groupBy(*keys, "tick_no").agg(*totals)


def forward_fill_ticks(
    panes: DataFrame, keys: Sequence[str], ticks_after_last: int = 0
) -> DataFrame:
    """Forward-fill missing ticks in each series, flagging the filled rows with `is_repeat`."""
    tick = F.col("tick_no")
    fill_end = F.coalesce(
        F.lead(tick).over(tick_order_window(keys)) - 1, tick + ticks_after_last
    )
    # Explode in two stages so that a long gap never produces one huge array.
    chunk_end = F.least(F.col("_stretch") + (_TICKS_PER_ARRAY - 1), "_last")
    return (
        panes.withColumns({"_first": tick, "_last": fill_end})
        .withColumn(
            "_stretch",
            F.explode(F.sequence("_first", "_last", F.lit(_TICKS_PER_ARRAY))),
        )
        .withColumn("tick_no", F.explode(F.sequence("_stretch", chunk_end)))
        .select(*panes.columns, (tick > F.col("_first")).alias("is_repeat"))
    )


def compute_dense_window_sums(
    panes: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    schedule: WindowSchedule,
) -> DataFrame:
    """Like `compute_window_sums`, but emit zeros for empty windows within a series' time range.

    Other columns are forward-filled from the latest pane.
    """
    window = trailing_window(keys, schedule)
    totals = {
        name: F.sum(F.when(F.col("is_repeat"), 0).otherwise(F.col(name))).over(window)
        for name in sum_cols
    }
    return (
        forward_fill_ticks(panes, keys, schedule.panes - 1)
        .withColumns(totals)
        .drop("is_repeat")
    )


def with_run_start(
    series: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Add `run_start`: the first tick of each consecutive run where `condition` is true, otherwise null.

    A missing tick ends a run, as does a tick where the condition is false.
    """
    tick = F.col("tick_no")
    window = tick_order_window(keys)
    continues_run = F.lag(F.when(condition, tick)).over(window).eqNullSafe(tick - 1)
    run_starts = series.withColumn(
        "run_start", F.when(condition & ~continues_run, tick)
    )
    return run_starts.withColumn(
        "run_start", F.when(condition, F.max("run_start").over(window))
    )


def find_consecutive_runs(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per run of consecutive ticks in a series, with `run_start`, `run_end` and `n_ticks`."""
    return (
        with_run_start(ticks, keys, F.lit(True))
        .groupBy(*keys, "run_start")
        .agg(F.max("tick_no").alias("run_end"), F.count("*").alias("n_ticks"))
    )
