"""Aggregate counter samples into one summary row per series and pane.

Adjusting for counter resets requires samples in time order. Scrapes occur at a regular interval, so an
aggregation can order them without sorting: each sample is assigned to a time *slot* shorter than the scrape
interval, and only one row per pane is shuffled. A pane with a slot collision (two distinct timestamps in
one slot) is flagged `is_crowded` and falls back to sorting.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainmill.functions.barrier import evaluate_once
from grainmill.functions.clock import SCRAPE_INTERVAL_S, WindowSchedule, epoch_micros
from grainmill.functions.numeric import floor_div
from grainmill.operators.lookup import materialize_lookup
from grainmill.operators.series import increase_between, readings
from grainmill.sources.scratch import materialize

SLOT_S = SCRAPE_INTERVAL_S - 1
MAX_SLOTS = 15


def _time_range_aggregates() -> list[Column]:
    return [
        epoch_micros(F.min("ts")).alias("first_micros"),
        epoch_micros(F.max("ts")).alias("last_micros"),
    ]


def _summarize_by_slots(
    samples: DataFrame, pane_keys: Sequence[str], n_slots: int
) -> DataFrame:
    slot_conditions = [F.col("slot") == slot for slot in range(n_slots)]
    slot_timestamps = [F.when(condition, F.col("ts")) for condition in slot_conditions]
    slot_values = F.array(
        *[
            F.max(F.when(condition, F.col("sample_value")))
            for condition in slot_conditions
        ]
    )
    has_collision = F.array(*map(F.min, slot_timestamps)) != F.array(
        *map(F.max, slot_timestamps)
    )
    deltas = F.transform(
        F.slice("values", 2, n_slots),
        lambda value, i: increase_between(F.get("values", i), value),
    )
    return (
        samples.groupBy(*pane_keys)
        .agg(
            *_time_range_aggregates(),
            slot_values.alias("per_slot"),
            has_collision.alias("is_crowded"),
        )
        .transform(evaluate_once, "values", F.array_compact("per_slot"))
        .withColumns(
            {
                "n_samples": F.size("values").cast("long"),
                "first_value": F.element_at("values", 1),
                "last_value": F.element_at("values", -1),
                "increase": F.aggregate(
                    deltas, F.lit(0.0), lambda acc, delta: acc + delta
                ),
            }
        )
        .drop("per_slot", "values")
    )


def _summarize_by_sorting(samples: DataFrame, pane_keys: Sequence[str]) -> DataFrame:
    value = F.col("sample_value")
    return (
        readings(samples, pane_keys)
        .withColumn(
            "previous", F.lag(value).over(Window.partitionBy(*pane_keys).orderBy("ts"))
        )
        .groupBy(*pane_keys)
        .agg(
            *_time_range_aggregates(),
            F.count("*").alias("n_samples"),
            F.min_by(value, "ts").alias("first_value"),
            F.max_by(value, "ts").alias("last_value"),
            F.sum(increase_between(F.coalesce("previous", value), value)).alias(
                "increase"
            ),
        )
    )


def summarize_panes(
    samples: DataFrame, series_keys: Sequence[str], schedule: WindowSchedule
) -> DataFrame:
    """Return the first and last sample, sample count and reset-adjusted `increase` per series and pane."""
    keys = ["tick_no", *series_keys]
    second = F.col("second")
    slot_s = max(SLOT_S, math.ceil(schedule.step_s / MAX_SLOTS))
    slotted = evaluate_once(
        samples, "second", WindowSchedule(1, 1).tick_of("ts") + (schedule.step_s - 1)
    ).withColumns(
        {
            "tick_no": floor_div(second, schedule.step_s),
            "slot": floor_div(F.pmod(second, schedule.step_s), slot_s),
        }
    )
    summaries = materialize(
        _summarize_by_slots(slotted, keys, math.ceil(schedule.step_s / slot_s))
    )
    valid_summaries = summaries.filter(~F.col("is_crowded")).drop("is_crowded")
    collision_panes = materialize_lookup(summaries.filter("is_crowded").select(keys))
    if not collision_panes.isLocal():
        return _summarize_by_sorting(slotted, keys)
    if collision_panes.isEmpty():
        return valid_summaries
    return valid_summaries.unionByName(
        _summarize_by_sorting(slotted.join(F.broadcast(collision_panes), keys), keys)
    )
