"""Scraped time series: selection, latest values, counter increases and target availability.

Non-finite samples are ignored, and samples with the same series and timestamp are deduplicated to
the maximum value. Ordered operations are partitioned into blocks of a few minutes, so that a long
or dense series is distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmill.functions.clock import (
    EVALUATION_SCHEDULE,
    MICROS_PER_SECOND,
    SCRAPE_INTERVAL_S,
    WindowSchedule,
    epoch_micros,
    from_epoch_micros,
    period_index,
)
from grainmill.functions.numeric import floor_div, is_finite
from grainmill.operators.calls import TARGET_KEY
from grainmill.operators.ordered import (
    BLOCK,
    running_max,
    latest,
    running_sum,
    with_running_aggregates,
)
from grainmill.operators.pages import UP_METRIC
from grainmill.operators.ticks import explode_to_windows

COUNTER_KEYS = [*TARGET_KEY, "metric"]
SECONDS_PER_BLOCK = 300


def label(name: str) -> Column:
    """Return a label's value, or an empty string if it is missing, as label matchers expect."""
    return F.coalesce(F.try_element_at("label_set", F.lit(name)), F.lit(""))


def filter_finite_samples(samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the finite samples of the given metrics."""
    return samples.filter(F.col("metric").isin(*metrics) & is_finite("sample_value"))


def readings(samples: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Deduplicate samples by series and `ts`, keeping the maximum `sample_value`."""
    return samples.groupBy(*series_keys, "ts").agg(
        F.max("sample_value").alias("sample_value")
    )


def get_latest_readings(samples: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Return the latest `ts` and `sample_value` of each series."""
    latest_sample = F.max(F.struct("ts", "sample_value"))
    return (
        samples.groupBy(*series_keys)
        .agg(latest_sample.alias("last"))
        .select(*series_keys, "last.*")
    )


def select(samples: DataFrame, matcher: Column) -> DataFrame:
    """Return the sample count and latest value of each series whose samples satisfy `matcher`; see `label`."""
    label_entries = F.sort_array(
        F.map_entries(F.map_filter("label_set", lambda _, value: value != ""))
    )
    labels_text = F.array_join(
        F.transform(label_entries, lambda e: F.concat_ws("=", e["key"], e["value"])),
        ",",
    )
    matching_samples = samples.filter(matcher & is_finite("sample_value")).withColumn(
        "labels_text", labels_text
    )
    series_keys = [*COUNTER_KEYS, "labels_text"]
    return (
        readings(matching_samples, series_keys)
        .groupBy(*series_keys)
        .agg(
            F.count("*").alias("n_samples"),
            F.max("ts").alias("last_ts"),
            F.max_by("sample_value", "ts").alias("last_value"),
        )
    )


def increase_between(previous: Column, current: Column) -> Column:
    """Return the counter increase. A decrease means a reset to zero, so the increase is the current value."""
    return F.when(current < previous, current).otherwise(current - previous)


def compute_counter_increases(samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return each counter sample with its increase over the previous sample and the cumulative increase."""
    with_blocks = readings(
        filter_finite_samples(samples, metrics), COUNTER_KEYS
    ).withColumn(BLOCK, period_index("ts", SECONDS_PER_BLOCK))
    value = F.col("sample_value")
    previous = F.col("previous")
    increase = F.col("increase")
    deltas = with_running_aggregates(
        with_blocks, COUNTER_KEYS, ["ts"], {"previous": latest(value, "ts")}
    )
    deltas = deltas.withColumn("increase", increase_between(previous, value))
    return with_running_aggregates(
        deltas, COUNTER_KEYS, ["ts"], {"earlier_increase": running_sum(increase)}
    ).select(
        *COUNTER_KEYS,
        "ts",
        "sample_value",
        "increase",
        (value < previous).eqNullSafe(True).alias("is_reset"),
        (F.col("earlier_increase") + F.coalesce(increase, F.lit(0.0))).alias(
            "total_increase"
        ),
    )


def get_latest_per_window(
    samples: DataFrame,
    metrics: Sequence[str],
    schedule: WindowSchedule = EVALUATION_SCHEDULE,
) -> DataFrame:
    """Return the latest `sample_value` per instance and metric in every non-empty window."""
    with_ticks = filter_finite_samples(samples, metrics).withColumn(
        "tick_no", schedule.tick_of("ts")
    )
    panes = get_latest_readings(with_ticks, [*COUNTER_KEYS, "tick_no"])
    windows = explode_to_windows(panes, schedule).groupBy(*COUNTER_KEYS, "tick_no")
    return windows.agg(F.max_by("sample_value", "ts").alias("sample_value"))


def availability(
    samples: DataFrame, scrape_interval_s: int = SCRAPE_INTERVAL_S
) -> DataFrame:
    """Compute each target's total, failed and missed scrape counts, availability and longest outage."""
    micros = F.col("micros")
    is_down = F.col("sample_value") == 0
    with_blocks = readings(
        filter_finite_samples(samples, [UP_METRIC]), TARGET_KEY
    ).withColumns(
        {"micros": epoch_micros("ts"), BLOCK: period_index("ts", SECONDS_PER_BLOCK)}
    )
    aggregates = {
        "previous": running_max(micros),
        "last_success": running_max(F.when(~is_down, micros)),
    }
    interval = scrape_interval_s * MICROS_PER_SECOND
    n_missed = F.greatest(
        floor_div(micros - F.col("previous") + interval // 2, interval) - 1, F.lit(0)
    )
    # Failed scrapes that follow the same successful scrape form one outage.
    outages = (
        with_running_aggregates(with_blocks, TARGET_KEY, ["micros"], aggregates)
        .groupBy(*TARGET_KEY, F.when(is_down, F.col("last_success")).alias("outage"))
        .agg(
            F.min(micros).alias("first_micros"),
            F.max(micros).alias("last_micros"),
            F.count("*").alias("scrapes"),
            F.count_if(is_down).alias("failed"),
            F.sum(n_missed).alias("missed"),
        )
    )
    return outages.groupBy(*TARGET_KEY).agg(
        from_epoch_micros(F.min("first_micros")).alias("first_ts"),
        from_epoch_micros(F.max("last_micros")).alias("last_ts"),
        *[F.sum(name).alias(name) for name in ("scrapes", "failed", "missed")],
        (
            (F.sum("scrapes") - F.sum("failed")) / (F.sum("scrapes") + F.sum("missed"))
        ).alias("availability"),
        F.max("failed").alias("longest_failed_run"),
    )
