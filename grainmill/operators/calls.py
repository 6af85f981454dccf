"""Compute counters, rates and gauges directly from the log of completed calls.

Each operator deduplicates calls, selecting only the columns it needs, and then pre-aggregates them
to one row per series and pane before windowing.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmill.functions.clock import (
    EVALUATION_SCHEDULE,
    SCRAPE_INTERVAL_S,
    WindowSchedule,
)
from grainmill.functions.numeric import is_finite
from grainmill.operators.requests import HTTP_OK
from grainmill.operators.ticks import (
    tick_order_window,
    compute_dense_window_sums,
    forward_fill_ticks,
)

TARGET_KEY = ["job", "instance"]
TRAFFIC_COLUMNS = ["calls", "errors", "predictions"]

# Upper bounds of the latency histogram's buckets, in seconds.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
    math.inf,
)
BOUND_LABELS = [*map(str, LATENCY_BOUNDS[:-1]), "+Inf"]
BUCKET_COLUMNS = [f"bucket_{i}" for i in range(len(LATENCY_BOUNDS))]


def failed() -> Column:
    """True for calls whose status is not `HTTP_OK`, meaning they returned no predictions."""
    return F.col("http_status") != HTTP_OK


def has_latency() -> Column:
    """True for calls with a valid latency measurement, including failed calls."""
    return is_finite("latency_s") & (F.col("latency_s") >= 0)


def traffic_totals() -> list[Column]:
    """Return the `TRAFFIC_COLUMNS` aggregates. `errors` counts calls, whereas `predictions` counts scored rows."""
    return [
        F.count("*").alias("calls"),
        F.count_if(failed()).alias("errors"),
        F.coalesce(F.sum(F.when(~failed(), F.col("n_rows"))), F.lit(0)).alias(
            "predictions"
        ),
    ]


def bucket_counts() -> list[Column]:
    """Return the `BUCKET_COLUMNS` aggregates, which count the calls at or below each latency bound."""
    latency = F.when(has_latency(), F.col("latency_s"))
    buckets = zip(LATENCY_BOUNDS, BUCKET_COLUMNS, strict=True)
    return [F.count_if(latency <= bound).alias(name) for bound, name in buckets]


def last_prediction() -> Column:
    """Return an aggregate for the latest successful call with a probability, as a struct that sorts by recency."""
    has_prediction = ~failed() & is_finite("last_probability")
    call = F.struct(
        "finished_at", "call_id", F.col("last_probability").alias("probability")
    )
    return F.max(F.when(has_prediction, call)).alias("last_prediction")


def gauge_values(probability: Column) -> tuple[Column, Column, Column]:
    """Return the first and second class probabilities and whether the first was predicted. All default to 0."""
    return (
        F.coalesce(1 - probability, F.lit(0.0)),
        F.coalesce(probability, F.lit(0.0)),
        F.when(probability <= 0.5, 1).otherwise(0),
    )


def responses_to_call_log(responses: DataFrame) -> DataFrame:
    """Convert responses that have `received_at` and `latency_s` columns to call log rows."""
    return responses.withColumns(
        {
            "call_id": F.col("request_id"),
            "finished_at": F.col("received_at"),
            "last_probability": F.try_element_at("probabilities", F.lit(-1)),
        }
    )


def deduplicate_calls(calls: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `call_id` and the given columns, and deduplicate. Rows sharing a `call_id` are assumed identical."""
    return calls.select("call_id", *columns).distinct()


def traffic_panes(
    calls: DataFrame, schedule: WindowSchedule, *extra_aggs: Column
) -> DataFrame:
    """Compute `TRAFFIC_COLUMNS` and any extra aggregates per instance and pane."""
    deduplicated = deduplicate_calls(
        calls, *TARGET_KEY, "finished_at", "http_status", "n_rows"
    )
    return deduplicated.groupBy(
        *TARGET_KEY, schedule.tick_of("finished_at").alias("tick_no")
    ).agg(*traffic_totals(), *extra_aggs)


def counters(calls: DataFrame, scrape_interval_s: int = SCRAPE_INTERVAL_S) -> DataFrame:
    """Return each instance's cumulative counter values at every scrape from its first call to its last."""
    schedule = WindowSchedule(scrape_interval_s, scrape_interval_s)
    totals = {
        f"{name}_total": F.sum(name).over(tick_order_window(TARGET_KEY))
        for name in ("predictions", "errors", "calls")
    }
    samples = forward_fill_ticks(
        traffic_panes(calls, schedule).withColumns(totals), TARGET_KEY
    )
    return samples.select(*TARGET_KEY, schedule.time_of().alias("ts"), *totals)


def gauges(
    calls: DataFrame, schedule: WindowSchedule = EVALUATION_SCHEDULE
) -> DataFrame:
    """Return each instance's latest prediction as of every tick from its first call to its last."""
    panes = calls.groupBy(
        *TARGET_KEY, schedule.tick_of("finished_at").alias("tick_no")
    ).agg(last_prediction())
    running_latest = F.max("last_prediction").over(tick_order_window(TARGET_KEY))
    predictions = panes.withColumn("so_far", running_latest).select(
        *TARGET_KEY, "tick_no", "so_far.call_id", "so_far.probability"
    )
    first_probability, second_probability, is_first_class = gauge_values(
        F.col("probability")
    )
    return forward_fill_ticks(predictions, TARGET_KEY).select(
        *TARGET_KEY,
        schedule.time_of().alias("tick"),
        "call_id",
        first_probability.alias("probability_arvena"),
        second_probability.alias("probability_toskal"),
        is_first_class.alias("last_class_arvena"),
    )


def error_metrics(schedule: WindowSchedule) -> list[Column]:
    """Derive `error_rate` (per second) and `error_ratio` (per call) from a window's `errors` and `calls`."""
    return [
        (F.col("errors") / schedule.window_s).alias("error_rate"),
        F.try_divide("errors", "calls").alias("error_ratio"),
    ]


def rates(
    calls: DataFrame, schedule: WindowSchedule = EVALUATION_SCHEDULE
) -> DataFrame:
    """Compute traffic totals and per-second rates for each instance and window, zero-filling empty windows."""
    return compute_dense_window_sums(
        traffic_panes(calls, schedule), TARGET_KEY, TRAFFIC_COLUMNS, schedule
    ).select(
        *TARGET_KEY,
        schedule.time_of().alias("tick"),
        *TRAFFIC_COLUMNS,
        (F.col("predictions") / schedule.window_s).alias("prediction_rate"),
        *error_metrics(schedule),
    )
