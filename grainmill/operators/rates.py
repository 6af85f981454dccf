"""Per-second rates of scraped counters over sliding windows, and the signals derived from them.

Windows are aggregated from one summary per pane, so their cost does not depend on the number of samples.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainmill.functions.barrier import evaluate_once
from grainmill.functions.clock import (
    EVALUATION_SCHEDULE,
    MICROS_PER_SECOND,
    WindowSchedule,
)
from grainmill.functions.numeric import parse_decimal
from grainmill.operators.calls import BOUND_LABELS, TARGET_KEY
from grainmill.operators.panes import summarize_panes
from grainmill.operators.series import (
    COUNTER_KEYS,
    filter_finite_samples,
    increase_between,
    label,
)
from grainmill.operators.ticks import tick_order_window, explode_to_windows

# Relative tolerance when comparing a bucket to a quantile's target, since summed rates have rounding error.
RATE_TOLERANCE = 1e-9

BUCKET_KEYS = ["le", *COUNTER_KEYS]


def _summarize_windows(
    panes: DataFrame, series_keys: Sequence[str], schedule: WindowSchedule
) -> DataFrame:
    """Aggregate pane summaries for every window that contains at least one pane."""
    tick_window = tick_order_window(series_keys)
    lagged = panes.withColumns(
        {
            "previous": F.lag("last_value").over(tick_window),
            "since": F.lag("tick_no").over(tick_window),
        }
    )
    # Count the increase across a pane boundary only in windows that also contain the previous sample.
    boundary_increase = F.when(
        F.col("since") > F.col("tick_no") - schedule.panes,
        increase_between(F.col("previous"), F.col("first_value")),
    )
    return (
        explode_to_windows(lagged, schedule)
        .groupBy(*series_keys, "tick_no")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            F.min("first_micros").alias("first_micros"),
            F.max("last_micros").alias("last_micros"),
            F.min_by("first_value", "first_micros").alias("first_value"),
            F.sum(F.col("increase") + boundary_increase.otherwise(0.0)).alias(
                "increase"
            ),
        )
    )


def compute_window_rates(
    samples: DataFrame, series_keys: Sequence[str], schedule: WindowSchedule
) -> DataFrame:
    """Summarize raw samples into panes and apply `compute_rates_from_panes`."""
    return compute_rates_from_panes(
        summarize_panes(samples, series_keys, schedule), series_keys, schedule
    )


def compute_rates_from_panes(
    panes: DataFrame, series_keys: Sequence[str], schedule: WindowSchedule
) -> DataFrame:
    """Compute the per-second `rate` of each counter series for every window with at least two samples.

    The increase between the first and last sample is extrapolated to the window boundaries. A gap of
    at least 1.1 average sample intervals means the series started or ended there, so it is extrapolated
    by only half an interval. The start is never extrapolated past the counter's implied zero point.
    """
    n_intervals = F.col("n_samples") - 1
    increase = F.col("increase")
    first_value = F.col("first_value")
    span = F.col("last_micros") - F.col("first_micros")
    window_end = F.col("tick_no") * schedule.step_micros
    window_start = window_end - schedule.window_s * MICROS_PER_SECOND

    def extrapolate_gap(gap: Column) -> Column:
        return F.when(
            10 * gap * n_intervals >= 11 * span, span / n_intervals / 2
        ).otherwise(gap)

    time_since_zero = F.when(
        (increase > 0) & (first_value >= 0), span * first_value / increase
    )
    span_before = F.least(
        extrapolate_gap(F.col("first_micros") - window_start), time_since_zero
    )
    span_after = extrapolate_gap(window_end - F.col("last_micros"))
    rate = F.when(
        n_intervals > 0,
        increase * (span + span_before + span_after) / span / schedule.window_s,
    )
    windows = _summarize_windows(panes, series_keys, schedule)
    return windows.filter(n_intervals > 0).select(
        *series_keys, "tick_no", "n_samples", "increase", rate.alias("rate")
    )


def compute_counter_rates(
    samples: DataFrame,
    metrics: Sequence[str],
    schedule: WindowSchedule = EVALUATION_SCHEDULE,
) -> DataFrame:
    """Apply `compute_window_rates` to plain counters, per instance and metric."""
    return compute_window_rates(
        filter_finite_samples(samples, metrics), COUNTER_KEYS, schedule
    )


def normalize_buckets(
    samples: DataFrame, histograms: Sequence[str], counters: Sequence[str] = ()
) -> DataFrame:
    """Return valid samples with the bucket bound `le` normalized. A plain counter becomes one infinite bucket.

    The bound stays a string, because Spark adds a shuffle between a window and an aggregate keyed on a double.
    """
    le = F.col("le")
    bound = (
        F.when(F.col("metric").isin(list(counters)), BOUND_LABELS[-1])
        .when(le.isin(BOUND_LABELS), le)
        .when(parse_decimal(le) > 0, le.try_cast("double").cast("string"))
    )
    bucket_samples = filter_finite_samples(
        samples, [*histograms, *counters]
    ).withColumn("le", label("le"))
    return evaluate_once(bucket_samples, "le", bound).filter(le.isNotNull())


def bucket_rates(
    samples: DataFrame, metric: str, schedule: WindowSchedule = EVALUATION_SCHEDULE
) -> DataFrame:
    """Compute histogram bucket rates per instance, then sum them per job and bound `le`."""
    return (
        compute_window_rates(
            normalize_buckets(samples, [metric]), ["le", *TARGET_KEY], schedule
        )
        .groupBy("job", "tick_no", F.col("le").cast("double").alias("le"))
        .agg(F.count("*").alias("n_instances"), F.sum("rate").alias("rate"))
    )


def estimate_bucket_quantile(
    buckets: DataFrame, keys: Sequence[str], level: Column | float
) -> DataFrame:
    """Estimate a `quantile` per key from cumulative histogram buckets (`le`, `amount`).

    Interpolates linearly within the first bucket that reaches `level` of the `total`, or returns the
    last finite bound if that is the infinite bucket. The result is null unless there is both a positive
    infinite bucket and a finite one. Missing samples can make amounts decrease as `le` grows; such
    amounts are treated as the running maximum.
    """
    bucket_window = Window.partitionBy(*keys).orderBy("le")
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    le = F.col("le")
    amount = F.col("amount").cast("double")
    total = F.col("total")
    with_bounds = buckets.withColumns(
        {
            "lower": F.max(le).over(preceding_window),
            "below": F.coalesce(F.max(amount).over(preceding_window), F.lit(0.0)),
            "total": F.when(
                F.max(le).over(full_window) == math.inf, F.max(amount).over(full_window)
            ),
        }
    )
    lower_bound = F.coalesce("lower", F.lit(0.0))
    amount_below = F.col("below")
    target = total * level
    estimate = F.when(le == math.inf, F.col("lower")).otherwise(
        lower_bound
        + F.try_divide(
            (le - lower_bound) * (target - amount_below), amount - amount_below
        )
    )
    reaches_target = (total > 0) & (amount >= target * (1 - RATE_TOLERANCE))
    return with_bounds.groupBy(*keys).agg(
        F.max(total).alias("total"),
        F.min_by(estimate, F.when(reaches_target, le)).alias("quantile"),
    )


def histogram_quantile(
    samples: DataFrame,
    metric: str,
    level: float,
    schedule: WindowSchedule = EVALUATION_SCHEDULE,
) -> DataFrame:
    """Compute each job's `total` rate and estimated `quantile` at every tick from `bucket_rates`."""
    rates = bucket_rates(samples, metric, schedule).withColumnRenamed("rate", "amount")
    return estimate_bucket_quantile(rates, ["tick_no", "job"], level)


@dataclass(frozen=True)
class Signal:
    """A per-instance counter rate or, if `level` is set, a per-job histogram quantile."""

    name: str
    metric: str
    level: float | None = None


def _get_signal_metrics(signals: Sequence[Signal]) -> tuple[list[str], list[str]]:
    """Return the histogram and counter metric names used by the signals."""
    return sorted({s.metric for s in signals if s.level}), sorted(
        {s.metric for s in signals if not s.level}
    )


def _encode_metric_names(df: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    histograms, counters = _get_signal_metrics(signals)
    return df.withColumn(
        "metric",
        F.array_position(F.lit(histograms + counters), F.col("metric")).cast("int") - 1,
    )


def evaluate_signals(
    samples: DataFrame,
    signals: Sequence[Signal],
    schedule: WindowSchedule = EVALUATION_SCHEDULE,
) -> DataFrame:
    """Return the non-null `observed` value of each `signal` per tick. Job-level signals have an empty `instance`.

    All signals share one scan and the same shuffles, with metric names encoded as small integers.
    """
    encoded = _encode_metric_names(
        normalize_buckets(samples, *_get_signal_metrics(signals)), signals
    )
    return _evaluate_encoded_signals(
        summarize_panes(encoded, BUCKET_KEYS, schedule), signals, schedule
    )


def evaluate_signals_from_panes(
    panes: DataFrame, signals: Sequence[Signal], schedule: WindowSchedule
) -> DataFrame:
    """Evaluate signals from stored pane summaries; see `evaluate_signals`."""
    signal_panes = panes.filter(
        F.col("metric").isin([signal.metric for signal in signals])
    )
    return _evaluate_encoded_signals(
        _encode_metric_names(signal_panes, signals), signals, schedule
    )


def _evaluate_encoded_signals(
    panes: DataFrame, signals: Sequence[Signal], schedule: WindowSchedule
) -> DataFrame:
    histograms, counters = _get_signal_metrics(signals)
    metrics = histograms + counters
    signal_indices_by_metric = [
        [i for i, signal in enumerate(signals) if signal.metric == metric]
        for metric in metrics
    ]
    is_histogram = F.col("metric") < len(histograms)
    signal_no = F.col("signal_no")
    summed_rates = (
        compute_rates_from_panes(panes, BUCKET_KEYS, schedule)
        .withColumn("instance", F.when(is_histogram, "").otherwise(F.col("instance")))
        .groupBy("tick_no", *COUNTER_KEYS, F.col("le").cast("double").alias("le"))
        .agg(F.sum("rate").alias("amount"))
        .withColumn(
            "signal_no", F.explode(F.lit(signal_indices_by_metric)[F.col("metric")])
        )
    )
    level = F.lit([signal.level for signal in signals]).cast("array<double>")[signal_no]
    return (
        estimate_bucket_quantile(
            summed_rates, ["tick_no", *COUNTER_KEYS, "signal_no"], level
        )
        .select(
            F.lit([signal.name for signal in signals])[signal_no].alias("signal"),
            *TARGET_KEY,
            "tick_no",
            F.when(is_histogram, F.col("quantile"))
            .otherwise(F.col("total"))
            .alias("observed"),
        )
        .filter(F.col("observed").isNotNull())
    )
