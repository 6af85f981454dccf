"""Replay alert rules over the call log, which gives exact values where scraped counters give estimates.

Each function returns the ticks at which its rule is breached, marked as pending or firing.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grainmill.errors import ConfigurationError
from grainmill.functions.clock import WindowSchedule
from grainmill.operators import calls
from grainmill.operators.alerts import with_state
from grainmill.operators.calls import TARGET_KEY
from grainmill.operators.latency import select_measured_latencies
from grainmill.operators.ticks import compute_dense_window_sums, compute_window_sums
from grainmill.rules import Rule


def error_rate_alerts(
    call_log: DataFrame, rule: Rule, schedule: WindowSchedule
) -> DataFrame:
    """Return the ticks at which an instance's failed calls per second breach the rule."""
    panes = calls.traffic_panes(call_log.filter(rule.watches()), schedule)
    windows = compute_window_sums(panes, TARGET_KEY, ["calls", "errors"], schedule)
    breaches = windows.filter(rule.is_breached(F.col("errors") / schedule.window_s))
    return with_state(breaches, TARGET_KEY, F.lit(True), rule.hold_s, schedule).select(
        *TARGET_KEY,
        "tick",
        "errors",
        *calls.error_metrics(schedule),
        "active_since",
        "state",
    )


def latency_alerts(
    call_log: DataFrame, rule: Rule, schedule: WindowSchedule
) -> DataFrame:
    """Return the ticks at which a job's latency quantile is above the rule's threshold.

    This holds exactly when the fraction of calls slower than the threshold exceeds `1 - rule.level`,
    so only the total and slow call counts are needed.
    """
    if rule.comparison != ">" or rule.level is None:
        raise ConfigurationError(
            f"{rule.alert}: only a quantile above a threshold can be replayed from counts"
        )
    panes = (
        select_measured_latencies(call_log.filter(rule.watches()), schedule)
        .groupBy("job", "tick_no")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("latency_s") > rule.threshold).alias("slow_calls"),
        )
    )
    max_slow_fraction = 1 - Fraction(str(rule.level))
    is_breached = (
        F.col("slow_calls") * max_slow_fraction.denominator
        > F.col("n") * max_slow_fraction.numerator
    )
    breaches = compute_window_sums(
        panes, ["job"], ["n", "slow_calls"], schedule
    ).filter(is_breached)
    return with_state(breaches, ["job"], F.lit(True), rule.hold_s, schedule).select(
        "job", "tick", "n", "slow_calls", "active_since", "state"
    )


def traffic_drop_alerts(
    call_log: DataFrame, rule: Rule, schedule: WindowSchedule
) -> DataFrame:
    """Return the ticks between an instance's first and last call where scored rows per second breach the rule."""
    scored_rows = F.when(
        ~calls.failed() & (F.col("n_rows") > 0), F.col("n_rows")
    ).otherwise(0)
    extra_aggs = F.sum(scored_rows).alias("scored_rows"), F.max("finished_at").alias(
        "last_call"
    )
    last_call = F.max("last_call").over(Window.partitionBy(*TARGET_KEY))
    panes = calls.traffic_panes(
        call_log.filter(rule.watches()), schedule, *extra_aggs
    ).withColumn("last_call", last_call)
    breaches = (
        compute_dense_window_sums(panes, TARGET_KEY, ["calls", "scored_rows"], schedule)
        .filter(rule.is_breached(F.col("scored_rows") / schedule.window_s))
        .filter(schedule.time_of() <= F.col("last_call"))
    )
    return with_state(breaches, TARGET_KEY, F.lit(True), rule.hold_s, schedule).select(
        *TARGET_KEY, "tick", "calls", "active_since", "state"
    )
