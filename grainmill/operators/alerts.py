"""Evaluate alert states from scraped samples and build reports from them.

An alert is *pending* from the first tick of a run of consecutive breaches and *firing* once that run
has lasted for the rule's hold duration. At any other tick with a value it is *inactive*.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainmill.functions.clock import WindowSchedule
from grainmill.operators import series
from grainmill.operators.calls import TARGET_KEY
from grainmill.operators.pages import UP_METRIC
from grainmill.operators.rates import (
    BUCKET_KEYS,
    Signal,
    normalize_buckets,
    evaluate_signals,
    evaluate_signals_from_panes,
)
from grainmill.operators.ticks import (
    tick_order_window,
    explode_to_windows,
    forward_fill_ticks,
    trailing_window,
    find_consecutive_runs,
    with_run_start,
)
from grainmill.rules import Rule, RuleSet

INACTIVE = "inactive"
PENDING = "pending"
FIRING = "firing"
ALERT_KEY = ["alert", *TARGET_KEY]


def with_state(
    ticks: DataFrame,
    keys: Sequence[str],
    is_breached: Column,
    hold_s: Column | int,
    schedule: WindowSchedule,
) -> DataFrame:
    """Add `tick`, `state` and `active_since` to series with one row per `tick_no`."""
    return with_state_from_runs(
        with_run_start(ticks, keys, is_breached), hold_s, schedule
    )


def with_state_from_runs(
    runs: DataFrame, hold_s: Column | int, schedule: WindowSchedule
) -> DataFrame:
    """Add the same columns as `with_state` to ticks that already have a `run_start`."""
    active_s = (F.col("tick_no") - F.col("run_start")) * schedule.step_s
    return runs.withColumns(
        {
            "tick": schedule.time_of(),
            "state": F.when(active_s >= hold_s, FIRING)
            .when(active_s >= 0, PENDING)
            .otherwise(INACTIVE),
            "active_since": schedule.time_of("run_start"),
        }
    )


def _evaluate_rules(
    rule_set: RuleSet,
    get_latest: Callable[[str], DataFrame],
    get_observed: Callable[[list[Signal]], DataFrame],
) -> DataFrame:
    """Compute alert states from each metric's latest value per window and from rate-based signals."""
    observation_dfs = [
        get_latest(rule.metric).select(
            F.lit(rule.alert), *TARGET_KEY, "tick_no", "sample_value"
        )
        for rule in rule_set.rules
        if rule.signal == "latest"
    ]
    if signals := [
        Signal(rule.alert, rule.metric, rule.level)
        for rule in rule_set.rules
        if rule.signal != "latest"
    ]:
        observation_dfs.append(get_observed(signals))
    observations = (
        reduce(DataFrame.union, observation_dfs)
        .toDF(*ALERT_KEY, "tick_no", "observed")
        .filter(rule_set.by_alert(Rule.watches))
        .withColumn(
            "is_breached",
            rule_set.by_alert(lambda rule: rule.is_breached(F.col("observed"))),
        )
    )
    states = with_state(
        observations,
        ALERT_KEY,
        F.col("is_breached"),
        rule_set.attribute("hold_s"),
        rule_set.schedule,
    )
    return states.select(
        *ALERT_KEY,
        "tick_no",
        "tick",
        rule_set.attribute("severity"),
        "observed",
        "state",
        "active_since",
    )


def evaluate(samples: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Return the state of every alert, job and instance at each tick where its signal has a value.

    Job-level alerts have an empty `instance`.
    """
    samples, schedule = samples.filter(rule_set.watches()), rule_set.schedule
    return _evaluate_rules(
        rule_set,
        lambda metric: series.get_latest_per_window(samples, [metric], schedule),
        lambda signals: evaluate_signals(samples, signals, schedule),
    )


def select_rule_samples(samples: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Select the samples that the rules need, reducing their labels to the histogram bucket bound."""
    other_metrics = [
        metric for metric in rule_set.metrics if metric not in rule_set.histograms
    ]
    normalized = normalize_buckets(
        samples.filter(rule_set.watches()), rule_set.histograms, other_metrics
    )
    return normalized.select(*BUCKET_KEYS, "ts", "sample_value")


def evaluate_panes(panes: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Compute the same states as `evaluate` from stored pane aggregates of `select_rule_samples`."""

    def get_latest(metric: str) -> DataFrame:
        windows = explode_to_windows(
            panes.filter(F.col("metric") == metric), rule_set.schedule
        ).groupBy(*TARGET_KEY, "tick_no")
        return windows.agg(F.max_by("last_value", "last_micros").alias("sample_value"))

    return _evaluate_rules(
        rule_set,
        get_latest,
        lambda signals: evaluate_signals_from_panes(panes, signals, rule_set.schedule),
    )


def episodes(states: DataFrame, schedule: WindowSchedule) -> DataFrame:
    """Return one row per run of consecutive breaches. `fired_at` is null if the alert never fired."""
    is_firing = F.col("state") == FIRING
    has_next_value = (
        F.lead("tick_no")
        .over(tick_order_window(ALERT_KEY))
        .eqNullSafe(F.col("tick_no") + 1)
    )
    return (
        states.withColumn("has_next_value", has_next_value)
        .filter(F.col("state") != INACTIVE)
        .groupBy(*ALERT_KEY, "active_since", "severity")
        .agg(
            F.min(F.when(is_firing, F.col("tick"))).alias("fired_at"),
            schedule.time_of(F.max("tick_no") + 1).alias("resolved_at"),
            F.count_if(is_firing).alias("firing_ticks"),
            F.when(F.every("has_next_value"), "recovered")
            .otherwise("no_data")
            .alias("ended_by"),
            F.max("observed").alias("peak"),
            F.max("tick").alias("last_tick"),
            F.count("*").alias("n_ticks"),
        )
    )


def state_changes(states: DataFrame, schedule: WindowSchedule) -> DataFrame:
    """Return each alert's state transitions between ticks. Ticks without a value count as inactive."""
    tick = F.col("tick_no")
    state = F.col("state")
    window = tick_order_window(ALERT_KEY)
    active = states.filter(state != INACTIVE).withColumns(
        {
            "before": F.when(
                F.lag(tick).over(window) == tick - 1, F.lag(state).over(window)
            ).otherwise(INACTIVE),
            "after": F.when(F.lead(tick).over(window) == tick + 1, state).otherwise(
                INACTIVE
            ),
        }
    )
    transitions = F.stack(F.lit(2), tick, "before", state, tick + 1, state, "after")
    return (
        active.select(
            *ALERT_KEY, transitions.alias("tick_no", "from_state", "to_state")
        )
        .filter(F.col("from_state") != F.col("to_state"))
        .select(*ALERT_KEY, schedule.time_of().alias("tick"), "from_state", "to_state")
    )


def fleet_summary(states: DataFrame) -> DataFrame:
    """Count alerts by state for every tick and severity."""
    is_firing = F.col("state") == FIRING
    return states.groupBy("tick", "severity").agg(
        *[
            F.count_if(F.col("state") == state).alias(state)
            for state in (INACTIVE, PENDING, FIRING)
        ],
        F.count_distinct(F.when(is_firing, F.col("job"))).alias("firing_jobs"),
        F.min(F.when(is_firing, F.col("active_since"))).alias("oldest_active_since"),
    )


def find_coverage_gaps(samples: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Find runs of ticks where a per-instance rule had too few samples to evaluate a known target.

    A target is known from its first to its last `up` sample. A rate needs samples at two distinct
    timestamps in the window, and a latest value needs one.
    """
    schedule, ts = rule_set.schedule, F.col("ts")
    metrics = sorted({UP_METRIC, *rule_set.metrics})
    first_cols = {metric: f"first_{i}" for i, metric in enumerate(metrics)}
    last_cols = {metric: f"last_{i}" for i, metric in enumerate(metrics)}
    panes = (
        series.filter_finite_samples(samples, metrics)
        .groupBy(*TARGET_KEY, schedule.tick_of(ts).alias("tick_no"))
        .agg(
            *[
                F.min(F.when(F.col("metric") == metric, ts)).alias(first_cols[metric])
                for metric in metrics
            ],
            *[
                F.max(F.when(F.col("metric") == metric, ts)).alias(last_cols[metric])
                for metric in metrics
            ],
        )
    )
    target_window = Window.partitionBy(*TARGET_KEY)
    lookback_window = trailing_window(TARGET_KEY, schedule)
    is_monitored = schedule.time_of().between(
        F.min(first_cols[UP_METRIC]).over(target_window),
        F.max(last_cols[UP_METRIC]).over(target_window),
    )

    def alert_name_if_no_data(rule: Rule) -> Column:
        earliest_ts = F.min(
            F.when(~F.col("is_repeat"), F.col(first_cols[rule.metric]))
        ).over(lookback_window)
        latest_ts = F.max(
            F.when(~F.col("is_repeat"), F.col(last_cols[rule.metric]))
        ).over(lookback_window)
        has_data = (
            earliest_ts.isNotNull()
            if rule.signal == "latest"
            else earliest_ts < latest_ts
        )
        return F.when(has_data | ~rule.watches(), None).otherwise(rule.alert)

    gap_ticks = (
        forward_fill_ticks(panes, TARGET_KEY)
        .withColumn(
            "alerts",
            F.when(is_monitored, F.array(*map(alert_name_if_no_data, rule_set.rules))),
        )
        .select(
            F.explode(F.array_compact("alerts")).alias("alert"), *TARGET_KEY, "tick_no"
        )
    )
    return find_consecutive_runs(gap_ticks, ALERT_KEY).select(
        *ALERT_KEY,
        schedule.time_of("run_start").alias("first_tick"),
        schedule.time_of("run_end").alias("last_tick"),
        "n_ticks",
    )
