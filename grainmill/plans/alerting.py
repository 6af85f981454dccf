"""Alert rule evaluation over scraped samples, and the resulting notifications.

`rules_path` points to a JSON rule definition that overrides the packaged one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.functions.clock import period_index
from grainmill.operators import alerts, notifications, pages, series, targets
from grainmill.operators.calls import TARGET_KEY
from grainmill.rules import ERROR_RATE_ALERT, EXPORTER_DOWN_ALERT, RuleSet
from grainmill.session import allow_duplicate_json_keys
from grainmill.sources.scratch import materialize, resolve_output_dir
from grainmill.sources.sinks import overwrite_time_range, write_lines, write_table
from grainmill.sources.tables import read_table


def evaluate_alert_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules_path: str | None = None,
) -> DataFrame:
    """Evaluate every rule at every tick as inactive, pending or firing.

    Overwrites the evaluated time range in `alert_states`, only for the alerts and jobs present in the result.
    In that table, firing alerts also include their rule's summary.
    """
    rules = RuleSet.load(spark, rules_path)
    output_dir = resolve_output_dir(spark, out_dir, "alerts")
    states = alerts.evaluate(read_table(spark, data_dir, "metric_samples"), rules).drop(
        "tick_no"
    )
    annotated = states.withColumn(
        "summary", F.when(F.col("state") == alerts.FIRING, rules.attribute("summary"))
    )
    return overwrite_time_range(
        annotated, f"{output_dir}/alert_states", "tick", ["alert", "job"]
    ).drop("summary")


def alert_states_from_pages(
    spark: SparkSession, data_dir: str, *, rules_path: str | None = None
) -> DataFrame:
    """Evaluate every rule directly from the raw scraped pages. A page that cannot be parsed counts as an outage."""
    rules = RuleSet.load(spark, rules_path)
    # No need to deduplicate scrapes: samples with the same timestamp are counted once.
    samples = series.filter_finite_samples(
        pages.parse_samples(read_table(spark, data_dir, "scrape_pages")), rules.metrics
    )
    return alerts.evaluate(
        materialize(samples.drop("scrape_id", "line_no")), rules
    ).drop("tick_no")


def alert_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules_path: str | None = None,
) -> DataFrame:
    """Write one episode per fired alert to `episodes`, and as JSON lines to `notifications`."""
    rules = RuleSet.load(spark, rules_path)
    output_dir = resolve_output_dir(spark, out_dir, "episodes")
    states = alerts.evaluate(read_table(spark, data_dir, "metric_samples"), rules)
    fired_episodes = alerts.episodes(states, rules.schedule).filter(
        F.col("fired_at").isNotNull()
    )
    episodes = write_table(
        fired_episodes.drop("last_tick", "n_ticks"), f"{output_dir}/episodes"
    )
    messages = episodes.select(
        notifications.build_notification_json(rules, "fired_at", "resolved_at")
    )
    write_lines(messages, f"{output_dir}/notifications")
    return episodes


def alert_exporter_down(
    spark: SparkSession, data_dir: str, *, rules_path: str | None = None
) -> DataFrame:
    """Return every scrape target outage, and whether it lasted long enough for the alert to fire."""
    rules = RuleSet.load(spark, rules_path).only(EXPORTER_DOWN_ALERT)
    states = alerts.evaluate(read_table(spark, data_dir, "metric_samples"), rules)
    return alerts.episodes(states, rules.schedule).select(
        *TARGET_KEY, "active_since", "last_tick", "n_ticks", "fired_at"
    )


def unscraped_targets(
    spark: SparkSession, data_dir: str, *, rules_path: str | None = None
) -> DataFrame:
    """Find the periods in which a target was configured but never scraped, with the outage alert state of each.

    Rules are evaluated only for targets with samples, so these targets would otherwise raise no alert. Each is
    treated as down at every tick of its period, up to the latest sample timestamp across the fleet.
    """
    rules = RuleSet.load(spark, rules_path)
    samples = read_table(spark, data_dir, "metric_samples")
    rule = rules[EXPORTER_DOWN_ALERT]
    schedule = rules.schedule
    last_tick = samples.agg(period_index(F.max("ts"), schedule.step_s)).first()[0]
    target_configs = read_table(spark, data_dir, "scrape_targets")
    scrapes = series.filter_finite_samples(samples, [rule.metric])
    return targets.with_outage_state(
        targets.find_unscraped_periods(target_configs, scrapes),
        last_tick,
        rule.hold_s,
        schedule,
    )


def alert_no_data(
    spark: SparkSession, data_dir: str, *, rules_path: str | None = None
) -> DataFrame:
    """Find the periods in which missing samples prevented evaluation of the outage and error rate rules."""
    rules = RuleSet.load(spark, rules_path).only(EXPORTER_DOWN_ALERT, ERROR_RATE_ALERT)
    return alerts.find_coverage_gaps(
        read_table(spark, data_dir, "metric_samples"), rules
    )


def alert_summary(
    spark: SparkSession, data_dir: str, *, rules_path: str | None = None
) -> DataFrame:
    """Summarize the fleet's alerts by severity and state at every evaluation."""
    states = alerts.evaluate(
        read_table(spark, data_dir, "metric_samples"), RuleSet.load(spark, rules_path)
    )
    return alerts.fleet_summary(states)


def notification_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the received notifications into one record per alert occurrence."""
    allow_duplicate_json_keys(spark)
    return notifications.extract_alert_occurrences(
        read_table(spark, data_dir, "webhook_posts")
    )
