"""Monitoring metrics and alerts reconstructed from the serving log.

Duplicate calls are counted once, and late-arriving calls are attributed to their completion time.
"""

from pyspark.sql import DataFrame, SparkSession

from grainmill.operators import call_alerts, calls, latency
from grainmill.rules import ERROR_RATE_ALERT, LATENCY_ALERT, TRAFFIC_DROP_ALERT, RuleSet
from grainmill.sources.tables import read_table


def serving_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each instance's counter values at every five-second scrape."""
    return calls.counters(read_table(spark, data_dir, "serving_log"))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative latency buckets with count and sum, per job and five-minute period."""
    return latency.build_latency_histogram(read_table(spark, data_dir, "serving_log"))


def last_prediction_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class probabilities of each instance's latest prediction at 30-second intervals."""
    return calls.gauges(read_table(spark, data_dir, "serving_log"))


def request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute prediction and error rates per instance every 30 seconds, zero-filling empty windows."""
    return calls.rates(read_table(spark, data_dir, "serving_log"))


def latency_p95_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's exact and bucket-estimated p95 latency over a five-minute sliding window."""
    quantiles = latency.compute_sliding_quantile(
        read_table(spark, data_dir, "serving_log"), 0.95
    )
    return quantiles.withColumnsRenamed(
        {"exact": "p95_exact", "from_buckets": "p95_buckets"}
    )


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median, p95 and p99 latency per job and hour using mergeable sketches."""
    return latency.compute_hourly_percentiles(
        read_table(spark, data_dir, "serving_log"), [50, 95, 99]
    )


def alert_error_rate_from_log(
    spark: SparkSession, data_dir: str, *, rules_path: str | None = None
) -> DataFrame:
    """Replay the error rate alert: more than 0.1 failed calls per second for two minutes."""
    rules = RuleSet.load(spark, rules_path)
    serving_log = read_table(spark, data_dir, "serving_log")
    return call_alerts.error_rate_alerts(
        serving_log, rules[ERROR_RATE_ALERT], rules.schedule
    )


def alert_latency_from_log(
    spark: SparkSession, data_dir: str, *, rules_path: str | None = None
) -> DataFrame:
    """Replay the latency alert: a job's p95 latency above one second for two minutes."""
    rules = RuleSet.load(spark, rules_path)
    serving_log = read_table(spark, data_dir, "serving_log")
    return call_alerts.latency_alerts(serving_log, rules[LATENCY_ALERT], rules.schedule)


def alert_traffic_drop_from_log(
    spark: SparkSession, data_dir: str, *, rules_path: str | None = None
) -> DataFrame:
    """Replay the traffic drop alert: an instance's five-minute prediction rate at zero for five minutes."""
    rules = RuleSet.load(spark, rules_path)
    serving_log = read_table(spark, data_dir, "serving_log")
    return call_alerts.traffic_drop_alerts(
        serving_log, rules[TRAFFIC_DROP_ALERT], rules.schedule
    )
