"""Build the panel data for the service dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainmill.functions.clock import EVALUATION_SCHEDULE, WindowSchedule
from grainmill.operators import exporter, series
from grainmill.operators.calls import TARGET_KEY
from grainmill.operators.rates import Signal, evaluate_signals

# Panels that show the raw value of a metric's latest sample.
LATEST_VALUE_PANELS = {
    exporter.PREDICTIONS_METRIC: "total_predictions",
    exporter.FIRST_CLASS_METRIC: "probability_arvena",
    exporter.SECOND_CLASS_METRIC: "probability_toskal",
}
TIME_SERIES_PANELS = (
    Signal("error_rate", exporter.ERRORS_METRIC),
    Signal("latency_p95", exporter.LATENCY_BUCKET_METRIC, level=0.95),
)


def panels(
    samples: DataFrame, schedule: WindowSchedule = EVALUATION_SCHEDULE
) -> DataFrame:
    """Return one row per panel, job, instance and timestamp. The latency panel is aggregated per job."""
    metrics = list(LATEST_VALUE_PANELS)
    panel_by_metric = F.map_from_arrays(
        F.lit(metrics), F.lit(list(LATEST_VALUE_PANELS.values()))
    )
    latest = series.get_latest_readings(
        series.filter_finite_samples(samples, metrics), series.COUNTER_KEYS
    ).select(panel_by_metric[F.col("metric")], *TARGET_KEY, "ts", "sample_value")
    time_series = evaluate_signals(samples, TIME_SERIES_PANELS, schedule).select(
        "signal", *TARGET_KEY, schedule.time_of(), "observed"
    )
    return latest.union(time_series).toDF("panel", *TARGET_KEY, "ts", "panel_value")
