"""Serving metrics computed incrementally from the stream of completed calls."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.functions.clock import EVALUATION_SCHEDULE, epoch_hour, epoch_micros
from grainmill.operators import calls, exporter, latency
from grainmill.operators.calls import TARGET_KEY
from grainmill.operators.ticks import explode_to_windows
from grainmill.sources.scratch import cached, materialize, resolve_output_dir
from grainmill.streaming.exporting import Exporter
from grainmill.streaming.runner import CATCH_UP, LATENESS_S, Pace, arrived_in_time
from grainmill.streaming.segments import SegmentedTable, latest_by, unchanged
from grainmill.streaming.sinks import Ledger

ERROR_WINDOWS_SCHEMA = (
    "job string, instance string, tick timestamp_ntz, calls bigint, errors bigint"
)
LATENCY_SKETCHES_SCHEMA = "job string, tick_no bigint, latency_s double, weight bigint"
LATENCY_WINDOWS_SCHEMA = "job string, tick timestamp_ntz, n bigint, p95 double"


def export_serving_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain each instance's counters, latency histogram and gauges, and publish them as text metrics pages.

    Each call is counted exactly once, however late it arrives. `totals` stores the current row for each instance
    and `pages` stores its page. A micro-batch updates only the instances it contains. Returns the exported samples.
    """
    output_path = resolve_output_dir(spark, out_dir, "exporter")
    ledger = Ledger(f"{output_path}/counted_calls", "call_id", "finished_at")
    metrics_exporter = Exporter(output_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(ledger.unseen(batch_df, batch_id)) as new_calls_df:
            metrics_exporter.count(new_calls_df, batch_id)
            ledger.append(new_calls_df.select("call_id", "finished_at"), batch_id)

    pace.run_batches(
        pace.read(spark, data_dir, "serving_log").drop("logged_at"),
        process_batch,
        output_path,
    )
    return exporter.as_samples(metrics_exporter.totals(spark))


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by `call_id`.

    Streaming `dropDuplicates` does no partial aggregation before its shuffle, so all duplicates of a call
    would otherwise be sent to the same task.
    """
    for batch in batches:
        _, first_indices = np.unique(
            batch["call_id"].to_numpy(zero_copy_only=False), return_index=True
        )
        yield batch.take(first_indices)


def _get_on_time_calls(log_df: DataFrame, lateness_s: int) -> DataFrame:
    """Drop late and duplicate calls, and add the `tick_no` of each call's pane.

    The watermark uses the collector's clock, so clock skew on one instance cannot cause other calls to expire.
    State is evicted `lateness_s` after arrival, which bounds how far out of `logged_at` order files may arrive.
    """
    on_time_df = log_df.filter(arrived_in_time("finished_at", "logged_at", lateness_s))
    return (
        on_time_df.mapInArrow(_deduplicate_within_batches, on_time_df.schema)
        .withColumns(
            {
                "arrival": F.timestamp_micros(epoch_micros("logged_at")),
                "tick_no": EVALUATION_SCHEDULE.tick_of("finished_at"),
            }
        )
        .withWatermark("arrival", f"{lateness_s + 1} seconds")
        .dropDuplicates(["call_id", "arrival"])
        .drop("call_id", "arrival", "finished_at", "logged_at")
    )


def _sum_error_windows(windows: DataFrame) -> DataFrame:
    return windows.groupBy(*TARGET_KEY, "tick").agg(
        F.sum("calls").alias("calls"), F.sum("errors").alias("errors")
    )


def stream_error_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lateness_s: int = LATENESS_S,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain five-minute error rates per instance in `windows`. Allowed lateness defaults to ten minutes."""
    output_path = resolve_output_dir(spark, out_dir, "error-rate")
    windows = SegmentedTable(
        f"{output_path}/windows",
        ERROR_WINDOWS_SCHEMA,
        _sum_error_windows,
        epoch_hour("tick"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        count_exprs = [
            F.count("*").alias("calls"),
            F.count_if(calls.failed()).alias("errors"),
        ]
        partial_counts_df = explode_to_windows(
            batch_df.groupBy(*TARGET_KEY, "tick_no").agg(*count_exprs),
            EVALUATION_SCHEDULE,
        )
        # A stateful micro-batch must be evaluated even on a replay whose rows are already merged.
        windows.merge(
            materialize(
                _sum_error_windows(
                    partial_counts_df.withColumn("tick", EVALUATION_SCHEDULE.time_of())
                )
            ),
            batch_id,
        )

    log_df = pace.read(spark, data_dir, "serving_log").drop(
        "n_rows", "latency_s", "last_probability"
    )
    pace.run_batches(_get_on_time_calls(log_df, lateness_s), process_batch, output_path)
    return windows.read(spark).select("*", *calls.error_metrics(EVALUATION_SCHEDULE))


def stream_latency_p95(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    lateness_s: int = LATENESS_S,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain an approximate five-minute p95 latency per job in `windows`, using bounded-size quantile sketches.

    Each micro-batch adds one sketch per job and pane to `sketches`, and recomputes only the affected windows.
    """
    output_path = resolve_output_dir(spark, out_dir, "latency")
    sketches = SegmentedTable(
        f"{output_path}/sketches",
        LATENCY_SKETCHES_SCHEMA,
        unchanged,
        epoch_hour(EVALUATION_SCHEDULE.time_of()),
    )
    windows = SegmentedTable(
        f"{output_path}/windows",
        LATENCY_WINDOWS_SCHEMA,
        latest_by(["job", "tick"], "n"),
        epoch_hour("tick"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_sketches_df = materialize(latency.build_pane_sketches(batch_df))
        window_keys = ["job", "tick_no"]
        if ticks := [
            tick for (tick,) in new_sketches_df.select("tick_no").distinct().collect()
        ]:
            sketches.merge(new_sketches_df, batch_id)
            stored_sketches_df = sketches.read(
                batch_df.sparkSession,
                EVALUATION_SCHEDULE.hours_of(ticks, EVALUATION_SCHEDULE.panes),
            )
            points_df = explode_to_windows(
                stored_sketches_df.filter(
                    F.col("tick_no") > min(ticks) - EVALUATION_SCHEDULE.panes
                ),
                EVALUATION_SCHEDULE,
            )
            affected_windows_df = explode_to_windows(
                new_sketches_df.select(window_keys).distinct(), EVALUATION_SCHEDULE
            )
            estimates_df = latency.estimate_quantile_from_sketches(
                points_df.join(affected_windows_df, window_keys, "left_semi"), 0.95
            )
            p95_df = estimates_df.select(
                "job",
                EVALUATION_SCHEDULE.time_of().alias("tick"),
                "n",
                F.col("quantile").alias("p95"),
            )
            windows.merge(p95_df, batch_id)

    log_df = pace.read(spark, data_dir, "serving_log").select(
        "call_id", "finished_at", "logged_at", "job", "latency_s"
    )
    pace.run_batches(
        _get_on_time_calls(log_df.filter(calls.has_latency()), lateness_s),
        process_batch,
        output_path,
    )
    return windows.read(spark)
