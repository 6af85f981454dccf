"""Latency histograms and quantiles per job, from the log of completed calls, including failed ones."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainmill.functions.clock import (
    EVALUATION_SCHEDULE,
    WindowSchedule,
    epoch_hour,
    hour_start,
)
from grainmill.functions.numeric import sum_columns, floor_div
from grainmill.operators.calls import (
    BUCKET_COLUMNS,
    LATENCY_BOUNDS,
    bucket_counts,
    has_latency,
    deduplicate_calls,
)
from grainmill.operators.quantiles import contains_quantile, search_quantiles
from grainmill.operators.skew import join_skewed
from grainmill.operators.ticks import explode_to_windows
from grainmill.sources.scratch import materialize

# Maximum number of points in a pane's sketch. The rank error is at most 1 / SKETCH_POINTS.
SKETCH_POINTS = 250


def select_measured_latencies(calls: DataFrame, schedule: WindowSchedule) -> DataFrame:
    """Return `job`, `tick_no` and `latency_s` for each deduplicated call with a measured latency."""
    deduplicated = deduplicate_calls(
        calls.filter(has_latency()), "job", "finished_at", "latency_s"
    )
    return deduplicated.select(
        "job", schedule.tick_of("finished_at").alias("tick_no"), "latency_s"
    )


def _unpivot_buckets() -> Column:
    args = [
        arg
        for bound, name in zip(LATENCY_BOUNDS, BUCKET_COLUMNS, strict=True)
        for arg in (F.lit(bound), name)
    ]
    return F.stack(F.lit(len(LATENCY_BOUNDS)), *args).alias("le", "bucket_count")


def build_latency_histogram(
    calls: DataFrame, period_s: int = EVALUATION_SCHEDULE.window_s
) -> DataFrame:
    """Return cumulative bucket counts with the latency count and sum, per job and period."""
    tumbling_schedule = WindowSchedule(period_s, period_s)
    return (
        select_measured_latencies(calls, tumbling_schedule)
        .groupBy("job", "tick_no")
        .agg(
            *bucket_counts(),
            F.count("*").alias("latency_count"),
            F.sum("latency_s").alias("latency_sum"),
        )
        .select(
            "job",
            tumbling_schedule.time_of().alias("period_end"),
            _unpivot_buckets(),
            "latency_count",
            "latency_sum",
        )
    )


def _bucket_cells(histograms: DataFrame) -> DataFrame:
    """Convert each window's histogram buckets to cells (value ranges) for `search_quantiles`."""
    bucket = F.col("bucket")
    bounds = F.lit([0.0, *LATENCY_BOUNDS])
    cumulative_counts = F.array(F.lit(0).cast("long"), *BUCKET_COLUMNS)
    return (
        histograms.withColumn("counts", cumulative_counts)
        .withColumn("bucket", F.explode(F.lit(list(range(len(LATENCY_BOUNDS))))))
        .select(
            "job",
            "tick_no",
            bucket,
            F.col(BUCKET_COLUMNS[-1]).alias("n"),
            F.col("counts")[bucket].alias("before"),
            (F.col("counts")[bucket + 1] - F.col("counts")[bucket]).alias("size"),
            bounds[bucket].alias("low"),
            bounds[bucket + 1].alias("le"),
            F.least(bounds[bucket + 1], "slowest").alias("high"),
        )
    )


def _estimate_from_cells(cells: DataFrame, level: float) -> DataFrame:
    """Estimate each window's quantile by linear interpolation within its bucket, capped at the last finite bound."""
    low = F.col("low")
    le = F.col("le")
    rank_in_bucket = F.col("n") * level - F.col("before")
    estimate = F.when(le == math.inf, low).otherwise(
        low + (le - low) * rank_in_bucket / F.col("size")
    )
    target_cells = cells.filter(
        (rank_in_bucket > 0) & (rank_in_bucket <= F.col("size"))
    )
    return target_cells.select("job", "tick_no", estimate.alias("from_buckets"))


def compute_sliding_quantile(
    calls: DataFrame, level: float, schedule: WindowSchedule = EVALUATION_SCHEDULE
) -> DataFrame:
    """Compute the `exact` latency quantile and its `from_buckets` estimate per job and sliding window.

    A window's histogram also identifies the bucket containing the exact quantile. Only the distinct latencies
    in those buckets are materialized, with their counts, for the refinement passes.
    """
    window_keys = ["job", "tick_no"]
    join_keys = ["job", "pane", "bucket"]
    latency = F.col("latency_s")
    latencies = materialize(select_measured_latencies(calls, schedule))
    panes = latencies.groupBy(*window_keys).agg(
        *bucket_counts(), F.max(latency).alias("slowest")
    )
    window_aggs = [
        *[F.sum(name).alias(name) for name in BUCKET_COLUMNS],
        F.max("slowest").alias("slowest"),
    ]
    cells = _bucket_cells(
        materialize(
            explode_to_windows(panes, schedule).groupBy(*window_keys).agg(*window_aggs)
        )
    )
    initial_cells = cells.filter(contains_quantile([level])).withColumn(
        "bucket_size", F.col("size")
    )

    def group_cells_by_pane(df: DataFrame) -> DataFrame:
        """Collect the cells covering each pane and bucket, with an upper bound on that bucket's row count."""
        pane = F.explode(F.sequence(F.col("tick_no") - (schedule.panes - 1), "tick_no"))
        cell_list = F.collect_list(F.struct(*df.drop(*join_keys).columns)).alias(
            "cells"
        )
        return (
            df.withColumn("pane", pane)
            .groupBy(*join_keys)
            .agg(F.min("bucket_size").alias("n_rows"), cell_list)
        )

    bucket = sum_columns((latency > bound).cast("int") for bound in LATENCY_BOUNDS)
    grouped = latencies.groupBy(
        "job",
        F.col("tick_no").alias("pane"),
        bucket.alias("bucket"),
        latency.alias("value"),
    )
    value_counts = grouped.agg(F.count("*").alias("copies"))
    candidates = materialize(
        join_skewed(
            value_counts, group_cells_by_pane(initial_cells).drop("cells"), join_keys
        )
    )

    def join_values(df: DataFrame) -> DataFrame:
        return join_skewed(candidates, group_cells_by_pane(df), join_keys).select(
            *candidates.columns, F.inline("cells")
        )

    exact = search_quantiles(
        initial_cells, join_values, window_keys, [level], ["bucket", "bucket_size"]
    )
    return exact.join(_estimate_from_cells(cells, level), window_keys).select(
        "job",
        schedule.time_of().alias("tick"),
        "n",
        F.col("quantile").alias("exact"),
        "from_buckets",
    )


def build_pane_sketches(latencies: DataFrame) -> DataFrame:
    """Sketch `latency_s` per `job` and `tick_no` as evenly spaced quantiles, each representing `weight` calls.

    Sketches can be merged by union. A pane with at most `SKETCH_POINTS` calls retains every latency.
    """
    levels = [(point + 0.5) / SKETCH_POINTS for point in range(SKETCH_POINTS)]
    quantiles = F.percentile_approx("latency_s", levels, 20 * SKETCH_POINTS)
    n = F.col("n")
    point = F.col("point")
    n_points = F.least("n", F.lit(SKETCH_POINTS))
    weight = floor_div((point + 1) * n, SKETCH_POINTS) - floor_div(
        point * n, SKETCH_POINTS
    )
    return (
        latencies.groupBy("job", "tick_no")
        .agg(F.count("*").alias("n"), quantiles.alias("quantiles"))
        .withColumn("point", F.explode(F.sequence(F.lit(0), n_points - 1)))
        .select(
            "job",
            "tick_no",
            F.col("quantiles")[
                ((point + 0.5) * SKETCH_POINTS / n_points).cast("int")
            ].alias("latency_s"),
            F.greatest(weight, F.lit(1)).alias("weight"),
        )
    )


def estimate_quantile_from_sketches(sketches: DataFrame, level: float) -> DataFrame:
    """Return the call count `n` and estimated `quantile` per `job` and `tick_no` from weighted sketch points."""
    window = Window.partitionBy("job", "tick_no")
    meets_target_rank = F.sum("weight").over(
        window.orderBy("latency_s")
    ) >= level * F.sum("weight").over(window)
    return (
        sketches.withColumn("reaching", F.when(meets_target_rank, F.col("latency_s")))
        .groupBy("job", "tick_no")
        .agg(F.sum("weight").alias("n"), F.min("reaching").alias("quantile"))
    )


def compute_hourly_percentiles(
    calls: DataFrame, percents: Sequence[int], accuracy: int = 5_000
) -> DataFrame:
    """Estimate latency percentiles per job and clock hour, with a rank error of about 1 / `accuracy`."""
    estimates = F.percentile_approx(
        "latency_s", [percent / 100 for percent in percents], accuracy
    )
    return (
        deduplicate_calls(
            calls.filter(has_latency()), "job", "finished_at", "latency_s"
        )
        .groupBy("job", epoch_hour("finished_at").alias("hour"))
        .agg(
            F.count("*").alias("n"),
            estimates.alias("estimates"),
            F.max("latency_s").alias("max_latency"),
        )
        .select(
            "job",
            hour_start(F.col("hour")).alias("hour_start"),
            "n",
            *[
                F.col("estimates")[i].alias(f"p{percent}")
                for i, percent in enumerate(percents)
            ],
            "max_latency",
        )
    )
