"""Tests for the output tables written by the chart and dashboard jobs."""

from grainmill.plans.exploration import explore_grains
from grainmill.plans.metrics import refresh_dashboard
from tests.support import assert_same_rows, at, append_input_file

# Maps each chart table to the job whose SQL statement defines its expected contents.
CHART_JOBS = {
    "class_counts": "class_distribution",
    "histograms": "feature_histograms",
    "correlations": "correlation_matrix",
    "box_stats": "boxplot_stats",
    "columns": "column_info",
    "summary": "describe_features",
    "histograms_by_class": "histograms_by_class",
    "pairwise_density": "pairwise_density",
}


def test_dashboard_refresh_overwrites_all_existing_panels(spark, odd, tmp_path):
    refresh_dashboard(spark, odd, tmp_path / "out")
    append_input_file(
        tmp_path,
        "metric_samples",
        [("j", "i", "prediction_total", {}, at(0), at(0), 5.0)],
    )
    refresh_dashboard(spark, tmp_path, tmp_path / "out")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/panels"),
        [("j", "i", at(0), 5.0, "total_predictions")],
    )
