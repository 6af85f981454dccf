"""Profiling of the raw table, producing the data for standard exploratory charts.

Each feature uses all its finite values, regardless of the row's other columns. Duplicate rows are included.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.layout import GRAINS, Layout
from grainmill.operators import correlation, histograms, labels, profile
from grainmill.operators.histograms import BINS, Binning
from grainmill.operators.profile import Profile
from grainmill.session import run_concurrently
from grainmill.sources.scratch import resolve_output_dir
from grainmill.sources.sinks import write_table
from grainmill.sources.tables import read_feature_table, read_table

BASIC_CHARTS = ("class_counts", "histograms", "correlations", "box_stats")
ALL_CHARTS = (
    *BASIC_CHARTS,
    "columns",
    "summary",
    "histograms_by_class",
    "pairwise_density",
)


def _get_labelled_rows_and_bins(
    df: DataFrame, layout: Layout, bins: int = BINS
) -> tuple[DataFrame, Binning]:
    """Return the rows with a non-null label, and bins shared by all classes."""
    labelled_df = df.filter(F.col(layout.label).isNotNull())
    return labelled_df, Binning.fit(labelled_df, layout.features, bins)


def write_charts(
    df: DataFrame, layout: Layout, output_dir: str, chart_names: Sequence[str]
) -> dict[str, DataFrame]:
    """Concurrently write the selected charts from `ALL_CHARTS` as tables in `output_dir`, and return them by name."""
    feature_profile = Profile.exact(df, layout.features)
    chart_builders = {
        "class_counts": lambda: labels.class_counts(df, layout.label),
        "histograms": lambda: histograms.histograms(
            df, Binning.of(feature_profile.moments)
        ),
        "correlations": lambda: correlation.correlation_matrix(df, layout.features),
        "box_stats": feature_profile.box_stats,
        "columns": lambda: profile.column_info(df, layout),
        "summary": feature_profile.summary,
        "histograms_by_class": lambda: histograms.histograms(
            *_get_labelled_rows_and_bins(df, layout), by=[layout.label]
        ),
        "pairwise_density": lambda: histograms.pairwise_density(
            *_get_labelled_rows_and_bins(df, layout), layout.label
        ),
    }

    def write_chart(name: str) -> tuple[str, DataFrame]:
        return name, write_table(chart_builders[name](), f"{output_dir}/{name}")

    return dict(
        run_concurrently(
            df.sparkSession, [partial(write_chart, name) for name in chart_names]
        )
    )


def explore(df: DataFrame, layout: Layout, output_dir: str) -> DataFrame:
    """Write `ALL_CHARTS` for any feature table to `output_dir`, and return summary statistics per feature."""
    chart_names = [
        name
        for name in ALL_CHARTS
        if name != "pairwise_density" or len(layout.features) > 1
    ]
    charts = write_charts(df, layout, output_dir, chart_names)
    return (
        charts["summary"]
        .join(
            charts["box_stats"].select("feature", "outliers_low", "outliers_high"),
            "feature",
            "left",
        )
        .join(
            correlation.most_correlated_features(
                charts["correlations"], layout.features
            ),
            "feature",
            "left",
        )
        .select(
            "feature",
            "n",
            (charts["columns"].first().total_rows - F.col("n")).alias("missing"),
            "mean",
            "std",
            F.col("q50").alias("median"),
            F.coalesce(F.col("outliers_low") + F.col("outliers_high"), F.lit(0)).alias(
                "outliers"
            ),
            "closest_feature",
            "closest_corr",
        )
    )


def explore_grains(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the data for every exploratory chart, and return summary statistics per feature."""
    return explore(
        read_table(spark, data_dir, "grains"),
        GRAINS,
        resolve_output_dir(spark, out_dir, "exploration"),
    )


def explore_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    schema: str | None = None,
    keys: Sequence[str] = (),
    parquet: bool = False,
) -> DataFrame:
    """Profile a custom feature table from CSV or Parquet files in `data_dir`. The label must be the last column."""
    df, layout = read_feature_table(spark, data_dir, schema, keys, parquet)
    return explore(df, layout, resolve_output_dir(spark, out_dir, "exploration"))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's shape and each column's type, role and count of non-missing values."""
    return profile.column_info(read_table(spark, data_dir, "grains"), GRAINS)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per variety, with each variety's position in first-seen and sorted order."""
    return labels.class_distribution(
        read_table(spark, data_dir, "grains"), GRAINS.label, "grain_id"
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every feature."""
    return Profile.exact(
        read_table(spark, data_dir, "grains"), GRAINS.features
    ).summary()


def describe_features_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics in a single pass, with approximate quartiles."""
    return Profile.approximate(
        read_table(spark, data_dir, "grains"), GRAINS.features
    ).summary()


def feature_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = BINS
) -> DataFrame:
    """Compute an equal-width histogram of every feature, including empty bins."""
    grains = read_table(spark, data_dir, "grains")
    return histograms.histograms(grains, Binning.fit(grains, GRAINS.features, bins))


def histograms_by_class(
    spark: SparkSession, data_dir: str, *, bins: int = BINS
) -> DataFrame:
    """Compute feature histograms per variety using shared bins, for the diagonal of a pair plot."""
    labelled_df, binning = _get_labelled_rows_and_bins(
        read_table(spark, data_dir, "grains"), GRAINS, bins
    )
    return histograms.histograms(labelled_df, binning, by=[GRAINS.label]).drop(
        "bin_end"
    )


def pairwise_density(
    spark: SparkSession, data_dir: str, *, bins: int = BINS
) -> DataFrame:
    """Compute 2D bin counts for every feature pair per variety, keeping pair plot data small enough to render."""
    labelled_df, binning = _get_labelled_rows_and_bins(
        read_table(spark, data_dir, "grains"), GRAINS, bins
    )
    return histograms.pairwise_density(labelled_df, binning, GRAINS.label)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every feature pair, using pairwise-complete rows."""
    return correlation.correlation_matrix(
        read_table(spark, data_dir, "grains"), GRAINS.features
    )


def wide_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations for `embeddings`, a wide table with its features in one vector column."""
    return correlation.vector_correlations(
        read_table(spark, data_dir, "embeddings"), "embedding"
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for every feature."""
    return Profile.exact(
        read_table(spark, data_dir, "grains"), GRAINS.features
    ).box_stats()


def outlier_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every measurement outside its feature's box plot fences, for outlier screening."""
    return Profile.exact(
        read_table(spark, data_dir, "grains"), GRAINS.features
    ).outliers(GRAINS)
