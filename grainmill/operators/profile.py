"""Feature table profiling: column metadata, summary statistics, box plots and outliers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmill.layout import Layout, numeric_columns
from grainmill.operators.moments import (
    Moments,
    compute_feature_moments,
    unpivot_finite_values,
)
from grainmill.operators.quantiles import compute_exact_quantiles
from grainmill.sources.tables import create_local_dataframe

QUARTILES = (0.25, 0.5, 0.75)
FENCE_IQR_MULTIPLIER = 1.5


def column_info(df: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per column with its type, role and count of values that are neither null nor NaN."""
    numeric_cols = numeric_columns(df)
    roles = dict.fromkeys(layout.keys, "id") | {layout.label: "label"}

    def describe_column(position: int, name: str, data_type: str) -> Column:
        present_count = (
            F.count_if(~F.isnan(name) & F.isnotnull(name))
            if name in numeric_cols
            else F.count(name)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.lit(name in numeric_cols).alias("is_numeric"),
            F.lit(roles.get(name, "feature")).alias("role"),
            F.count("*").alias("total_rows"),
            F.lit(len(df.columns)).alias("total_columns"),
            present_count.alias("present"),
            (F.count("*") - present_count).alias("missing"),
        )

    column_stats = F.array(
        *[describe_column(i, *column) for i, column in enumerate(df.dtypes)]
    )
    return df.agg(column_stats.alias("columns")).select(F.inline("columns"))


@dataclass(frozen=True)
class Profile:
    """Moments and quartiles of a table's features, computed once for all views that need them."""

    rows: DataFrame
    moments: list[Moments]
    quartiles: dict[str, list[float]]

    @classmethod
    def exact(cls, df: DataFrame, features: Sequence[str]) -> "Profile":
        """Build a profile with exact quartiles, which takes a few passes over the data."""
        moments = compute_feature_moments(df, features)
        return cls(df, moments, compute_exact_quantiles(df, moments, QUARTILES))

    @classmethod
    def approximate(cls, df: DataFrame, features: Sequence[str]) -> "Profile":
        """Build a profile in a single pass, using approximate quartiles with a rank error below 0.1%."""
        moments = compute_feature_moments(df, features, estimate=QUARTILES)
        return cls(
            df, moments, {m.feature: m.estimated_quantiles for m in moments if m.n}
        )

    def summary(self) -> DataFrame:
        """Return each feature's count, mean, sample standard deviation, min, quartiles and max."""
        null_quartiles = [None] * len(QUARTILES)
        return create_local_dataframe(
            self.rows.sparkSession,
            [
                (
                    m.feature,
                    m.n,
                    m.mean,
                    m.sample_std,
                    m.low,
                    *self.quartiles.get(m.feature, null_quartiles),
                    m.high,
                )
                for m in self.moments
            ],
            """feature string, n bigint, mean double, std double, min_value double,
               q25 double, q50 double, q75 double, max_value double""",
        )

    def _values_with_fences(self, id_cols: Sequence[str] = ()) -> DataFrame:
        values = unpivot_finite_values(
            self.rows, [m.feature for m in self.moments], id_cols
        )
        q1, q3 = self._quartile(0), self._quartile(2)
        fence_offset = FENCE_IQR_MULTIPLIER * (q3 - q1)
        return values.withColumns(
            {"fence_low": q1 - fence_offset, "fence_high": q3 + fence_offset}
        )

    def _quartile(self, index: int) -> Column:
        feature_quartiles = [
            self.quartiles[m.feature][index] if m.n else 0.0 for m in self.moments
        ]
        return F.lit(feature_quartiles)[F.col("position")]

    def _feature_name(self) -> Column:
        return F.lit([m.feature for m in self.moments])[F.col("position")].alias(
            "feature"
        )

    def box_stats(self) -> DataFrame:
        """Return quartiles, whiskers and outlier counts for each feature that has finite values."""
        value = F.col("value")
        low = F.col("fence_low")
        high = F.col("fence_high")
        q1, median, q3 = map(self._quartile, range(3))
        return (
            self._values_with_fences()
            .groupBy("position")
            .agg(
                self._feature_name(),
                F.count("*").alias("n"),
                q1.alias("q1"),
                median.alias("median"),
                q3.alias("q3"),
                F.least(F.min(F.when(value >= low, value)), q1).alias("whisker_low"),
                F.greatest(F.max(F.when(value <= high, value)), q3).alias(
                    "whisker_high"
                ),
                F.count_if(value < low).alias("outliers_low"),
                F.count_if(value > high).alias("outliers_high"),
            )
            .drop("position")
        )

    def outliers(self, layout: Layout) -> DataFrame:
        """Return one row per value outside the IQR fences, with the keys and label of its source row."""
        value = F.col("value")
        low = F.col("fence_low")
        high = F.col("fence_high")
        return (
            self._values_with_fences([*layout.keys, layout.label])
            .filter((value < low) | (value > high))
            .select(
                *layout.keys,
                self._feature_name(),
                value.alias("measured"),
                F.when(value < low, "low").otherwise("high").alias("side"),
                F.when(value < low, low).otherwise(high).alias("fence"),
                layout.label,
            )
        )
