"""Equal-width feature histograms: univariate, per class and pairwise."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmill.functions.numeric import is_finite
from grainmill.operators.moments import (
    Moments,
    compute_feature_moments,
    unpivot_finite_values,
)

BINS = 30


@dataclass(frozen=True)
class Binning:
    """Equal-width bins from each feature's minimum to its maximum. The last bin includes its upper edge."""

    features: list[str]
    lows: list[float]
    widths: list[float]
    bins: int

    @classmethod
    def of(cls, moments: Sequence[Moments], bins: int = BINS) -> "Binning":
        """Build bins from precomputed min/max values. A constant feature gets a centered range of width 1."""
        ranges = [(m.low, m.high) if m.n else (0.0, 0.0) for m in moments]
        ranges = [
            (low, high) if low < high else (low - 0.5, high + 0.5)
            for low, high in ranges
        ]
        lows = [low for low, _ in ranges]
        widths = [high - low for low, high in ranges]
        return cls([m.feature for m in moments], lows, widths, bins)

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], bins: int = BINS) -> "Binning":
        """Fit bins to the range of each feature in `df`."""
        return cls.of(compute_feature_moments(df, features), bins)

    def bin_of(self, position: Column | int, value: Column) -> Column:
        """Return the bin index for a finite value of the feature at `position`."""
        scaled = F.try_divide(
            (value - F.lit(self.lows)[position]) * self.bins,
            F.lit(self.widths)[position],
        )
        return F.floor(F.least(scaled, F.lit(self.bins - 1.0))).cast("int")

    def edge(self, position: Column, bin_index: Column) -> Column:
        """Return the lower edge of a bin for the feature at `position`."""
        return (
            F.lit(self.lows)[position]
            + bin_index * F.lit(self.widths)[position] / self.bins
        )


def histograms(df: DataFrame, binning: Binning, by: Sequence[str] = ()) -> DataFrame:
    """Return bin counts, including empty bins, for each feature and `by` group that has finite values."""
    position = F.col("position")
    bin_index = F.col("bin")
    bin_counts = (
        unpivot_finite_values(df, binning.features, by)
        .groupBy(*by, "position", binning.bin_of(position, F.col("value")).alias("bin"))
        .agg(F.count("*").alias("n"))
    )
    return (
        bin_counts.groupBy(*by, "position")
        .agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts"))
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(binning.bins - 1))))
        .select(
            F.lit(binning.features)[position].alias("feature"),
            *by,
            "bin",
            binning.edge(position, bin_index).alias("bin_start"),
            binning.edge(position, bin_index + 1).alias("bin_end"),
            F.coalesce(F.try_element_at("counts", bin_index), F.lit(0)).alias("n"),
        )
    )


def pairwise_density(df: DataFrame, binning: Binning, label_col: str) -> DataFrame:
    """Return joint bin counts per class for every feature pair. Requires at least two features."""
    pairs = list(combinations(binning.features, 2))
    binned = df.withColumns(
        {
            name: F.when(is_finite(name), binning.bin_of(i, F.col(name)))
            for i, name in enumerate(binning.features)
        }
    )
    stack_args = [arg for i, (x, y) in enumerate(pairs) for arg in (F.lit(i), x, y)]
    return (
        binned.select(
            label_col,
            F.stack(F.lit(len(pairs)), *stack_args).alias("pair", "bin_x", "bin_y"),
        )
        .filter(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
        .groupBy("pair", label_col, "bin_x", "bin_y")
        .agg(F.count("*").alias("n"))
        .select(
            F.lit([x for x, _ in pairs])[F.col("pair")].alias("feature_x"),
            F.lit([y for _, y in pairs])[F.col("pair")].alias("feature_y"),
            label_col,
            "bin_x",
            "bin_y",
            "n",
        )
    )
