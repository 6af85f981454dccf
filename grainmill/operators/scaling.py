"""Feature standardization using the mean and population standard deviation of a training set."""

import math
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.functions.numeric import finite_or_null
from grainmill.operators.moments import compute_feature_moments
from grainmill.sources import files
from grainmill.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class FeatureScale:
    """Scaling parameters for one feature. The statistics are None if there were no rows to fit on."""

    feature: str
    mean: float | None
    scale: float | None
    variance: float | None = None
    n: int | None = None


@dataclass(frozen=True)
class Scaler:
    """A fitted standard scaler. Spark ML's `StandardScaler` divides by the sample standard deviation instead."""

    scales: tuple[FeatureScale, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit the scaler in one pass. Constant features get a scale of 1."""
        scales = []
        for moments in compute_feature_moments(df, features):
            scale = (
                None if moments.variance is None else math.sqrt(moments.variance) or 1.0
            )
            scales.append(
                FeatureScale(
                    moments.feature, moments.mean, scale, moments.variance, moments.n
                )
            )
        return cls(tuple(scales))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a scaler written by `save`."""
        return cls(
            tuple(
                FeatureScale(**entry)
                for entry in files.read_json(spark, path, "scaler")
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaler as a human-readable JSON file."""
        files.write_json(spark, path, [asdict(scale) for scale in self.scales])

    @property
    def features(self) -> list[str]:
        """Feature names, in order."""
        return [scale.feature for scale in self.scales]

    def columns(self) -> list[Column]:
        """Return the standardized feature columns, with non-finite inputs mapped to null."""
        return [
            (finite_or_null(F.col(s.feature)) - F.lit(s.mean)) / F.lit(s.scale)
            for s in self.scales
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature column with its standardized values."""
        return df.withColumns(dict(zip(self.features, self.columns(), strict=True)))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the scaling parameters as a DataFrame with one row per feature."""
        schema = "position int, feature string, mean double, scale double, variance double, n bigint"
        df = create_local_dataframe(
            spark, [(i, *astuple(scale)) for i, scale in enumerate(self.scales)], schema
        )
        return df.select("feature", "position", "n", "mean", "variance", "scale")
