"""Count, mean, variance, min and max of multiple features in a single pass."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainmill.functions.numeric import is_finite


def unpivot_finite_values(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to one row per finite value, with `id_cols`, the feature's `position`, and `value`."""
    values = F.array(*[F.col(name).cast("double") for name in features])
    return df.select(*id_cols, F.posexplode(values).alias("position", "value")).filter(
        is_finite("value")
    )


@dataclass(frozen=True)
class Moments:
    """Summary statistics of a feature's finite values. If it has none, `n` is 0 and the other statistics are None."""

    feature: str
    n: int = 0
    mean: float | None = None
    variance: float | None = None
    low: float | None = None
    high: float | None = None
    estimated_quantiles: list[float] | None = None

    @property
    def sample_std(self) -> float | None:
        """The sample standard deviation, with n - 1 in the denominator."""
        return math.sqrt(self.variance * self.n / (self.n - 1)) if self.n > 1 else None


def compute_feature_moments(
    df: DataFrame,
    features: Sequence[str],
    estimate: Sequence[float] = (),
    accuracy: int = 10_000,
) -> list[Moments]:
    """Compute each feature's moments, plus approximate quantiles at any levels listed in `estimate`.

    The quantiles have a rank error of about 1 / `accuracy`.
    """
    min_value = F.min("value") + 0.0
    max_value = F.max("value") + 0.0
    # Special-case constant features: rounding error from merging partial means could give a nonzero variance.
    statistics = [
        F.count("*"),
        F.when(min_value == max_value, min_value).otherwise(F.avg("value")),
        F.when(min_value == max_value, 0.0).otherwise(F.var_pop("value")),
        min_value,
        max_value,
    ]
    if estimate:
        statistics.append(F.percentile_approx("value", list(estimate), accuracy))
    stats_rows = (
        unpivot_finite_values(df, features)
        .groupBy("position")
        .agg(*statistics)
        .collect()
    )
    stats_by_position = {position: values for position, *values in stats_rows}
    return [
        Moments(name, *stats_by_position.get(position, ()))
        for position, name in enumerate(features)
    ]
