"""Training examples in the input format shared by all model families."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainmill.layout import Layout
from grainmill.sources.scratch import cached

NO_FOLD = -1

# Training scans the rows hundreds of times, so partitions should be neither tiny nor too large to cache.
MIN_ROWS_PER_TASK = 6_000
MAX_ROWS_PER_TASK = 500_000
DEFAULT_TASKS = 16


def task_count(n_rows: int) -> int:
    """Return the number of partitions to use for `n_rows` training rows.

    Estimators sample per partition, so this must not depend on the hardware.
    """
    return max(
        2,
        min(DEFAULT_TASKS, math.ceil(n_rows / MIN_ROWS_PER_TASK)),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )


@dataclass(frozen=True)
class Examples:
    """Cached `rows` with a standardized `features` array, a class index `label` and a `fold`.

    `sizes` holds the row count per fold and label.
    """

    rows: DataFrame
    width: int
    sizes: dict[tuple[int, float], int]

    @property
    def n(self) -> int:
        """The number of rows."""
        return sum(self.sizes.values())

    def fold_size(self, fold: int) -> int:
        """Return the number of rows in a fold."""
        return sum(size for (fold_id, _), size in self.sizes.items() if fold_id == fold)

    def class_sizes(self, without_fold: int | None = None) -> Counter[float]:
        """Return the row count for each label present outside `without_fold`."""
        counts = (
            Counter({label: size})
            for (fold, label), size in self.sizes.items()
            if fold != without_fold
        )
        return sum(counts, Counter())

    def vectors(self, without_fold: int | None = None) -> DataFrame:
        """Return the rows outside `without_fold` in Spark ML format, with `label` and the features as `_vector`."""
        # Setting the number of classes in the metadata saves Spark ML a pass to infer it.
        metadata = {
            "ml_attr": {
                "type": "nominal",
                "num_vals": max(2, int(max(self.class_sizes(), default=0)) + 1),
            }
        }
        return self.rows.filter(~F.col("fold").eqNullSafe(without_fold)).select(
            array_to_vector("features").alias("_vector"),
            F.col("label").alias("label", metadata=metadata),
            "fold",
        )


@contextmanager
def cached_examples(
    standardized: DataFrame, layout: Layout, classes: Sequence[str]
) -> Iterator[Examples]:
    """Cache training rows with labels encoded as indices into `classes`. With two classes, the second is positive.

    The `fold` column is used if present. Rows are partitioned and sorted by their identity columns, so
    seeded sampling is reproducible regardless of file layout or executor loss.
    """
    df = standardized.select(
        F.struct(*layout.identity).alias("identity"),
        F.array(*layout.features).alias("features"),
        (F.array_position(F.lit(list(classes)), F.col(layout.label)) - 1.0).alias(
            "label"
        ),
        (F.col("fold") if "fold" in standardized.columns else F.lit(NO_FOLD)).alias(
            "fold"
        ),
    )
    sizes = {
        (fold, label): n
        for fold, label, n in df.groupBy("fold", "label").count().collect()
    }
    n_tasks = task_count(sum(sizes.values()))
    with cached(
        df.repartition(n_tasks, "identity")
        .sortWithinPartitions("identity")
        .drop("identity")
    ) as cached_df:
        cached_df.count()
        yield Examples(cached_df, len(layout.features), sizes)
