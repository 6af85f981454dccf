"""Input split and shuffle partition sizing for highly compressed tables.

A metric sample takes a few bytes on disk, but about 40 times as much memory in a sort or aggregation. With Spark's
default split size and a fixed number of shuffle partitions, per-task memory would grow with the table.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

SPLIT_BYTES = 4 << 20
FILES_PER_SPLIT = 32

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, int]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the session's input splits to roughly `SPLIT_BYTES` within a `with` block."""
    sizes = {
        "maxPartitionBytes": SPLIT_BYTES,
        "openCostInBytes": SPLIT_BYTES // FILES_PER_SPLIT,
    }
    return _override_conf(
        spark, {f"spark.sql.files.{name}": size for name, size in sizes.items()}
    )


def count_input_splits(df: DataFrame) -> int:
    """Return the number of input splits of an unshuffled DataFrame, without triggering a Spark job."""
    return max(1, df.rdd.getNumPartitions())


def scale_shuffle_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Configure the session with at least one shuffle partition per input split of `df` within a `with` block."""
    spark = df.sparkSession
    return _override_conf(
        spark,
        {
            _SHUFFLE_PARTITIONS_CONF: max(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)), count_input_splits(df)
            )
        },
    )
