"""Corpus-wide counts of indexed features for fixed-size models."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmill.llm.texts import utf8

# Maps text bytes to feature indices and their counts. Indices may repeat.
Extractor = Callable[[bytes], tuple[np.ndarray, np.ndarray | int]]


def count_features(
    df: DataFrame, group: Column, extractor: Extractor, shape: tuple[int, int]
) -> np.ndarray:
    """Count the features in `text` per `group` index and return a (group, feature) matrix of the given `shape`.

    Each task pre-aggregates its partition, so the amount of data shuffled and collected is bounded by `shape`.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts_by_group = defaultdict(lambda: np.zeros(shape[1], np.int64))
        for batch in batches:
            for group_idx, text in zip(
                batch["group"].to_pylist(), batch["text"], strict=True
            ):
                np.add.at(counts_by_group[group_idx], *extractor(text.as_py()))
        for group_idx, counts in counts_by_group.items():
            feature_indices = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": group_idx * shape[1] + feature_indices,
                    "n": counts[feature_indices],
                }
            )

    partial_df = df.select(group.alias("group"), utf8("text").alias("text")).mapInArrow(
        aggregate_partition, "cell bigint, n bigint"
    )
    cell_counts = partial_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(shape)
    matrix.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    return matrix
