"""Aggregation of training rows into cells (one per distinct bins and label), and histogram-based split finding."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Row
from pyspark.sql import functions as F

from grainmill.models.binned import (
    LEAF,
    MIN_GAIN,
    Edges,
    Nodes,
    bin_edges,
    feature_matrix,
    pack_bins,
    unpack_bins,
)
from grainmill.models.examples import MAX_ROWS_PER_TASK, Examples
from grainmill.models.space import MODEL_SEED, TREE_BINS
from grainmill.sources.scratch import materialize, scratch_scope

# Bin edges are estimated with the same sample size as in Spark ML. Cell counts still cover all rows.
EDGE_SAMPLE_ROWS = 10_000
MIN_CELLS_PER_BLOCK = 50_000
DEFAULT_BLOCKS = 12


class Block(NamedTuple):
    """The cells of one partition: their `bins`, `labels` and row `counts`."""

    number: int
    bins: np.ndarray
    labels: np.ndarray
    counts: np.ndarray

    def draws(self, tree_no: int) -> np.random.Generator:
        """Return an RNG seeded by tree and block. It is the same on every pass, so samples need not be stored."""
        return np.random.default_rng([MODEL_SEED, tree_no, self.number])


def _pack_partition(cells: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's columns to bytes to avoid creating a Python row per cell."""
    if batches := list(cells):
        packed, labels, counts = pa.concat_batches(batches).columns
        fields = (
            unpack_bins(packed.to_numpy(False)),
            labels.to_numpy().astype(np.int16),
            counts.to_numpy(),
        )
        yield pa.record_batch(
            [[field.tobytes()] for field in fields], ["bins", "labels", "counts"]
        )


def _unpack_block(number: int, packed: Iterator[Row]) -> Iterator[Block]:
    for row in packed:
        labels = np.frombuffer(row.labels, np.int16)
        counts = np.frombuffer(row.counts, np.int64)
        yield Block(
            number,
            np.frombuffer(row.bins, np.uint8).reshape(len(labels), -1),
            labels,
            counts,
        )


@dataclass(frozen=True)
class Cells:
    """Cached `blocks` of cells and their bin `edges`."""

    blocks: RDD
    edges: Edges
    n_classes: int


@contextmanager
def counted_cells(
    examples: Examples, without_fold: int | None = None
) -> Iterator[Cells]:
    """Aggregate all rows outside `without_fold` into cells. Partitioning depends only on the data, not the cluster."""
    train_df = examples.rows.filter(~F.col("fold").eqNullSafe(without_fold))
    sizes = examples.class_sizes(without_fold)
    sample = (
        train_df.sample(min(1.0, EDGE_SAMPLE_ROWS / sizes.total()), MODEL_SEED)
        .select("features")
        .toArrow()
    )
    edges = bin_edges(feature_matrix(sample["features"].combine_chunks()))
    with scratch_scope(train_df.sparkSession):
        cells_df = materialize(
            train_df.select(pack_bins(edges), "label").groupBy("bins", "label").count()
        )
        n_cells = cells_df.count()
        n_blocks = max(
            2,
            min(DEFAULT_BLOCKS, n_cells // MIN_CELLS_PER_BLOCK),
            math.ceil(n_cells / MAX_ROWS_PER_TASK),
        )
        partitioned_df = cells_df.repartition(n_blocks, "bins").sortWithinPartitions(
            "bins", "label"
        )
        packed_df = partitioned_df.mapInArrow(
            _pack_partition, "bins binary, labels binary, counts binary"
        )
        blocks = packed_df.rdd.mapPartitionsWithIndex(_unpack_block).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            yield Cells(blocks, edges, max(2, int(max(examples.class_sizes())) + 1))
        finally:
            blocks.unpersist()


def best_splits(
    counts: np.ndarray, sums: np.ndarray, feature_ids: np.ndarray, min_leaf_size: int
) -> tuple[Nodes, Nodes]:
    """Find the split that most reduces squared error at each node. Return the level and its children as leaves.

    `counts` holds row counts by node, candidate feature (`feature_ids`) and bin; `sums` has that layout per target.
    With one-hot class targets, squared error equals Gini impurity.
    """
    n_left = counts.cumsum(axis=-1, dtype=float)
    sum_left = sums.cumsum(axis=-1, dtype=float)
    n, total = n_left[..., -1:], sum_left[..., -1:]
    n_right = n - n_left
    means = total / np.maximum(n, 1)
    gains = np.square(sum_left - n_left * means).sum(axis=0) / np.maximum(
        n_left * n_right, 1
    )
    gains *= np.minimum(n_left, n_right) >= min_leaf_size
    nodes = np.arange(len(counts))
    best_cols, thresholds = np.divmod(
        gains.reshape(len(nodes), -1).argmax(axis=1), TREE_BINS
    )
    best_gain = gains[nodes, best_cols, thresholds]
    splits = best_gain > MIN_GAIN
    level = Nodes(
        np.where(splits, feature_ids[nodes, best_cols], LEAF),
        thresholds,
        means[:, :, 0, 0].T,
        best_gain * n[:, 0, 0],
    )

    idx = nodes[splits], best_cols[splits], thresholds[splits]
    left = sum_left[:, *idx]
    child_means = np.stack(
        [left / n_left[idx], (total[:, *idx[:2], 0] - left) / n_right[idx]], axis=-1
    )
    values = child_means.reshape(len(sums), -1).T
    return level, Nodes(
        np.full(len(values), LEAF),
        np.zeros(len(values), int),
        values,
        np.zeros(len(values)),
    )


def impurity_decrease(levels: list[Nodes], n_features: int) -> np.ndarray:
    """Return a tree's total impurity decrease per feature."""
    nodes = Nodes.joined(levels)
    return np.bincount(
        nodes.columns[nodes.splits], nodes.gains[nodes.splits], n_features
    )


def normalize_by_sum(values: np.ndarray) -> np.ndarray:
    """Scale the values to sum to 1. An all-zero input stays all zeros."""
    return values / (values.sum() or 1)
