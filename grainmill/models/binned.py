"""Quantile binning of features, and decision trees over binned features.

Trees use only the *bin* index of each value. Rows with identical bins and label can be aggregated into a single
*cell*, weighted by its row count.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from grainmill.models.space import TREE_BINS

LEAF = -1
MIN_GAIN = 1e-12
# Number of rows per tree traversal batch, sized to fit in the CPU cache.
TRAVERSAL_BATCH_ROWS = 16_384

Edges = Sequence[np.ndarray]


def feature_matrix(features: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def bin_edges(features: np.ndarray) -> Edges:
    """Compute the edges that split each column into at most `TREE_BINS` bins of roughly equal frequency."""
    edges_per_feature = []
    for values in features.T:
        unique_values, counts = np.unique(values, return_counts=True)
        edges = (unique_values[:-1] + unique_values[1:]) / 2
        if len(unique_values) > TREE_BINS:
            quantile_indices = counts.cumsum().searchsorted(
                np.arange(1, TREE_BINS) * len(values) / TREE_BINS
            )
            edges = np.unique(edges.take(quantile_indices, mode="clip"))
        edges_per_feature.append(edges)
    return edges_per_feature


def to_bins(features: np.ndarray, edges: Edges) -> np.ndarray:
    """Map each feature value to its bin index."""
    bins = np.empty(features.shape, np.uint8)
    for feature_index, values in enumerate(features.T):
        bins[:, feature_index] = edges[feature_index].searchsorted(values)
    return bins


def pack_bins(edges: Edges) -> Column:
    """Bin the `features` array into a binary `bins` column with one byte per feature."""

    @F.arrow_udf("binary")
    def pack(features: pa.Array) -> pa.Array:
        buffers = [None, pa.py_buffer(to_bins(feature_matrix(features), edges))]
        return pa.Array.from_buffers(
            pa.binary(len(edges)), len(features), buffers
        ).cast(pa.binary())

    return pack("features").alias("bins")


def unpack_bins(packed: Sequence[bytes]) -> np.ndarray:
    """Decode values produced by `pack_bins` into a matrix with one row per value."""
    return np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at `indices`, which must be in bounds. Skipping NumPy's bounds check halves the runtime."""
    return values.take(indices, mode="clip")


class Nodes(NamedTuple):
    """One tree level: each node's split column (or `LEAF`), highest bin sent left, outputs and impurity decrease.

    The next level holds two children for each node that splits, in the same order.
    """

    columns: np.ndarray
    cuts: np.ndarray
    values: np.ndarray
    gains: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["Nodes"]) -> "Nodes":
        """Concatenate `parts` field by field."""
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    @property
    def splits(self) -> np.ndarray:
        """Boolean mask of the internal (non-leaf) nodes."""
        return self.columns != LEAF

    def descend(
        self, bins: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route `rows` of `bins` down one level, dropping those at leaves. Return the row and child node indices."""
        if not self.splits.all():
            active_indices = np.flatnonzero(take_unchecked(self.splits, nodes))
            rows = take_unchecked(rows, active_indices)
            nodes = take_unchecked(nodes, active_indices)
        goes_right = take_unchecked(
            bins, rows * bins.shape[1] + take_unchecked(self.columns, nodes)
        ) > take_unchecked(self.cuts, nodes)
        return rows, take_unchecked(2 * self.splits.cumsum() - 2, nodes) + goes_right


class Tree(NamedTuple):
    """A decision tree: split `columns` and thresholds (`cuts`) in level order, and one row of `values` per leaf."""

    columns: np.ndarray
    cuts: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def of(cls, levels: Sequence[Nodes]) -> "Tree":
        """Build a tree from its trained levels, keeping only what is needed for scoring."""
        nodes = Nodes.joined(levels)
        depth = sum(bool(level.splits.any()) for level in levels)
        return cls(
            nodes.columns.astype(np.int16),
            nodes.cuts.astype(np.int8),
            nodes.values[~nodes.splits],
            depth,
        )

    def outputs(self, bins: np.ndarray) -> np.ndarray:
        """Traverse the tree and return the leaf values for each row."""
        is_split = self.columns != LEAF
        n_features = bins.shape[1]
        # Each leaf is its own left child and never routes right, so rows stay in place once they reach one.
        left_children = np.where(
            is_split, 2 * is_split.cumsum() - 1, np.arange(len(is_split))
        )
        columns = self.columns.clip(0).astype(np.intp)
        thresholds = np.where(is_split, self.cuts, TREE_BINS).astype(np.uint8)
        leaf_nodes = np.zeros(len(bins), np.intp)
        for start in range(0, len(bins), TRAVERSAL_BATCH_ROWS):
            batch = slice(start, start + TRAVERSAL_BATCH_ROWS)
            rows, nodes = bins[batch], leaf_nodes[batch]
            row_offsets = np.arange(0, rows.size, n_features)
            for _ in range(self.depth):
                nodes = take_unchecked(left_children, nodes) + (
                    take_unchecked(rows, row_offsets + take_unchecked(columns, nodes))
                    > take_unchecked(thresholds, nodes)
                )
            leaf_nodes[batch] = nodes
        return self.values.take(((~is_split).cumsum() - 1).take(leaf_nodes), axis=0)
