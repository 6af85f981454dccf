"""Aggregate tree ensemble predictions for the rows of one task.

Each leaf is a bounding box in bin space. Rows are recursively partitioned into groups of near neighbours, so each
group overlaps only a few boxes. Its rows are tested against just those boxes, using bitmasks with eight leaves per
byte, which is much cheaper than traversing every tree.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from grainmill.models.binned import LEAF, Tree, take_unchecked
from grainmill.models.space import FOREST, TREE_BINS

# Direct traversal is faster below this row count, or when a tree's leaves times features exceeds the maximum.
MIN_GROUPED_ROWS = 16_384
MAX_BOX_SIDES = 65_536

ROWS_PER_GROUP = 1024
BYTES_PER_STEP = 64
TIE_MARGIN = 1e-9

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[None], axis=0).astype(float)


def _leaf_bounds(tree: Tree, n_features: int) -> np.ndarray:
    """Return the minimum and maximum bin of each feature for every leaf."""
    boxes = np.array([[[0] * n_features, [TREE_BINS - 1] * n_features]], np.uint8)
    start = 0
    leaves = []
    while len(boxes):
        level = slice(start, start + len(boxes))
        is_split = tree.columns[level] != LEAF
        columns = tree.columns[level][is_split]
        thresholds = tree.cuts[level][is_split]
        leaves.append(boxes[~is_split])
        boxes = boxes[is_split].repeat(2, axis=0)
        start = level.stop
        left_indices = 2 * np.arange(len(thresholds))
        boxes[left_indices, 1, columns], boxes[left_indices + 1, 0, columns] = (
            thresholds,
            thresholds + 1,
        )
    return np.concatenate(leaves)


class _Leaves(NamedTuple):
    """Leaf bounding boxes and their output `values`.

    `lows` and `highs` have shape (n_features, n_leaves). Methods take bins of shape (n_features, n_rows).
    """

    lows: np.ndarray
    highs: np.ndarray
    values: np.ndarray

    def _touching(self, low: np.ndarray, high: np.ndarray) -> "_Leaves":
        overlapping = np.flatnonzero(
            ((self.lows <= high[:, None]) & (self.highs >= low[:, None])).all(axis=0)
        )
        return _Leaves(
            *(field.take(overlapping, axis=-1, mode="clip") for field in self)
        )

    def _group_totals(
        self, bins: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        values = np.append(self.values, np.zeros(-len(self.values) % 8)).reshape(-1, 8)
        leaf_masks = []
        for start, last, lows, highs in zip(
            low, high, self.lows, self.highs, strict=True
        ):
            bin_range = np.arange(start, last + 1, dtype=np.uint8)[:, None]
            leaf_masks.append(
                np.packbits((lows <= bin_range) & (bin_range <= highs), axis=1)
            )
        bin_offsets = (bins - low[:, None]).astype(np.intp)
        totals = np.zeros(bins.shape[1])
        for start in range(0, len(values), BYTES_PER_STEP):
            chunk = slice(start, start + BYTES_PER_STEP)
            in_leaf = leaf_masks[0][:, chunk].take(bin_offsets[0], axis=0, mode="clip")
            for masks, offsets in zip(leaf_masks[1:], bin_offsets[1:], strict=True):
                in_leaf &= masks[:, chunk].take(offsets, axis=0, mode="clip")
            sums = values[chunk] @ _BITS
            totals += take_unchecked(
                sums, in_leaf + np.arange(0, sums.size, 256, dtype=np.uint16)
            ) @ np.ones(len(sums))
        return totals

    def totals(self, bins: np.ndarray) -> np.ndarray:
        """For each row, sum the values of the leaves that contain it."""
        totals = np.empty(bins.shape[1])
        stack = [(self, np.arange(bins.shape[1]))]
        while stack:
            leaves, row_indices = stack.pop()
            group_bins = bins.take(row_indices, axis=1)
            low = group_bins.min(axis=1)
            high = group_bins.max(axis=1)
            leaves = leaves._touching(low, high)
            if len(row_indices) <= ROWS_PER_GROUP or (low == high).all():
                totals[row_indices] = leaves._group_totals(group_bins, low, high)
                continue
            pivots = group_bins.mean(axis=1, keepdims=True).astype(np.uint8)
            overlap_counts = [
                np.count_nonzero(mask)
                for mask in (leaves.lows <= pivots) & (leaves.highs > pivots)
            ]
            split_column = np.where(low < high, overlap_counts, math.inf).argmin()
            is_left = group_bins[split_column] <= pivots[split_column]
            stack += [(leaves, row_indices[is_left]), (leaves, row_indices[~is_left])]
        return totals


def _unique_rows(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and the inverse indices that reconstruct the input from them."""
    order = np.lexsort(bins.T)
    inverse = np.empty(len(bins), np.intp)
    sorted_bins = bins.take(order, axis=0)
    is_new = np.ones(len(bins), bool)
    is_new[1:] = (sorted_bins[1:] != sorted_bins[:-1]).any(axis=1)
    inverse[order] = is_new.cumsum() - 1
    return sorted_bins[is_new], inverse


def _sum_tree_outputs(
    trees: Sequence[Tree], output_index: int, bins: np.ndarray
) -> np.ndarray:
    # Quantize values to the floating-point precision of the largest possible total. Sums are then exact in
    # any order, so a row's total does not depend on the other rows in its batch.
    resolution = 2 * math.ulp(
        max(1.0, sum(np.abs(tree.values[:, output_index]).max() for tree in trees))
    )
    totals = np.zeros(len(bins))
    n_features = bins.shape[1]
    boxes = []
    values = []
    for tree in trees:
        if (
            len(bins) < MIN_GROUPED_ROWS
            or len(tree.values) * n_features > MAX_BOX_SIDES
        ):
            totals += np.rint(tree.outputs(bins)[:, output_index] / resolution)
        else:
            is_nonzero = tree.values[:, output_index] != 0
            boxes.append(_leaf_bounds(tree, n_features)[is_nonzero])
            values.append(np.rint(tree.values[is_nonzero, output_index] / resolution))
    if boxes:
        lows, highs = np.concatenate(boxes).transpose(1, 2, 0).copy()
        totals += _Leaves(lows, highs, np.concatenate(values)).totals(bins.T.copy())
    return totals * resolution


def predict_positive_proba(
    family: str, trees: Sequence[Tree], bins: np.ndarray
) -> np.ndarray:
    """Predict each row's probability of class 1. Leaves may hold a single value or one value per class."""

    def to_probabilities(totals: np.ndarray) -> np.ndarray:
        return totals / len(trees) if family == FOREST else (1 + np.tanh(totals)) / 2

    (unique_bins, inverse), output_index = _unique_rows(bins), min(
        1, trees[0].values.shape[1] - 1
    )
    probabilities = to_probabilities(
        _sum_tree_outputs(trees, output_index, unique_bins)
    )
    # Recompute near ties from the unrounded values so that quantization cannot change the predicted class.
    if len(tie_indices := np.flatnonzero(np.abs(probabilities - 0.5) < TIE_MARGIN)):
        tied_bins = unique_bins[tie_indices]
        probabilities[tie_indices] = to_probabilities(
            sum(tree.outputs(tied_bins)[:, output_index] for tree in trees)
        )
    return probabilities.take(inverse)
