"""Gradient boosting with logistic loss on cells (rows aggregated by feature bins and label).

All rows in a cell have the same margin and gradient. Each tree level takes one pass, in which every block aggregates
sampled row counts and gradients by node and bin. Tasks return only these histograms.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

from grainmill.models.binned import TRAVERSAL_BATCH_ROWS, Nodes, Tree
from grainmill.models.cells import (
    Block,
    Cells,
    best_splits,
    impurity_decrease,
    normalize_by_sum,
)
from grainmill.models.space import TREE_BINS, Candidate

# Margins are cached at this interval, and newer trees are applied on the fly. Checkpoints truncate the lineage.
ROUNDS_PER_CACHE = 10
ROUNDS_PER_CHECKPOINT = 100

_State = tuple[Block, np.ndarray]


class _RoundSample(NamedTuple):
    """The cells sampled for one boosting round: their `bins`, sampled row `counts` and summed `targets`."""

    bins: np.ndarray
    counts: np.ndarray
    targets: np.ndarray


def _update_margins(trees: Sequence[Tree], state: _State) -> _State:
    block, margins = state
    return block, sum((tree.outputs(block.bins)[:, 0] for tree in trees), margins)


def _sample_round(
    tree_no: int, subsample: float, recent: Sequence[Tree], state: _State
) -> _RoundSample:
    block, margins = _update_margins(recent, state)
    # Rows are sampled independently, so the sampled count per cell is binomial.
    counts = (
        block.draws(tree_no).binomial(block.counts, subsample)
        if subsample < 1
        else block.counts
    )
    signs = 2.0 * block.labels - 1
    indices = np.flatnonzero(counts > 0)
    targets = 2 * (signs - np.tanh(margins)) if tree_no else signs
    downcast_counts = counts.take(indices).astype(np.min_scalar_type(counts.max()))
    return _RoundSample(
        block.bins.take(indices, axis=0),
        downcast_counts,
        (counts * targets).take(indices),
    )


def _level_histograms(
    tree_no: int,
    subsample: float,
    recent: Sequence[Tree],
    levels: Sequence[Nodes],
    state: _State | _RoundSample,
) -> np.ndarray:
    """Compute histograms of sampled row counts and target sums by node, feature and bin."""
    sample = (
        state
        if isinstance(state, _RoundSample)
        else _sample_round(tree_no, subsample, recent, state)
    )
    n_features = sample.bins.shape[1]
    n_nodes = 2 * levels[-1].splits.sum() if levels else 1
    # Pack counts (real part) and targets (imaginary part) into complex numbers to accumulate both in one step.
    sums = np.zeros((n_features, n_nodes * TREE_BINS), complex)
    for start in range(0, len(sample.bins), TRAVERSAL_BATCH_ROWS):
        bins, counts, targets = (
            field[start : start + TRAVERSAL_BATCH_ROWS] for field in sample
        )
        indices = np.arange(len(bins))
        nodes = np.zeros(len(bins), int)
        stats = counts + 1j * targets
        for level in levels:
            indices, nodes = level.descend(bins, indices, nodes)
        if len(indices) < len(bins):
            bins = bins.take(indices, axis=0)
            stats = stats.take(indices)
        node_offsets = nodes * TREE_BINS
        for histogram, feature_bins in zip(sums, bins.T, strict=True):
            np.add.at(histogram, node_offsets + feature_bins, stats)
    return (
        np.stack([sums.real, sums.imag])
        .reshape(2, n_features, n_nodes, TREE_BINS)
        .swapaxes(1, 2)
    )


def _grow_tree(
    states: RDD, candidate: Candidate, tree_no: int, recent: Sequence[Tree]
) -> list[Nodes]:
    """Grow one round's tree and return its levels. Samples and gradients are cached if it needs multiple passes."""
    sample_args = tree_no, candidate.params.get("subsample", 1.0), recent
    max_depth = candidate.params["max_depth"]
    levels = []
    with ExitStack() as stack:
        if max_depth > 1:
            states = states.map(partial(_sample_round, *sample_args)).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            stack.callback(states.unpersist)
        for _ in range(max_depth):
            counts, sums = states.map(
                partial(_level_histograms, *sample_args, levels)
            ).reduce(np.add)
            feature_ids = np.tile(np.arange(counts.shape[1]), (len(counts), 1))
            level, leaves = best_splits(
                counts, sums[None], feature_ids, candidate.leaf_size
            )
            levels.append(level)
            if not level.splits.any():
                break
    return [*levels, leaves]


def grow_boosting(cells: Cells, candidate: Candidate) -> tuple[list[Tree], np.ndarray]:
    """Train boosted trees and return them with the feature importances. Tree outputs sum to half the log-odds.

    As in Spark ML, the first tree fits the -1/+1 labels with weight 1, and later trees take a gradient step.
    """
    params = candidate.params
    n_features = len(cells.edges)
    states = cells.blocks.map(lambda block: (block, np.zeros(len(block.counts))))
    trees = []
    recent = []
    importances = np.zeros(n_features)
    try:
        for tree_no in range(params["n_estimators"]):
            if len(recent) == ROUNDS_PER_CACHE:
                stale, states = states, states.map(
                    partial(_update_margins, recent)
                ).persist(StorageLevel.MEMORY_AND_DISK)
                if tree_no % ROUNDS_PER_CHECKPOINT == 0:
                    states.checkpoint()
                states.count()
                stale.unpersist()
                recent = []
            levels = _grow_tree(states, candidate, tree_no, recent)
            tree = Tree.of(levels)
            trees.append(
                tree._replace(
                    values=tree.values * (params["learning_rate"] if tree_no else 1.0)
                )
            )
            recent.append(trees[-1])
            importances += impurity_decrease(levels, n_features)
    finally:
        states.unpersist()
    return trees, normalize_by_sum(importances)
