"""Random forest training on cells (rows aggregated by feature bins and label).

The upper levels of all trees are grown together, one pass per level: each block builds histograms by node, bin and
class, and Spark sums them per tree. For deep trees, the histograms would become larger than the cells themselves.
Once the subtrees are small enough, the cells are therefore shuffled once by tree and subtree, and each task finishes
a few subtrees locally.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from grainmill.models.binned import (
    LEAF,
    TRAVERSAL_BATCH_ROWS,
    Nodes,
    Tree,
    take_unchecked,
)
from grainmill.models.cells import (
    Block,
    Cells,
    best_splits,
    impurity_decrease,
    normalize_by_sum,
)
from grainmill.models.space import MODEL_SEED, TREE_BINS, Candidate

# Trees up to this depth are grown from histograms alone, without shuffling cells.
HISTOGRAM_LEVELS = 6
CELLS_PER_PART = 500_000
NODES_PER_STEP = 1024
TREES_PER_TASK = 40

TABULATED_MEANS = 64
TABULATED_DRAWS = 160
TABLE_SLOTS = 2048


@cache
def _poisson_table() -> tuple[np.ndarray, np.ndarray]:
    """Return Poisson CDFs for small means, each offset by its mean, and an inverse-CDF lookup (-1 if ambiguous)."""
    means = np.arange(TABULATED_MEANS)[:, None]
    k = np.arange(1, TABULATED_DRAWS)
    cdf = np.hstack([np.exp(-means), means / k]).cumprod(axis=1).cumsum(axis=1)
    offset_cdf = (means + cdf / cdf[:, -1:]).ravel()
    bounds = offset_cdf.searchsorted(
        np.arange(TABULATED_MEANS * TABLE_SLOTS + 1) / TABLE_SLOTS, "right"
    )
    lookup = np.where(bounds[:-1] == bounds[1:], bounds[:-1] % TABULATED_DRAWS, -1)
    return offset_cdf, np.append(lookup, -1).astype(np.int16)


def bootstrap(block: Block, tree_no: int) -> np.ndarray:
    """Sample a tree's bootstrap weight for each cell. Each row is Poisson(1), so a cell of n rows is Poisson(n).

    Weights are recomputed on every pass, and an inverse-CDF lookup is several times faster than NumPy's sampler.
    """
    (offset_cdf, lookup), rng, means = (
        _poisson_table(),
        block.draws(tree_no),
        block.counts,
    )
    offset_uniforms = means + rng.random(len(means))
    weights = lookup.take(
        (offset_uniforms * TABLE_SLOTS).astype(int), mode="clip"
    ).astype(int)
    unresolved = np.flatnonzero(weights < 0)
    weights[unresolved] = (
        offset_cdf.searchsorted(offset_uniforms[unresolved], "right") % TABULATED_DRAWS
    )
    out_of_range = unresolved[means[unresolved] >= TABULATED_MEANS]
    weights[out_of_range] = rng.poisson(means[out_of_range])
    return weights


class _UpperTree(NamedTuple):
    """A tree's upper `levels`, its frontier nodes (`tips`), and the cell count per pair of frontier siblings."""

    levels: tuple[Nodes, ...] = ()
    tips: Nodes | None = None
    sizes: np.ndarray | None = None

    @property
    def n_tips(self) -> int:
        return len(self.tips.columns) if self.levels else 1

    def parts(self) -> np.ndarray:
        """Assign frontier nodes to contiguous partitions of fewer than `2 * CELLS_PER_PART` cells."""
        return (self.sizes.cumsum() // CELLS_PER_PART).repeat(2)


def _prune_tree(levels: list[Nodes]) -> list[Nodes]:
    """Prune splits whose two leaves predict the same class, as Spark ML does."""
    for depth in reversed(range(len(levels) - 1)):
        parents, children = levels[depth : depth + 2]
        predictions = children.values.argmax(axis=1).reshape(-1, 2)
        keep_mask = children.splits.reshape(-1, 2).any(axis=1) | (
            predictions[:, 0] != predictions[:, 1]
        )
        columns = parents.columns.copy()
        columns[np.flatnonzero(parents.splits)[~keep_mask]] = LEAF
        levels[depth] = parents._replace(columns=columns)
        levels[depth + 1] = Nodes(*(field[keep_mask.repeat(2)] for field in children))
    return levels


class _Packed(NamedTuple):
    """A compressed array."""

    data: bytes
    shape: tuple[int, ...]
    dtype: np.dtype

    @classmethod
    def of(cls, array: np.ndarray) -> "_Packed":
        return cls(
            pa.compress(array.tobytes(), "zstd", asbytes=True), array.shape, array.dtype
        )

    def array(self) -> np.ndarray:
        data = pa.decompress(
            self.data, np.prod(self.shape) * self.dtype.itemsize, "zstd", asbytes=True
        )
        return np.frombuffer(data, self.dtype).reshape(self.shape)


class _Branch:
    """The sampled cells in one frontier node's subtree, whose current level has `n_nodes` nodes.

    `runs` holds batches that fit the CPU cache, with each cell's index into `bins`, label, sample weight and node.
    """

    def __init__(self, chunks: Iterable[tuple[np.ndarray, ...]]) -> None:
        self.bins, labels, counts = (
            np.concatenate(field, axis=-1) for field in zip(*chunks, strict=True)
        )
        fields = (
            np.arange(len(labels)),
            labels.astype(int),
            counts.astype(int),
            np.zeros(len(labels), int),
        )
        ends = range(TRAVERSAL_BATCH_ROWS, len(labels), TRAVERSAL_BATCH_ROWS)
        self.runs = list(zip(*(np.split(field, ends) for field in fields), strict=True))
        self.n_nodes = 1

    def counts(self, feature_ids: np.ndarray, n_classes: int) -> np.ndarray:
        """Count sampled rows by class, node, candidate feature and bin."""
        counts = np.zeros(
            (feature_ids.shape[1], n_classes * self.n_nodes * TREE_BINS), int
        )
        offsets = feature_ids.T.copy() * self.bins.shape[1]
        for indices, labels, weights, nodes in self.runs:
            starts = (labels * self.n_nodes + nodes) * TREE_BINS
            for hist, offset in zip(counts, offsets, strict=True):
                np.add.at(
                    hist,
                    starts
                    + take_unchecked(
                        self.bins, indices + take_unchecked(offset, nodes)
                    ),
                    weights,
                )
        return np.moveaxis(counts.reshape(-1, n_classes, self.n_nodes, TREE_BINS), 0, 2)

    def descend(self, level: Nodes) -> None:
        """Route cells to their child nodes, dropping those that have reached a leaf."""
        splits = level.splits
        offsets = level.columns * self.bins.shape[1]
        thresholds = level.cuts.astype(np.uint8)
        left_children, self.n_nodes = 2 * splits.cumsum() - 2, 2 * np.count_nonzero(
            splits
        )
        for i, batch in enumerate(self.runs):
            if (
                not splits.all()
                and not (is_active := take_unchecked(splits, batch[-1])).all()
            ):
                batch = [field[is_active] for field in batch]
            indices, labels, weights, nodes = batch
            goes_right = take_unchecked(
                self.bins, indices + take_unchecked(offsets, nodes)
            ) > take_unchecked(thresholds, nodes)
            self.runs[i] = (
                indices,
                labels,
                weights,
                take_unchecked(left_children, nodes) + goes_right,
            )


@dataclass(frozen=True)
class _ForestTasks:
    """The forest training steps that run in Spark tasks."""

    candidate: Candidate
    width: int
    n_classes: int
    draw: Callable[[Block, int], np.ndarray]

    def _offered(
        self, tree_no: int, depth: int, n_nodes: int, part_id: int = 0
    ) -> np.ndarray:
        sort_keys = np.random.default_rng(
            [MODEL_SEED, tree_no, part_id, depth + 1]
        ).random((n_nodes, self.width))
        return np.sort(
            sort_keys.argsort(axis=1)[
                :, : self.candidate.features_per_node(self.width)
            ],
            axis=1,
        )

    def _at_tips(
        self, block: Block, bin_cols: np.ndarray, tree_no: int, tree: _UpperTree
    ) -> tuple[np.ndarray, list]:
        """Return the tree's sample weights and the indices of the sampled cells at each frontier node.

        Upper levels have few nodes, so cells are split one node at a time.
        """
        weights = self.draw(block, tree_no)
        cells_by_node = [np.flatnonzero(weights > 0)]
        for level in tree.levels:
            parents, cells_by_node = cells_by_node, []
            for idx, column, threshold in zip(
                parents, level.columns.tolist(), level.cuts.tolist(), strict=True
            ):
                if column != LEAF:
                    goes_right = take_unchecked(bin_cols[column], idx) > threshold
                    cells_by_node += [
                        take_unchecked(idx, np.flatnonzero(mask))
                        for mask in (~goes_right, goes_right)
                    ]
        return weights, cells_by_node

    def _level(self, counts: np.ndarray, feature_ids: np.ndarray) -> Iterator[Nodes]:
        slices = [
            slice(start, start + NODES_PER_STEP)
            for start in range(0, len(feature_ids), NODES_PER_STEP)
        ]
        min_leaf_size = self.candidate.leaf_size
        splits = [
            best_splits(
                counts[:, s].sum(axis=0), counts[:, s], feature_ids[s], min_leaf_size
            )
            for s in slices
        ]
        return map(Nodes.joined, zip(*splits, strict=True))

    def count(
        self, upper_trees: dict[int, _UpperTree], block: Block
    ) -> Iterator[tuple]:
        """Yield, per tree, the block's histogram by class, frontier node, feature and bin, and cell counts by node."""
        bin_cols = block.bins.T.copy()
        hist_size = self.n_classes * TREE_BINS
        hist_indices = (bin_cols + block.labels.astype(int) * TREE_BINS).astype(
            np.min_scalar_type(hist_size)
        )
        for tree_no, tree in upper_trees.items():
            weights, cells_by_node = self._at_tips(block, bin_cols, tree_no, tree)
            feature_ids = self._offered(tree_no, len(tree.levels), tree.n_tips)
            counts = np.zeros((*feature_ids.shape, hist_size), int)
            for node, idx in enumerate(cells_by_node):
                node_weights = take_unchecked(weights, idx)
                for hist, column in zip(counts[node], feature_ids[node], strict=True):
                    np.add.at(
                        hist, take_unchecked(hist_indices[column], idx), node_weights
                    )
            class_counts = np.moveaxis(
                counts.reshape(*feature_ids.shape, self.n_classes, TREE_BINS), 2, 0
            )
            yield tree_no, (class_counts, np.array([*map(len, cells_by_node)]))

    def split(
        self, upper_trees: dict[int, _UpperTree], totals: tuple
    ) -> tuple[int, _UpperTree]:
        """Grow a tree by one level using the aggregated output of `count`."""
        tree_no, (counts, sizes) = totals
        levels = upper_trees[tree_no].levels
        level, frontier = self._level(
            counts, self._offered(tree_no, len(levels), len(sizes))
        )
        return tree_no, _UpperTree((*levels, level), frontier, sizes[level.splits])

    def deal(
        self,
        upper_trees: dict[int, _UpperTree],
        part_ids: dict[int, np.ndarray],
        block: Block,
    ) -> Iterator[tuple]:
        """Key the sampled cells by tree and partition for the shuffle. Their sorted columnar layout compresses well."""
        bin_cols = block.bins.T.copy()
        for tree_no, node_part_ids in part_ids.items():
            weights, cells_by_node = self._at_tips(
                block, bin_cols, tree_no, upper_trees[tree_no]
            )
            for part_id in np.unique(node_part_ids).tolist():
                part_cells = [
                    cells_by_node[node]
                    for node in np.flatnonzero(node_part_ids == part_id)
                ]
                idx = np.concatenate(part_cells)
                counts = take_unchecked(weights, idx)
                bins = np.stack([take_unchecked(column, idx) for column in bin_cols])
                fields = (
                    bins,
                    take_unchecked(block.labels, idx),
                    counts.astype(np.min_scalar_type(counts.max(initial=0))),
                )
                yield (tree_no, part_id), (
                    [*map(_Packed.of, fields)],
                    np.cumsum([*map(len, part_cells)])[:-1],
                )

    def finish(
        self, upper_trees: dict[int, _UpperTree], group: tuple
    ) -> tuple[int, tuple[int, list[Nodes]]]:
        """Grow the subtrees of one partition to full depth."""
        (tree_no, part_id), chunks = group
        node_chunks = [
            zip(
                *(np.split(field.array(), ends, axis=-1) for field in fields),
                strict=True,
            )
            for fields, ends in chunks
        ]
        branches, levels = [
            _Branch(cells) for cells in zip(*node_chunks, strict=True)
        ], []
        for depth in range(
            len(upper_trees[tree_no].levels), self.candidate.params["max_depth"]
        ):
            ends = np.cumsum([branch.n_nodes for branch in branches])
            subsets = zip(
                branches,
                np.split(self._offered(tree_no, depth, ends[-1], part_id), ends[:-1]),
                strict=True,
            )
            splits = [
                [*self._level(branch.counts(features, self.n_classes), features)]
                for branch, features in subsets
            ]
            level, frontier = map(Nodes.joined, zip(*splits, strict=True))
            levels.append(level)
            if (
                not len(frontier.columns)
                or depth + 1 == self.candidate.params["max_depth"]
            ):
                break
            for branch, (branch_level, _) in zip(branches, splits, strict=True):
                branch.descend(branch_level)
            branches = [branch for branch in branches if branch.n_nodes]
        return tree_no, (part_id, [*levels, frontier])

    def assemble(
        self, tree: _UpperTree, branches: Iterable[tuple[int, list[Nodes]]] = ()
    ) -> tuple[Tree, np.ndarray]:
        """Merge the upper levels and subtrees, and return the pruned tree with its normalized feature importances."""
        levels_by_depth = zip_longest(*(levels for _, levels in sorted(branches)))
        lower_levels = [
            Nodes.joined(filter(None, part_levels)) for part_levels in levels_by_depth
        ]
        levels = _prune_tree([*tree.levels, *(lower_levels or [tree.tips])])
        return Tree.of(levels), normalize_by_sum(impurity_decrease(levels, self.width))


def grow_forest(
    cells: Cells,
    candidate: Candidate,
    draw: Callable[[Block, int], np.ndarray] = bootstrap,
) -> tuple[list[Tree], np.ndarray]:
    """Train a random forest and return its trees and feature importances. Leaves hold class probabilities."""
    tasks = _ForestTasks(candidate, len(cells.edges), cells.n_classes, draw)
    max_depth = candidate.params["max_depth"]
    upper_trees = active = dict.fromkeys(
        range(candidate.params["n_estimators"]), _UpperTree()
    )
    while active:
        totals = cells.blocks.flatMap(partial(tasks.count, active)).reduceByKey(
            lambda a, b: [*map(np.add, a, b)]
        )
        upper_trees = (
            upper_trees | totals.map(partial(tasks.split, active)).collectAsMap()
        )
        unfinished = {
            i: tree
            for i, tree in upper_trees.items()
            if tree.n_tips and len(tree.levels) < max_depth
        }
        oversized = {
            i: tree
            for i, tree in unfinished.items()
            if tree.sizes.max() > CELLS_PER_PART
        }
        active = unfinished if max_depth <= HISTOGRAM_LEVELS else oversized

    finished = {
        i: tasks.assemble(tree)
        for i, tree in upper_trees.items()
        if i not in unfinished
    }
    if unfinished:
        part_ids = {i: tree.parts() for i, tree in unfinished.items()}
        n_tasks = cells.blocks.getNumPartitions() * (
            len(unfinished) // TREES_PER_TASK + 1
        )
        shuffled = cells.blocks.flatMap(
            partial(tasks.deal, unfinished, part_ids)
        ).groupByKey(n_tasks)
        branches = shuffled.map(partial(tasks.finish, unfinished)).groupByKey(
            min(n_tasks, len(unfinished))
        )
        finished |= branches.map(
            lambda kv: (kv[0], tasks.assemble(unfinished[kv[0]], kv[1]))
        ).collectAsMap()
    trees, importances = zip(*(finished[i] for i in upper_trees), strict=True)
    return list(trees), normalize_by_sum(sum(importances))
