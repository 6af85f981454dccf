"""Tree ensembles for large training sets.

Spark ML stores a sample weight and node ID per row and tree, and scans them all at every level. Here, rows are
aggregated into per-cell counts once, and the same kind of trees are trained on those counts. All rows are included,
and each is sampled independently.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.models.binned import (
    Edges,
    Tree,
    feature_matrix,
    pack_bins,
    to_bins,
    unpack_bins,
)
from grainmill.models.cell_boosting import grow_boosting
from grainmill.models.cell_forest import grow_forest
from grainmill.models.cells import counted_cells
from grainmill.models.examples import MAX_ROWS_PER_TASK, Examples, task_count
from grainmill.models.space import BOOSTING, FOREST, Candidate
from grainmill.models.voting import predict_positive_proba
from grainmill.sources import files
from grainmill.sources.sinks import write_table
from grainmill.sources.tables import create_local_dataframe

GROWERS = {FOREST: grow_forest, BOOSTING: grow_boosting}

_MANIFEST = "_ensemble.json"
_TREES_SCHEMA = "tree_no int, columns array<smallint>, cuts array<tinyint>, values array<double>, n_outputs int, depth int"


def _chances(family: str, trees: Sequence[Tree], bins: np.ndarray) -> np.ndarray:
    """Return the class probabilities for each row."""
    total = sum(tree.outputs(bins) for tree in trees)
    return (
        total / len(trees) if family == FOREST else (1 + np.tanh(total) * [-1, 1]) / 2
    )


def _bin_and_rebatch(
    batches: Iterator[pa.Array], edges: Edges
) -> Iterator[list[np.ndarray]]:
    """Bin the batches and yield them in groups of about `MAX_ROWS_PER_TASK` rows to reduce the per-row cost."""
    buffer, n_rows = [], 0
    for features in batches:
        buffer.append(to_bins(feature_matrix(features), edges))
        n_rows += len(features)
        if n_rows >= MAX_ROWS_PER_TASK:
            yield buffer
            buffer, n_rows = [], 0
    if buffer:
        yield buffer


@dataclass(frozen=True)
class CellEnsemble:
    """A fitted random forest or gradient boosting model, with its bin `edges` and broadcast `trees`."""

    spark: SparkSession
    family: str
    edges: Edges
    trees: Broadcast
    feature_shares: list[float]
    fitted_with: dict[str, object]

    @classmethod
    def fit(
        cls,
        examples: Examples,
        candidate: Candidate,
        settings: dict[str, object],
        without_fold: int | None = None,
    ) -> "CellEnsemble":
        """Fit the candidate on all examples outside `without_fold`. `settings` is stored as metadata only."""
        spark = examples.rows.sparkSession
        with counted_cells(examples, without_fold) as cells:
            trees, importances = GROWERS[candidate.family](cells, candidate)
        return cls(
            spark,
            candidate.family,
            cells.edges,
            spark.sparkContext.broadcast(trees),
            importances.tolist(),
            settings,
        )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a saved ensemble exists at `path`."""
        return files.exists(spark, f"{path}/{_MANIFEST}")

    @classmethod
    def load(cls, spark: SparkSession, path: str, family: str) -> "CellEnsemble":
        """Load an ensemble written by `save`."""
        manifest = files.read_json(spark, f"{path}/{_MANIFEST}", "tree ensemble")
        tree_table = (
            spark.read.schema(_TREES_SCHEMA).parquet(path).toArrow().sort_by("tree_no")
        )
        trees = []
        for _, *arrays, n_outputs, depth in zip(*tree_table.columns, strict=True):
            columns, thresholds, values = (array.values.to_numpy() for array in arrays)
            trees.append(
                Tree(
                    columns,
                    thresholds,
                    values.reshape(-1, n_outputs.as_py()),
                    depth.as_py(),
                )
            )
        edges = [np.array(e) for e in manifest["edges"]]
        broadcast_trees = spark.sparkContext.broadcast(trees)
        return cls(
            spark,
            family,
            edges,
            broadcast_trees,
            manifest["importances"],
            manifest["settings"],
        )

    def save(self, path: str) -> None:
        """Save the model as a table with one row per tree, overwriting any existing one."""
        rows = [
            (
                tree_no,
                tree.columns,
                tree.cuts,
                tree.values.ravel(),
                tree.values.shape[1],
                tree.depth,
            )
            for tree_no, tree in enumerate(self.trees.value)
        ]
        write_table(create_local_dataframe(self.spark, rows, _TREES_SCHEMA), path)
        edges = [e.tolist() for e in self.edges]
        manifest = {
            "edges": edges,
            "importances": self.feature_shares,
            "settings": self.fitted_with,
        }
        files.write_json(self.spark, f"{path}/{_MANIFEST}", manifest)

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the positive-class `probability` column, computed from the `features` array."""
        family = self.family
        edges = self.edges
        trees = self.trees

        @F.arrow_udf("double")
        def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for binned_batches in _bin_and_rebatch(batches, edges):
                probs = predict_positive_proba(
                    family, trees.value, np.concatenate(binned_batches)
                )
                yield from map(
                    pa.array,
                    np.split(
                        probs, np.cumsum([len(bins) for bins in binned_batches])[:-1]
                    ),
                )

        return df.withColumn("probability", predict_proba("features"))

    def held_out_hits(self, examples: Examples, fold: int) -> int:
        """Count correct predictions over all rows in the held-out fold, scoring each cell only once."""
        family, trees = self.family, self.trees

        @F.arrow_udf("bigint")
        def predict_label(packed: pa.Array) -> pa.Array:
            return pa.array(
                _chances(family, trees.value, unpack_bins(packed.to_pylist())).argmax(
                    axis=1
                )
            )

        fold_df = examples.rows.filter(F.col("fold") == fold).select(
            pack_bins(self.edges), "label"
        )
        cells_df = (
            fold_df.groupBy("bins", "label")
            .count()
            .repartition(task_count(examples.fold_size(fold)), "bins")
        )
        scored_df = cells_df.withColumn(
            "is_right", predict_label("bins") == F.col("label")
        )
        return (
            scored_df.agg(F.sum(F.when(F.col("is_right"), F.col("count")))).first()[0]
            or 0
        )

    def importances(self) -> list[float]:
        """Return normalized impurity-based feature importances, or all zeros if no tree has a split."""
        return self.feature_shares

    def settings(self) -> dict[str, object]:
        """Return the hyperparameters, including defaults, keyed by their Spark ML names."""
        return self.fitted_with
