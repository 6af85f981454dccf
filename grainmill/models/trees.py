"""Random forests and gradient-boosted trees, trained with Spark ML or, for large datasets, on per-cell counts."""

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Params
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainmill.errors import ConfigurationError
from grainmill.models.cell_ensemble import CellEnsemble
from grainmill.models.examples import Examples
from grainmill.models.space import BOOSTING, FOREST, MODEL_SEED, TREE_BINS, Candidate
from grainmill.sources.scratch import get_shared_dir

# Spark ML caches several kilobytes per row for a forest. Above this row count, aggregating per cell is cheaper.
MAX_SPARK_ML_ROWS = 50_000


class _ForestEstimator(RandomForestClassifier):
    """Random forest estimator whose model keeps its trees in the JVM, as wrapping them for Python takes seconds."""

    class Model(RandomForestClassificationModel):
        trees = None

    def _create_model(self, java_model: JavaObject) -> Model:
        return self.Model(java_model)


class _BoostingEstimator(GBTClassifier):
    """Gradient boosting estimator whose model keeps its trees in the JVM, like `_ForestEstimator`."""

    class Model(GBTClassificationModel):
        trees = None

    def _create_model(self, java_model: JavaObject) -> Model:
        return self.Model(java_model)


def build_estimator(candidate: Candidate) -> RandomForestClassifier | GBTClassifier:
    """Build a seeded Spark ML estimator for a forest or boosting candidate."""
    params = candidate.params
    if candidate.family == FOREST:
        estimator = _ForestEstimator(
            numTrees=params["n_estimators"],
            featureSubsetStrategy=params.get("max_features", "sqrt"),
            cacheNodeIds=True,
        )
    elif candidate.family == BOOSTING:
        estimator = _BoostingEstimator(
            maxIter=params["n_estimators"],
            stepSize=params["learning_rate"],
            subsamplingRate=params.get("subsample", 1),
        )
    else:
        raise ConfigurationError(f"unknown model family {candidate.family!r}")
    return (
        estimator.setProbabilityCol("_chances")
        .setRawPredictionCol("")
        .setParams(
            featuresCol="_vector",
            predictionCol="_predicted",
            maxDepth=params["max_depth"],
            maxBins=TREE_BINS,
            minInstancesPerNode=candidate.leaf_size,
            seed=MODEL_SEED,
        )
    )


def _extract_params(source: Params) -> dict[str, object]:
    params = {param.name: value for param, value in source.extractParamMap().items()}
    return {name: value for name, value in params.items() if not name.endswith("Col")}


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted forest or boosting model."""

    model: RandomForestClassificationModel | GBTClassificationModel

    @classmethod
    def fit(
        cls, examples: Examples, candidate: Candidate, without_fold: int | None = None
    ) -> "TreeEnsemble":
        """Fit the candidate on all examples outside `without_fold`. Results are reproducible across machines."""
        # Spark ML needs a checkpoint directory to truncate lineage between iterations.
        get_shared_dir(examples.rows.sparkSession)
        return cls(build_estimator(candidate).fit(examples.vectors(without_fold)))

    @classmethod
    def load(cls, path: str, family: str) -> "TreeEnsemble":
        """Load an ensemble written by `save`."""
        return cls(
            (
                RandomForestClassificationModel
                if family == FOREST
                else GBTClassificationModel
            ).load(path)
        )

    def save(self, path: str) -> None:
        """Save the model in Spark ML format, overwriting any existing one."""
        self.model.write().overwrite().save(path)

    def with_probability(self, rows: DataFrame) -> DataFrame:
        """Add the positive-class `probability`, computed from the `features` array column.

        A forest does not fit in the CPU cache. Rows with similar values of the most important feature
        visit the same nodes, so sorting each partition by that feature halves the scoring time.
        """
        importances = self.importances()
        top_feature = F.col("features")[importances.index(max(importances))]
        sorted_rows = (
            rows if rows.isStreaming else rows.sortWithinPartitions(top_feature)
        )
        scored = self.model.transform(
            sorted_rows.withColumn("_vector", array_to_vector("features"))
        )
        return scored.select(
            *rows.columns, vector_to_array("_chances")[1].alias("probability")
        )

    def held_out_hits(self, examples: Examples, fold: int) -> int:
        """Count the correct predictions on the full held-out fold."""
        return (
            self.model.transform(examples.vectors().filter(F.col("fold") == fold))
            .filter("_predicted = label")
            .count()
        )

    def importances(self) -> list[float]:
        """Return each feature's normalized mean decrease in impurity; all zeros if no tree has a split."""
        return self.model.featureImportances.toArray().tolist()

    def settings(self) -> dict[str, object]:
        """Return the model parameters, including defaults, keyed by their Spark ML names."""
        return _extract_params(self.model)


def fit_trees(
    examples: Examples, candidate: Candidate, without_fold: int | None = None
) -> TreeEnsemble | CellEnsemble:
    """Fit a forest or boosting candidate on all examples outside `without_fold`.

    The row count determines whether Spark ML or `CellEnsemble` is used. Both grow trees by the same
    rules, but draw different random numbers.
    """
    estimator = build_estimator(candidate)
    is_large = examples.class_sizes(without_fold).total() > MAX_SPARK_ML_ROWS
    if not (is_large and estimator.getMaxDepth()):
        return TreeEnsemble.fit(examples, candidate, without_fold)
    # copy() passes the parameters to Spark ML, so the same validation applies at any dataset size.
    return CellEnsemble.fit(
        examples, candidate, _extract_params(estimator.copy()), without_fold
    )
