"""A trained model packaged with the preprocessing and metadata needed to score raw rows."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.errors import UnusableDataError
from grainmill.functions.linear import select_class_label
from grainmill.functions.numeric import all_finite
from grainmill.models.cell_ensemble import CellEnsemble
from grainmill.models.logistic import LogisticModel
from grainmill.models.space import LOGISTIC
from grainmill.models.trees import TreeEnsemble
from grainmill.models.validation import Classifier
from grainmill.operators.scaling import Scaler
from grainmill.sources import files


@dataclass(frozen=True)
class Bundle:
    """A binary classifier with its model family, class labels and the scaler used in training.

    `fallback_rows` are standardized rows to score when a request contains no rows.
    """

    family: str
    classes: Sequence[str]
    scaler: Scaler
    classifier: Classifier
    fallback_rows: Sequence[Sequence[float]] = ()

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a complete bundle exists at `path`."""
        return files.exists(spark, f"{path}/bundle.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Bundle":
        """Load a bundle written by `save`."""
        manifest = files.read_json(spark, f"{path}/bundle.json", "model bundle")
        family = manifest["family"]
        if family == LOGISTIC:
            classifier = LogisticModel(**manifest["logistic"])
        elif CellEnsemble.exists(spark, f"{path}/trees"):
            classifier = CellEnsemble.load(spark, f"{path}/trees", family)
        else:
            classifier = TreeEnsemble.load(f"{path}/trees", family)
        scaler = Scaler.load(spark, f"{path}/scaler.json")
        return cls(
            family, manifest["classes"], scaler, classifier, manifest["fallback_rows"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the bundle, overwriting any existing one. The manifest is written last as the commit marker."""
        manifest = {
            "family": self.family,
            "classes": self.classes,
            "fallback_rows": self.fallback_rows,
        }
        if self.family == LOGISTIC:
            manifest["logistic"] = asdict(self.classifier)
        else:
            self.classifier.save(f"{path}/trees")
        self.scaler.save(spark, f"{path}/scaler.json")
        files.write_json(spark, f"{path}/bundle.json", manifest)

    def score_vectors(self, df: DataFrame) -> DataFrame:
        """Score standardized `features` arrays, adding `probability` (of the second class) and `predicted`."""
        scored_df = self.classifier.with_probability(df)
        return scored_df.withColumn(
            "predicted", select_class_label(F.col("probability") > 0.5, self.classes)
        )

    def score_standardized(self, df: DataFrame) -> DataFrame:
        """Apply `score_vectors` to a DataFrame with one standardized column per feature."""
        return self.score_vectors(
            df.withColumn("features", F.array(*self.scaler.features))
        ).drop("features")

    def score(self, raw_df: DataFrame) -> DataFrame:
        """Standardize and score raw rows. `probability` and `predicted` are null where any feature is not finite."""
        if missing := [
            name for name in self.scaler.features if name not in raw_df.columns
        ]:
            raise UnusableDataError(f"the rows lack the model's features {missing}")
        features = F.array(
            *[F.coalesce(column, F.lit(0.0)) for column in self.scaler.columns()]
        )
        scored_df = self.score_vectors(raw_df.withColumn("features", features)).drop(
            "features"
        )
        is_valid = all_finite(self.scaler.features)
        return scored_df.withColumns(
            {
                name: F.when(is_valid, F.col(name))
                for name in ("probability", "predicted")
            }
        )
