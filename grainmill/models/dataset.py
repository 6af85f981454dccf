"""Preparation and persistence of a feature table for training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grainmill.layout import Layout
from grainmill.operators.cleaning import clean
from grainmill.operators.scaling import Scaler
from grainmill.operators.splitting import SPLIT_SEED, TEST_FRACTION, stratified_split
from grainmill.session import run_concurrently
from grainmill.sources import files
from grainmill.sources.scratch import materialize
from grainmill.sources.sinks import write_csv
from grainmill.sources.tables import read_csv


def materialize_clean_rows(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Clean and materialize the rows so that downstream passes do not repeat the deduplication."""
    return materialize(clean(raw_df, layout).drop("copies"))


def split_and_fit(
    raw_df: DataFrame,
    layout: Layout,
    test_fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> tuple[DataFrame, Scaler]:
    """Return the cleaned rows with a `split` column, and a scaler fitted on the training split only."""
    split_df = stratified_split(
        materialize_clean_rows(raw_df, layout), layout, test_fraction, seed
    )
    return split_df, Scaler.fit(
        split_df.filter(F.col("split") == "train"), layout.features
    )


@dataclass(frozen=True)
class Dataset:
    """Cleaned `rows` with standardized features and a `split` column, and the fitted `scaler`."""

    rows: DataFrame
    layout: Layout
    scaler: Scaler

    @classmethod
    def prepare(cls, raw_df: DataFrame, layout: Layout) -> "Dataset":
        """Clean, split and standardize a raw table."""
        split_df, scaler = split_and_fit(raw_df, layout)
        return cls(scaler.transform(split_df), layout, scaler)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Dataset":
        """Load a saved dataset using the manifest's schema. Rows are materialized so the CSVs are parsed only once."""
        manifest = files.read_json(spark, f"{path}/dataset.json", "prepared data set")
        schema = StructType.fromJson(manifest["schema"])
        train_df, test_df = (
            read_csv(spark, f"{path}/{split}", schema, multi_line=True).withColumn(
                "split", F.lit(split)
            )
            for split in ("train", "test")
        )
        layout = Layout.of(train_df.drop("split"), manifest["keys"])
        # Saved labels are never null, so an empty CSV field represents the empty string.
        df = materialize(train_df.union(test_df).fillna("", [layout.label]))
        return cls(df, layout, Scaler.load(spark, f"{path}/scaler.json"))

    def save(self, path: str) -> None:
        """Write the `train` and `test` splits as CSV (label column last), then the scaler and a manifest."""
        spark = self.rows.sparkSession
        run_concurrently(
            spark,
            [
                lambda: write_csv(self.train, f"{path}/train"),
                lambda: write_csv(self.test, f"{path}/test"),
            ],
        )
        self.scaler.save(spark, f"{path}/scaler.json")
        manifest = {"keys": self.layout.keys, "schema": self.train.schema.jsonValue()}
        files.write_json(spark, f"{path}/dataset.json", manifest)

    @property
    def train(self) -> DataFrame:
        """The training split."""
        return self.rows.filter(F.col("split") == "train").select(*self.layout.columns)

    @property
    def test(self) -> DataFrame:
        """The test split."""
        return self.rows.filter(F.col("split") == "test").select(*self.layout.columns)

    @property
    def train_size(self) -> int:
        """The training row count, taken from the scaler's statistics."""
        return self.scaler.scales[0].n

    def sizes(self) -> tuple[int, int]:
        """Return the training and test row counts."""
        return self.train_size, self.rows.count() - self.train_size
