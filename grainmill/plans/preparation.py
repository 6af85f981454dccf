"""Data preparation jobs, from raw file ingestion to train and test tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.layout import GRAINS, Layout
from grainmill.models.dataset import Dataset, split_and_fit, materialize_clean_rows
from grainmill.operators import cleaning, deliveries, labels, splitting
from grainmill.operators.scaling import Scaler
from grainmill.plans.exploration import BASIC_CHARTS, write_charts
from grainmill.session import run_concurrently
from grainmill.sources import files
from grainmill.sources.scratch import materialize, resolve_output_dir
from grainmill.sources.sinks import write_csv, write_table
from grainmill.sources.tables import read_feature_table, read_table

log = logging.getLogger(__name__)


def _write_report(spark: SparkSession, out_dir: str, metrics: dict[str, int]) -> None:
    log.info("%s: %s", out_dir, metrics)
    files.write_json(spark, f"{out_dir}/report.json", metrics)


def validate_csv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each delivery against the expected columns before assembly.

    Returns a validation result per delivery. Rows with the wrong field count or invalid values are
    written to `quarantine`.
    """
    lines = read_table(spark, data_dir, "delivery_lines")
    validation_df = materialize(deliveries.validate_lines(lines, GRAINS.features))
    write_table(
        deliveries.select_invalid_lines(validation_df),
        f"{resolve_output_dir(spark, out_dir, 'validation')}/quarantine",
    )
    return deliveries.summarize_deliveries(lines, validation_df, GRAINS.features)


def assemble_raw_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the raw feature table by joining each delivery's features and labels on row position.

    Writes the table to `raw` as CSV, the class counts to `classes`, and the totals to `report.json`.
    """
    output_path = resolve_output_dir(spark, out_dir, "assembly")
    lines = read_table(spark, data_dir, "delivery_lines")
    raw_df = materialize(deliveries.assemble(lines, GRAINS.features, GRAINS.label))
    _, n_rows, n_classes = run_concurrently(
        spark,
        [
            lambda: write_csv(raw_df, f"{output_path}/raw"),
            raw_df.count,
            lambda: write_table(
                labels.class_counts(raw_df, GRAINS.label), f"{output_path}/classes"
            ).count(),
        ],
    )
    _write_report(spark, output_path, {"raw_rows": n_rows, "classes": n_classes})
    return raw_df


def preprocess(
    raw_df: DataFrame, layout: Layout, out_dir: str
) -> tuple[DataFrame, Scaler]:
    """Clean, encode, split and standardize a feature table, and write the results to `out_dir`.

    Writes `train` and `test` as CSV, `scaler.json`, `labels` and the row counts in `report.json`.
    Returns the cleaned, unscaled rows with `split` and `label_code` columns, and the fitted scaler.
    """
    spark = raw_df.sparkSession
    split_df, scaler = split_and_fit(raw_df, layout)
    dataset = Dataset(scaler.transform(split_df), layout, scaler)
    _, label_index, n_raw, (n_train, n_test) = run_concurrently(
        spark,
        [
            lambda: dataset.save(out_dir),
            lambda: write_table(
                labels.build_label_index(split_df, layout.label), f"{out_dir}/labels"
            ),
            raw_df.count,
            dataset.sizes,
        ],
    )
    counts = {
        "clean_rows": n_train + n_test,
        "train_rows": n_train,
        "test_rows": n_test,
    }
    _write_report(spark, out_dir, {"raw_rows": n_raw, **counts})
    return labels.encode(split_df, label_index, layout), scaler


def chart_and_preprocess(raw_df: DataFrame, layout: Layout, out_dir: str) -> DataFrame:
    """Run `preprocess`, write basic charts of the raw table to `charts`, and return the standardized rows."""
    (encoded_df, scaler), _ = run_concurrently(
        raw_df.sparkSession,
        [
            lambda: preprocess(raw_df, layout, out_dir),
            lambda: write_charts(raw_df, layout, f"{out_dir}/charts", BASIC_CHARTS),
        ],
    )
    return scaler.transform(encoded_df).select(
        *layout.keys, "split", *layout.features, layout.label, "label_code"
    )


def preprocess_grains(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build standardized train and test tables from the raw grains with a reproducible, stratified 80/20 split."""
    grains = read_table(spark, data_dir, "grains")
    return chart_and_preprocess(
        grains, GRAINS, resolve_output_dir(spark, out_dir, "prepared")
    )


def preprocess_keyless_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Preprocess `lineitem`, a multiclass table with no primary key.

    The raw values are retained to identify each row, and the standardized values are added in `scaled`.
    """
    raw_df = read_table(spark, data_dir, "lineitem")
    layout = Layout.of(raw_df)
    encoded_df, scaler = preprocess(
        raw_df, layout, resolve_output_dir(spark, out_dir, "prepared")
    )
    return encoded_df.select(
        *layout.columns,
        "label_code",
        "split",
        F.array(*scaler.columns()).alias("scaled"),
    )


def preprocess_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    schema: str | None = None,
    keys: Sequence[str] = (),
    parquet: bool = False,
) -> DataFrame:
    """Chart and preprocess a custom feature table stored as CSV or Parquet files in `data_dir`.

    The last column is the label, and all others except `keys` are features. `schema` is an optional
    DDL string, such as 'id bigint, width double, kind string'.
    """
    raw_df, layout = read_feature_table(spark, data_dir, schema, keys, parquet)
    return chart_and_preprocess(
        raw_df, layout, resolve_output_dir(spark, out_dir, "prepared")
    )


def clean_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete grains and deduplicate the rest, recording the size of each duplicate group."""
    return cleaning.clean(read_table(spark, data_dir, "grains"), GRAINS)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw grains dropped for missing values, dropped as duplicates, and retained."""
    return cleaning.audit(read_table(spark, data_dir, "grains"), GRAINS)


def encode_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label-encode the varieties in sorted order, save the index to `labels`, and decode with the saved index."""
    grains = read_table(spark, data_dir, "grains").dropna(subset=[GRAINS.label])
    label_index = labels.build_label_index(grains, GRAINS.label)
    saved_index = write_table(
        label_index, f"{resolve_output_dir(spark, out_dir, 'labels')}/labels"
    )
    decoded_df = labels.decode(
        labels.encode(grains, label_index, GRAINS), saved_index, GRAINS, "decoded"
    )
    is_positive = (F.col("label_code") == 1).cast("int")
    return decoded_df.select(
        "grain_id", "label_code", "decoded", is_positive.alias("is_positive")
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_share: float = splitting.TEST_FRACTION,
    seed: int = splitting.SPLIT_SEED,
) -> DataFrame:
    """Split the clean grains into train and test partitions of `splits`, with exact per-class counts."""
    grains = materialize_clean_rows(read_table(spark, data_dir, "grains"), GRAINS)
    split_df = splitting.stratified_split(grains, GRAINS, test_share, seed)
    saved_df = write_table(
        split_df,
        f"{resolve_output_dir(spark, out_dir, 'split')}/splits",
        partition_by=["split"],
    )
    return saved_df.select("grain_id", "variety", "split")


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = splitting.NUM_FOLDS,
    seed: int = splitting.SPLIT_SEED,
) -> DataFrame:
    """Assign the clean grains to shuffled, stratified cross-validation folds."""
    grains = clean_grains(spark, data_dir).select("grain_id", "variety")
    return splitting.stratified_folds(grains, GRAINS, folds, seed)


def fit_scaler(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a standard scaler on all clean grains and save it as `scaler.json`."""
    scaler = Scaler.fit(clean_grains(spark, data_dir), GRAINS.features)
    scaler.save(spark, f"{resolve_output_dir(spark, out_dir, 'scaler')}/scaler.json")
    return scaler.as_table(spark)


def sample_grains(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = splitting.SAMPLE_SIZE,
    seed: int = splitting.SAMPLE_SEED,
) -> DataFrame:
    """Return a reproducible, unlabeled random sample of clean grains, the fallback for empty requests."""
    sample_df = splitting.sample(clean_grains(spark, data_dir), GRAINS, size, seed)
    return sample_df.select("sample_no", "grain_id", *GRAINS.features)
