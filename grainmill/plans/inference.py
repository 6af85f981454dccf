"""Batch scoring of tables and request backlogs with stored models.

When `tracking_dir` is set, a job uses the served model from that directory, which can be of any model family,
instead of a logistic model bundle from the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.functions.numeric import all_finite
from grainmill.layout import GRAINS, MODEL_NAME
from grainmill.models import stored
from grainmill.models.deployment import ServedModel
from grainmill.operators import requests
from grainmill.operators.cleaning import clean
from grainmill.operators.ordered import add_lookup_row_numbers
from grainmill.operators.registry import ACCURACY_THRESHOLD
from grainmill.session import allow_duplicate_json_keys
from grainmill.sources.schemas import SCHEMAS
from grainmill.sources.scratch import resolve_output_dir
from grainmill.sources.sinks import write_table
from grainmill.sources.tables import has_table, read_parquet, read_table
from grainmill.sources.tracking import Tracker

REPORT_LINE = "sample %d: pred=%s (proba %.3f/%.3f)"
NUM_FEATURES = len(GRAINS.features)


def batch_inference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_name: str = MODEL_NAME,
    input_path: str | None = None,
    tracking_dir: str | None = None,
) -> DataFrame:
    """Score a table with the model's Production version, or the latest bundle if the registry has none.

    Reads the Parquet data at `input_path`, defaulting to the `grains` table. Writes `predictions`.
    """
    grains = (
        read_parquet(spark, input_path, SCHEMAS["grains"])
        if input_path
        else read_table(spark, data_dir, "grains")
    )
    if tracking_dir:
        model = ServedModel.resolve(Tracker(spark, tracking_dir), model_name)
        is_promoted = model.model_version is not None
    else:
        bundles = read_table(spark, data_dir, "model_bundles")
        production_model = None
        if has_table(spark, data_dir, "registry_events"):
            production_model = stored.get_production_model(
                read_table(spark, data_dir, "registry_events"), bundles, model_name
            )
        model = production_model or stored.get_latest_model(bundles)
        is_promoted = bool(production_model)
    model_source = F.lit("registry" if is_promoted else "fallback").alias(
        "model_source"
    )
    predictions = model.score(grains).select(
        "grain_id", "bundle_id", model_source, "probability", "predicted"
    )
    return write_table(
        predictions, f"{resolve_output_dir(spark, out_dir, 'inference')}/predictions"
    )


def apply_stored_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the grains with the latest bundle's scaler to produce model input vectors."""
    model = stored.get_latest_model(read_table(spark, data_dir, "model_bundles"))
    return read_table(spark, data_dir, "grains").select(
        "grain_id",
        F.lit(model.bundle_id).cast("long").alias("bundle_id"),
        F.array(*model.scaler.columns()).alias("features"),
        all_finite(GRAINS.features).alias("is_complete"),
    )


def first_rows_report(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 5,
    tracking_dir: str | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Return predictions and features for the first `size` grains with finite features, to spot-check the latest model."""
    if tracking_dir:
        model = ServedModel.resolve(Tracker(spark, tracking_dir), model_name)
    else:
        model = stored.get_latest_model(read_table(spark, data_dir, "model_bundles"))
    sample_df = (
        read_table(spark, data_dir, "grains")
        .filter(all_finite(GRAINS.features))
        .orderBy("grain_id")
        .limit(size)
    )
    sample_no = (F.col("place") + 1).cast("int")
    probability = F.col("probability")
    return model.score(add_lookup_row_numbers(sample_df, ["grain_id"], "place")).select(
        sample_no.alias("sample_no"),
        "grain_id",
        F.array(*GRAINS.features).alias("features"),
        "probability",
        "predicted",
        F.format_string(
            REPORT_LINE, sample_no, "predicted", 1 - probability, probability
        ).alias("report_line"),
    )


def compare_bundles(
    spark: SparkSession, data_dir: str, *, gate: float = ACCURACY_THRESHOLD
) -> DataFrame:
    """Rank every stored model on the cleaned grains, and check each against the promotion threshold `gate`."""
    grains = clean(read_table(spark, data_dir, "grains"), GRAINS)
    return stored.rank_models(
        grains, GRAINS, read_table(spark, data_dir, "model_bundles"), gate
    )


def encode_requests(
    spark: SparkSession, data_dir: str, *, batch_size: int = requests.ROWS_PER_REQUEST
) -> DataFrame:
    """Batch the grains into JSON scoring requests, excluding the ID and label columns."""
    return requests.build_request_batches(
        read_table(spark, data_dir, "grains"), "grain_id", GRAINS.features, batch_size
    )


def _read_unique_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "scoring_requests")
        .select("request_id", "bundle_id", "body")
        .distinct()
    )


def _read_fallback_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_bundles").select(
        "bundle_id", "fallback_rows"
    )


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid requests into one feature vector per submitted row."""
    allow_duplicate_json_keys(spark)
    decoded = requests.decode(
        _read_unique_requests(spark, data_dir),
        _read_fallback_rows(spark, data_dir),
        NUM_FEATURES,
    )
    return requests.feature_rows(decoded)


def request_error_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return invalid requests with their error reasons, and write them with their bodies to `quarantine`."""
    allow_duplicate_json_keys(spark)
    decoded = requests.decode(
        read_table(spark, data_dir, "scoring_requests"),
        _read_fallback_rows(spark, data_dir),
        NUM_FEATURES,
    )
    # Few requests fail, so deduplicate after filtering to avoid shuffling the valid ones.
    report_cols = ["request_id", "job", "instance", "reason", "first_bad_row"]
    invalid_requests = decoded.filter(F.col("reason").isNotNull()).select(
        *report_cols, "received_at", "bundle_id", "body"
    )
    quarantine_path = (
        f"{resolve_output_dir(spark, out_dir, 'request-errors')}/quarantine"
    )
    return write_table(invalid_requests.distinct(), quarantine_path).select(report_cols)


def encode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the endpoint's JSON response for each request: predictions and probabilities, or an error."""
    allow_duplicate_json_keys(spark)
    responses = requests.score_request_bodies(
        _read_unique_requests(spark, data_dir),
        read_table(spark, data_dir, "model_bundles"),
        NUM_FEATURES,
    )
    return responses.select("request_id", "http_status", "response")
