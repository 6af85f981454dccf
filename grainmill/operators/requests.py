"""JSON protocol of the scoring endpoint: request decoding, scoring and response encoding.

A body is `{"instances": rows}` or `{"dataframe_split": {"data": rows}}`, with standardized rows in
feature order. A body with neither field uses the fallback rows stored with the model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmill.functions.barrier import evaluate_once
from grainmill.functions.linear import log_odds, select_class_label, sigmoid
from grainmill.functions.numeric import all_finite, floor_div
from grainmill.functions.strict_json import with_parsed_json
from grainmill.operators.lookup import join_lookup
from grainmill.operators.ordered import add_row_numbers

HTTP_OK, HTTP_ERROR = 200, 500
ROWS_PER_REQUEST = 5

# JSON values treated as an empty request, as serialized by Spark.
EMPTY_VALUES = ("null", "[]", "0", "0.0", "-0.0", "false", '""')

ERROR_MESSAGES = {
    "unknown_bundle": "the model bundle is not stored",
    "not_json": "the body is not one strict JSON value",
    "bad_structure": "expected an object with an array in instances or dataframe_split.data",
    "no_rows": "the request holds no rows",
    "bad_row": "every row must hold one finite number per feature",
}


def _with_submitted_rows(requests: DataFrame, n_features: int) -> DataFrame:
    """Add `origin`, the `submitted` rows as compact JSON, and `good_rows`, the leading valid rows of that JSON.

    Validation uses the JSON text because a cast would accept quoted numbers and booleans. The text
    preserves each value's JSON type, and a number that overflows a double is serialized as a word.
    """
    payload_fields = F.col("document").try_cast(
        "struct<instances: variant, dataframe_split: variant>"
    )
    instances = F.col("members.instances")
    dataframe_split = F.col("members.dataframe_split")
    origin = (
        F.when(instances.isNotNull() & ~F.is_variant_null(instances), "instances")
        .when(dataframe_split.isNotNull(), "dataframe_split")
        .when(
            F.col("members").isNotNull() | F.to_json("document").isin(*EMPTY_VALUES),
            "fallback",
        )
    )
    submitted = F.when(F.col("origin") == "instances", instances).otherwise(
        F.variant_get(dataframe_split, "$.data", "variant")
    )
    valid_row_pattern = rf"\[[-+.\dE]++(?:,[-+.\dE]++){{{n_features - 1}}}+\]"
    return (
        with_parsed_json(requests, "body", "document")
        .withColumn("members", payload_fields)
        .withColumn("origin", origin)
        .withColumn("submitted", F.to_json(submitted))
        .withColumn(
            "good_rows",
            F.regexp_extract("submitted", rf"\A\[((?:{valid_row_pattern},?+)*+)", 1),
        )
    )


def decode(requests: DataFrame, bundles: DataFrame, n_features: int) -> DataFrame:
    """Join each request to its model bundle, then parse and validate its body.

    A valid request gets its `origin` and `rows` of `n_features` numbers each. An invalid one gets a
    `reason` from `ERROR_MESSAGES`, plus `first_bad_row` if a row failed validation.
    """
    submitted = F.col("submitted")
    first_bad_row = F.regexp_count("good_rows", F.lit("]"))
    reason = (
        F.when(F.col("fallback_rows").isNull(), "unknown_bundle")
        .when(F.col("document").isNull(), "not_json")
        .when(F.col("origin") == "fallback", None)
        .when(submitted.isNull() | ~submitted.startswith("["), "bad_structure")
        .when(submitted == "[]", "no_rows")
        .when(
            F.octet_length("good_rows") + len("[]") < F.octet_length(submitted),
            "bad_row",
        )
    )
    rows = F.when(F.col("origin") == "fallback", F.col("fallback_rows")).otherwise(
        F.from_json(submitted, "array<array<double>>")
    )
    outcome = F.struct(
        "origin",
        "reason",
        F.when(F.col("reason") == "bad_row", first_bad_row).alias("first_bad_row"),
        F.when(F.col("reason").isNull(), rows).alias("rows"),
    )
    with_bundle = join_lookup(requests, bundles, ["bundle_id"], ["request_id"], "left")
    validated = _with_submitted_rows(with_bundle, n_features).withColumn(
        "reason", reason
    )
    return evaluate_once(validated, "outcome", outcome).select(
        *with_bundle.columns, "outcome.*"
    )


def feature_rows(decoded: DataFrame) -> DataFrame:
    """Explode valid requests into one row per feature vector."""
    exploded = decoded.select(
        "request_id", "origin", F.posexplode("rows").alias("row_no", "features")
    )
    return exploded.select("request_id", "row_no", "origin", "features")


def score_request_bodies(
    requests: DataFrame, bundles: DataFrame, n_features: int
) -> DataFrame:
    """Score each valid request with its stored logistic model and reject invalid ones.

    Replaces `body` with `http_status`, `n_rows`, `predictions`, `probabilities` and the JSON
    `response`. A request's rows stay in one array, so scoring needs no shuffle.
    """

    def score_row(row: Column) -> Column:
        weights = [F.col("weights")[i] for i in range(n_features)]
        return log_odds(
            [row[i] for i in range(n_features)], weights, F.col("intercept")
        )

    models = bundles.select(
        "bundle_id", "classes", "weights", "intercept", "fallback_rows"
    )
    result_columns = {
        "predictions": F.transform(
            "scores", lambda score: select_class_label(score > 0, F.col("classes"))
        ),
        "probabilities": F.transform("scores", sigmoid),
    }
    return (
        decode(requests, models, n_features)
        .withColumn("scores", F.transform("rows", score_row))
        .withColumns(result_columns)
        .select(*requests.drop("body").columns, *response_columns())
    )


def response_columns() -> list[Column]:
    """Build the response columns from a rejection `reason`, or from `predictions`, `probabilities` and `classes`."""
    is_valid = F.col("reason").isNull()
    class_probabilities = F.transform("probabilities", lambda p: F.array(1 - p, p))
    success_body = F.struct(
        "predictions", class_probabilities.alias("probabilities"), "classes"
    )
    messages = F.map_from_arrays(
        F.lit(list(ERROR_MESSAGES)), F.lit(list(ERROR_MESSAGES.values()))
    )
    error_body = F.struct(messages[F.col("reason")].alias("error"))
    return [
        F.when(is_valid, HTTP_OK).otherwise(HTTP_ERROR).alias("http_status"),
        F.when(is_valid, F.size("predictions")).otherwise(0).alias("n_rows"),
        F.col("predictions"),
        F.col("probabilities"),
        F.when(is_valid, F.to_json(success_body))
        .otherwise(F.to_json(error_body))
        .alias("response"),
    ]


def build_request_batches(
    df: DataFrame, key: str, features: Sequence[str], batch_size: int = ROWS_PER_REQUEST
) -> DataFrame:
    """Batch the rows with finite features, in key order, into `dataframe_split` request bodies."""
    valid_rows = df.filter(all_finite(features)).select(key, *features)
    body = F.struct(
        F.lit(list(features)).alias("columns"), F.col("members.values").alias("data")
    )
    return (
        add_row_numbers(valid_rows, [key], "_place")
        .groupBy(floor_div(F.col("_place"), batch_size).alias("batch_no"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct(key, F.array(*features).alias("values")))
            ).alias("members")
        )
        .select(
            "batch_no",
            F.col("members")[key].alias(f"{key}s"),
            F.to_json(F.struct(body.alias("dataframe_split"))).alias("body"),
        )
    )
