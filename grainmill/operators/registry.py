"""Model registry stages and new versions, derived from the append-only event log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grainmill.functions.numeric import finite_or_null, is_finite
from grainmill.operators.lookup import join_lookup
from grainmill.operators.ordered import add_row_numbers
from grainmill.operators.run_log import get_latest_accuracy

ACCURACY_THRESHOLD = 0.92
REGISTERED = "None"
STAGING = "Staging"
PRODUCTION = "Production"

_VERSION_KEYS = ["model_name", "model_version"]


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the stage, run and bundle of each version's latest event, ordered by `event_at`, then `event_id`."""
    latest = F.max_by(
        F.struct("stage", "run_id", "bundle_id"), F.struct("event_at", "event_id")
    )
    return (
        events.groupBy(*_VERSION_KEYS)
        .agg(latest.alias("event"))
        .select(*_VERSION_KEYS, "event.*")
    )


def get_next_versions(events: DataFrame) -> DataFrame:
    """Return each model's next version number. Gaps are never reused."""
    return events.groupBy("model_name").agg(
        (F.max("model_version") + 1).alias("next_version")
    )


def get_version_stages(events: DataFrame) -> DataFrame:
    """Return one row per version with its current and previous stage and its first and last event times."""
    deduplicated = events.select(
        *_VERSION_KEYS, "event_id", "event_at", "stage", "run_id"
    ).distinct()
    history = deduplicated.groupBy(*_VERSION_KEYS).agg(
        F.min("event_at").alias("registered_at"),
        F.max("event_at").alias("changed_at"),
        F.count("*").alias("n_events"),
    )
    # Spark also applies the row_number limit before the shuffle, so long histories stay cheap.
    recency_window = Window.partitionBy(*_VERSION_KEYS).orderBy(
        F.desc("event_at"), F.desc("event_id")
    )
    stages = (
        deduplicated.withColumn("age", F.row_number().over(recency_window))
        .filter(F.col("age") <= 2)
        .withColumn("previous_stage", F.lead("stage").over(recency_window))
        .filter(F.col("age") == 1)
        .select(*_VERSION_KEYS, "stage", "previous_stage", "run_id")
    )
    return join_lookup(
        stages.join(history, _VERSION_KEYS),
        get_next_versions(events),
        ["model_name"],
        ["model_version"],
    )


def get_served_versions(events: DataFrame) -> DataFrame:
    """Return each model's count of Production versions and its served version, the highest in Production."""
    is_production = F.col("stage") == PRODUCTION
    served = F.max(
        F.when(is_production, F.struct("model_version", "run_id", "bundle_id"))
    )
    return (
        get_latest_events(events)
        .groupBy("model_name")
        .agg(
            F.count_if(is_production).alias("production_versions"),
            served.alias("served"),
        )
        .select("model_name", "production_versions", "served.*")
    )


def audit_served_versions(
    events: DataFrame, entries: DataFrame, threshold: float = ACCURACY_THRESHOLD
) -> DataFrame:
    """Join `get_served_versions` to each run's logged accuracy and check it against the threshold."""
    served = get_served_versions(events)
    accuracies = get_latest_accuracy(entries).select(
        "run_id", finite_or_null(F.col("accuracy")).alias("accuracy")
    )
    # Models with no served version bypass the join to avoid skew on the null join key.
    audited = served.dropna(subset="run_id").join(accuracies, "run_id", "left")
    return audited.unionByName(
        served.filter(F.col("run_id").isNull()), allowMissingColumns=True
    ).select(
        *served.columns,
        "accuracy",
        (F.col("accuracy") >= threshold).alias("meets_gate")
    )


def decide_promotions(
    entries: DataFrame, events: DataFrame, threshold: float = ACCURACY_THRESHOLD
) -> DataFrame:
    """Decide whether to promote each unregistered run that has a test accuracy, and assign version numbers.

    Promoted runs are numbered after their model's highest version, in the order they were logged. They
    also get a `serial`, a zero-based sequence number across all promotions.
    """
    is_promoted = F.col("promoted")
    candidates = (
        get_latest_accuracy(entries)
        .filter(F.col("model_name").isNotNull())
        .join(events.select("run_id").distinct(), "run_id", "left_anti")
        .withColumn(
            "promoted", is_finite("accuracy") & (F.col("accuracy") >= threshold)
        )
    )
    ranked = add_row_numbers(
        candidates, [is_promoted.desc(), "model_name", "logged_at", "entry_id"], "place"
    )
    offsets = (
        ranked.filter(is_promoted)
        .groupBy("model_name")
        .agg(F.min("place").alias("first_place"))
        .join(get_next_versions(events), "model_name", "left")
        .select(
            "model_name",
            (F.coalesce("next_version", F.lit(1)) - F.col("first_place")).alias(
                "offset"
            ),
        )
    )
    return join_lookup(ranked, offsets, ["model_name"], ["run_id"], "left").select(
        "run_id",
        "model_name",
        "accuracy",
        "promoted",
        F.when(is_promoted, F.col("place") + F.col("offset")).alias("model_version"),
        F.when(is_promoted, PRODUCTION).alias("stage"),
        F.when(is_promoted, F.col("place")).alias("serial"),
    )
