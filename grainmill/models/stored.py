"""Load, apply and rank the logistic models that the service stores in the `model_bundles` table."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from grainmill.errors import MissingInputError
from grainmill.functions.barrier import evaluate_once
from grainmill.functions.linear import log_odds, select_class_label, sigmoid
from grainmill.layout import Layout
from grainmill.models.logistic import LogisticModel
from grainmill.operators.evaluation import TEST_METRICS, compute_classification_metrics
from grainmill.operators.lookup import materialize_lookup
from grainmill.operators.ordered import add_lookup_row_numbers
from grainmill.operators.registry import ACCURACY_THRESHOLD, get_served_versions
from grainmill.operators.scaling import FeatureScale, Scaler

MODELS_PER_PASS = 64


def _is_positive(score: Column) -> Column:
    """Check whether a score is positive, excluding NaN because Spark orders it above every number."""
    return F.nanvl(score, F.lit(0.0)) > 0


@dataclass(frozen=True)
class StoredModel:
    """A stored model bundle. Its parameters become literals in the query plan, so scoring is a pure projection."""

    bundle_id: int
    classes: list[str]
    scaler: Scaler
    model: LogisticModel

    @classmethod
    def of(cls, bundle: Mapping[str, Any]) -> "StoredModel":
        """Build the model from the fields of a `model_bundles` row."""
        scaler = Scaler(
            tuple(
                map(
                    FeatureScale,
                    bundle["feature_names"],
                    bundle["means"],
                    bundle["scales"],
                )
            )
        )
        model = LogisticModel(bundle["weights"], bundle["intercept"])
        return cls(bundle["bundle_id"], bundle["classes"], scaler, model)

    def score(self, raw_df: DataFrame) -> DataFrame:
        """Add `bundle_id`, `probability` and `predicted`; the last two are null for rows with missing features."""
        score = F.col("_score")
        return raw_df.withColumn(
            "_score", self.model.score(self.scaler.columns())
        ).select(
            *raw_df.columns,
            F.lit(self.bundle_id).cast("long").alias("bundle_id"),
            sigmoid(score).alias("probability"),
            select_class_label(_is_positive(score), self.classes).alias("predicted"),
        )


def get_latest_bundle(bundles: DataFrame) -> dict[str, Any]:
    """Return the bundle with the highest `bundle_id` as a dict."""
    row = bundles.orderBy(F.desc("bundle_id")).first()
    if row is None:
        raise MissingInputError("no model bundle is stored")
    return row.asDict()


def get_latest_model(bundles: DataFrame) -> StoredModel:
    """Return the model from the latest bundle."""
    return StoredModel.of(get_latest_bundle(bundles))


def get_production_model(
    events: DataFrame, bundles: DataFrame, model_name: str
) -> StoredModel | None:
    """Return the served version of the model, or None if there is none or its bundle is no longer stored."""
    served_version = get_served_versions(
        events.filter(F.col("model_name") == model_name)
    ).first()
    row = (
        served_version
        and bundles.filter(
            F.col("bundle_id") == F.lit(served_version.bundle_id)
        ).first()
    )
    return row and StoredModel.of(row.asDict())


def _score_with_all(
    labelled_df: DataFrame, layout: Layout, bundles: Sequence[Row]
) -> DataFrame:
    """Return one row per input row and bundle, with `actual`, `predicted`, `score` and the `positive` class."""
    n_features = len(layout.features)
    param_names = [
        f"{name}_{i}" for name in ("mean", "scale", "weight") for i in range(n_features)
    ]
    field_names = ["bundle_id", "negative", "positive", "intercept", *param_names]
    bundle_rows = [
        (b.bundle_id, *b.classes, b.intercept, *b.means, *b.scales, *b.weights)
        for b in bundles
    ]
    params_ddl = ", ".join(f"{name} double" for name in ("intercept", *param_names))
    bundle_array = F.from_json(
        F.lit(
            json.dumps(
                [dict(zip(field_names, row, strict=True)) for row in bundle_rows]
            )
        ),
        f"array<struct<bundle_id bigint, negative string, positive string, {params_ddl}>>",
    )
    scaled = [
        (F.col(name) - F.col(f"mean_{i}")) / F.col(f"scale_{i}")
        for i, name in enumerate(layout.features)
    ]
    score = log_odds(
        scaled, [F.col(f"weight_{i}") for i in range(n_features)], F.col("intercept")
    )
    exploded = labelled_df.select(
        *layout.features, F.col(layout.label).alias("actual"), F.inline(bundle_array)
    )
    predicted = select_class_label(
        _is_positive(F.col("score")), [F.col("negative"), F.col("positive")]
    )
    return evaluate_once(exploded, "score", score).withColumn("predicted", predicted)


def rank_models(
    labelled_df: DataFrame,
    layout: Layout,
    bundles: DataFrame,
    min_accuracy: float = ACCURACY_THRESHOLD,
) -> DataFrame:
    """Compute test metrics for every stored model on the same cleaned rows, with its accuracy rank as `position`.

    Up to `MODELS_PER_PASS` models are scored in one pass over the data.
    """
    batch_metrics = [
        materialize_lookup(
            compute_classification_metrics(
                _score_with_all(labelled_df, layout, batch),
                ["bundle_id"],
                F.col("positive"),
                "score",
            )
        )
        for batch in batched(bundles.toLocalIterator(), MODELS_PER_PASS)
    ]
    if not batch_metrics:
        raise MissingInputError("no model bundle is stored")
    ranked = add_lookup_row_numbers(
        reduce(DataFrame.union, batch_metrics),
        [F.desc("accuracy"), F.desc("bundle_id")],
        "place",
    )
    return ranked.select(
        "bundle_id",
        "n",
        *TEST_METRICS,
        (F.col("accuracy") >= min_accuracy).alias("passes_gate"),
        (F.col("place") + 1).cast("int").alias("position"),
    )
