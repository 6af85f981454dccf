"""Compute classification metrics for many runs at once.

Every function takes predictions with the columns `actual`, `predicted` and a score, one row per
example, and the `keys` that identify a run. Examples are first aggregated to counts per label pair
or per distinct score, and no run is ever ranked in a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainmill.functions.numeric import finite_or_null, is_finite, ratio_or_zero
from grainmill.operators.labels import build_label_index
from grainmill.operators.lookup import join_lookup, materialize_lookup
from grainmill.operators.ordered import (
    BLOCK,
    with_range_blocks,
    materialize_range_blocks,
    running_sum,
    with_running_aggregates,
)
from grainmill.sources.scratch import materialize

TEST_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
AUC_TOLERANCE = 0.005
BINS_PER_LOGIT = 64
PROBABILITY_CLIP = 2.0**-52


def _filter_labelled(predictions: DataFrame) -> DataFrame:
    return predictions.filter(
        F.col("actual").isNotNull() & F.col("predicted").isNotNull()
    )


def _select_scores(
    predictions: DataFrame, keys: Sequence[str], pos_label: Column | str, score_col: str
) -> DataFrame:
    valid_df = predictions.filter(F.col("actual").isNotNull() & is_finite(score_col))
    return valid_df.select(
        *keys,
        F.col(score_col).alias("score"),
        (F.col("actual") == pos_label).alias("is_positive"),
    )


def _class_counts() -> list[Column]:
    return [
        F.count_if("is_positive").alias("positives"),
        F.count_if(~F.col("is_positive")).alias("negatives"),
    ]


def _negatives_below(partition_cols: Sequence[str], order_col: str) -> Column:
    """Sum the negatives in preceding rows, as a double because products of counts can overflow 64-bit integers."""
    running_total = F.sum("negatives").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    )
    return (running_total - F.col("negatives")).cast("double")


def _pair_fraction(pair_count: Column) -> Column:
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return F.coalesce(F.try_divide(F.sum(pair_count), total_pairs), F.lit(math.nan))


def _count_by_score(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scored.groupBy(*keys, "score").agg(*_class_counts())


def _exact_auc(score_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each run's `distinct_scores`, `roc_auc` and the total of every count column in `score_counts`."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    negatives_below = F.col("below")
    totals = [
        F.sum(name).alias(name) for name in score_counts.drop(*keys, "score").columns
    ]
    blocks = (
        with_range_blocks(score_counts, [*keys, "score"])
        .withColumn("below", _negatives_below([*keys, BLOCK], "score"))
        .groupBy(*keys, BLOCK)
        .agg(
            *totals,
            F.count("*").alias("scores"),
            F.sum(positives * (negatives_below + negatives / 2)).alias("wins"),
        )
    )
    return (
        blocks.withColumn("below", _negatives_below(keys, BLOCK))
        .groupBy(*keys)
        .agg(
            *totals,
            F.sum("scores").alias("distinct_scores"),
            _pair_fraction(F.col("wins") + positives * negatives_below).alias(
                "roc_auc"
            ),
        )
    )


def roc_auc(
    predictions: DataFrame,
    keys: Sequence[str],
    pos_label: Column | str,
    score_col: str = "probability",
) -> DataFrame:
    """Compute exact ROC AUC: the fraction of positive-negative pairs ranked correctly, with ties counting half.

    The result is NaN unless both classes are present. Pairs within a score range are counted by the
    task that sorts that range, and pairs across ranges are derived from the ranges' class totals.
    """
    return _exact_auc(
        _count_by_score(_select_scores(predictions, keys, pos_label, score_col), keys),
        keys,
    )


def approximate_roc_auc(
    predictions: DataFrame,
    keys: Sequence[str],
    pos_label: Column | str,
    tolerance: float = AUC_TOLERANCE,
) -> DataFrame:
    """Estimate ROC AUC within `tolerance` from class counts in fixed-width log-odds bins.

    Only pairs within a bin can be misranked, so the bins also bound each run's error. Runs whose
    scores cluster so tightly that the bound exceeds the tolerance fall back to exact ranking.
    """
    scored = _select_scores(predictions, keys, pos_label, "probability")
    clipped = _clip_probability(F.col("score"))
    positives = F.col("positives")
    negatives = F.col("negatives")
    estimates = materialize(
        scored.groupBy(
            *keys, F.floor(F.log(clipped / (1 - clipped)) * BINS_PER_LOGIT).alias("bin")
        )
        .agg(*_class_counts(), (F.min("score") < F.max("score")).alias("is_mixed"))
        .withColumn("below", _negatives_below(keys, "bin"))
        .groupBy(*keys)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            _pair_fraction(positives * (F.col("below") + negatives / 2)).alias(
                "roc_auc"
            ),
            _pair_fraction(
                F.when(F.col("is_mixed"), positives * (negatives / 2))
            ).alias("error_bound"),
        )
    )
    exceeds_tolerance = F.nanvl("error_bound", F.lit(0.0)) > tolerance
    fallback_runs = estimates.filter(exceeds_tolerance).select(*keys)
    accepted = estimates.filter(~exceeds_tolerance).drop("error_bound")
    if fallback_runs.isEmpty():
        return accepted
    exact = _exact_auc(
        _count_by_score(join_lookup(scored, fallback_runs, keys, ["score"]), keys), keys
    )
    return accepted.unionByName(exact.drop("distinct_scores"))


def curves(
    predictions: DataFrame, keys: Sequence[str], pos_label: Column | str
) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct probability."""
    thresholds = _count_by_score(
        _select_scores(predictions, keys, pos_label, "probability"), keys
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    score_desc = F.desc("score")
    points = with_running_aggregates(
        materialize_range_blocks(thresholds, [*keys, score_desc]),
        keys,
        [score_desc],
        folds={
            "positives_above": running_sum(positives),
            "negatives_above": running_sum(negatives),
        },
        totals={
            "all_positives": running_sum(positives),
            "all_negatives": running_sum(negatives),
        },
    )
    tp = F.col("positives_above") + positives
    fp = F.col("negatives_above") + negatives
    return points.select(
        *keys,
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        F.try_divide(tp, "all_positives").alias("recall"),
        F.try_divide(fp, "all_negatives").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision"),
    )


def confusion_matrix(
    predictions: DataFrame, keys: Sequence[str], classes: DataFrame | None = None
) -> DataFrame:
    """Count each run's examples for every (actual, predicted) class pair, including zero counts.

    `classes` has the columns `label` and `label_code`. It defaults to every label that appears as
    actual or predicted in any run.
    """
    cells = materialize(
        _filter_labelled(predictions)
        .groupBy(*keys, "actual", "predicted")
        .agg(F.count("*").alias("n"))
    )
    if classes is None:
        classes = build_label_index(
            cells.select(F.explode(F.array("actual", "predicted")).alias("label")),
            "label",
        )
    classes = materialize_lookup(classes)
    label_codes = F.sequence(F.lit(0), F.lit(classes.count() - 1))

    grid = cells.select(*keys).distinct()
    for label_col in ("actual", "predicted"):
        index_col = f"{label_col}_index"
        label_lookup = classes.select(
            F.col("label").alias(label_col), F.col("label_code").alias(index_col)
        )
        grid = join_lookup(
            grid.withColumn(index_col, F.explode(label_codes)),
            label_lookup,
            [index_col],
            grid.columns,
        )
    return grid.join(cells, [*keys, "actual", "predicted"], "left").select(
        *keys,
        "actual",
        "predicted",
        "actual_index",
        "predicted_index",
        F.coalesce("n", F.lit(0)).alias("n"),
    )


def _clip_probability(probability: Column) -> Column:
    return F.least(
        F.greatest(probability, F.lit(PROBABILITY_CLIP)), F.lit(1 - PROBABILITY_CLIP)
    )


def compute_weighted_metrics(
    predictions: DataFrame, keys: Sequence[str], pos_label: Column | str
) -> DataFrame:
    """Compute log loss and the support-weighted averages of per-class precision, recall and F1."""
    probability, n = F.col("probability"), F.col("n")
    true_class_probability = F.when(
        F.col("actual") == pos_label, probability
    ).otherwise(1 - probability)
    loss = F.when(
        probability.between(0, 1), -F.log(_clip_probability(true_class_probability))
    )
    cells = (
        _filter_labelled(predictions)
        .groupBy(*keys, "actual", "predicted")
        .agg(
            F.count("*").alias("n"),
            F.sum(loss).alias("loss"),
            F.count(loss).alias("losses"),
        )
    )
    # Each confusion matrix cell counts once for its actual class and once for its predicted class.
    is_actual = F.col("side") == 0
    class_totals = (
        cells.select(
            "*", F.posexplode(F.array("actual", "predicted")).alias("side", "label")
        )
        .groupBy(*keys, "label")
        .agg(
            F.sum(F.when(is_actual, n).otherwise(0)).alias("support"),
            F.sum(F.when(is_actual, 0).otherwise(n)).alias("claimed"),
            F.sum(
                F.when(
                    is_actual & (F.col("actual") == F.col("predicted")), n
                ).otherwise(0)
            ).alias("hits"),
            F.sum(F.when(is_actual, F.col("loss"))).alias("loss"),
            F.sum(F.when(is_actual, F.col("losses"))).alias("losses"),
        )
    )
    support = F.col("support")
    predicted_count = F.col("claimed")
    tp = F.col("hits")

    def weighted_average(numerator: Column, denominator: Column) -> Column:
        return F.try_divide(
            F.sum(support * ratio_or_zero(numerator, denominator)), F.sum(support)
        )

    return class_totals.groupBy(*keys).agg(
        F.sum(support).alias("n"),
        weighted_average(tp, predicted_count).alias("weighted_precision"),
        weighted_average(tp, support).alias("weighted_recall"),
        weighted_average(2 * tp, support + predicted_count).alias("weighted_f1"),
        F.try_divide(F.sum("loss"), F.sum("losses")).alias("log_loss"),
    )


def compute_classification_metrics(
    predictions: DataFrame,
    keys: Sequence[str],
    pos_label: Column | str,
    score_col: str = "probability",
) -> DataFrame:
    """Compute each run's confusion matrix counts and `TEST_METRICS` in a single pass over the predictions.

    `pos_label` is the positive label, or a column that holds it; every other label is negative.
    Precision, recall and F1 are 0 where undefined. `roc_auc` uses only the rows with a finite score.
    """
    is_positive = F.col("actual") == pos_label
    is_predicted_positive = F.col("predicted") == pos_label
    score_counts = (
        _filter_labelled(predictions)
        .groupBy(*keys, finite_or_null(F.col(score_col)).alias("score"))
        .agg(
            F.count_if(is_positive & is_finite(score_col)).alias("positives"),
            F.count_if(~is_positive & is_finite(score_col)).alias("negatives"),
            F.count_if(is_positive & is_predicted_positive).alias("tp"),
            F.count_if(~is_positive & is_predicted_positive).alias("fp"),
            F.count_if(is_positive & ~is_predicted_positive).alias("fn"),
            F.count_if(~is_positive & ~is_predicted_positive).alias("tn"),
            F.count_if(F.col("actual") == F.col("predicted")).alias("hits"),
        )
    )
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return _exact_auc(score_counts, keys).select(
        *keys,
        (tp + fp + fn + tn).alias("n"),
        tp,
        fp,
        fn,
        tn,
        (F.col("hits") / (tp + fp + fn + tn)).alias("accuracy"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
        "roc_auc",
    )
