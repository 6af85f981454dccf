"""Propose the next trials for many studies at once, based on their trial history.

The approach follows the tree-structured Parzen estimator (Bergstra et al., 2011): the top quartile
of a study's trials is labelled *good*, and regions with a higher fraction of good trials are
sampled more often. Regions are fixed bins (cells) of each parameter's range, so a study of any size
reduces to fewer than a hundred counts, and every step is an ordinary aggregation.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.functions.barrier import evaluate_once
from grainmill.functions.numeric import parse_decimal, seeded_uniform
from grainmill.models.space import MODEL_SEED, SEARCH_SPACE, Dimension
from grainmill.operators.lookup import join_lookup, materialize_lookup
from grainmill.operators.trials import has_score
from grainmill.sources.tables import create_local_dataframe

GOOD_SHARE = 0.25
MAX_CELLS = 8
NEIGHBOUR_WEIGHT = 0.4
# An option's sampling probability is proportional to its fraction of good trials raised to this power.
INVERSE_TEMPERATURE = 4.0

# Each family gets a single-valued pseudo-parameter, so families are sampled like any other option.
_FAMILY_PARAM = "<family>"
_PARAM_KEY = ["model_family", "param"]
_OPTION_KEY = ["study_id", *_PARAM_KEY, "cell"]
_PROPOSAL_KEY = ["study_id", "trial_no"]


def _dimensions(spark: SparkSession) -> DataFrame:
    """Return the search space as a broadcast DataFrame with one row per family and parameter."""
    rows = []
    for family, params in SEARCH_SPACE.items():
        for name, d in ({_FAMILY_PARAM: Dimension.one_of(family)} | params).items():
            n_cells = min(MAX_CELLS, round(d.width)) if d.is_whole else MAX_CELLS
            rows.append(
                (
                    family,
                    name,
                    n_cells,
                    d.low,
                    d.high,
                    d.start,
                    d.width,
                    d.is_log,
                    d.is_whole,
                    d.names,
                )
            )
    schema = """model_family string, param string, n_cells int, low double, high double, start double,
        width double, is_log boolean, is_whole boolean, names array<string>"""
    return F.broadcast(create_local_dataframe(spark, rows, schema))


def _param_value_text(position: Column) -> Column:
    """Compute `Dimension.at` for a row of `_dimensions`, as a string column."""
    coord = F.col("start") + position * F.col("width")
    value = F.least(
        F.greatest(F.when(F.col("is_log"), F.exp(coord)).otherwise(coord), "low"),
        "high",
    )
    int_value = F.when(F.col("is_whole"), F.rint(value).cast("int"))
    return F.coalesce(
        F.get("names", int_value),
        int_value.cast("string"),
        F.format_string("%.6g", value),
    )


def _summarize_studies(trials: DataFrame) -> DataFrame:
    """Return each study's `next_trial` number and `good_from`, the minimum score of a good trial."""
    scores = trials.select(
        "study_id", "trial_no", F.when(has_score(), F.col("cv_accuracy")).alias("score")
    )
    threshold = -F.percentile_approx(-F.col("score"), GOOD_SHARE)
    by_study = scores.distinct().groupBy("study_id")
    return by_study.agg(
        (F.max("trial_no") + 1).alias("next_trial"), threshold.alias("good_from")
    )


def _explode_trial_params(trials: DataFrame, studies: DataFrame) -> DataFrame:
    """Return one row per scored trial and `param`, with the value as `text` and the trial's `is_good` flag."""
    family_entry = F.struct(
        F.lit(_FAMILY_PARAM).alias("key"), F.col("model_family").alias("value")
    )
    entries = F.coalesce(
        F.array_append(F.map_entries("params"), family_entry), F.array(family_entry)
    ).alias("entries")
    scored = (
        trials.filter(has_score())
        .select(*_PROPOSAL_KEY, "model_family", "cv_accuracy", entries)
        .distinct()
    )
    is_good = (F.col("cv_accuracy") >= F.col("good_from")) & (
        F.col("cv_accuracy") > -math.inf
    )
    return join_lookup(scored, studies, ["study_id"], ["trial_no"]).select(
        "study_id",
        "model_family",
        is_good.alias("is_good"),
        F.inline("entries").alias("param", "text"),
    )


def _count_option_outcomes(trial_params: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Compute weighted `tried` and `good` counts per option. A trial adds `NEIGHBOUR_WEIGHT` to adjacent cells."""
    value = F.col("number")
    parsed = parse_decimal(F.col("text"))
    encoded = evaluate_once(
        trial_params.join(dimensions, _PARAM_KEY),
        "number",
        F.coalesce(F.array_position("names", F.col("text")) - 1, parsed),
    )
    position = (
        F.when(F.col("is_log"), F.log(value)).otherwise(value) - F.col("start")
    ) / F.col("width")
    weight = F.when(F.col("shift") == 0, 1.0).otherwise(NEIGHBOUR_WEIGHT)
    return (
        encoded.filter(value.between(F.col("low"), F.col("high")))
        .withColumn(
            "cell",
            F.least((position * F.col("n_cells")).cast("int"), F.col("n_cells") - 1),
        )
        .withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .withColumn("cell", F.col("cell") + F.col("shift"))
        .groupBy(*_OPTION_KEY)
        .agg(
            F.sum(weight).alias("tried"),
            F.sum(F.when(F.col("is_good"), weight)).alias("good"),
        )
    )


def _enumerate_options(studies: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Return one row per study, family, parameter and cell."""
    rows = dimensions.select(*_PARAM_KEY, "n_cells").collect()
    params = F.stack(
        F.lit(len(rows)), *[F.lit(value) for row in rows for value in row]
    ).alias(*_PARAM_KEY, "n_cells")
    study_params = studies.select("study_id", "next_trial", params)
    return study_params.withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.col("n_cells") - 1))
    )


def _sample_positions(
    options: DataFrame, trials_per_study: int, seed: int
) -> DataFrame:
    """Sample a cell per proposal and parameter with the Gumbel-max trick, then a position (`place`) within it."""
    # Smooth with one pseudo-trial at the prior rate so that untried options can still be sampled.
    good_rate = (F.coalesce("good", F.lit(0)) + GOOD_SHARE) / (
        F.coalesce("tried", F.lit(0)) + 1
    )
    gumbel_noise = -F.log(-F.log(seeded_uniform(seed, "trial_no", *_OPTION_KEY)))
    position = (
        F.col("cell") + seeded_uniform(seed + 1, "trial_no", *_OPTION_KEY)
    ) / F.col("n_cells")
    return (
        options.withColumn(
            "trial_no",
            F.explode(
                F.sequence("next_trial", F.col("next_trial") + (trials_per_study - 1))
            ),
        )
        .withColumn("merit", INVERSE_TEMPERATURE * F.log(good_rate) + gumbel_noise)
        .groupBy(*_PROPOSAL_KEY, *_PARAM_KEY)
        .agg(
            F.max("merit").alias("merit"),
            F.max_by(position, "merit").alias("place"),
            F.max_by(good_rate, "merit").alias("promise"),
        )
    )


def propose_trials(
    trials: DataFrame, trials_per_study: int = 1, seed: int = MODEL_SEED
) -> DataFrame:
    """Propose the next `trials_per_study` trials for each study, with `trial_no`, `model_family` and `params`.

    `family_promise` is the selected family's smoothed fraction of good trials. Failed fits count against
    their region, unfinished trials are ignored, and studies without scores are sampled uniformly.
    Proposals are deterministic for the same trials and seed.
    """
    studies = materialize_lookup(_summarize_studies(trials))
    dimensions = _dimensions(trials.sparkSession)
    options = _enumerate_options(studies, dimensions).join(
        _count_option_outcomes(_explode_trial_params(trials, studies), dimensions),
        _OPTION_KEY,
        "left",
    )
    is_family = F.col("param") == _FAMILY_PARAM
    params = F.sort_array(
        F.collect_list(
            F.when(~is_family, F.struct("param", _param_value_text(F.col("place"))))
        )
    )
    return (
        _sample_positions(options, trials_per_study, seed)
        .join(dimensions, _PARAM_KEY)
        .groupBy(*_PROPOSAL_KEY, "model_family")
        .agg(
            F.map_from_entries(params).alias("params"),
            F.max(F.when(is_family, F.col("promise"))).alias("family_promise"),
            F.max(F.when(is_family, F.col("merit"))).alias("merit"),
        )
        .groupBy(*_PROPOSAL_KEY)
        .agg(
            F.max_by(
                F.struct("model_family", "params", "family_promise"), "merit"
            ).alias("winner")
        )
        .select(*_PROPOSAL_KEY, "winner.*")
    )
