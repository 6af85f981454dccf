"""Jobs that report on runs, hyperparameter searches and model versions, and promote qualifying runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.models.proposals import propose_trials
from grainmill.models.space import MODEL_SEED
from grainmill.operators import registry, run_log, trials
from grainmill.operators.registry import ACCURACY_THRESHOLD
from grainmill.sources.scratch import resolve_output_dir
from grainmill.sources.tables import read_table
from grainmill.sources.tracking import Tracker


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs in each experiment by test accuracy."""
    return run_log.build_leaderboard(read_table(spark, data_dir, "run_log"))


def promotion_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gate: float = ACCURACY_THRESHOLD
) -> DataFrame:
    """Promote unregistered runs that meet the accuracy threshold `gate` to Production versions.

    The registry in `data_dir` is merged into the one in the tracking directory `out_dir` before new events
    are written there. Rerunning with the same directory creates no duplicate registrations.
    """
    tracker = Tracker(spark, resolve_output_dir(spark, out_dir, "tracking"))
    tracker.adopt_registry(read_table(spark, data_dir, "registry_events"))
    decisions = registry.decide_promotions(
        read_table(spark, data_dir, "run_log"), tracker.events(), gate
    )
    tracker.add_versions(
        decisions.filter("promoted").withColumn("bundle_id", F.lit(None).cast("long"))
    )
    return decisions.drop("serial")


def registry_current_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and previous stage of each model version."""
    return registry.get_version_stages(read_table(spark, data_dir, "registry_events"))


def resolve_production_models(
    spark: SparkSession, data_dir: str, *, gate: float = ACCURACY_THRESHOLD
) -> DataFrame:
    """Return the served version of each model, with its source run and that run's accuracy."""
    events = read_table(spark, data_dir, "registry_events")
    log_entries = read_table(spark, data_dir, "run_log")
    return registry.audit_served_versions(events, log_entries, gate)


def trial_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimization history of every study: each trial's score and the running best."""
    return trials.history(read_table(spark, data_dir, "trials"))


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial of each study, with its parameters in run log format."""
    return trials.best_trials(read_table(spark, data_dir, "trials"))


def adaptive_trial_proposals(
    spark: SparkSession, data_dir: str, *, per_study: int = 1, seed: int = MODEL_SEED
) -> DataFrame:
    """Propose each study's next model family and parameters, favouring high-scoring regions of the search space."""
    return propose_trials(read_table(spark, data_dir, "trials"), per_study, seed)
