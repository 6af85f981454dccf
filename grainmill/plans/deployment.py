"""Scoring with models that the training jobs saved to a tracking directory.

Jobs use the highest Production version of `model_name` in `tracking_dir`, falling back to its latest finished
run if none is promoted. Without a `tracking_dir`, a logistic model is first tuned on the `grains` table and
tracked in `<out_dir>/tracking`.
"""

from pyspark.sql import DataFrame, SparkSession

from grainmill.layout import GRAINS, MODEL_NAME
from grainmill.models import search, workflow
from grainmill.models.dataset import Dataset
from grainmill.models.deployment import ServedModel, answer_requests
from grainmill.operators import deliveries
from grainmill.session import allow_duplicate_json_keys
from grainmill.sources.scratch import resolve_output_dir
from grainmill.sources.sinks import write_table
from grainmill.sources.tables import read_parquet, read_table
from grainmill.sources.tracking import Tracker


def _resolve_served_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    tracking_dir: str | None,
    model_name: str,
) -> ServedModel:
    tracker = Tracker(spark, tracking_dir or f"{output_dir}/tracking")
    if not tracking_dir:
        dataset = Dataset.prepare(read_table(spark, data_dir, "grains"), GRAINS)
        grid = search.REGULARIZATION_GRID
        with tracker.start_run(model_name, f"{model_name}/tuning") as run:
            run.set_tags({"dataset": "grains"})
            workflow.run_tuning(
                dataset,
                run,
                n_trials=len(grid),
                strategy=search.fixed_list_strategy(grid),
            )
    return ServedModel.resolve(tracker, model_name)


def score_with_trained_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tracking_dir: str | None = None,
    model_name: str = MODEL_NAME,
    input_path: str | None = None,
) -> DataFrame:
    """Score unseen raw rows and write them with their results to `predictions`.

    Reads the Parquet table at `input_path`, defaulting to the landed deliveries.
    """
    output_dir = resolve_output_dir(spark, out_dir, "deployment")
    if input_path:
        input_df = read_parquet(spark, input_path)
    else:
        input_df = deliveries.assemble(
            read_table(spark, data_dir, "delivery_lines"), GRAINS.features, GRAINS.label
        )
    model = _resolve_served_model(spark, data_dir, output_dir, tracking_dir, model_name)
    return write_table(
        model.stamp(model.bundle.score(input_df)), f"{output_dir}/predictions"
    )


def answer_with_trained_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tracking_dir: str | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Score the backlog of JSON requests with the served model and write the results to `responses`."""
    allow_duplicate_json_keys(spark)
    output_dir = resolve_output_dir(spark, out_dir, "deployment")
    requests = (
        read_table(spark, data_dir, "scoring_requests")
        .select("request_id", "body")
        .distinct()
    )
    model = _resolve_served_model(spark, data_dir, output_dir, tracking_dir, model_name)
    return write_table(
        model.stamp(answer_requests(requests, model.bundle)), f"{output_dir}/responses"
    )
