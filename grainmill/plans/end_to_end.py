"""End-to-end pipeline, from landed files to a smoke-tested model."""

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainmill.errors import UnusableDataError
from grainmill.layout import MODEL_NAME, Layout
from grainmill.models import search, workflow
from grainmill.models.bundle import Bundle
from grainmill.models.dataset import Dataset
from grainmill.models.deployment import answer_requests
from grainmill.models.trial_trees import MAX_TRAIN_ROWS
from grainmill.operators import calls, exporter
from grainmill.operators.lookup import materialize_lookup
from grainmill.operators.splitting import SAMPLE_SIZE
from grainmill.plans.preparation import assemble_raw_table, chart_and_preprocess
from grainmill.sources import files
from grainmill.sources.schemas import ASSEMBLED_KEYS, ASSEMBLED_SCHEMA
from grainmill.sources.scratch import materialize, resolve_output_dir
from grainmill.sources.tables import create_local_dataframe, read_csv
from grainmill.sources.tracking import Tracker

log = logging.getLogger(__name__)

NUM_SMOKE_CALLS = 8
SUMMARY_COLUMNS = {
    "raw_rows": "bigint",
    "clean_rows": "bigint",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "baseline_accuracy": "double",
    "tuned_accuracy": "double",
    "production_version": "bigint",
    "smoke_calls": "bigint",
    "smoke_predictions": "bigint",
    "smoke_errors": "bigint",
}


def _send_smoke_requests(spark: SparkSession, bundle: Bundle) -> DataFrame:
    """Send empty requests to the model and return the responses as call log rows."""
    start_time = time.perf_counter()
    empty_requests = create_local_dataframe(
        spark,
        [(i, "{}") for i in range(NUM_SMOKE_CALLS)],
        "request_id bigint, body string",
    )
    responses = materialize_lookup(answer_requests(empty_requests, bundle)).withColumns(
        {
            "job": F.lit("smoke-test"),
            "instance": F.lit(MODEL_NAME),
            "received_at": F.localtimestamp(),
            "latency_s": F.lit(time.perf_counter() - start_time),
        }
    )
    return calls.responses_to_call_log(responses)


@dataclass(frozen=True)
class _PipelineStages:
    """Pipeline stages. Each reads upstream output and returns its metrics for the summary."""

    spark: SparkSession
    data_dir: str
    out: str
    tracker: Tracker
    n_trials: int
    max_train_rows: int

    def in_order(self) -> list[Callable[[], dict]]:
        return [
            self.assemble,
            self.preprocess,
            self.baseline,
            self.tune,
            self.smoke_test,
        ]

    def assemble(self) -> dict:
        assemble_raw_table(self.spark, self.data_dir, f"{self.out}/assembled")
        return files.read_json(self.spark, f"{self.out}/assembled/report.json")

    def preprocess(self) -> dict:
        raw_df = materialize(
            read_csv(
                self.spark,
                f"{self.out}/assembled/raw",
                ASSEMBLED_SCHEMA,
                multi_line=True,
            )
        )
        chart_and_preprocess(
            raw_df, Layout.of(raw_df, ASSEMBLED_KEYS), f"{self.out}/prepared"
        )
        counts = files.read_json(self.spark, f"{self.out}/prepared/report.json")
        if counts["test_rows"] < SAMPLE_SIZE:
            raise UnusableDataError(
                f"the smoke test needs {SAMPLE_SIZE} test rows, found {counts['test_rows']}"
            )
        return counts

    def baseline(self) -> dict:
        with self.tracker.start_run(
            MODEL_NAME, f"{MODEL_NAME}/baseline", "baseline", model_version=1
        ) as run:
            run.set_tags({"dataset": "deliveries"})
            result = workflow.run_baseline(
                Dataset.load(self.spark, f"{self.out}/prepared"), run
            )
        return {"baseline_accuracy": result.test.accuracy}

    def tune(self) -> dict:
        with self.tracker.start_run(
            MODEL_NAME, f"{MODEL_NAME}/tuning", "tuned", model_version=2
        ) as run:
            run.set_tags({"dataset": "deliveries"})
            dataset = Dataset.load(self.spark, f"{self.out}/prepared")
            strategy = search.get_strategy(self.spark, search.DEFAULT_STRATEGY)
            result, _ = workflow.run_tuning(
                dataset,
                run,
                n_trials=self.n_trials,
                strategy=strategy,
                max_train_rows=self.max_train_rows,
            )
        return {
            "tuned_accuracy": result.test.accuracy,
            "production_version": result.model_version,
        }

    def smoke_test(self) -> dict:
        tuned_model = (
            self.tracker.saved_models(MODEL_NAME).orderBy(F.desc("bundle_id")).first()
        )
        bundle = Bundle.load(
            self.spark,
            self.tracker.model_path(tuned_model.run_id, tuned_model.bundle_id),
        )
        totals = materialize_lookup(
            exporter.instance_totals(_send_smoke_requests(self.spark, bundle))
        )
        files.write_text(
            self.spark,
            f"{self.out}/smoke_metrics.txt",
            exporter.as_pages(totals).first().body,
        )
        counts = totals.select("calls", "predictions", "errors").first()
        return {f"smoke_{name}": count for name, count in counts.asDict().items()}


def run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_trials: int = search.TRIALS,
    max_train_rows: int = MAX_TRAIN_ROWS,
    resume: bool = False,
) -> DataFrame:
    """Assemble, preprocess, train the baseline, tune, promote, and smoke-test the tuned model.

    The job stops at the first failed stage. Completed stages are recorded in `progress.json` and
    skipped when `resume` is set. Otherwise the job restarts with a new, empty tracking directory
    under `tracking`. Uses the same hyperparameter search as `tune_and_promote`. Returns a one-row summary.
    """
    output_dir = resolve_output_dir(spark, out_dir, "end-to-end")
    progress_path = f"{output_dir}/progress.json"
    if not (resume and files.exists(spark, progress_path)):
        files.write_json(
            spark,
            progress_path,
            {"tracking": f"tracking/{uuid.uuid4().hex}", "stages": {}},
        )
    progress = files.read_json(spark, progress_path)

    summary, tracker = {}, Tracker(spark, f"{output_dir}/{progress['tracking']}")
    for stage in _PipelineStages(
        spark, data_dir, output_dir, tracker, n_trials, max_train_rows
    ).in_order():
        if stage.__name__ not in progress["stages"]:
            log.info("stage %s", stage.__name__)
            progress["stages"][stage.__name__] = stage()
            files.write_json(spark, progress_path, progress)
        summary |= progress["stages"][stage.__name__]
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in SUMMARY_COLUMNS.items()
    )
    return create_local_dataframe(
        spark, [[summary[name] for name in SUMMARY_COLUMNS]], schema
    )
