"""Command-line interface: `python -m grainmill JOB DATA_DIR [--out-dir DIR] [options]`.

Every job is a subcommand, and its keyword parameters are that subcommand's options.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from typing import get_args, get_origin

from grainmill.errors import GrainmillError
from grainmill.jobs import Job, all_jobs
from grainmill.session import build_session
from grainmill.sources.scratch import scratch_scope
from grainmill.sources.sinks import write_table
from grainmill.streaming.runner import Pace


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    if annotation is Pace:
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all files that have landed"
        )
        parser.add_argument(
            "--interval",
            help="keep running, with a batch every so often, such as '30 seconds'",
        )
    elif annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif get_origin(annotation) is Sequence:
        parser.add_argument(flag, nargs="*", default=parameter.default)
    else:
        arg_type, *_ = get_args(annotation) or (annotation,)
        if parameter.default is parameter.empty:
            parser.add_argument(flag, type=arg_type, required=True)
        else:
            parser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def _add_job(subparsers: argparse._SubParsersAction, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("data_dir", help="the folder with the input")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        _add_option(parser, parameter)
    common = parser.add_argument_group("options of every job")
    common.add_argument(
        "--result-dir", help="store the returned rows in this folder, as <job>.parquet"
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print; default: %(default)s",
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build the argument parser for `jobs`, defaulting to all batch and streaming jobs."""
    parser = argparse.ArgumentParser(
        prog="grainmill", description="Run a batch or streaming job."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in (jobs or all_jobs()).items():
        _add_job(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job, remove its intermediate tables, and return the exit status."""
    jobs = jobs or all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    name, result_dir, show, master = (
        options.pop(key) for key in ("command", "result_dir", "show", "master")
    )
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("grainmill").setLevel(logging.INFO)
    spark = build_session(master)
    try:
        with scratch_scope(spark):
            result_df = jobs[name](spark, **options)
            if result_dir:
                result_df = write_table(result_df, f"{result_dir}/{name}.parquet")
            if show:
                result_df.show(show, truncate=60)
    except GrainmillError as exc:
        print(f"grainmill {name}: {exc}", file=sys.stderr)
        return 1
    return 0
