"""SparkSession setup for the CLI and a helper for running Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_DUPLICATE_JSON_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _DUPLICATE_JSON_KEYS_CONF: "true",
    # Streaming queries exceed the default cache size of 100 classes and would recompile them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing a Python stack trace for every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("grainmill").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of duplicate JSON keys. Call before parsing, as the parser has no per-call option."""
    spark.conf.set(_DUPLICATE_JSON_KEYS_CONF, "true")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    The threads inherit the caller's scratch scope and job group, so cancelling the group also cancels their jobs.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
