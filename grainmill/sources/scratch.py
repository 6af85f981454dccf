"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there as tables rather than kept on executors, so that losing an
executor only causes a task retry.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from grainmill.errors import ConfigurationError
from grainmill.sources import files

# Paths of the intermediate tables written within the innermost `scratch_scope`.
_scope: ContextVar[list[str]] = ContextVar("scratch_scope")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="grainmill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _new_scratch_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_dir(spark).rstrip('/')}/grainmill/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return `out_dir` if given, otherwise a unique path under the shared directory."""
    return str(out_dir).rstrip("/") if out_dir else _new_scratch_path(spark, job_name)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory that is deleted when the enclosing `scratch_scope` exits, or otherwise on application exit."""
    path = _new_scratch_path(spark, "intermediate")
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    _register_cleanup(spark, path)
    return path


def _register_cleanup(spark: SparkSession, path: str) -> None:
    if (scratch_paths := _scope.get(None)) is not None:
        scratch_paths.append(path)
    else:
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back to truncate lineage. Later scans read only the columns they need.

    The table is deleted when the enclosing `scratch_scope` exits, or on application exit if there is no scope.
    """
    spark = rows.sparkSession
    path = _new_scratch_path(spark, "intermediate")
    rows.write.parquet(path)
    _register_cleanup(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's intermediate tables on exit. Tables from other threads' jobs are unaffected.

    Wrap the entire job and consume its result inside the scope. Job outputs are never deleted.
    """
    scratch_paths: list[str] = []
    token = _scope.set(scratch_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
