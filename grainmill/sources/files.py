"""I/O helpers for small files, such as reports and manifests, on any Hadoop-compatible file system."""

import json
import re
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from grainmill.errors import MissingInputError


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory. The path must exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def glob(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the paths under `base_dir` that match `pattern`. Glob characters in `base_dir` are escaped."""
    fs, hadoop_path = resolve_hadoop_path(
        spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", base_dir) + "/" + pattern
    )
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return `path` if it exists; otherwise raise `MissingInputError` with `description` in the message."""
    if not exists(spark, path):
        raise MissingInputError(f"{description} not found at {path}")
    return path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str, description: str = "file") -> str:
    """Read a UTF-8 text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, require_path(spark, path, description))
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write `content` to a file as indented JSON."""
    write_text(spark, path, json.dumps(content, indent=2, ensure_ascii=False) + "\n")


def read_json(spark: SparkSession, path: str, description: str = "file") -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_text(spark, path, description))
