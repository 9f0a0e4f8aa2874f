"""Utilities for directories, small files and scratch space on any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def join_path(base_path: str, *parts: str) -> str:
    """Append relative path segments to a directory path or URI."""
    return "/".join(
        [base_path.rstrip("/"), *filter(None, (part.strip("/") for part in parts))]
    )


def absolute_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified, percent-encoded URI of a location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString().rstrip("/")


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a directory and its parents if missing, and return its fully qualified path.

    A catalog needs the qualified path because it resolves relative paths against its own directory.
    """
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def has_glob_match(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether a directory exists and contains an entry matching a glob pattern."""
    file_system, path = resolve_hadoop_path(spark, directory)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return (
        file_system.exists(path) and len(file_system.listStatus(path, glob_filter)) > 0
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file, such as a descriptor."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file, such as a table schema."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory that all executors share for intermediate results.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode, where all executors
    use the same disk, falls back to a temporary directory.
    """
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if checkpoint_dir:
        return checkpoint_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vaultloom-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix to avoid collisions between runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory under the shared directory."""
    return make_folder(spark, join_path(get_shared_folder(spark), unique_name(prefix)))


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield an empty scratch directory under the shared directory and delete it on exit."""
    temp_dir = create_scratch_folder(spark, "work")
    try:
        yield temp_dir
    finally:
        file_system, path = resolve_hadoop_path(spark, temp_dir)
        file_system.delete(path, True)


def materialize(rows: DataFrame, directory: str | None = None) -> DataFrame:
    """Truncate lineage by writing ``rows`` to shared storage, where they survive executor loss.

    For short-lived results, pass a :func:`temporary_folder` as ``directory``.
    """
    spark = rows.sparkSession
    location = join_path(directory or get_shared_folder(spark), unique_name("rows"))
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Resolve a location to a Hadoop ``FileSystem`` and ``Path``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
