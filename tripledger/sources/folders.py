"""Folder utilities for the cluster's shared file system."""

import contextlib
import re
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [child.getPath().getName() for child in file_system.listStatus(hadoop_path)]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def publish_folder(spark: SparkSession, draft: str, target: str) -> None:
    """Atomically rename the staging folder `draft` to `target`, which must not exist."""
    file_system, staging_path = _resolve_hadoop_path(spark, draft)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(f"{target} was written by another job")
    if not file_system.rename(staging_path, target_path):
        raise OSError(f"cannot rename {draft} to {target}")


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so that tasks use the same scheme and host as Spark."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Like `qualify_uri`, but not percent-encoded, matching paths from Spark's whole-file reads."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, where data survives executor loss."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripledger-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tripledger-{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Create a work folder for intermediate data that is deleted when the application exits."""
    path = work_folder(spark, "scratch")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a temporary Parquet table and read it back, so they are computed once.

    Unlike caching, this survives executor loss and gives downstream plans accurate size statistics.
    """
    return _write_and_read(rows, scratch_folder(rows.sparkSession))


@contextlib.contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table after the `with` block. For long-running jobs."""
    temp_folder = scratch_folder(rows.sparkSession)
    try:
        yield _write_and_read(rows, temp_folder)
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(rows.sparkSession, temp_folder)
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)
