"""List, read and write small files on any file system that Spark supports.

PySpark has no public API for this, so use of Hadoop's ``FileSystem`` is isolated in this module.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def _glob_statuses(spark: SparkSession, folder: str, pattern: str):
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escaped_folder}/{pattern}"
    )
    return file_system.globStatus(hadoop_path) or []


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in a folder that match a glob pattern."""
    return [
        status.getPath().toString() for status in _glob_statuses(spark, folder, pattern)
    ]


def find_last_path(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last path that ``find_paths`` would list, without fetching the others from the JVM."""
    matches = _glob_statuses(spark, folder, pattern)
    return matches[-1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small file, or an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
    write_text(spark, temp_path, text)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"another job has just written {path}")


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Register a scratch table that this application just wrote for deletion on exit."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)


def delete_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch table that this application wrote and no longer needs."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
