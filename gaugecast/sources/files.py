"""File utilities for any file system that Spark supports: local disk, HDFS or an object store."""

import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from gaugecast.session import get_shared_dir


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves to the same location on every node."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_data_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int, int]]:
    """Yield the path, size and modification time of every file that Spark would read at or under a path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stack = (
        list(file_system.listStatus(hadoop_path))
        if file_system.exists(hadoop_path)
        else []
    )
    while stack:
        status = stack.pop()
        if (
            (entry_path := status.getPath().toString())
            .rpartition("/")[2]
            .startswith(("_", "."))
        ):
            continue
        if status.isDirectory():
            stack += file_system.listStatus(status.getPath())
        else:
            yield entry_path, status.getLen(), status.getModificationTime()


def set_mtimes_in_name_order(spark: SparkSession, directory: str) -> None:
    """Assign increasing modification times in path order, since file streams order their input by modification time."""
    paths = sorted(
        (path for path, *_ in list_data_files(spark, directory)), reverse=True
    )
    now = int(time.time())
    for age_seconds, path in enumerate(paths):
        file_system, hadoop_path = _get_fs_and_path(spark, path)
        file_system.setTimes(hadoop_path, 1000 * (now - age_seconds), -1)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths under a directory that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a unique scratch directory under the shared directory. It is deleted when the application exits."""
    path = f"{get_shared_dir(spark).rstrip('/')}/gaugecast-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temp_scratch_dir(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory and delete it when the context exits."""
    path = create_scratch_dir(spark)
    try:
        yield path
    finally:
        file_system, hadoop_path = _get_fs_and_path(spark, path)
        file_system.delete(hadoop_path, True)
