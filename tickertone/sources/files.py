"""File listing and small-file I/O on any Hadoop-compatible file system. This module never deletes files."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

VERSION_PATTERN = re.compile(r"version=(\d+)")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to an absolute URI, for readers that do not use Spark's default file system."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, which is independent of the working directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of ``path``, or ``(0, 0)`` if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return 0, 0
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    escaped = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    file_system, hadoop_path = _get_fs_and_path(spark, f"{escaped}/{pattern}")
    depth = pattern.count("/") + 1
    matches = [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def version_name(number: int) -> str:
    """Return a version's directory name, zero-padded so that names sort in numeric order."""
    return f"version={number:09d}"


def version_number(name: str) -> int:
    """Parse the version number from the ``version=N`` prefix of a relative path."""
    return int(VERSION_PATTERN.match(name)[1])


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the next ``version=N`` path in ``folder``, numbered after all versions, including incomplete ones."""
    max_version = max(map(version_number, find(spark, folder, "version=*")), default=0)
    return f"{folder}/{version_name(max_version + 1)}"


def latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the latest ``version=N`` path in ``folder`` that has a ``_SUCCESS`` marker, or None."""
    markers = find(spark, folder, "version=*/_SUCCESS")
    return f"{folder}/{markers[-1].removesuffix('/_SUCCESS')}" if markers else None


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file in UTF-8."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file in UTF-8."""
    return read_bytes(spark, path).decode()
