"""Helpers for paths, directories and small marker files on any Hadoop-compatible file system."""

import json
import re
import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as Spark reports it in file listings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or [] if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_first_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the name of the first direct child matching a glob, or None if nothing matches."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = fs.globStatus(hadoop_path)
    return matches[0].getPath().getName() if matches else None


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted direct child names, excluding the hidden and marker files that Spark skips."""
    return [
        name
        for name in list_child_names(spark, folder)
        if not name.startswith(("_", "."))
    ]


def get_disk_usage(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a directory's recursive file count and total size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, creating parent directories. The target must not exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_first_bytes(spark: SparkSession, path: str, length: int) -> bytes:
    """Read up to ``length`` bytes from the start of a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON marker file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, content: dict) -> None:
    """Create a JSON marker file."""
    write_text(spark, path, json.dumps(content))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)
