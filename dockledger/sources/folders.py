"""Folder listing and naming utilities for any file system that Spark supports."""

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Writer options that force the _SUCCESS marker for `is_write_complete`, even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_UUID_PATTERN = r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_MAX_FOLDER_NAME_LENGTH = 100


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """List the file and folder names directly under `path`. The result is empty if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return (statuses[i].getPath().getName() for i in range(len(statuses)))


def get_last_write_id(spark: SparkSession, path: str) -> str | None:
    """Return the write UUID that Spark embeds in the names of a folder's data files.

    Falls back to the file name if it has no UUID, or None if there are no data files.
    """
    file_name = next(
        (name for name in list_folder(spark, path) if name[0] not in "._"), None
    )
    uuid_match = re.search(_UUID_PATTERN, file_name or "")
    return uuid_match[0] if uuid_match else file_name


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """List the values of a table's integer partition column in ascending order."""
    partitions = (name.partition("=") for name in list_folder(spark, path))
    return sorted(int(value) for name, _, value in partitions if name == column)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder contains a _SUCCESS marker."""
    fs, marker_path = resolve_hadoop_path(spark, f"{path}/_SUCCESS")
    return fs.exists(marker_path)


def to_safe_folder_name(name: str) -> str:
    """Sanitize a name from the data into one path segment. Altered names get a hash suffix to avoid collisions."""
    sanitized = (
        re.sub(r"[^a-z0-9]+", "_", name.lower())[:_MAX_FOLDER_NAME_LENGTH].strip("_")
        or "unnamed"
    )
    return (
        sanitized
        if sanitized == name
        else f"{sanitized}-{hashlib.sha256(name.encode()).hexdigest()[:12]}"
    )
