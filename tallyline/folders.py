"""Directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession


class FolderSize(NamedTuple):
    """Recursive file count and total size in bytes of a folder."""

    files: int
    bytes: int


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def get_modification_times(spark: SparkSession, folder: str) -> dict[str, datetime]:
    """Return the modification time of each entry in ``folder``, which must exist."""
    fs, path = _get_fs_and_path(spark, folder)
    return {
        status.getPath().getName(): datetime.fromtimestamp(
            status.getModificationTime() / 1000, UTC
        )
        for status in fs.listStatus(path)
    }


def require_empty(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if not empty, so exports never overwrite or mix with other data."""
    fs, path = _get_fs_and_path(spark, folder)
    if fs.exists(path) and len(fs.listStatus(path)):
        raise FileExistsError(f"output folder is not empty: {folder}")


def get_folder_size(spark: SparkSession, folder: str) -> FolderSize:
    """Return the file count and total size of ``folder`` using only file system metadata."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return FolderSize(0, 0)
    summary = fs.getContentSummary(path)
    return FolderSize(summary.getFileCount(), summary.getLength())


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` as a fully qualified URI that resolves the same way on every node."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Create the empty ``_SUCCESS`` file that Spark uses to mark a completed write."""
    fs, path = _get_fs_and_path(spark, f"{folder}/_SUCCESS")
    fs.createNewFile(path)


def _get_fs_and_path(spark: SparkSession, folder: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
