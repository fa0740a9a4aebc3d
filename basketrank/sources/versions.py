"""Folders that are replaced by a newer version beside the old one.

A rewrite adds ``version=<n>`` to the folder and deletes nothing; readers take the newest
version whose write was finished. A crash during a write therefore loses no data, and an
unfinished version is never read.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a path pattern, on any Hadoop filesystem."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in files.globStatus(path) or ()]


def next_version(spark: SparkSession, folder: str) -> str:
    """Where to write the next version of ``folder``; for one writer at a time."""
    taken = [int(path.rsplit("=", 1)[1]) for path in matching_paths(spark, f"{folder}/version=*")]
    return f"{folder}/version={max(taken, default=0) + 1}"


def newest_versions(spark: SparkSession, folders: str) -> list[str]:
    """The newest finished version of each folder that the pattern ``folders`` matches."""
    newest: dict[str, int] = {}
    for path in matching_paths(spark, f"{folders}/version=*/_SUCCESS"):
        folder, version, _ = path.rsplit("/", 2)
        newest[folder] = max(newest.get(folder, 0), int(version.split("=")[1]))
    return [f"{folder}/version={number}" for folder, number in sorted(newest.items())]


def newest_version(spark: SparkSession, folder: str) -> str:
    """The newest finished version of ``folder``; raises if there is none."""
    found = newest_versions(spark, folder)
    if not found:
        raise FileNotFoundError(f"{folder} has no finished version")
    return found[0]


def newest_or_plain(spark: SparkSession, folder: str) -> str:
    """The newest finished version of ``folder``, or ``folder`` itself if it has no versions."""
    return next(iter(newest_versions(spark, folder)), folder)
