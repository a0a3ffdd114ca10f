"""Hadoop file system helpers that work on any storage accessible to Spark."""

import re
from itertools import count

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, encoded as Spark's file scans report it."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toString().rstrip("/")


def list_committed_writes(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of subdirectories that contain a `_SUCCESS` marker."""
    return [
        marker.split("/")[-2]
        for marker in _extract_paths(spark, _glob(spark, directory, "*/_SUCCESS"))
    ]


def get_folder_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    return filesystem.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.startswith(".") or name.startswith("_") and "=" not in name


def list_hidden_files(
    spark: SparkSession, directory: str, suffixes: tuple[str, ...]
) -> list[str]:
    """Recursively list files matching `suffixes` that are hidden or inside a hidden subdirectory."""
    matches = []
    for depth in count(1):
        if not (
            paths := _extract_paths(
                spark, _glob(spark, directory, "/".join("*" * depth))
            )
        ):
            return sorted(matches)
        matches += [
            path
            for path in paths
            if path.endswith(suffixes) and any(map(is_hidden, path.split("/")[-depth:]))
        ]


def _glob(spark: SparkSession, directory: str, pattern: str):
    """Return glob matches under a directory as a JVM array, which takes one call regardless of the match count."""
    filesystem, hadoop_path = resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return filesystem.globStatus(hadoop_path)


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    if not len(statuses):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    serialized_paths = getattr(
        spark._jvm, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)
    return re.split(r",(?=[\w+.-]+:/)", serialized_paths[1:-1])
