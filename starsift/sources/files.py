"""File utilities for any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern, sorted and relative to the folder."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(folder))
    fs, path = _resolve(spark, join(escaped_folder, pattern))
    depth = pattern.count("/") + 1
    matched_paths = (
        status.getPath().toString() for status in fs.globStatus(path) or []
    )
    return sorted(
        "/".join(full_path.split("/")[-depth:]) for full_path in matched_paths
    )


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.isFile(path)


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    fs, path = _resolve(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(text.encode())


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted when the application exits. The folder must not already exist."""
    fs, path = _resolve(spark, folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
