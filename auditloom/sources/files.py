"""File system utilities for local, HDFS and object store paths."""

import os
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_hadoop_class(spark, "Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> Iterator[str]:
    """Yield the entry names that match a glob, or nothing if the directory does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if fs.isDirectory(hadoop_path):
        for status in fs.listStatus(
            hadoop_path, _get_hadoop_class(spark, "GlobFilter")(pattern)
        ):
            yield status.getPath().getName()


def list_visible_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield relative file paths, skipping names that start with ``_`` or ``.``."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    for status in fs.listStatus(
        hadoop_path, _get_hadoop_class(spark, "GlobFilter")("[!_.]*")
    ):
        name = status.getPath().getName()
        if status.isDirectory():
            yield from (
                join(name, child)
                for child in list_visible_files(spark, join(folder, name))
            )
        else:
            yield name


def escaped(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job.")


def validate_no_overlap(spark: SparkSession, source: str, target: str) -> None:
    """Raise if ``source`` and ``target`` are the same path or one contains the other."""
    first, second = sorted(canonicalize_path(spark, path) for path in (source, target))
    if second.startswith(first):
        raise ValueError(
            f"The target {target} must lie apart from the source {source}."
        )


def _get_hadoop_class(spark: SparkSession, name: str):
    """Look up a JVM class in ``org.apache.hadoop.fs``, since PySpark has no file system API."""
    return getattr(spark.sparkContext._jvm, f"org.apache.hadoop.fs.{name}")


def canonicalize_path(spark: SparkSession, path: str) -> str:
    """Return the canonical URI of a directory, with a trailing slash."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    resolved = (
        os.path.realpath(uri.getPath()) if uri.getScheme() == "file" else uri.getPath()
    )
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{resolved.rstrip('/')}/"
