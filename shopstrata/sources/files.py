"""Manage small control files on any file system that Spark can access, using the session's credentials."""

import json
from collections.abc import Iterator
from contextlib import suppress
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    location = _hadoop_class(spark, "Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, in the form Spark reports for scanned files."""
    fs, location = resolve_hadoop_path(spark, path)
    return fs.makeQualified(location).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, location = resolve_hadoop_path(spark, path)
    fs.mkdirs(location)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system. The target must not already exist."""
    (fs, source), (_, target) = resolve_hadoop_path(spark, path), resolve_hadoop_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Cannot rename {path} to {new_path}.")


def copy(spark: SparkSession, path: str, new_path: str) -> int:
    """Copy a file, and return the source's modification time in epoch milliseconds."""
    (source_fs, source), (target_fs, target) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, new_path)
    if source.toUri().getScheme() == "file":
        # Use the raw file system, because the checksum lookup fails for local file names that contain a colon.
        source_fs = (
            _hadoop_class(spark, "FileSystem")
            .getLocal(source_fs.getConf())
            .getRawFileSystem()
        )
    _hadoop_class(spark, "FileUtil").copy(
        source_fs, source, target_fs, target, False, source_fs.getConf()
    )
    return source_fs.getFileStatus(source).getModificationTime()


def sizes_in(
    spark: SparkSession, folder: str, recursive: bool
) -> Iterator[tuple[str, int]]:
    """Yield the relative path and size of every file in ``folder``, which must be a fully qualified path."""
    fs, location = resolve_hadoop_path(spark, folder)
    statuses = fs.listFiles(location, recursive)
    while statuses.hasNext():
        status = statuses.next()
        yield status.getPath().toString()[len(folder) + 1 :], status.getLen()


def has_entries(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory exists and is not empty."""
    fs, location = resolve_hadoop_path(spark, folder)
    return fs.exists(location) and fs.listStatusIterator(location).hasNext()


def has_matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, location = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(location))


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted basenames of the paths that match the glob pattern."""
    fs, location = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(location) or ()
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file. Raise ``FileNotFoundError`` if it is missing, or ``ValueError`` if it is not valid JSON."""
    fs, location = resolve_hadoop_path(spark, path)
    if not fs.exists(location):
        raise FileNotFoundError(f"No such file: {path}")
    stream = fs.open(location)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write JSON to a temporary file and rename it, so an interrupted write never leaves a partial file at ``path``."""
    fs, location = resolve_hadoop_path(spark, path)
    temp_path = location.suffix(".draft")
    if (
        fs.exists(temp_path)
        and not fs.exists(location)
        and read_json_with_recovery(spark, path) is not None
    ):
        # A previous write was interrupted before its rename completed, so its temporary file is the only copy.
        _rename_with_overwrite(spark, fs, temp_path, location)
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    _rename_with_overwrite(spark, fs, temp_path, location)


def _rename_with_overwrite(
    spark: SparkSession, system: JavaObject, draft: JavaObject, location: JavaObject
) -> None:
    rename_enum = _hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    _hadoop_class(spark, "FileUtil").rename(system, draft, location, options)


def read_json_with_recovery(spark: SparkSession, path: str) -> Any:
    """Return the value that :func:`write_json` last stored at ``path``, or None.

    An overwriting rename is not atomic on object stores. If it is interrupted, only the ``.draft`` file may remain.
    """
    with suppress(FileNotFoundError):
        return read_json(spark, path)
    with suppress(FileNotFoundError, json.JSONDecodeError):
        return read_json(spark, f"{path}.draft")
    return None


def _hadoop_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
