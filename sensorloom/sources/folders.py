"""Hadoop FileSystem operations missing from the DataFrame API, for any storage Spark supports."""

from __future__ import annotations

import re
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = _java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.isFile(path)


def children(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries. For a file, list its name."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        return []
    names = (
        entry.rpartition("/")[2] for entry in _extract_paths(spark, fs.listStatus(path))
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_glob_matches(
    spark: SparkSession, location: str, *patterns: str
) -> list[list[str]]:
    """Match one glob pattern per directory level, returning each relative path's components."""
    escaped_location = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", location)
    fs, path = _get_filesystem_and_path(spark, "/".join([escaped_location, *patterns]))
    statuses = fs.globStatus(path)
    paths = [] if statuses is None else _extract_paths(spark, statuses)
    return [entry.split("/")[-len(patterns) :] for entry in paths]


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    # Fetch the listing from the JVM as one string; a Py4J call per entry would be far slower.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(paths)[
        1:-1
    ]
    scheme = listing.partition(":")[0]
    return [entry for entry in listing.split(f",{scheme}:") if entry]


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete a directory. The caller must have created it during the current run."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.delete(path, True)


def locations_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether the two locations are the same or one is nested under the other."""
    fs_paths = (
        _get_filesystem_and_path(spark, first),
        _get_filesystem_and_path(spark, second),
    )
    parent, child = sorted(
        f"{fs.makeQualified(path).toString()}/" for fs, path in fs_paths
    )
    return child.startswith(parent)


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _get_filesystem_and_path(spark, f"{location}.{uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    fs.rename(temp_path, _get_filesystem_and_path(spark, location)[1])


class TemporaryFolder:
    """A uniquely named temporary directory, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.location = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._store, self._path = _get_filesystem_and_path(spark, self.location)
        self._store.mkdirs(self._path)
        self._store.deleteOnExit(self._path)

    def remove(self) -> None:
        self._store.cancelDeleteOnExit(self._path)
        self._store.delete(self._path, True)
