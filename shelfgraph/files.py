"""File listing and marker file utilities for any Spark-readable file system. Never deletes data."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, suppress
from typing import Any

from pyspark.sql import SparkSession


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, independent of the working directory."""
    fs, hadoop_path = _resolve_filesystem(spark, str(path))
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """List sorted, non-hidden names in ``folder`` that start with ``prefix``, minus the prefix."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as a single string because each JVM call is slow.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    names = (path.rpartition("/")[2] for path in listing.splitlines())
    matches = (
        name for name in names if name.startswith(prefix) and not name.startswith(".")
    )
    return sorted(name.removeprefix(prefix) for name in matches)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    folder, _, name = path.rpartition("/")
    _, temp_path = _resolve_filesystem(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Fingerprint all files under ``paths`` by name, size and mtime, without reading them."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load([*paths])
    )
    summary = listing.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return repr((paths, *summary.first()))


class Manifest:
    """A small JSON value, updated atomically by writing the next numbered version file.

    The latest version is found by exponential search, which avoids listing the directory.
    """

    _updating = threading.Lock()

    def __init__(self, spark: SparkSession, folder: str, initial: Any = None):
        self._spark = spark
        self._folder = folder
        self._known = 0, initial

    def read(self) -> Any:
        """Return the current value."""
        return self._newest()[1]

    def update(self, update_fn: Callable[[Any], Any]) -> None:
        """Apply ``update_fn`` to the latest value, retrying if another writer commits first."""
        with self._updating:
            while True:
                version, old_value = self._newest()
                new_value = update_fn(old_value)
                with suppress(FileExistsError):
                    write_text(
                        self._spark, self._path(version + 1), json.dumps(new_value)
                    )
                    self._known = version + 1, new_value
                    return

    def history(self) -> Iterator[Any]:
        """Iterate over all committed values, oldest first."""
        return map(self._version, range(1, self._newest()[0] + 1))

    def _newest(self) -> tuple[int, Any]:
        cached = self._known
        version, step = cached[0], 1
        while exists(self._spark, self._path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * exists(self._spark, self._path(version + step))
        if version > cached[0]:
            cached = self._known = version, self._version(version)
        return cached

    def _version(self, version: int) -> Any:
        return json.loads(read_text(self._spark, self._path(version)))

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"
