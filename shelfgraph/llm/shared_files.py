"""Direct file I/O from tasks, in a directory shared by all executors.

Each task attempt writes to a unique file name, and a file is valid only once a table committed by
Spark references it. Failed or retried tasks may leave orphaned files, but cannot corrupt results.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so tasks resolve it the same way as Spark."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def unique_file_name(suffix: str) -> str:
    """Generate a file name that is unique across all task attempts."""
    return uuid.uuid4().hex + suffix


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing."""
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if its file system is locally mounted."""
    file_system, path = _resolve_filesystem(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else file_system.open_input_file(path)
