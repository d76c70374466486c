"""Shared storage for intermediate tables, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfgraph.session import default_settings, shuffle_partitions

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Intermediate tables and caches are read only a few times, so limit encoding and compression work.
_SCRATCH_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce small shuffle partitions, which would each produce a file on every write.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Target file and shuffle input per task under `small_tasks`, in compressed bytes.
TASK_FILE_BYTES = 16 << 20
TASK_SHUFFLE_BYTES = 8 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfgraph-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str = "output") -> str:
    """Return a unique path in the shared folder, grouped by application and ``purpose``."""
    app_folder = f"shelfgraph-{spark.sparkContext.applicationId}"
    return f"{get_shared_folder(spark)}/{app_folder}/{purpose}/{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared folder and delete it recursively on exit."""
    path = new_folder_path(spark, "scratch")
    try:
        yield path
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return the ``chosen`` output folder, or a new path if none was given."""
    return chosen.rstrip("/") if chosen else new_folder_path(spark)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back to truncate its lineage.

    Uses Parquet rather than ``checkpoint()`` so that Spark plans with the actual data size. A
    checkpoint keeps the old size estimate, which every join in an iterative job multiplies.
    """
    spark = frame.sparkSession
    path = new_folder_path(spark, "scratch")
    frame.write.options(**_SCRATCH_OPTIONS).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_metric(frame: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like `materialize`, but also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized = materialize(frame.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count observed during the write."""
    return materialize_with_metric(frame, F.count("*"))


@contextmanager
def small_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Scale task count rather than task size with ``inputs`` for jobs run in this context.

    Spark sizes tasks by compressed bytes, but graph keys expand roughly 20x when sorted or
    grouped. Settings from the session or an enclosing context take precedence.
    """
    spark = inputs[0].sparkSession
    # AQE coalesces small shuffle partitions, but never splits the partitions of an aggregation.
    num_partitions = max(
        shuffle_partitions(spark), 2 * _file_bytes(inputs) // TASK_SHUFFLE_BYTES
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": str(TASK_FILE_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_SHUFFLE_BYTES),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    with default_settings(spark, settings):
        yield


def _file_bytes(tables: Sequence[DataFrame]) -> int:
    spark = tables[0].sparkSession
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    as_uri = spark._jvm.java.net.URI
    hadoop_conf = spark._jsc.hadoopConfiguration()
    paths = (
        as_path(as_uri(file_uri)) for table in tables for file_uri in table.inputFiles()
    )
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across writes, and unpersist them on exit.

    Cached partitions are recomputed if an executor is lost.
    """
    with default_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
