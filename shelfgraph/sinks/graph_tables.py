"""Vertex and edge tables partitioned by label, so updates rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph import files
from shelfgraph import labels as L
from shelfgraph.sinks.tables import (
    FOLDER,
    DEFAULT_PARTITION_FOLDER,
    partition_folder,
    publish_folders,
    stage_folders,
)
from shelfgraph.sources.tables import (
    GRAPH_TABLES,
    SCHEMAS,
    list_active_folders,
    read_folders,
    table_path,
)


def label_folder(kind: str) -> Column:
    """Return an element's partition, or the default if a vertex's ID prefix and label differ."""
    label = F.col("label")
    if kind == L.VERTEX:
        label = F.when(label == F.substring_index("vertex_id", ":", 1), label)
    return partition_folder(label)


class LabelRewrite:
    """Rewrites selected labels of a vertex or edge table and publishes it to ``output_dir``.

    ``stored`` holds all rows that must be rewritten. If the table is partitioned by label, other
    labels' partitions are neither read nor copied: the new table references them in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        kind: str,
        labels: Sequence[str],
        data_dir: str,
        output_dir: str,
    ):
        self._spark = spark
        self._kind = kind
        self._names = [*labels, DEFAULT_PARTITION_FOLDER]
        self._path = table_path(
            files.to_absolute_path(spark, output_dir), GRAPH_TABLES[kind]
        )
        source_path = table_path(
            files.to_absolute_path(spark, data_dir), GRAPH_TABLES[kind]
        )
        folders = list_active_folders(spark, source_path)
        partition_suffixes = tuple(f"/{FOLDER}={name}" for name in self._names)
        affected_folders = [
            folder
            for folder in folders
            if folder == source_path or folder.endswith(partition_suffixes)
        ]
        self._kept = [folder for folder in folders if folder not in affected_folders]
        self.stored = read_folders(spark, affected_folders, SCHEMAS[GRAPH_TABLES[kind]])

    def publish(self, df: DataFrame) -> DataFrame:
        """Replace ``stored`` with ``df`` in a single write and read back the affected partitions.

        Columns outside the table schema are kept in the files but ignored by the table's readers.
        """
        staged_folders = stage_folders(df, self._path, label_folder(self._kind))
        publish_folders(
            self._spark, self._path, [*self._kept, *staged_folders.values()]
        )
        affected_folders = [
            staged_folders[name] for name in self._names if name in staged_folders
        ]
        return read_folders(self._spark, affected_folders, df.schema)
