"""Write Parquet tables and read them back. Existing files are never overwritten."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shelfgraph import files
from shelfgraph.sources.tables import get_manifest

# Partition column whose values are derived from another column.
FOLDER = "folder"

# Simple identifiers get their own partition. Values that may be unsafe in a path use the default.
_SAFE_NAME_PATTERN = "[A-Za-z][A-Za-z0-9_]{0,99}"
DEFAULT_PARTITION_FOLDER = "other"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and return a DataFrame that reads from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_folder(value: Column) -> Column:
    """Return the partition folder name for a value."""
    return F.when(value.rlike(rf"\A{_SAFE_NAME_PATTERN}\z"), value).otherwise(
        DEFAULT_PARTITION_FOLDER
    )


def partitioned_writer(df: DataFrame, column: str) -> DataFrameWriter:
    """Return a writer that partitions by the values of ``column``.

    The column is kept in the files because folder names cannot distinguish null from an empty string.
    """
    return df.withColumn(FOLDER, partition_folder(F.col(column))).write.partitionBy(
        FOLDER
    )


def write_partitioned_table(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write a new table partitioned by ``column`` and return a DataFrame that reads from it."""
    partitioned_writer(df, column).parquet(path)
    schema = StructType([*df.schema]).add(FOLDER, StringType())
    return df.sparkSession.read.schema(schema).parquet(path)


def stage_folders(df: DataFrame, path: str, partition_expr: Column) -> dict[str, str]:
    """Stage ``df`` under ``path``, partitioned by ``partition_expr``. Return folder paths by name.

    The folders are not visible to readers until `publish_folders` is called. Raises
    `FileExistsError` if ``path`` contains a plain table without a manifest.
    """
    spark = df.sparkSession
    if any(
        not name.startswith(("_", "version=")) for name in files.list_names(spark, path)
    ):
        raise FileExistsError(
            f"{path} holds a table without a manifest, which cannot be replaced"
        )
    version_path = f"{path}/version={uuid.uuid4().hex}"
    df.withColumn(FOLDER, partition_expr).write.partitionBy(FOLDER).parquet(
        version_path
    )
    partition_names = files.list_names(spark, version_path, f"{FOLDER}=")
    return {name: f"{version_path}/{FOLDER}={name}" for name in partition_names}


def publish_folders(spark: SparkSession, path: str, folders: Iterable[str]) -> None:
    """Replace the contents of the table at ``path`` by pointing its manifest at ``folders``."""
    manifest_entries = [
        f".{f[len(path) :]}" if f.startswith(f"{path}/") else f for f in folders
    ]
    get_manifest(spark, path).update(lambda _: manifest_entries)


def replace_table(
    df: DataFrame, path: str, partition_expr: Column | None = None
) -> None:
    """Write a table, replacing any previously published by this function or `publish_folders`."""
    staged_folders = stage_folders(
        df,
        path,
        F.lit(DEFAULT_PARTITION_FOLDER) if partition_expr is None else partition_expr,
    )
    publish_folders(df.sparkSession, path, staged_folders.values())


def filter_partitions(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Return the rows where ``column`` is in ``values``, using partition pruning."""
    folders = [
        value if re.fullmatch(_SAFE_NAME_PATTERN, value) else DEFAULT_PARTITION_FOLDER
        for value in values
    ]
    return df.filter(F.col(FOLDER).isin(folders) & F.col(column).isin(*values))
