"""Corpus-sized intermediate tables that can be deleted early to free disk space."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Observation

from shelfgraph.session import default_settings
from shelfgraph.workspace import new_folder_path

# Upstream shuffle files are no longer needed once a table is written.
_WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# A row can be several megabytes, so keep row groups small and check their size often.
_WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


def write_table(rows: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Write a new Parquet table, clean up its upstream shuffle files, and read it back."""
    with default_settings(rows.sparkSession, _WRITE_SETTINGS):
        rows.write.options(**_WIDE_ROW_OPTIONS).parquet(path, partitionBy=split_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchTable:
    """A temporary table in its own directory on shared storage, so it survives executor loss.

    ``split_by`` names an optional partition column; partitions can be deleted individually.
    ``metrics`` are aggregates observed during the write and stored in `totals` (0 for empty input).
    """

    def __init__(self, rows: DataFrame, split_by: str | None = None, **metrics: Column):
        self._split_by = split_by
        self._folder = new_folder_path(rows.sparkSession, "scratch")
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(m.alias(name) for name, m in metrics.items())
            )
        self.rows = write_table(rows, self._folder, split_by)
        self.totals = {name: observation.get[name] or 0 for name in metrics}

    def release(self) -> None:
        """Delete the table's directory. Call only after all downstream results are written."""
        self._remove(self._folder)

    def release_part(self, value: str) -> None:
        """Delete only the partition for ``value``, which must be alphabetic."""
        if not value.isalpha():
            raise ValueError(f"{value!r} does not name a part")
        self._remove(f"{self._folder}/{self._split_by}={value}")

    def _remove(self, path: str) -> None:
        spark = self.rows.sparkSession
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


ScratchWriter = Callable[..., ScratchTable]


@contextmanager
def scratch_tables() -> Iterator[ScratchWriter]:
    """Yield a `ScratchTable` factory and release all of its tables on exit."""
    with ExitStack() as stack:

        def write(rows: DataFrame, **metrics: Column) -> ScratchTable:
            table = ScratchTable(rows, **metrics)
            stack.callback(table.release)
            return table

        yield write
