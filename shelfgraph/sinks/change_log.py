"""An append-only Parquet table with exactly-once writes per batch key."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, LongType, StringType, StructType

from shelfgraph import files
from shelfgraph.frames import conform_to_schema, empty_table
from shelfgraph.sinks.tables import FOLDER, partitioned_writer

# Partition column that identifies a write by its start time, in epoch nanoseconds.
WRITE_ID = "write_id"

# Number of streaming writes that triggers compaction in `ChangeLog.tidy`.
PARTS_PER_COMPACTION = 64

# Only compacted output below this size is included in the next compaction. Without this limit,
# a stream would rewrite its entire history every time.
SMALL_FOLD_BYTES = 64 << 20

_STREAMED = "streamed"

CompactionFn = Callable[[DataFrame], DataFrame]


class BatchKey(NamedTuple):
    """Identifies a batch: an entire ``source``, or a stream up to an increasing ``position``."""

    source: str
    position: tuple[int, ...] = ()


class StagedWrite(NamedTuple):
    """An uncommitted write that is not yet visible to readers."""

    log: ChangeLog
    write_id: int
    seconds: float

    def commit(self, batch_key: BatchKey | None = None) -> int:
        """Commit the write unless the batch is already committed. Return the committed write ID."""
        if not (batch_key and self.log.has(batch_key)):
            self.log.commit(self.write_id, batch_key)
        return self.log.last_write(batch_key.source) if batch_key else self.write_id


class ChangeLog:
    """A table with one folder per write and a `Manifest` that tracks the committed writes.

    Write cost depends on batch size, not table size. Output from failed or duplicate attempts is
    never read, and files are never overwritten or deleted. The manifest stores only the active
    writes and the latest position of each source, rather than an entry for every past batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        split_by: str | None = None,
    ):
        """If ``split_by`` is set, each write is partitioned by that column."""
        self.spark = spark
        self.path = path
        self.schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
        self.split_by = split_by
        # Each write entry has a tag if it is eligible for compaction by `tidy`, or null otherwise.
        self._manifest = files.Manifest(
            spark, f"{path}/_commits", {"writes": [], "sources": {}}
        )

    def create(self) -> None:
        """Write an empty table so that other tools can discover the schema."""
        empty_table(self.spark, self.schema).write.parquet(f"{self.path}/_schema")

    def stage(self, rows: DataFrame) -> StagedWrite:
        """Stage the table columns present in ``rows``. Missing columns are read back as null."""
        write_id = time.time_ns()
        start_time = time.perf_counter()
        rows = conform_to_schema(
            rows, [field for field in self.schema if field.name in rows.columns]
        )
        writer = (
            partitioned_writer(rows, self.split_by) if self.split_by else rows.write
        )
        writer.parquet(self.folder(write_id))
        return StagedWrite(self, write_id, time.perf_counter() - start_time)

    def commit(self, write_id: int, batch_key: BatchKey | None) -> None:
        """Commit a staged write by adding it to the manifest."""
        tag = _STREAMED if batch_key and batch_key.position else None
        source_entry = (
            {batch_key.source: [list(batch_key.position), write_id]}
            if batch_key
            else {}
        )
        self._manifest.update(
            lambda state: {
                "writes": [*state["writes"], [write_id, tag]],
                "sources": state["sources"] | source_entry,
            }
        )

    def write(self, rows: DataFrame, batch_key: BatchKey | None = None) -> None:
        """Append ``rows``, or skip evaluating them if the batch is already committed."""
        if not (batch_key and self.has(batch_key)):
            self.stage(rows).commit(batch_key)

    def position(self, source: str) -> tuple[int, ...] | None:
        """Return the last committed position of a source, or None if it has no commits."""
        source_entry = self._manifest.read()["sources"].get(source)
        return source_entry and tuple(source_entry[0])

    def source_count(self) -> int:
        """Return the number of sources that have ever been committed."""
        return len(self._manifest.read()["sources"])

    def last_write(self, source: str) -> int:
        """Return the ID of the latest write for a source."""
        return self._manifest.read()["sources"][source][1]

    def has(self, batch_key: BatchKey) -> bool:
        """Return whether a batch has been committed, even if it has since been compacted."""
        committed_position = self.position(batch_key.source)
        return (
            committed_position is not None and committed_position >= batch_key.position
        )

    def writes(self) -> list[int]:
        """Return the IDs of the table's active writes."""
        return [write_id for write_id, _ in self._manifest.read()["writes"]]

    def folder(self, write_id: int) -> str:
        """Return the folder path for a write."""
        return f"{self.path}/{WRITE_ID}={write_id}"

    def superseded_folders(self) -> list[str]:
        """Return the folders replaced by compaction, which the table owner may expire."""
        all_write_ids = {
            write_id
            for state in self._manifest.history()
            for write_id, _ in state["writes"]
        }
        return sorted(map(self.folder, all_write_ids.difference(self.writes())))

    def read(self, writes: Sequence[int] | None = None) -> DataFrame:
        """Read a snapshot of the table, including ``write_id``. Later writes are not visible."""
        writes = self.writes() if writes is None else writes
        schema = StructType([*self.schema]).add(WRITE_ID, LongType())
        if self.split_by:
            schema.add(FOLDER, StringType())
        if not writes:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, writes))

    def compact(self, compaction_fn: CompactionFn) -> None:
        """Compact all writes into one by applying ``compaction_fn`` to their rows.

        Concurrent reads and writes are safe because the replaced folders are left in place.
        """
        if writes := self.writes():
            self._replace(writes, self._stage_fold(writes, compaction_fn), None)

    def tidy(self, compaction_fn: CompactionFn) -> None:
        """Compact streaming writes into one folder, in a single job, once enough have accumulated.

        Bulk loads, full compactions and compacted output of at least `SMALL_FOLD_BYTES` are
        skipped, so the folder count scales with table size rather than batch count.
        """
        writes = [
            candidate_id
            for candidate_id, tag in self._manifest.read()["writes"]
            if tag is not None
        ]
        if len(writes) >= PARTS_PER_COMPACTION:
            write_id = self._stage_fold(writes, compaction_fn)
            is_small = files.size(self.spark, self.folder(write_id)) < SMALL_FOLD_BYTES
            self._replace(writes, write_id, _STREAMED if is_small else None)

    def _stage_fold(self, writes: Sequence[int], compaction_fn: CompactionFn) -> int:
        return self.stage(compaction_fn(self.read(writes).drop(FOLDER))).write_id

    def _replace(self, writes: Sequence[int], write_id: int, tag: str | None) -> None:
        def replace_entries(state: dict) -> dict:
            remaining = [entry for entry in state["writes"] if entry[0] not in writes]
            has_conflict = len(state["writes"]) - len(remaining) < len(writes)
            return (
                state
                if has_conflict
                else state | {"writes": [*remaining, [write_id, tag]]}
            )

        self._manifest.update(replace_entries)
