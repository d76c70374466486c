"""Per-partition rate limiting, independent of source type and file size.

Spark can only limit a micro-batch as a whole, and a file source only by whole files. Instead, one
micro-batch (a *fetch*) reads all available records and is sliced by rank within each partition.
A second query runs the slices of a backlog as its micro-batches, so its trigger controls the rate.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfgraph import files
from shelfgraph.operators.ordered import OrderedGroups
from shelfgraph.sources.topics import RECORD_KEY
from shelfgraph.streaming.job import Batch, StreamJob
from shelfgraph.workspace import scratch_folder

_PARTITION = RECORD_KEY[:2]

# Sentinel end rank for the last slice of a fetch, regardless of the rate limit.
_UNLIMITED = sys.maxsize


class BatchSlice(NamedTuple):
    """The next ``records`` of each partition, up to rank ``end`` (exclusive).

    ``sizes`` maps each topic to its per-partition record counts.
    """

    records: DataFrame
    end: int
    sizes: dict[str, list[int]]


class Fetch:
    """The records returned by a single poll of the topics, with a ``topic`` column."""

    def __init__(self, records: DataFrame):
        self._records = records

    @cached_property
    def partitions(self) -> list[Row]:
        """The distinct ``records`` count and ``end_offset`` per ``topic`` and ``partition_id``."""
        return (
            self._records.groupBy(*_PARTITION)
            .agg(
                F.count_distinct("record_offset").alias("records"),
                F.max("record_offset").alias("end_offset"),
            )
            .collect()
        )

    def feed(
        self,
        spark: SparkSession,
        slice_handler: Callable[[BatchSlice], None],
        max_rate: int | None,
        start_rank: int = 0,
    ) -> None:
        """Load slices of at most ``max_rate`` records per partition, beginning at ``start_rank``.

        Slice boundaries are deterministic for a given fetch. A backlog is first written to a
        scratch folder partitioned by slice, so each slice reads only its own rows. A query on
        ``spark`` then loads one slice per trigger.
        """
        max_partition_size = max(
            (partition.records for partition in self.partitions), default=0
        )
        rate = max_rate or _UNLIMITED
        if start_rank >= max_partition_size:
            return
        if start_rank == 0 and max_partition_size <= rate:
            slice_handler(BatchSlice(self._records, _UNLIMITED, self._sizes(0, rate)))
            return
        deduplicated = self._records.dropDuplicates(list(RECORD_KEY))
        ranked = OrderedGroups.by_number(
            deduplicated, _PARTITION, "record_offset"
        ).numbered("rank", 0)
        slice_id_col = F.expr(f"(rank - {start_rank}) div {rate}")
        backlog = (
            ranked.rows.filter(F.col("rank") >= start_rank)
            .withColumn("cut", slice_id_col)
            .drop("rank")
        )
        slice_starts = range(start_rank, max_partition_size, rate)
        with scratch_folder(spark) as folder:
            backlog.write.partitionBy("cut").parquet(folder)

            def load_slice(slice_id: int) -> None:
                slice_start = slice_starts[slice_id]
                reader = self._records.sparkSession.read
                records = reader.schema(self._records.schema).parquet(
                    f"{folder}/cut={slice_id}"
                )
                slice_end = (
                    slice_start + rate
                    if slice_start + rate < max_partition_size
                    else _UNLIMITED
                )
                slice_handler(
                    BatchSlice(records, slice_end, self._sizes(slice_start, rate))
                )

            _stream_slices(spark, folder, len(slice_starts), load_slice)

    def _sizes(self, slice_start: int, rate: int) -> dict[str, list[int]]:
        sizes: dict[str, list[int]] = {}
        for partition in self.partitions:
            if partition.records > slice_start:
                sizes.setdefault(partition.topic, []).append(
                    min(partition.records - slice_start, rate)
                )
        return sizes


def _stream_slices(
    spark: SparkSession, folder: str, num_slices: int, load_slice: Callable[[int], None]
) -> None:
    """Run one micro-batch per slice by streaming one marker file per trigger.

    Spark orders files by modification time, which can tie, so the batch ID identifies the slice.
    """
    for slice_id in range(num_slices):
        files.write_text(spark, f"{folder}/ready/{slice_id}", str(slice_id))
    markers = spark.readStream.option("maxFilesPerTrigger", 1).text(f"{folder}/ready")
    job = StreamJob(
        markers,
        lambda batch: load_slice(*batch.part.position),
        f"{folder}/progress",
        prefetch=False,
    )
    job.drain_paced()
    # An externally stopped query raises no error, but its unfinished fetch must not be committed.
    if job.batches_done < num_slices:
        raise InterruptedError("the backlog's query was stopped before its last cut")
