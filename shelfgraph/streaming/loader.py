"""Streaming ingestion from topics into the graph."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from typing import NamedTuple, TextIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.frames import literal_table, union_all
from shelfgraph.loading import Loader, LoadOptions
from shelfgraph.sinks.change_log import WRITE_ID, ChangeLog, BatchKey
from shelfgraph.sinks.graph import Graph
from shelfgraph.sinks.metrics import RunMetrics
from shelfgraph.sources.topics import DEFAULT_MAX_RATE, Topic
from shelfgraph.streaming.job import DEFAULT_IDLE_WINDOWS, Batch, StreamJob
from shelfgraph.streaming.pacing import BatchSlice, Fetch
from shelfgraph.workspace import cached

DEFAULT_CONSUMER = "loader"


class LoadedBatch(NamedTuple):
    """A batch written to the graph, with the fetch it was sliced from and its load duration."""

    part: BatchKey
    records: DataFrame
    fetch: Fetch
    seconds: float


class LoadingJob(StreamJob):
    """Streams ``topics`` through a loader, at most one batch per second when rate-limited.

    A single query reads all topics, so they share batches and a checkpoint, and the query is idle
    only when every topic is. Each batch takes the next ``max_rate`` records of each partition.

    Progress is stored with the graph under the ``consumer`` name: the Spark checkpoint tracks which
    records were fetched, and the receipt log tracks how far they have been loaded. The rate may
    change between runs. A new consumer name starts again from the earliest offset.
    """

    def __init__(
        self,
        loader: Loader,
        topics: Mapping[str, Topic],
        max_rate: int | None = None,
        consumer: str = DEFAULT_CONSUMER,
    ):
        if max_rate is not None and max_rate < 1:
            raise ValueError("max_rate must be at least 1")
        records = union_all(
            topic.stream(loader.graph.spark).withColumn("topic", F.lit(name))
            for name, topic in sorted(topics.items())
        )
        checkpoint_dir = f"{loader.graph.folder}/progress/{consumer}"
        super().__init__(records, self._work_off, checkpoint_dir, prefetch=False)
        self._loader = loader
        self._max_rate = max_rate
        self.batches_loaded = 0
        self.on_batch_loaded: Callable[[LoadedBatch], None] = lambda batch: None

    def _work_off(self, batch: Batch) -> None:
        graph, source, (fetch_id,) = self._loader.graph, *batch.part
        last_fetch_id, last_end = graph.receipt_log.position(source) or (None, 0)
        fetch = Fetch(batch.rows)

        def load_slice(batch_slice: BatchSlice) -> None:
            self.leave_if_stopping()
            start_time = time.monotonic()
            batch_key = BatchKey(source, (fetch_id, batch_slice.end))
            records_by_topic = {
                t: batch_slice.records.filter(F.col("topic") == t).drop("topic")
                for t in batch_slice.sizes
            }
            with cached(self._loader.parse(records_by_topic)) as parsed:
                self._loader.load_parsed(parsed, batch_key, batch_slice.sizes)
            graph.tidy()
            self.batches_loaded += 1
            self.on_batch_loaded(
                LoadedBatch(
                    batch_key, batch_slice.records, fetch, time.monotonic() - start_time
                )
            )

        fetch.feed(
            graph.spark,
            load_slice,
            self._max_rate,
            last_end if last_fetch_id == fetch_id else 0,
        )


def load_until_idle(
    graph: Graph,
    topics: Mapping[str, Topic],
    max_rate: int = DEFAULT_MAX_RATE,
    idle_windows: int = DEFAULT_IDLE_WINDOWS,
    *,
    options: LoadOptions = LoadOptions(),
    consumer: str = DEFAULT_CONSUMER,
    wait_for_data: bool = False,
    report: TextIO | None = None,
) -> DataFrame:
    """Run the streaming load end to end, one batch per second, until all topics are idle.

    Returns the run's metrics, which are also appended to the graph's metrics table and printed to
    ``report``. After a stop or a crash, the same call resumes where the previous run ended.
    """
    with RunMetrics(graph, max_rate, report) as metrics:
        job = LoadingJob(Loader(graph, options, metrics), topics, max_rate, consumer)
        job.run_until_idle(idle_windows, wait_for_data)
    return metrics.rows()


class BatchReport:
    """A progress table stored with the graph, with one row per batch and topic partition.

    ``lag`` is the partition's ``end_offset`` as of the latest fetch minus the batch's last offset.
    The table can be queried while the job runs.
    """

    _PARTITION = "topic string, partition_id bigint"

    def __init__(self, graph: Graph, job: LoadingJob):
        self._log = ChangeLog(
            graph.spark,
            f"{graph.folder}/batches",
            f"loaded_at timestamp, {self._PARTITION}, first_offset bigint, last_offset bigint, "
            "record_count bigint, end_offset bigint, lag bigint, batch_seconds double",
        )
        job.on_batch_loaded = self._note

    def _note(self, batch: LoadedBatch) -> None:
        partition_stats = (partition.asDict() for partition in batch.fetch.partitions)
        end_offsets = literal_table(
            self._log.spark, partition_stats, f"{self._PARTITION}, end_offset bigint"
        )
        offset_ranges = batch.records.groupBy("topic", "partition_id").agg(
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            F.count_distinct("record_offset").alias("record_count"),
        )
        metric_cols = {
            "loaded_at": F.timestamp_micros(F.lit(time.time_ns() // 1000)),
            "lag": F.col("end_offset") - F.col("last_offset"),
            "batch_seconds": F.lit(batch.seconds),
        }
        self._log.write(
            offset_ranges.join(end_offsets, ["topic", "partition_id"]).withColumns(
                metric_cols
            ),
            batch.part,
        )
        self._log.tidy(lambda df: df)

    def result(self) -> DataFrame:
        """Return the report rows for all batches loaded so far."""
        return self._log.read().drop(WRITE_ID)
