"""Run a checkpointed micro-batch stream until it is drained, idle, or stopped."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfgraph import files
from shelfgraph.session import default_settings
from shelfgraph.sinks.change_log import BatchKey
from shelfgraph.workspace import cached

WINDOW_SECONDS = 1
DEFAULT_IDLE_WINDOWS = 1

_POLL_SECONDS = 0.02

# Late records must not be dropped, so state is never evicted and has to stay off the executor
# heap. These defaults apply unless the session overrides them.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Batch(NamedTuple):
    """A micro-batch. Its key, ``part``, is unique across streams and stable across retries."""

    rows: DataFrame
    part: BatchKey


class IdleTracker:
    """Counts consecutive trigger windows in which a query had no input."""

    def __init__(self, wait_for_data: bool = False):
        self._wait_for_data = wait_for_data
        self._batches_done = 0
        self._idle_since: float | None = None

    def idle_windows(self, now: float, has_data: bool, batches_done: int) -> int:
        """Record the latest query status and return the number of consecutive idle windows."""
        if has_data or batches_done != self._batches_done:
            self._idle_since = None
        self._batches_done = batches_done
        if has_data or (self._wait_for_data and batches_done == 0):
            return 0
        if self._idle_since is None:
            self._idle_since = now
        return 1 + int((now - self._idle_since) / WINDOW_SECONDS)


class StreamJob:
    """Runs a streaming DataFrame through a batch handler, with checkpointing.

    Every run mode resumes from the checkpoint. An interrupted batch is replayed with the same rows
    and the same ``part`` key.
    """

    def __init__(
        self,
        stream: DataFrame,
        batch_handler: Callable[[Batch], None],
        checkpoint_dir: str,
        prefetch: bool = True,
    ):
        """Create the job. With ``prefetch``, each batch is fully cached before the handler runs.

        Stateful streams require this, as Spark only commits state for a batch that was consumed.
        """
        self._stream = stream
        self._handle = batch_handler
        self._progress_dir = checkpoint_dir
        self._prefetch = prefetch
        self.batches_done = 0
        self._is_stopping = self._has_left = False

    def drain(self) -> None:
        """Process all currently available data with no delay between batches, then stop."""
        with self._running(availableNow=True) as query:
            query.awaitTermination()

    def drain_paced(self) -> None:
        """Trigger a batch every second until all available data is processed, then stop."""
        with self._running(processingTime=f"{WINDOW_SECONDS} seconds") as query:
            query.processAllAvailable()

    def stop_soon(self) -> None:
        """Request a stop at the next `leave_if_stopping` call, even if unread data remains."""
        self._is_stopping = True

    def leave_if_stopping(self) -> None:
        """Abort from within a handler if a stop was requested. The next run replays the batch."""
        if self._is_stopping:
            self._has_left = True
            raise InterruptedError("the job was asked to stop")

    def run_until_idle(
        self, idle_windows: int = DEFAULT_IDLE_WINDOWS, wait_for_data: bool = False
    ) -> None:
        """Trigger a batch every second, stopping after ``idle_windows`` consecutive empty windows.

        With ``wait_for_data``, idle time before the first record is ignored.
        """
        if idle_windows < 1:
            raise ValueError("idle_windows must be at least 1")
        idle_tracker = IdleTracker(wait_for_data)
        with self._running(processingTime=f"{WINDOW_SECONDS} seconds") as query:
            while not query.awaitTermination(_POLL_SECONDS):
                status = _status_between_triggers(query)
                if status is None:
                    continue
                now, has_data = time.monotonic(), status["isDataAvailable"]
                if (
                    idle_tracker.idle_windows(now, has_data, self.batches_done)
                    >= idle_windows
                ):
                    break

    @contextmanager
    def _running(self, **trigger_options) -> Iterator[StreamingQuery]:
        stream_id = self._stream_id()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) if self._prefetch else nullcontext():
                if self._prefetch:
                    batch_df.write.format("noop").mode("append").save()
                self._handle(Batch(batch_df, BatchKey(stream_id, (batch_id,))))
            self.batches_done += 1

        self._is_stopping = self._has_left = False
        writer = (
            self._stream.writeStream.foreachBatch(process_batch)
            .outputMode("update")
            .option("checkpointLocation", self._progress_dir)
            .trigger(**trigger_options)
        )
        with default_settings(self._stream.sparkSession, _STATE_SETTINGS):
            query = writer.start()
        try:
            yield query
        except StreamingQueryException:
            if not self._has_left:
                raise
        finally:
            query.stop()

    def _stream_id(self) -> str:
        """Get or create the stream ID. Like batch IDs, it is scoped to the checkpoint."""
        spark = self._stream.sparkSession
        path = f"{self._progress_dir}/stream-id"
        if not files.exists(spark, path):
            files.write_text(spark, path, f"stream-{uuid.uuid4().hex[:16]}")
        return files.read_text(spark, path)


def _status_between_triggers(query: StreamingQuery) -> dict | None:
    """Return the query status if the query is waiting between triggers, otherwise None."""
    status = query.status
    is_waiting = not status["isTriggerActive"] and status["message"].startswith(
        "Waiting"
    )
    return status if is_waiting else None
