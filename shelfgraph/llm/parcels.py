"""Batched shuffle of integer records.

One Spark row per word or byte of a corpus costs far more than processing it. Instead, a *message*
is a single row holding all records of one ``kind`` sent from a ``source`` block to a ``target``
block. Spark groups messages by target, and each group is processed with vectorized operations.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.frames import union_all
from shelfgraph.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    sort_order,
    is_run_start,
)
from shelfgraph.llm.scratch import ScratchTable
from shelfgraph.llm.tasks import (
    Batches,
    Schema,
    map_partition_blocks,
    map_groups,
    map_partitions,
)

MESSAGE_SCHEMA = "target bigint, source bigint, kind string, size bigint, packed binary, plain array<bigint>"

# Messages with fewer records are sent uncompressed, which avoids a Python call per message. This
# bounds the per-record cost regardless of how many targets a source fans out to.
_COMPRESSION_THRESHOLD = 128

_ROWS_KIND = "rows"


def _compress_records(
    columns: Iterable[np.ndarray], compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress each column's byte planes separately, delta-encoding sorted columns."""
    stream = compressor.compressobj()
    headers = []
    body = []
    for column in columns:
        is_sorted = bool((column[1:] >= column[:-1]).all())
        base = column.min()
        values = column - base
        if is_sorted:
            np.subtract(column[1:], column[:-1], out=values[1:])
        n_bytes = (int(values.view(np.uint64).max()).bit_length() + 7) // 8
        headers.append(struct.pack("<q?B", base, is_sorted, n_bytes))
        for plane in values.view(np.uint8).reshape(-1, 8).T[:n_bytes]:
            # Copying a strided NumPy array is several times faster than converting it to `bytes`.
            body.append(stream.compress(plane.copy()))
            body.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*headers, *body, stream.flush()])


def _decompress_records(
    packed: bytes, out: np.ndarray, decompressor: zstandard.ZstdDecompressor
) -> None:
    header_size = struct.calcsize("<q?B") * len(out)
    n_records = out.shape[1]
    body = decompressor.decompressobj().decompress(packed[header_size:])
    planes = iter(np.frombuffer(body, np.uint8).reshape(-1, n_records))
    headers = struct.iter_unpack("<q?B", packed[:header_size])
    for column, (base, is_sorted, n_bytes) in zip(out, headers):
        for byte_index in range(n_bytes):
            column.view(np.uint8)[byte_index::8] = next(planes)
        if is_sorted:
            np.cumsum(column, out=column)
        column += base


def _build_message_batch(
    kind: str, source: int, targets, sizes, packed, plain
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "target": pa.array(targets, pa.int64()),
            "source": np.full(len(targets), source),
            "kind": pa.repeat(kind, len(targets)),
            "size": pa.array(sizes, pa.int64()),
            "packed": pa.array(packed, pa.binary()),
            "plain": plain,
        }
    )


def _build_rows_message(
    address: int, rows: pa.RecordBatch, size: int
) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    packed = sink.getvalue().to_pybytes()
    return _build_message_batch(
        _ROWS_KIND,
        address,
        [address],
        [size],
        [packed],
        pa.nulls(1, pa.list_(pa.int64())),
    )


def build_messages(
    kind: str, source: int, targets: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Group records into one message per target, preserving their order within each message."""
    is_sorted = (targets[1:] >= targets[:-1]).all()
    order = np.arange(len(targets)) if is_sorted else sort_order(targets)
    starts = np.flatnonzero(is_run_start(targets if is_sorted else targets.take(order)))
    sizes = np.diff(starts, append=len(order))
    is_plain = sizes < _COMPRESSION_THRESHOLD

    def take_records(indices: np.ndarray | slice) -> list[np.ndarray]:
        return [column[indices].astype(np.int64, copy=False) for column in columns]

    packed = np.full(len(starts), None)
    compressor = zstandard.ZstdCompressor(level=1)
    for i in np.flatnonzero(~is_plain):
        run = slice(starts[i], starts[i] + sizes[i])
        packed[i] = _compress_records(
            take_records(run if is_sorted else order[run]), compressor
        )
    plain_values = np.column_stack(
        take_records(order[concat_ranges(starts[is_plain], sizes[is_plain])])
    ).ravel()
    plain = pa.ListArray.from_arrays(
        lengths_to_offsets(sizes * is_plain * len(columns)), plain_values
    )
    return _build_message_batch(
        kind, source, targets[order[starts]], sizes, packed, plain
    )


class Inbox:
    """All messages received by one target."""

    def __init__(self, received: pa.Table):
        self._received = received
        self.address: int = received["target"][0].as_py()

    def _of_kind(self, kind: str) -> pa.Table:
        return self._received.filter(pc.equal(self._received["kind"], kind)).sort_by(
            "source"
        )

    def has_rows(self) -> bool:
        """Return whether a row batch is available from `rows`."""
        return len(self._of_kind(_ROWS_KIND)) > 0

    def rows(self) -> pa.RecordBatch:
        """Return the row batch that `write_blocks` or `send_rows` sent to this address."""
        return pa.ipc.open_stream(
            self._of_kind(_ROWS_KIND)["packed"][0].as_py()
        ).read_next_batch()

    def records(self, kind: str, n_columns: int) -> np.ndarray:
        """Return all records of the given kind as ``n_columns`` columns, ordered by source."""
        messages = self._of_kind(kind)
        sizes = messages["size"].to_numpy()
        starts = lengths_to_offsets(sizes)
        is_plain = sizes < _COMPRESSION_THRESHOLD
        columns = np.zeros((n_columns, starts[-1]), np.int64)
        plain_values = (
            pc.list_flatten(messages["plain"]).to_numpy().reshape(-1, n_columns)
        )
        columns[:, concat_ranges(starts[:-1][is_plain], sizes[is_plain])] = (
            plain_values.T
        )
        packed = messages["packed"]
        decompressor = zstandard.ZstdDecompressor()
        for i in np.flatnonzero(~is_plain):
            _decompress_records(
                packed[i].as_py(), columns[:, starts[i] : starts[i + 1]], decompressor
            )
        return columns

    def sources(self, kind: str) -> np.ndarray:
        """Return the source address of each record of the given kind, aligned with `records`."""
        messages = self._of_kind(kind)
        return np.repeat(messages["source"].to_numpy(), messages["size"].to_numpy())

    def send(
        self, kind: str, targets: np.ndarray, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Build messages that route each record to its target."""
        return build_messages(kind, self.address, targets, columns)

    def keep(self, kind: str, *columns: np.ndarray) -> pa.RecordBatch:
        """Build a message that passes records to the next step at this address."""
        return self.send(kind, np.full(len(columns[0]), self.address), *columns)

    def send_rows(self, target: int, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Build a message that sends a row batch with any schema to ``target``."""
        return _build_rows_message(target, rows, len(rows))

    def keep_rows(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Build a message that passes a row batch to the next step at this address."""
        return self.send_rows(self.address, rows)

    def answer(self, kind: str, *columns: np.ndarray) -> pa.RecordBatch:
        """Build messages with one reply per record of the given kind, addressed to its source."""
        return self.send(f"answer to {kind}", self.sources(kind), *columns)

    def answers(self, kind: str, targets: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the replies to the records sent to ``targets``, in the original send order."""
        replies = self.records(f"answer to {kind}", n_columns)
        columns = np.empty_like(replies)
        columns[:, sort_order(targets)] = replies
        return columns


InboxHandler = Callable[[Inbox], Batches]


def shuffle_and_apply(
    message_dfs: Iterable[DataFrame],
    handler: InboxHandler,
    schema: Schema = MESSAGE_SCHEMA,
) -> DataFrame:
    """Shuffle messages by target and call ``handler`` once for each target that received any."""
    return map_groups(
        union_all(message_dfs),
        ["target"],
        lambda group: pa.Table.from_batches(handler(Inbox(group))),
        schema,
    )


def map_messages(
    messages: DataFrame, handler: InboxHandler, schema: Schema = MESSAGE_SCHEMA
) -> DataFrame:
    """Apply ``handler`` to each message individually, without a shuffle."""

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            for i in range(len(batch)):
                yield from handler(Inbox(pa.Table.from_batches([batch.slice(i, 1)])))

    return map_partitions(messages, process_partition, schema)


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    """Return the messages of the given kinds."""
    return messages.filter(F.col("kind").isin(*kinds))


def write_blocks(
    documents: DataFrame, encode_texts: Callable[[int, pa.Array], Batches] | None = None
) -> ScratchTable:
    """Split rows with a ``text`` column into blocks, each one message with a unique address.

    If given, ``encode_texts`` is called with each block's address and texts, and the messages it
    returns replace those texts. The result is persisted so that later steps and retries see the
    same blocks. The ``bytes`` total is the size of the input text.
    """

    def to_messages(blocks: Batches) -> Batches:
        for address, block in enumerate(
            blocks, start=TaskContext.get().partitionId() << 32
        ):
            size = pc.sum(pc.binary_length(block["text"]), min_count=0).as_py()
            yield _build_rows_message(
                address, block.drop_columns("text") if encode_texts else block, size
            )
            yield from encode_texts(address, block["text"]) if encode_texts else ()

    n_bytes = F.sum(F.when(F.col("kind") == _ROWS_KIND, F.col("size")))
    partition_column = "kind" if encode_texts else None
    return ScratchTable(
        map_partition_blocks(documents, to_messages, MESSAGE_SCHEMA),
        partition_column,
        bytes=n_bytes,
    )
