"""Exact substring deduplication across documents using distributed prefix doubling.

A position's *rank* orders its suffix by its leading bytes. Each pass sorts the pairs (rank, rank at
an offset) across the cluster: Spark range-partitions them, and a pair's position in its sorted
range becomes the rank for a prefix up to twice as long. Positions with a unique prefix are pruned.
Once the prefix length reaches the threshold, equal pairs identify the repeats.

An initial shuffle of `segments` avoids most of the sorting. For identical segments, only the copy
in the earliest document is sorted, since the rest are known duplicates. A segment that shares its
anchor with no different segment cannot share a window with one, so it is skipped too.

Blocks deduplicate segments and pairs before the shuffle, so a passage that appears in every
document does not become a hot key.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfgraph.llm.arrays import (
    Groups,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
)
from shelfgraph.llm.parcels import (
    Inbox,
    shuffle_and_apply,
    filter_by_kind,
    map_messages,
    write_blocks,
)
from shelfgraph.llm.scratch import ScratchTable
from shelfgraph.llm.segments import HASH_BITS, Segments, leading_bytes
from shelfgraph.llm.tasks import Batches, extend_schema, with_columns
from shelfgraph.llm.words import to_binary_array, text_bytes

# Target number of records that one task sorts at a time.
RANGE_RECORDS = 1 << 20

# Range boundaries come from a sample of the pairs. Sampling affects only partitioning, not results.
_SAMPLES_PER_RANGE = 64
_MAX_SAMPLES = 1 << 22

# Number of leading bytes used directly as the initial rank.
_FIRST_WIDTH = 7

_NO_ID = np.iinfo(np.int64).max
_UNIQUE, _COPY, _UNDECIDED = range(3)

_FINDINGS = (
    "n_bytes bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, "
    "kept binary"
)


def find_repeats(documents: DataFrame, min_length: int = 50) -> DataFrame:
    """Mark every ``min_length``-byte substring of ``text`` also found under a smaller ``doc_id``.

    Adds ``n_bytes``, ``n_removed``, ``removed`` (maximal spans of UTF-8 bytes) and ``kept`` (the
    remaining bytes). Matches are found in the original input and never cross document boundaries.
    Segment equality uses a 96-bit hash; everything else is compared byte by byte.

    Null text is treated as empty, and long text is not truncated. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Empty input gives empty output. Other
    columns are preserved unless an added column has the same name.
    """
    schema = extend_schema(documents.schema, _FINDINGS)
    return shuffle_and_apply(
        _build_repeat_messages(documents, min_length), partial(_report, schema), schema
    )


def remove_repeats(documents: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove the spans marked by `find_repeats` from ``text``, leaving other columns unchanged.

    A partially marked multi-byte character is removed entirely. Documents that become empty or
    whitespace-only are dropped; unmodified documents are always kept.
    """
    return shuffle_and_apply(
        _build_repeat_messages(documents, min_length),
        _remove_marked_text,
        documents.schema,
    )


def _build_repeat_messages(documents: DataFrame, window: int) -> list[DataFrame]:
    """Build the messages holding each block's rows and repeated spans."""
    if window < 1:
        raise ValueError("a repeat has at least one byte")
    blocks = write_blocks(documents)
    n_ranges = 1 + 4 * blocks.totals["bytes"] // (window + 3) // RANGE_RECORDS
    segment_messages = map_messages(
        blocks.rows, partial(_send_segments, window, n_ranges)
    )
    statuses = shuffle_and_apply([segment_messages], _compare_segments)
    current_pass = _PrefixDoublingPass(
        window, min(_FIRST_WIDTH, window), _SAMPLES_PER_RANGE / RANGE_RECORDS
    )
    state = _checkpoint_state(
        shuffle_and_apply(
            [blocks.rows, statuses], partial(current_pass.start, n_ranges)
        )
    )
    while state.totals["positions"]:
        bounds = _broadcast_range_bounds(state)
        ranked = shuffle_and_apply(
            [map_messages(state.rows, partial(current_pass.offer, bounds))],
            current_pass.sort,
        )
        previous_state = state
        state = _checkpoint_state(
            shuffle_and_apply([state.rows, ranked], current_pass.rerank)
        )
        previous_state.release()
        bounds.destroy()
        current_pass = current_pass.following
    return [blocks.rows, state.rows]


def _checkpoint_state(state: DataFrame) -> ScratchTable:
    return ScratchTable(
        state, positions=F.sum(F.when(F.col("kind") == "ranks", F.col("size")))
    )


def _broadcast_range_bounds(state: ScratchTable) -> Broadcast:
    def unpack_sample(inbox: Inbox) -> Batches:
        yield pa.record_batch(
            list(inbox.records("sample", 2)), names=["first", "second"]
        )

    sample = map_messages(
        filter_by_kind(state.rows, "sample"),
        unpack_sample,
        "first bigint, second bigint",
    )
    n_ranges = 1 + state.totals["positions"] // RANGE_RECORDS
    subsample = sample.sample(
        min(1.0, _MAX_SAMPLES / (_SAMPLES_PER_RANGE * n_ranges)), 0
    ).toArrow()
    keys = np.sort(_to_sort_keys(*(column.to_numpy() for column in subsample.columns)))
    step = max(len(keys) // n_ranges, 1)
    return state.rows.sparkSession.sparkContext.broadcast(keys[step::step])


def _to_sort_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.stack([first, second], axis=1).astype(">i8").view("S16").ravel()


class _Block:
    """A block's text and segments, with the target range of each distinct segment.

    Segments are range-partitioned by anchor. Two distinct segments are enough to show that an
    anchor is shared, so the rest are partitioned by content hash to avoid skew on common anchors.
    """

    def __init__(self, inbox: Inbox, window: int, n_ranges: int):
        rows = inbox.rows()
        self.data, self.offsets = text_bytes(rows["text"])
        self.doc_ids = rows["doc_id"].cast(pa.int64()).fill_null(_NO_ID).to_numpy()
        self.segments = Segments.of(self.data, self.offsets, window)
        self.distinct = Groups(self.segments.anchors, self.segments.contents)
        self.first_docs = self.distinct.reduce(
            np.minimum, self.doc_ids[self.segments.texts]
        )
        anchors, content_hashes = self.distinct.keys
        self._is_further = np.zeros(len(anchors), bool)
        self._is_further[2:] = anchors[2:] == anchors[:-2]
        range_width = (1 << HASH_BITS) // n_ranges + 1
        self.targets = (
            np.where(self._is_further, content_hashes, anchors) // range_width
        )

    def verdicts(self, replies: np.ndarray) -> np.ndarray:
        """Return the status of every segment, given one reply per distinct segment."""
        replies[self._is_further & (replies == _UNIQUE)] = _UNDECIDED
        is_later = self.doc_ids[self.segments.texts] > self.distinct.spread(
            self.first_docs
        )
        return np.where(is_later, _COPY, self.distinct.spread(replies))


def _send_segments(window: int, n_ranges: int, inbox: Inbox) -> Batches:
    block = _Block(inbox, window, n_ranges)
    yield inbox.send("segments", block.targets, *block.distinct.keys, block.first_docs)


def _compare_segments(inbox: Inbox) -> Batches:
    anchors, content_hashes, doc_ids = inbox.records("segments", 3)
    groups = Groups(anchors, content_hashes)
    is_new_anchor = is_run_start(groups.keys[0])
    is_unique_anchor = is_new_anchor & np.append(is_new_anchor[1:], True)
    statuses = groups.spread(np.where(is_unique_anchor, _UNIQUE, _UNDECIDED))
    statuses[doc_ids > groups.over(np.minimum, doc_ids)] = _COPY
    yield inbox.answer("segments", statuses)


class _Suffixes(NamedTuple):
    """Ascending suffix positions in a block, with their text indices, document ids and ranks."""

    positions: np.ndarray
    texts: np.ndarray
    docs: np.ndarray
    ranks: np.ndarray

    def take(self, rows: np.ndarray) -> _Suffixes:
        return _Suffixes(*(column[rows] for column in self))


@dataclass(frozen=True)
class _PrefixDoublingPass:
    """One pass that doubles the ranked prefix length from ``width`` bytes, up to ``window``.

    Blocks send sorted distinct keys to ascending ranges, so replies arrive in the same order.
    """

    window: int
    width: int
    sampled_share: float

    @property
    def following(self) -> _PrefixDoublingPass:
        return replace(self, width=min(2 * self.width, self.window))

    @property
    def is_last(self) -> bool:
        return self.following.width == self.window

    def start(self, n_ranges: int, inbox: Inbox) -> Batches:
        """Record duplicate segments as repeats and rank undecided ones by their leading bytes."""
        block = _Block(inbox, self.window, n_ranges)
        segments = block.segments
        statuses = block.verdicts(*inbox.answers("segments", block.targets, 1))
        is_duplicate = statuses == _COPY
        is_undecided = statuses == _UNDECIDED
        yield self._repeats(
            inbox, segments.starts[is_duplicate], segments.ends[is_duplicate]
        )
        lookahead = self.window - self.width
        starts, ends = merge_spans(
            segments.starts[is_undecided], segments.ends[is_undecided] + lookahead
        )
        positions = concat_ranges(starts, ends - starts)
        text_indices = np.searchsorted(block.offsets, positions, "right") - 1
        ranks = leading_bytes(block.data, self.width, positions).view(np.int64)
        yield from self._keep(
            inbox,
            _Suffixes(positions, text_indices, block.doc_ids[text_indices], ranks),
        )

    def offer(self, bounds: Broadcast, inbox: Inbox) -> Batches:
        """Send each distinct rank pair to its range along with a partial aggregate.

        The aggregate is the pair's count capped at 2, or its minimum document id on the last pass.
        """
        suffixes, offset_ranks = self._paired(_Suffixes(*inbox.records("ranks", 4)))
        groups = Groups(suffixes.ranks, offset_ranks)
        targets = np.searchsorted(bounds.value, _to_sort_keys(*groups.keys))
        if self.is_last:
            partial_agg = groups.reduce(np.minimum, suffixes.docs)
        else:
            partial_agg = np.minimum(groups.sizes, 2)
        yield inbox.send("pairs", targets, *groups.keys, partial_agg)

    def sort(self, inbox: Inbox) -> Batches:
        """Reply with each pair's new rank and whether it is shared.

        On the last pass, reply instead with whether the pair occurs in an earlier document.
        """
        first, second, partial_agg = inbox.records("pairs", 3)
        groups = Groups(first, second)
        if self.is_last:
            yield inbox.answer(
                "pairs", groups.over(np.minimum, partial_agg) < partial_agg
            )
        else:
            is_shared = groups.reduce(np.add, partial_agg) > 1
            ranks = (inbox.address << 32) + np.cumsum(is_shared)
            yield inbox.answer("pairs", groups.spread(ranks), groups.spread(is_shared))

    def rerank(self, inbox: Inbox) -> Batches:
        """Update each position's rank or, on the last pass, record the repeated windows."""
        yield inbox.keep("repeats", *inbox.records("repeats", 2))
        suffixes, offset_ranks = self._paired(_Suffixes(*inbox.records("ranks", 4)))
        groups = Groups(suffixes.ranks, offset_ranks)
        if self.is_last:
            (has_earlier,) = map(groups.spread, inbox.records("answer to pairs", 1))
            is_later = suffixes.docs > groups.over(np.minimum, suffixes.docs)
            starts = suffixes.positions[is_later | (has_earlier > 0)]
            yield self._repeats(inbox, starts, starts + 1)
        else:
            ranks, is_shared = map(groups.spread, inbox.records("answer to pairs", 2))
            tied_suffixes = suffixes._replace(ranks=ranks).take(
                np.flatnonzero(is_shared)
            )
            yield from self.following._keep(inbox, tied_suffixes)

    def _paired(self, suffixes: _Suffixes) -> tuple[_Suffixes, np.ndarray]:
        """Return suffixes whose offset position is still active in the same text, and its rank."""
        offset_positions = suffixes.positions + (self.following.width - self.width)
        indices = np.minimum(
            np.searchsorted(suffixes.positions, offset_positions),
            len(offset_positions) - 1,
        )
        has_pair = (suffixes.positions[indices] == offset_positions) & (
            suffixes.texts[indices] == suffixes.texts
        )
        return (
            suffixes.take(np.flatnonzero(has_pair)),
            suffixes.ranks[indices[has_pair]],
        )

    def _keep(self, inbox: Inbox, suffixes: _Suffixes) -> Batches:
        yield inbox.keep("ranks", *suffixes)
        paired, offset_ranks = self._paired(suffixes)
        is_sampled = (
            np.random.default_rng(inbox.address).random(len(offset_ranks))
            < self.sampled_share
        )
        yield inbox.keep("sample", paired.ranks[is_sampled], offset_ranks[is_sampled])

    def _repeats(
        self, inbox: Inbox, starts: np.ndarray, ends: np.ndarray
    ) -> pa.RecordBatch:
        return inbox.keep("repeats", *merge_spans(starts, ends + self.window - 1))


def _build_removal_mask(inbox: Inbox, size: int) -> np.ndarray:
    starts, ends = merge_spans(*inbox.records("repeats", 2))
    bounds = np.concatenate([[0], np.stack([starts, ends], axis=1).ravel(), [size]])
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def _find_removed_spans(
    is_removed: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text index, start and end of each maximal run of removed bytes within a text."""
    bounds = np.union1d(np.flatnonzero(is_run_start(is_removed)), offsets)
    removed = np.flatnonzero(is_removed[bounds[:-1]])
    text_indices = np.searchsorted(offsets, bounds[removed], "right") - 1
    return (
        text_indices,
        bounds[removed] - offsets[text_indices],
        bounds[removed + 1] - offsets[text_indices],
    )


def _kept(
    data: bytes, offsets: np.ndarray, is_removed: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each text's remaining bytes and the number of bytes removed."""
    text_indices, starts, ends = _find_removed_spans(is_removed, offsets)
    n_removed = np.bincount(text_indices, ends - starts, len(offsets) - 1).astype(
        np.int64
    )
    remaining = np.frombuffer(data, np.uint8)[~is_removed]
    return (
        to_binary_array(remaining, offsets - lengths_to_offsets(n_removed)),
        n_removed,
    )


def _report(schema: StructType, inbox: Inbox) -> Batches:
    rows = inbox.rows()
    data, offsets = text_bytes(rows["text"])
    is_removed = _build_removal_mask(inbox, len(data))
    kept_bytes, n_removed = _kept(data, offsets, is_removed)
    text_indices, *span_bounds = _find_removed_spans(is_removed, offsets)
    removed = pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(offsets))),
        pa.StructArray.from_arrays(span_bounds, ["start", "end"]),
    )
    yield with_columns(
        rows,
        schema,
        n_bytes=np.diff(offsets),
        n_removed=n_removed,
        removed=removed,
        kept=kept_bytes,
    )


def _remove_marked_text(inbox: Inbox) -> Batches:
    rows = inbox.rows()
    data, offsets = text_bytes(rows["text"])
    is_removed = _build_removal_mask(inbox, len(data))
    continuations = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)
    while len(
        mid_char_splits := continuations[
            is_removed[continuations] != is_removed[continuations - 1]
        ]
    ):
        is_removed[mid_char_splits] = is_removed[mid_char_splits - 1] = True
    kept_bytes, n_removed = _kept(data, offsets, is_removed)
    texts = pc.if_else(n_removed > 0, kept_bytes.cast(pa.string()), rows["text"])
    is_blank = pc.match_substring_regex(texts, r"^\s*$").fill_null(True)
    deduplicated = rows.set_column(
        rows.schema.get_field_index("text"), rows.field("text"), texts
    )
    yield deduplicated.filter(pc.invert(pc.and_(is_blank, n_removed > 0)))
