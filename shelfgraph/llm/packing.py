"""Pack tokenized documents into fixed-length sequences with few splits and little padding.

A document is split only if it exceeds the sequence length. `cutting_stock` computes packing
patterns from the histogram of piece lengths. Pieces are ranked within their length bucket, and the
rank alone determines a piece's pattern and sequence, so each task only handles its own partition.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgraph.frames import literal_table
from shelfgraph.llm.arrays import lengths_to_segment_ids, concat_ranges
from shelfgraph.llm.cutting_stock import plan_patterns
from shelfgraph.llm.scratch import ScratchTable
from shelfgraph.llm.tasks import Batches, map_partition_blocks
from shelfgraph.llm.tokens import TokenEncoder
from shelfgraph.llm.words import to_binary_array
from shelfgraph.operators.ordered import OrderedGroups

# Lengths are bucketed, rounding up by at most 1/32 of the length and 1/256 of the sequence length.
# This bounds the histogram, the optimization problem and the broadcast plan: 352 buckets for 2048
# tokens.
_STEPS_PER_DOUBLING = 32
_STEPS_PER_SEQUENCE = 256

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOTS_SCHEMA = "class bigint, first_rank bigint, end_rank bigint, copies bigint, first_sequence bigint"


@dataclass(frozen=True)
class Packing:
    """Document pieces and their placements, kept separate so token ids are shuffled only if needed.

    ``pieces`` has ``piece_id``, ``doc_id``, ``start`` and ``length`` within the document,
    ``doc_tokens``, and the token ``ids`` as little-endian uint32 values. ``places`` has
    ``piece_id``, ``sequence_id`` (contiguous from 0) and ``offset``.
    """

    pieces: DataFrame
    places: DataFrame
    sequence_length: int

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence with its padded ``ids``, ``n_tokens`` and ordered ``pieces``.

        Sequences whose ``n_tokens`` is a power of two already have a usable shape and are not padded.
        """
        piece_struct = F.struct("offset", "doc_id", "start", "length", "ids")
        grouped = (
            self.pieces.join(self.places, "piece_id")
            .groupBy("sequence_id")
            .agg(
                F.sum("length").alias("n_tokens"),
                F.sort_array(F.collect_list(piece_struct)).alias("p"),
            )
        )
        n_unused = (self.sequence_length - F.col("n_tokens")).cast("int")
        n_padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(n_unused)
        padding = F.unhex(
            F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), n_padding)
        )
        return grouped.select(
            "sequence_id",
            "n_tokens",
            F.concat(
                F.aggregate("p.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)),
                padding,
            ),
            F.transform("p", lambda piece: piece.dropFields("ids")),
        ).toDF("sequence_id", "n_tokens", "ids", "pieces")


def pack(
    documents: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    sequence_length: int = 2048,
) -> Packing:
    """Tokenize each row's full ``text``, append ``end_id``, and pack every token exactly once.

    Null or empty text produces just ``end_id``. Rows are handled independently, so duplicate rows
    and rows with a duplicate or null ``doc_id`` are all retained. Pieces in a length bucket are
    ranked by ``doc_id`` and ``start``. Empty input produces no sequences. Other columns are ignored.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    raw_pieces = map_partition_blocks(
        texts,
        partial(_tokenize_and_split, tokenizer, end_id, sequence_length),
        _PIECES_SCHEMA,
    )
    pieces = ScratchTable(
        raw_pieces.withColumn("piece_id", F.monotonically_increasing_id())
    ).rows
    return Packing(pieces, place_pieces(pieces, sequence_length), sequence_length)


def place_pieces(pieces: DataFrame, sequence_length: int) -> DataFrame:
    """Assign each piece a sequence and offset, producing `Packing.places`.

    Pieces must have between 1 and ``sequence_length`` tokens.
    """
    order_cols = ["doc_id", "start", "length", "piece_id"]
    bucketed = pieces.select(
        *order_cols, _length_bucket(sequence_length).alias("class")
    )
    buckets = OrderedGroups.by_range(bucketed, ["class"], order_cols)
    histogram = sorted(buckets.rows.groupBy("class").count().collect())
    slots = literal_table(
        pieces.sparkSession, _allocate_slots(histogram, sequence_length), _SLOTS_SCHEMA
    )
    assignments = (
        buckets.numbered("rank", start=0)
        .rows.join(F.broadcast(slots), "class")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) div copies")
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(*order_cols)
    offset = F.sum("length").over(sequence_window) - F.col("length")
    return assignments.select("piece_id", "sequence_id", offset.alias("offset"))


def _length_bucket(sequence_length: int) -> Column:
    length, step = F.col("length"), F.lit(1)
    for power in range(1, (sequence_length // _STEPS_PER_SEQUENCE).bit_length()):
        step = F.when(length > _STEPS_PER_DOUBLING << power, 1 << power).otherwise(step)
    return F.least(length + F.pmod(-length, step), F.lit(sequence_length))


def _allocate_slots(
    histogram: list[tuple[int, int]], sequence_length: int
) -> list[dict]:
    """Assign each planned pattern a contiguous range of ranks from every length bucket it uses."""
    lengths, demand = np.array(histogram, np.int64).reshape(-1, 2).T
    slots, next_rank, next_sequence = [], np.zeros_like(demand), 0
    for pattern, n_sequences in plan_patterns(lengths, demand, sequence_length):
        end_rank = next_rank + n_sequences * pattern
        slots += [
            {
                "class": int(lengths[bucket]),
                "first_rank": int(next_rank[bucket]),
                "end_rank": int(end_rank[bucket]),
                "copies": int(pattern[bucket]),
                "first_sequence": next_sequence,
            }
            for bucket in np.flatnonzero(pattern)
        ]
        next_rank, next_sequence = end_rank, next_sequence + n_sequences
    return slots


def _tokenize_and_split(
    tokenizer: Broadcast, end_id: int, sequence_length: int, blocks: Batches
) -> Batches:
    encoder = None
    for block in blocks:
        encoder = encoder or TokenEncoder(tokenizer.value)
        ids, offsets = encoder.encode(block["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        doc_tokens = np.diff(offsets) + 1
        n_pieces = -(-doc_tokens // sequence_length)
        row_indices = lengths_to_segment_ids(n_pieces)
        starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * sequence_length
        piece_offsets = np.append(offsets[row_indices] + row_indices + starts, len(ids))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(row_indices),
                "start": starts,
                "length": np.diff(piece_offsets),
                "doc_tokens": doc_tokens[row_indices],
                "ids": to_binary_array(ids, piece_offsets),
            }
        )
