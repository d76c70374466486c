"""Shingle (word n-gram) sets, sorted in a corpus-wide order with rare shingles first."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    is_run_start,
)
from shelfgraph.llm.tasks import Batches, map_partition_blocks
from shelfgraph.llm.words import Words

# Number of hash buckets for word counts, independent of corpus size.
_COUNT_BUCKETS = 1 << 20

# A shingle is encoded as a 7-bit word frequency score followed by this many hash bits.
_HASH_BITS = 56


@dataclass(frozen=True)
class Shingler:
    """Encodes texts as sorted integer arrays, one value per distinct shingle of ``width`` words.

    Any fixed order gives the same similarities; this one only reduces the number of candidates. A
    shingle cannot be more frequent than its rarest word, so shingles with rare words sort first.
    """

    width: int
    log_counts: Broadcast

    @classmethod
    def fit(cls, documents: DataFrame, width: int) -> Shingler:
        """Build and broadcast a fixed-size table of log word counts, one byte per hash bucket."""
        partial_counts = map_partition_blocks(
            documents.select("text"), _count_words, "cell bigint, count bigint"
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        log_counts = np.zeros(_COUNT_BUCKETS, np.uint8)
        log_counts[totals["cell"].to_numpy()] = 4 * np.log2(totals["count"].to_numpy())
        return cls(width, documents.sparkSession.sparkContext.broadcast(log_counts))

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle sets of all texts and their offsets.

        A text with fewer than ``width`` words has one shingle, and a text with no words has none.
        """
        words = Words.of(texts)
        hashes = np.append(words.hashes(), 0)
        padded_codes = np.insert(
            words.codes, np.repeat(words.offsets[1:], self.width), -1
        )
        counts = np.minimum(
            np.maximum(words.lengths - self.width + 1, 1), words.lengths
        )
        starts = concat_ranges(
            words.offsets[:-1] + self.width * np.arange(len(texts)), counts
        )

        def to_ngram_columns(word_values: np.ndarray) -> np.ndarray:
            return np.lib.stride_tricks.sliding_window_view(
                word_values[padded_codes], self.width
            ).T

        log_counts = to_ngram_columns(
            self.log_counts.value[hashes % _COUNT_BUCKETS].astype(np.int32)
        )
        freq_scores = (
            sum(log_counts) // self.width + np.minimum.reduce(list(log_counts))
        ) // 4
        freq_bits = freq_scores.astype(np.int64) << _HASH_BITS
        shingles = (freq_bits | hash_rows(*to_ngram_columns(hashes), bits=_HASH_BITS))[
            starts
        ]
        for text_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
            text_shingles.sort()
        text_ids = lengths_to_segment_ids(counts)
        is_first = is_run_start(text_ids, shingles)
        return shingles[is_first], np.searchsorted(
            text_ids[is_first], np.arange(len(texts) + 1)
        )


def _count_words(blocks: Batches) -> Batches:
    counts = np.zeros(_COUNT_BUCKETS, np.int64)
    for block in blocks:
        words = Words.of(block["text"])
        np.add.at(counts, words.hashes() % _COUNT_BUCKETS, words.counts())
    buckets = np.flatnonzero(counts)
    yield pa.record_batch({"cell": buckets, "count": counts[buckets]})
