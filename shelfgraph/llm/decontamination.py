"""Detect benchmark contamination with suffix arrays and remove the affected training documents.

Each block of documents is a shard with a word-level suffix array, which is binary searched for
every suffix of every benchmark item. Documents are never shuffled. The benchmark is written to
shared storage and read in batches, so it need not fit in driver or executor memory. Words are
compared exactly rather than by hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm import shared_files
from shelfgraph.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    sort_order,
    is_run_start,
)
from shelfgraph.llm.scratch import ScratchTable
from shelfgraph.llm.suffix_array import SuffixArray
from shelfgraph.llm.tasks import annotate, map_blocks
from shelfgraph.llm.words import ALPHANUMERIC, Words

_BATCH_ITEMS = 2048

_MATCH = pa.schema(
    {
        "item_id": pa.string(),
        **dict.fromkeys(("length", "doc_start", "item_start"), pa.int64()),
    }
)
_FINDINGS = (
    "n_words bigint, n_hit bigint, contaminated boolean, "
    "matches array<struct<item_id: string, length: bigint, doc_start: bigint, item_start: bigint>>"
)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Annotate documents with their ``text`` overlap with benchmark (``item_id``, ``text``) rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
    is at least ``window`` consecutive words of an item, or all of a shorter item. Adds:

    - ``n_words`` and ``n_hit``: the total word count and the number covered by any match.
    - ``contaminated``: whether at least one word, and at least ``min_percent`` percent, matched.
    - ``matches``: for each matched item, its ``item_id`` as a string and the ``length``,
      ``doc_start`` and ``item_start``, in words, of its longest match (the earliest on ties).

    Null and empty texts have no words and never match; long texts are not truncated. Rows are
    evaluated independently, regardless of id. Items with the same id, including null, count as one.
    An empty benchmark flags nothing. Existing columns are kept unless an added one shares the name.
    """
    return annotate(
        documents, _build_search_fn(benchmark, window, min_percent), _FINDINGS
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, leaving all columns unchanged."""
    search = _build_search_fn(benchmark, window, min_percent)
    return map_blocks(
        documents,
        lambda block: block.filter(~search(block["text"])["contaminated"]),
        documents.schema,
    )


def find_longest_matches(findings: DataFrame) -> DataFrame:
    """Return each item's longest match across all shards, given `find_contamination` output.

    Ties are broken by smallest ``doc_id``. ``n_documents`` counts the documents matching the item.
    """
    matches = findings.select("doc_id", F.inline("matches"))
    longest = F.min(
        F.struct(-F.col("length"), "length", "doc_id", "doc_start", "item_start")
    )
    per_item = matches.groupBy("item_id").agg(
        longest.alias("best"), F.count("*").alias("n_documents")
    )
    return per_item.select(
        "item_id",
        "n_documents",
        "best.length",
        "best.doc_id",
        "best.doc_start",
        "best.item_start",
    )


def _build_search_fn(benchmark: DataFrame, window: int, min_percent: float):
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(F.col("item_id").cast("string"), "text").hint("rebalance")
    return partial(_search, ScratchTable(items).rows.inputFiles(), window, min_percent)


def _read_item_batches(item_files: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for uri in item_files:
        with shared_files.open_file(uri) as source:
            yield from pq.ParquetFile(source).iter_batches(
                _BATCH_ITEMS, use_threads=False
            )


def _search(
    item_files: Sequence[str], window: int, min_percent: float, texts: pa.Array
) -> dict:
    shard = _Shard(texts)
    for items in _read_item_batches(item_files):
        shard.search(items, window)
    n_words = shard.words.lengths
    n_hit = shard.hit_counts()
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * n_words)
    return dict(
        n_words=n_words,
        n_hit=n_hit,
        contaminated=is_contaminated,
        matches=shard.matches(),
    )


class _Shard:
    """A block of documents with its suffix array and accumulated matches."""

    def __init__(self, texts: pa.Array):
        self.words = Words.of(texts, ALPHANUMERIC)
        sentinels = len(self.words.distinct) + np.arange(len(texts))
        tokens, self._offsets = self.words.terminated(sentinels)
        self._suffixes = SuffixArray(tokens)
        self._match_ends = np.zeros(len(tokens), np.int64)
        self._found = [_MATCH.empty_table()]
        self._found_in = [np.empty(0, np.int64)]

    def search(self, items: pa.RecordBatch, window: int) -> None:
        """Record matched words and the first match of each length per (document, item) pair."""
        item_words = Words.of(items["text"], ALPHANUMERIC)
        shard_to_item = (
            pc.index_in(self.words.distinct, item_words.distinct)
            .fill_null(-1)
            .to_numpy()
        )
        item_to_shard = np.full(len(item_words.distinct) + 1, -1)
        item_to_shard[shard_to_item[shard_to_item >= 0]] = np.flatnonzero(
            shard_to_item >= 0
        )
        item_tokens, item_offsets = item_words.terminated(-1)
        item_by_pos = lengths_to_segment_ids(item_words.lengths + 1)
        min_lengths = np.minimum(item_words.lengths, window)[item_by_pos]
        for length, query_pos, shard_pos in self._suffixes.matches(
            item_to_shard[item_tokens], min_lengths
        ):
            np.maximum.at(self._match_ends, shard_pos, shard_pos + length)
            doc_idx = np.searchsorted(self._offsets, shard_pos, "right") - 1
            item_idx = item_by_pos[query_pos]
            first = _argmin_per_pair(doc_idx, item_idx, shard_pos, query_pos)
            columns = [
                items["item_id"].take(item_idx[first]),
                np.full(len(first), length),
                (shard_pos - self._offsets[doc_idx])[first],
                (query_pos - item_offsets[item_idx])[first],
            ]
            self._found.append(pa.table(columns, schema=_MATCH))
            self._found_in.append(doc_idx[first])

    def hit_counts(self) -> np.ndarray:
        """Count the words covered by a match in each document."""
        is_hit = np.maximum.accumulate(self._match_ends) > np.arange(
            len(self._match_ends)
        )
        return np.add.reduceat(is_hit, self._offsets[:-1], dtype=np.int64)

    def matches(self) -> pa.Array:
        """Return a list for each document with the longest match per benchmark item."""
        all_matches = pa.concat_tables(self._found)
        doc_idx = np.concatenate(self._found_in)
        item_idx = pc.rank(
            all_matches["item_id"].combine_chunks(), tiebreaker="dense"
        ).to_numpy()
        length, doc_start, item_start = (
            all_matches[name].to_numpy() for name in _MATCH.names[1:]
        )
        longest = _argmin_per_pair(
            doc_idx, item_idx, length.max(initial=0) - length, doc_start, item_start
        )
        offsets = lengths_to_offsets(
            np.bincount(doc_idx[longest], minlength=len(self._offsets) - 1)
        )
        columns = [
            column.combine_chunks().take(longest) for column in all_matches.columns
        ]
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, _MATCH.names)
        )


def _argmin_per_pair(
    doc_idx: np.ndarray, item_idx: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    order = sort_order(doc_idx, item_idx, *sort_keys)
    return order[is_run_start(doc_idx[order], item_idx[order])]
