"""Test the array helpers, word tokenization and message encoding against pure Python."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfgraph.llm.arrays import Groups, count_by_key, merge_spans, sort_order
from shelfgraph.llm.parcels import Inbox, build_messages
from shelfgraph.llm.tasks import iter_text_blocks
from shelfgraph.llm.words import ALPHANUMERIC, NON_SPACE, Words

fast_settings = settings(max_examples=60, deadline=None, database=None)
numbers = st.one_of(st.integers(0, 3), st.integers(0, 2**63 - 1))
texts = st.lists(
    st.none() | st.text("aB É,\n\x00語", max_size=12), min_size=1, max_size=8
)


@fast_settings
@given(st.lists(st.tuples(numbers, numbers)))
def test_rows_are_sorted_stably_and_grouped(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert sort_order(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )
    groups = Groups(*columns)
    assert list(zip(*groups.keys)) == sorted(set(rows))
    assert groups.over(np.add, np.ones(len(rows))).tolist() == [
        rows.count(row) for row in rows
    ]


@fast_settings
@given(st.lists(st.tuples(numbers, numbers, numbers)))
def test_count_by_key_returns_counts_in_key_order(rows):
    keys, counts = count_by_key(*np.array(rows, np.int64).reshape(-1, 3).T)
    assert list(zip(zip(*keys), counts)) == sorted(Counter(rows).items())


def test_count_by_key_skips_argsort_when_keys_fit_in_int64(monkeypatch):
    monkeypatch.delattr("shelfgraph.llm.arrays.sort_order")
    max_key = 2**21 - 1
    keys, counts = count_by_key(
        *np.array(
            [(max_key, max_key, max_key), (0, max_key, 1), (max_key, max_key, max_key)]
        ).T
    )
    assert list(zip(*keys, counts)) == [
        (0, max_key, 1, 1),
        (max_key, max_key, max_key, 2),
    ]


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9))))
def test_merge_spans_preserves_coverage_and_merges_adjacent_spans(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    merged = list(zip(*merge_spans(starts, starts + lengths)))
    covered = {pos for start, length in spans for pos in range(start, start + length)}
    assert [pos for span in merged for pos in range(*span)] == sorted(covered)
    assert not any(end in covered for _, end in merged)


@fast_settings
@given(texts)
def test_word_tokenization_matches_regex(values):
    column = pa.array(["cut off", *values], pa.string())[1:]
    for char_class, pattern in (
        (NON_SPACE, rb"\S+"),
        (ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+"),
    ):
        words = Words.of(column, char_class)
        actual = np.split(
            words.distinct.take(words.codes).to_numpy(False), words.offsets[1:-1]
        )
        expected = [
            re.findall(pattern, (text or "").encode().lower()) for text in values
        ]
        assert [list(doc_words) for doc_words in actual] == expected


@fast_settings
@given(texts, st.integers(1, 30))
def test_text_blocks_contain_each_row_exactly_once(values, block_bytes):
    batch = pa.record_batch({"text": pa.array(values, pa.string())})
    blocks = list(iter_text_blocks([batch.slice(0, 0), batch], block_bytes))
    assert [text for block in blocks for text in block["text"].to_pylist()] == values


def test_messages_of_varying_size_round_trip_int64_values():
    rng = np.random.default_rng(0)
    targets = np.minimum(rng.geometric(0.4, 3000), 12)
    columns = np.array(
        [np.arange(3000), rng.integers(-(2**63), 2**63, 3000), np.full(3000, -7)]
    )
    messages = pa.Table.from_batches([build_messages("some", 5, targets, columns)])
    assert 0 < messages["packed"].null_count < len(messages)
    for row in range(len(messages)):
        inbox = Inbox(messages.slice(row, 1))
        assert (inbox.records("some", 3) == columns[:, targets == inbox.address]).all()
        assert inbox.records("others", 2).shape == (2, 0)
