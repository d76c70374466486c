"""Test that sequence packing places every token exactly once and uses few sequences."""

import os
import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfgraph.llm import tokens
from shelfgraph.llm.cutting_stock import plan_patterns, solve_relaxation
from shelfgraph.llm.packing import pack, place_pieces
from tests.llm.corpus import make_edge_case_documents, table, with_conflicting_columns
from tests.support.compare import assert_same_rows, to_dicts


def tokenizer_file(name="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"]) / name


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 5_000)
    rng = random.Random(0)
    parts = [*"aB'sΣİ9.,\aé \t\n\x0b\x1c\x85\xa0 \x00語😀"]
    parts += ["<|endoftext|>", "'LL", " The "]
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    encoder = tokens.TokenEncoder(tokenizer.to_str())
    for _ in range(6):
        texts = [None, "", *("".join(rng.choices(parts, k=30)) for _ in range(40))]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_lp_relaxation_is_optimal_over_all_patterns():
    lengths = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97]) * 1000
    patterns, pattern_counts = solve_relaxation(lengths, demand, 100)
    assert pattern_counts @ patterns == pytest.approx(demand)
    dual_prices = np.linalg.solve(patterns, np.ones(4))
    feasible_patterns = np.array(
        [p for p in product(range(8), repeat=4) if lengths @ p <= 100]
    )
    assert (feasible_patterns @ dual_prices).max() == pytest.approx(1)


@pytest.mark.parametrize("n_pieces", [1, 40, 100_000])
def test_plan_meets_demand_efficiently_where_greedy_is_suboptimal(n_pieces):
    piece_lengths = 8 * np.random.default_rng(0).integers(50, 138, n_pieces)
    lengths, demand = np.unique(piece_lengths, return_counts=True)
    plan = plan_patterns(lengths, demand, 2048)
    assert (sum(count * pattern for pattern, count in plan) == demand).all()
    assert all(pattern @ lengths <= 2048 for pattern, _ in plan)
    assert sum(count for _, count in plan) <= 1.002 * piece_lengths.sum() / 2048 + 3


def test_sequences_preserve_all_document_tokens(spark, many_blocks):
    rows, seq_len = make_edge_case_documents(), 600
    documents = with_conflicting_columns(table(spark, rows), "length", "class")
    packing = pack(documents, tokenizer_file(), end_id=1, sequence_length=seq_len)
    sequences = to_dicts(packing.sequences(pad_id=258))
    pieces = []
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence["ids"], "<u4").tolist(), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            pieces.append(
                (
                    piece["doc_id"],
                    piece["start"],
                    ids[offset : offset + piece["length"]],
                )
            )
            offset += piece["length"]
        assert offset == sequence["n_tokens"] <= seq_len
        assert ids[offset:] == [258] * (
            0 if offset.bit_count() == 1 else seq_len - offset
        )

    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start, ids[start : start + seq_len])
            for start in range(0, len(ids), seq_len)
        ]
    assert_same_rows(pieces, expected)
    assert sorted(sequence["sequence_id"] for sequence in sequences) == list(
        range(len(sequences))
    )


def test_packs_skewed_lengths_with_little_padding(spark, strained):
    rng = random.Random(0)
    lengths = [700] * 1500 + [
        min(int(rng.lognormvariate(6, 1)) + 1, 2048) for _ in range(3000)
    ]
    schema = "piece_id bigint, doc_id bigint, start bigint, length bigint"
    pieces = table(
        spark, [(n, n, 0, length) for n, length in enumerate(lengths)], schema
    )
    sequence_lengths = Counter()
    for placement in to_dicts(place_pieces(pieces, 2048)):
        sequence_lengths[placement["sequence_id"]] += lengths[placement["piece_id"]]
    assert (
        sequence_lengths.total() == sum(lengths) > 0.99 * 2048 * len(sequence_lengths)
    )
    assert max(sequence_lengths.values()) <= 2048


def test_empty_input(spark):
    assert pack(table(spark, []), tokenizer_file(), end_id=1).sequences().isEmpty()
