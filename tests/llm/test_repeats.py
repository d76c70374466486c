"""Test substring deduplication against a reference implementation that indexes every substring."""

import random
import re

import pytest

from shelfgraph.llm.repeats import find_repeats, remove_repeats
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def reference_repeats(rows, length):
    ranked_docs = [
        (float("inf") if n is None else n, (text or "").encode()) for n, text in rows
    ]
    first_seen_rank = {}
    for rank, data in sorted(ranked_docs):
        for offset in range(len(data) - length + 1):
            first_seen_rank.setdefault(data[offset : offset + length], rank)
    for (doc_id, _), (rank, data) in zip(rows, ranked_docs):
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if first_seen_rank[data[offset : offset + length]] < rank:
                duplicate_mask[offset : offset + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), sum(duplicate_mask), spans, retained_bytes


def actual_repeats(documents_df, length):
    repeats_df = find_repeats(documents_df, length)
    return repeats_df.select("doc_id", "n_bytes", "n_removed", "removed", "kept")


def test_edge_cases_in_single_block(spark):
    rows = make_edge_case_documents(1)
    assert_same_rows(
        actual_repeats(table(spark, rows).coalesce(1), 50), reference_repeats(rows, 50)
    )


def test_edge_cases_across_multiple_blocks(spark, many_blocks):
    rows = make_edge_case_documents()
    documents_df = with_conflicting_columns(
        table(spark, rows), "kept", "target", "N_BYTES"
    )
    assert_same_rows(actual_repeats(documents_df, 50), reference_repeats(rows, 50))


@pytest.mark.parametrize("length", [1, 15])
def test_finds_repeats_in_random_text_from_two_letter_alphabet(
    spark, many_blocks, length
):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(400)]
    assert_same_rows(
        actual_repeats(table(spark, rows), length), reference_repeats(rows, length)
    )


def test_finds_shared_boilerplate_in_different_contexts(spark, many_blocks):
    rng = random.Random(0)
    boilerplate = "the same made-up notice, all rights reserved"
    rows = [
        (n, f"{generate_text(rng, 5)} {boilerplate} {generate_text(rng, 5)}")
        for n in range(600)
    ]
    assert_same_rows(
        actual_repeats(table(spark, rows), 50), reference_repeats(rows, 50)
    )


def test_removal_respects_character_boundaries_and_drops_emptied_documents(spark):
    shared_text = "0123456789" * 5
    rows = [
        (1, f"é{shared_text}é"),
        (2, f"aũ{shared_text}èb"),
        (3, f" {shared_text}\n"),
        (4, None),
        (5, " "),
    ]
    deduplicated_df = remove_repeats(
        with_conflicting_columns(table(spark, rows), "kept")
    )
    expected = [rows[0], (2, "ab"), *rows[3:]]
    assert_same_rows(deduplicated_df, [(*row, "clash", "clash") for row in expected])


def test_handles_empty_input_and_null_text(spark):
    assert find_repeats(table(spark, [])).isEmpty()
    assert_same_rows(
        actual_repeats(table(spark, [(1, None)]), 50), [(1, 0, 0, [], b"")]
    )
