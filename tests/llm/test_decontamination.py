"""Test decontamination against a brute-force search over all pairs of positions."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfgraph.llm import decontamination
from shelfgraph.llm.decontamination import (
    find_contamination,
    find_longest_matches,
    remove_contaminated,
)
from shelfgraph.llm.suffix_array import SuffixArray
from tests.llm.corpus import (
    make_edge_case_documents,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_findings(text, items, window=13):
    words = tokenize_words(text)
    hit_positions = set()
    best_matches = {}
    word_positions = defaultdict(list)
    for pos, word in enumerate(words):
        word_positions[word].append(pos)
    for item_id, item in ((item_id, tokenize_words(item)) for item_id, item in items):
        for start, word in enumerate(item):
            for pos in word_positions[word]:
                pairs = [*zip(item[start:], words[pos : pos + len(item)]), (0, 1)]
                length = next(n for n, (a, b) in enumerate(pairs) if a != b)
                if length >= min(window, len(item)):
                    hit_positions.update(range(pos, pos + length))
                    key = None if item_id is None else str(item_id)
                    best_matches[key] = min(
                        best_matches.get(key, (0,)), (-length, pos, start)
                    )
    sorted_keys = sorted(best_matches, key=lambda key: (key is None, key))
    matches = [
        (key, -best_matches[key][0], *best_matches[key][1:]) for key in sorted_keys
    ]
    return (
        len(words),
        len(hit_positions),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        matches,
    )


def make_contaminated_corpus():
    rng = random.Random(1)
    items = [
        (n, generate_text(rng, size))
        for n, size in enumerate([40, 13, 12, 3, 60, 25], start=8)
    ]
    items += [
        (8, generate_text(rng, 20)),
        items[0],
        (None, generate_text(rng, 15)),
        (1, None),
        (2, "?!"),
    ]
    items += [(3, "a " * 20), (4, "One")]
    rows = make_edge_case_documents()
    for n, (_, item) in enumerate(items[:9]):
        variants = [
            item,
            item.replace(" ", ", ").replace("ka", "KA"),
            apply_random_edits(rng, item, 1),
            item[9:],
        ]
        rows += [
            (n, f"{generate_text(rng, rng.choice([0, 30, 700]))} {variant}.")
            for variant in variants
        ]
    return rows, items


def test_suffixes_are_sorted():
    tokens = np.array([*np.random.default_rng(0).integers(0, 2, 300), 2, *[0] * 50, 3])
    expected = sorted(range(len(tokens)), key=lambda pos: tokens[pos:].tolist())
    assert SuffixArray(tokens).order.tolist() == expected


def test_findings_match_brute_force_search(spark, many_blocks):
    rows, items = make_contaminated_corpus()
    documents = with_conflicting_columns(table(spark, rows), "n_hit", "MATCHES")
    benchmark = with_conflicting_columns(
        table(spark, items, BENCHMARK_SCHEMA), "doc_id"
    )
    expected = [(doc_id, *reference_findings(text, items)) for doc_id, text in rows]
    findings = find_contamination(documents, benchmark)
    columns = ["doc_id", "n_words", "n_hit", "contaminated", "matches"]
    assert_same_rows(findings.select(columns), expected)

    clean_rows = [
        (*row, *["clash"] * 3) for row, finding in zip(rows, expected) if not finding[3]
    ]
    assert (
        20 < len(rows) - len(clean_rows) < sum(finding[2] > 0 for finding in expected)
    )
    assert_same_rows(remove_contaminated(documents, benchmark), clean_rows)


def numbered_words(count):
    return " ".join(f"w{n}" for n in range(count))


@pytest.mark.parametrize(
    "sizes_by_file", [[[12, 5]], [[12], [5]], [[40, 13, 20]], [[5, 12]]]
)
def test_finds_items_with_common_prefix_across_batches(
    sizes_by_file, tmp_path, monkeypatch
):
    # Run the search in-process because Spark workers would not see the patched batch size.
    monkeypatch.setattr(decontamination, "_BATCH_ITEMS", 1)
    items, item_files = [], []
    for file_index, sizes in enumerate(sizes_by_file):
        ids = [*map(str, sizes)]
        texts = [*map(numbered_words, sizes)]
        path = tmp_path / f"{file_index}.parquet"
        pq.write_table(pa.table({"item_id": ids, "text": texts}), path)
        items += zip(ids, texts)
        item_files.append(path.as_uri())
    text = numbered_words(200)
    (finding,) = pa.table(
        decontamination._search(item_files, 13, 5, pa.array([text]))
    ).to_pylist()
    matches = [tuple(match.values()) for match in finding.pop("matches")]
    assert (*finding.values(), matches) == reference_findings(text, items)
    assert finding["contaminated"]


def test_removes_contaminated_documents_with_multi_batch_benchmark(spark):
    unrelated = [f"other{n}" for n in range(2 * decontamination._BATCH_ITEMS)]
    # Use enough prefixes that some are searched after their full item, regardless of item order.
    full_items = [numbered_words(12).replace("w", f"d{n}w") for n in range(40)]
    prefixes = [" ".join(item.split()[:5]) for item in full_items]
    benchmark = table(
        spark, list(enumerate([*full_items, *unrelated, *prefixes])), BENCHMARK_SCHEMA
    )
    documents = table(
        spark, [(n, item + " filler" * 188) for n, item in enumerate(full_items)]
    )
    findings = find_contamination(documents, benchmark).select(
        "n_words", "n_hit", "contaminated"
    )
    assert_same_rows(findings, [(200, 12, True)] * len(full_items))
    assert remove_contaminated(documents, benchmark).isEmpty()


def test_finds_longest_match_per_item(spark):
    rows = [(3, "x b c d e"), (2, "x y b c d e"), (1, "a b c")]
    benchmark = table(spark, [(7, "a b c d e")], BENCHMARK_SCHEMA)
    findings = find_contamination(table(spark, rows), benchmark, window=3)
    assert_same_rows(find_longest_matches(findings), [("7", 3, 4, 2, 2, 1)])


def test_empty_tables(spark):
    documents = table(spark, [(1, "a b")])
    benchmark = table(spark, [(1, "a b")], BENCHMARK_SCHEMA)
    assert_same_rows(remove_contaminated(documents, benchmark.limit(0)), [(1, "a b")])
    assert find_contamination(documents.limit(0), benchmark).isEmpty()
