"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shelfgraph.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from shelfgraph.llm.prefix_tree import PrefixTree
from tests.llm.corpus import (
    make_edge_case_documents,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def reference_classes(rows, width, percent):
    shingles = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingles.append({tuple(words[pos : pos + width]) for pos in starts})
    clusters = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    valid_indices = [
        n for n, (doc_id, _) in enumerate(rows) if shingles[n] and doc_id is not None
    ]
    for a, b in combinations(valid_indices, 2):
        overlap = len(shingles[a] & shingles[b])
        if 100 * overlap >= percent * (len(shingles[a]) + len(shingles[b]) - overlap):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = clusters[a] | clusters[b]
            for n in merged:
                clusters[n] = merged
    return [
        (
            row[0],
            len(shingles[n]),
            min(rows[member][0] for member in clusters[n]),
            degrees[n],
        )
        for n, row in enumerate(rows)
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(9, 10), Fraction(1)])
def test_prefix_tree_matches_brute_force_search(threshold):
    rng = np.random.default_rng(0)
    base_mask = rng.random(200) < 0.5
    sets = [
        np.flatnonzero(base_mask ^ (rng.random(200) < n / 400))[: 200 - n]
        for n in range(120)
    ]
    sets += [sets[0], sets[0][:-1], sets[0][:1], np.array([999])]
    matches = PrefixTree(sets).similar(sets[::2], threshold)
    actual_pairs = {(a, b) for a, similar in matches for b in similar}
    reference_sets = [set(elements) for elements in sets]
    assert actual_pairs == {
        (a, b)
        for a, left in enumerate(reference_sets)
        for b, right in enumerate(reference_sets[::2])
        if len(left & right) >= threshold * len(left | right)
    }


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (1, 50)])
def test_clusters_match_pairwise_comparison(spark, many_blocks, width, percent):
    rng = random.Random(2)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    boundary_texts = [" ".join(f"w{n}" for n in range(size)) for size in (10, 11, 12)]
    rows = make_edge_case_documents() + list(
        enumerate(edit_chain + boundary_texts, start=20_000)
    )
    documents = with_conflicting_columns(table(spark, rows), "prefix", "n_shingles")
    clusters = cluster_near_duplicates(documents, width, percent / 100)
    assert_same_rows(clusters, reference_classes(rows, width, percent))


def test_deduplication_keeps_one_document_per_cluster(spark):
    rng = random.Random(3)
    text = generate_text(rng, 300)
    retained = [
        (2, text),
        (7, generate_text(rng, 300)),
        (8, None),
        (9, None),
        (10, ""),
        (None, text),
    ]
    duplicates = [
        (3, apply_random_edits(rng, text, 2)),
        (4, text.replace("ka", "KA")),
        retained[0],
        retained[1],
        (7, text),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(table(spark, retained + duplicates), "row_key", "row")
    )
    assert_same_rows(deduplicated, [(*row, *["clash"] * 3) for row in retained])


def test_empty_input(spark):
    assert cluster_near_duplicates(table(spark, [])).isEmpty()
