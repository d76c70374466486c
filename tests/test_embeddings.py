"""Test item embeddings against a NumPy reference implementation and check their shuffles."""

import re

import numpy as np
import pytest

from shelfgraph.learning.embeddings import DIMENSIONS, compute_item_embeddings
from shelfgraph.operators import skew

NODE_COUNT = 20


@pytest.fixture
def wheel(spark):
    """Build a graph with hub 0 linked to a chain of all other nodes but the last. Four are items."""
    vertices_df = spark.range(NODE_COUNT).selectExpr(
        "string(id) AS vertex_id",
        f"if(id < 3 OR id = {NODE_COUNT - 1}, 'Item', 'Customer') AS label",
    )
    edges_expr = "stack(2, '0', string(id), string(id), string(id - 1)) AS (src, dst)"
    return vertices_df, spark.range(1, NODE_COUNT - 1).selectExpr(edges_expr)


def _normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("steps", [0, 3])
def test_neighbor_aggregation_matches_numpy_for_hubs_and_non_hubs(
    wheel, monkeypatch, steps
):
    monkeypatch.setattr(skew, "HOT_ROWS", 5)
    vertices_df, edges_df = wheel
    adjacency = np.eye(NODE_COUNT)
    for src, dst in edges_df.collect():
        adjacency[int(src), int(dst)] = adjacency[int(dst), int(src)] = 1
    hashes = np.array(vertices_df.selectExpr("xxhash64(vertex_id)").collect())
    vectors = (hashes >> np.arange(DIMENSIONS) & 1) - 0.5
    for _ in range(steps):
        vectors = adjacency @ (
            _normalize_vectors(vectors) / np.sqrt(adjacency.sum(axis=1, keepdims=True))
        )

    rows = compute_item_embeddings(vertices_df, edges_df, steps).collect()
    assert sorted(int(row.item_id) for row in rows) == [0, 1, 2, NODE_COUNT - 1]
    for item_id, neighbor_count, embedding in rows:
        assert neighbor_count == adjacency[int(item_id)].sum() - 1
        assert embedding == pytest.approx(
            _normalize_vectors(vectors)[int(item_id)], abs=1e-6
        )


def test_partial_vector_sums_are_not_shuffled_without_hubs(wheel, written_plans):
    compute_item_embeddings(*wheel, steps=2)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", "".join(written_plans))
    assert max(columns.count("sum#") for columns in shuffle_inputs) < DIMENSIONS
