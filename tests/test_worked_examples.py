"""Test jobs on a small synthetic graph against hand-computed results."""

import json

import pytest

from shelfgraph.catalog import PRODUCT_CATALOG
from shelfgraph.plans import insights, loads, maintenance, operations, reads, structure
from tests.support.compare import assert_same_rows
from tests.support.dataset import Dataset

SECOND = 1_000_000
DAY = 86_400 * SECOND

A, B, C, D, MISSING = (f"Item:{key}" for key in "ABCDE")
FOOD = "Category:F"
GIFTS = "Category:G"
ANN = "Customer:a"
BO = "Customer:b"
SHOP = "Shop:s"
IN = "belongs_in_category"
RANK = "has_salesRank"
REVIEWED = "reviewed"
VIEWED = "viewed_with"
ALSO = "also_bought"
WITH = "purchased_with"
AFTER = "bought_after_viewing"

VERTICES = {
    A: {"title": "a", "price": 10.0, "brand": "x", "description": "d", "im_url": "u"},
    B: {"title": "b", "price": 20.0},
    C: {"title": "c", "price": 25.0},
    **{vertex: {} for vertex in (D, FOOD, GIFTS, ANN, SHOP)},
    BO: {"price": 1.0},
    "Question:1": {"answer_type": "Y", "question": "q"},
    "Question:2": {"answer_type": "y"},
}
EDGES = [
    *(
        (IN, *endpoints, {})
        for endpoints in [(A, FOOD), (B, FOOD), (B, GIFTS), (A, FOOD)]
    ),
    *((ALSO, *endpoints, {}) for endpoints in [(A, B), (B, A), (B, C), (A, MISSING)]),
    *((WITH, *endpoints, {}) for endpoints in [(A, B), (C, A)]),
    *((VIEWED, *endpoints, {}) for endpoints in [(B, A), (C, C)]),
    *(
        (RANK, item, FOOD, {"sales_rank": rank})
        for item, rank in [(A, 7), (A, 3), (B, 5)]
    ),
    (REVIEWED, ANN, A, {"rating": 5.0, "reviewed_at": 2 * DAY, "summary": "new"}),
    (
        REVIEWED,
        ANN,
        A,
        {"rating": 1.0, "reviewed_at": DAY, "summary": "old", "review_text": "t"},
    ),
    (REVIEWED, ANN, B, {"rating": 4.0, "reviewed_at": 3 * DAY}),
    (REVIEWED, BO, A, {"rating": 3.0, "reviewed_at": 4 * DAY, "review_text": "t"}),
    (REVIEWED, BO, B, {"rating": 0.0}),
    (REVIEWED, SHOP, C, {"rating": 2.0, "reviewed_at": 5 * DAY}),
]
REQUESTS = [
    {"kind": "price", "min_price": 10.0, "max_price": 20.0},
    {"kind": "price", "min_price": 21.0},
    {"kind": "price", "min_price": 20.0, "max_price": 10.0},
    {"kind": "text", "vertex_id": A, "match_text": "t"},
    {"kind": "period", "vertex_id": A, "from_time": DAY, "to_time": 4 * DAY},
    {"kind": "period", "vertex_id": B},
    {"kind": "neighbors", "vertex_id": A, "edge_label": ALSO, "direction": "both"},
    {"kind": "neighbors", "vertex_id": C, "direction": "out"},
]


def _build_rows(column_names: str, rows: list[tuple], **common_fields) -> list[dict]:
    return [dict(zip(column_names.split(), row)) | common_fields for row in rows]


def _build_edge_rows(edges: list[tuple]) -> list[dict]:
    return [
        {"edge_id": edge_id, "label": label, "src": src, "dst": dst} | properties
        for edge_id, (label, src, dst, properties) in enumerate(edges)
    ]


RECORD_COLUMNS = "partition_id record_offset record_time"
TABLES = {
    "graph_vertices": [
        {"vertex_id": v, "label": v.split(":")[0]} | p for v, p in VERTICES.items()
    ],
    "graph_edges": _build_edge_rows(EDGES),
    "graph_catalog": list(
        map(json.loads, PRODUCT_CATALOG.to_json_lines().splitlines())
    ),
    "read_requests": [
        request | {"request_id": n} for n, request in enumerate(REQUESTS)
    ],
    "metadata_topic": _build_rows(
        RECORD_COLUMNS, [(0, 3, 5)] * 2 + [(0, 4, SECOND), (0, 7, 2)], payload="é"
    ),
    "review_topic": _build_rows(RECORD_COLUMNS, [(1, 0, 20 * SECOND)]),
    "dump_lines": _build_rows(
        "line_id feed line_text",
        [
            (8, "metadata", "x"),
            (6, "reviews", ""),
            (5, "metadata", "x"),
            (9, "other", "y"),
        ],
    ),
    "load_metrics": _build_rows(
        "run_id row_no phase vertices_loaded vertex_seconds edges_loaded edge_seconds "
        "total_seconds",
        [
            (1, 0, "Start", 10, 0.0, 20, 0.0, 0.0),
            (1, 1, "parse", 0, 0.25, 0, 0.0, 1.0),
            *[(1, 2, "load", 3, 2.0, 4, 1.0, 3.0)] * 2,
            (1, 3, "Final", 13, 2.0, 25, 1.0, 4.0),
            (2, 1, "load", 1, 0.5, 0, 0.5, 1.0),
        ],
        ingestion_rate=100,
    ),
}

EXPECTED = {
    loads.dump_publish_to_topics: [
        ("metadata", 0, 0, 5, "x"),
        ("metadata", 0, 1, 8, "x"),
        ("reviews", 0, 0, 6, ""),
    ],
    maintenance.enforce_catalog: [
        ("vertex", BO, "undeclared_property", "price"),
        ("vertex", SHOP, "undeclared_label", "label"),
        ("edge", "20", "wrong_end", "src"),
    ],
    maintenance.dangling_edges: [(7, ALSO, A, MISSING, False, True)],
    maintenance.repair_missing_ends: [(MISSING, "Item", 1)],
    maintenance.graph_element_counts: [
        *(
            ("vertex", False, label, 2, 2)
            for label in ("Category", "Customer", "Question")
        ),
        *(("vertex", *row) for row in [(False, "Item", 4, 4), (False, "Shop", 1, 1)]),
        *(("edge", False, *row) for row in [(IN, 4, 3), (ALSO, 4, 4), (WITH, 2, 2)]),
        *(
            ("edge", False, *row)
            for row in [(VIEWED, 2, 2), (RANK, 3, 2), (REVIEWED, 6, 5)]
        ),
        ("vertex", True, "", 11, 11),
        ("edge", True, "", 21, 18),
    ],
    maintenance.degree_distribution: [
        *(("Item", *row) for row in [(8, 2, 20, 10), (4, 1, 5, 5), (0, 1, 0, 0)]),
        *(("Category", *row) for row in [(4, 1, 4, 4), (1, 1, 1, 1)]),
        ("Customer", 2, 2, 4, 2),
        ("Question", 0, 2, 0, 0),
        ("Shop", 1, 1, 1, 1),
    ],
    operations.metrics_running_times: [
        (1, 1, "parse", 0.25, 0.0, 0.25),
        (1, 2, "load", 2.25, 1.0, 3.25),
        (2, 1, "load", 0.5, 0.5, 1.0),
    ],
    operations.metrics_run_reconciliation: [
        (1, True, 2, 3, 4, 0, 1),
        (2, False, 1, 1, 0, None, None),
    ],
    operations.metrics_throughput_by_rate: [
        (100, "parse", 1, 0, 1.0, 0.0, 1.0, 1.0),
        (100, "load", 2, 8, 4.0, 2.0, 1.0, 3.0),
    ],
    operations.rate_limited_batches: [
        (rate, *row)
        for rate in (100, 10_000)
        for row in [("metadata", 0, 0, 3, 7, 3, 6), ("reviews", 1, 0, 0, 0, 1, 0)]
    ],
    operations.topic_offset_audit: [
        ("metadata", 0, 4, 3, 3, 8, 2, 1, 1),
        ("reviews", 1, 1, 1, 0, 1, 0, 0, 0),
    ],
    operations.topic_idle_streaks: [
        ("metadata", 2 * SECOND, 21 * SECOND, 19),
        ("reviews", 0, 20 * SECOND, 20),
    ],
    operations.idle_stop_points: [
        *((windows, (2 + windows) * SECOND, 3, 1) for windows in (1, 10)),
        *((windows, (21 + windows) * SECOND, 4, 0) for windows in (60, 300, 600)),
    ],
    reads.items_by_price: [
        (A, "a", "x", 10.0, 1),
        (B, "b", None, 20.0, 2),
        (C, "c", None, 25.0, 3),
    ],
    reads.price_range_lookups: [(0, 2, A, 10.0), (1, 1, C, 25.0), (2, 0, None, None)],
    reads.customer_top_reviews: [(ANN, 1, A, 5.0, "new"), (ANN, 2, B, 4.0, None)],
    reads.item_reviews_by_text: [(3, 16, ANN, 1.0, DAY), (3, 18, BO, 3.0, 4 * DAY)],
    reads.item_latest_reviews: [
        (A, 1, BO, 4 * DAY, 3.0, None),
        (A, 2, ANN, 2 * DAY, 5.0, "new"),
        (B, 1, ANN, 3 * DAY, 4.0, None),
        (C, 1, SHOP, 5 * DAY, 2.0, None),
    ],
    reads.item_reviews_in_period: [(4, 1, 5.0, 2 * DAY), (5, 1, 4.0, 3 * DAY)],
    reads.item_rating_histogram: [
        *((*pair, 1, 0.5) for pair in [(A, 5.0), (A, 3.0), (B, 4.0), (B, 0.0)]),
        (C, 2.0, 1, 1.0),
    ],
    reads.questions_by_answer_type: [("Question:1", None, "q", None, None)],
    reads.vertex_neighbors: [
        *((6, direction, ALSO, B, "Item", "b") for direction in ("out", "in")),
        (6, "out", ALSO, MISSING, None, None),
        (7, "out", WITH, A, "Item", "a"),
        (7, "out", VIEWED, C, "Item", "c"),
    ],
    reads.vertex_degrees: [
        *(
            (A, *row)
            for row in [(IN, 1, 0), (ALSO, 2, 1), (WITH, 1, 1), (VIEWED, 0, 1)]
        ),
        *(
            (B, *row)
            for row in [(IN, 2, 0), (ALSO, 2, 1), (WITH, 0, 1), (VIEWED, 1, 0)]
        ),
        *((item, *row) for item in (A, B) for row in [(RANK, 1, 0), (REVIEWED, 0, 2)]),
        *(
            (C, *row)
            for row in [(ALSO, 0, 1), (WITH, 1, 0), (VIEWED, 1, 1), (REVIEWED, 0, 1)]
        ),
        *[
            (MISSING, ALSO, 0, 1),
            (FOOD, IN, 0, 2),
            (FOOD, RANK, 0, 2),
            (GIFTS, IN, 0, 1),
        ],
        *[(ANN, REVIEWED, 2, 0), (BO, REVIEWED, 2, 0), (SHOP, REVIEWED, 1, 0)],
    ],
    reads.export_item_documents: [
        ("A", "a", 10.0, "x", ["F"], [], ["B", "E"], ["B"], []),
        ("B", "b", 20.0, None, ["F", "G"], ["A"], ["A", "C"], [], []),
        ("C", "c", 25.0, None, [], ["C"], [], ["A"], []),
        ("D", None, None, None, [], [], [], [], []),
    ],
    insights.category_scorecard: [
        (FOOD, 2, 15.0, 4, 2, 4.0),
        (GIFTS, 1, 20.0, 2, 2, 4.0),
    ],
    insights.category_best_sellers: [
        (FOOD, 1, A, 3, "a", 10.0),
        (FOOD, 2, B, 5, "b", 20.0),
    ],
    insights.relation_overlap: [
        *((VIEWED, *row) for row in [(VIEWED, 1, 1, 0, 1.0), (ALSO, 1, 1, 1, 0.25)]),
        *((VIEWED, *row) for row in [(WITH, 1, 0, 1, 0.0), (AFTER, 1, 0, 0, 0.0)]),
        *((ALSO, *row) for row in [(VIEWED, 4, 1, 1, 0.25), (ALSO, 4, 4, 2, 1.0)]),
        *((ALSO, *row) for row in [(WITH, 4, 1, 1, 0.2), (AFTER, 4, 0, 0, 0.0)]),
        *((WITH, *row) for row in [(VIEWED, 2, 0, 1, 0.0), (ALSO, 2, 1, 1, 0.2)]),
        *((WITH, *row) for row in [(WITH, 2, 2, 0, 1.0), (AFTER, 2, 0, 0, 0.0)]),
        *((AFTER, other_label, 0, 0, 0, 0.0) for other_label in (VIEWED, ALSO, WITH)),
        (AFTER, AFTER, 0, 0, 0, None),
    ],
    insights.cross_category_purchases: [(FOOD, FOOD, 1, 1.0), (FOOD, GIFTS, 1, 1.0)],
    insights.customer_recommendations: [(ANN, 1, C, 1), (ANN, 2, MISSING, 1)],
    insights.cheaper_alternatives: [(B, 1, A, 10.0, 4.0)],
    structure.item_triangles: [
        (A, 3, 1, 1 / 3),
        *((item, 2, 1, 1.0) for item in (B, C)),
        (MISSING, 1, 0, 0.0),
    ],
    structure.co_reviewed_items: [(A, B, 2, 1.0)],
}


@pytest.fixture(scope="module")
def tiny(tmp_path_factory) -> Dataset:
    return Dataset.write(tmp_path_factory.mktemp("tiny"), TABLES)


def _read_output_lines(output_dir) -> list[str]:
    return "".join(
        file.read_text() for file in sorted(output_dir.glob("part-*"))
    ).splitlines()


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, tiny, job):
    assert_same_rows(job(spark, tiny.dir), EXPECTED[job])


def test_parallel_edges_merge_in_date_then_id_order(spark, tiny):
    compacted_df = maintenance.compact_parallel_edges(spark, tiny.dir)
    expected = [
        (IN, A, FOOD, 0, 2, *[None] * 7),
        (RANK, A, FOOD, 12, 2, *[None] * 6, 3),
        (REVIEWED, ANN, A, 15, 2, 5.0, None, "new", "t", 2 * DAY, None, None),
    ]
    assert_same_rows(compacted_df.filter("copy_count > 1"), expected)
    assert compacted_df.count() == 18


def test_similar_items_require_min_set_size_and_jaccard_similarity(spark, tmp_path):
    adjacency = {A: "12345A", B: "123467", C: "1234C", D: "12389"}
    edges = [
        (ALSO, src, f"Item:{key}", {})
        for src, keys in adjacency.items()
        for key in keys
    ]
    data = Dataset.write(tmp_path, {"graph_edges": _build_edge_rows(edges)})
    assert_same_rows(structure.similar_items(spark, data.dir), [(A, B, 4 / 7)])


def test_exported_json_matches_metadata_schema(spark, tiny, tmp_path):
    reads.export_item_documents(spark, tiny.dir, str(tmp_path))
    documents = {
        doc["asin"]: doc
        for doc in map(json.loads, _read_output_lines(tmp_path / "metadata"))
    }
    expected_related = {"also_bought": ["B", "E"], "bought_together": ["B"]}
    assert sorted(documents) == ["A", "B", "C", "D"]
    assert documents["A"] == {
        **{
            "asin": "A",
            "title": "a",
            "description": "d",
            "imUrl": "u",
            "price": 10,
            "brand": "x",
        },
        "salesRank": {"F": 3},
        "categories": [["F"]],
        "related": {"also_viewed": [], "buy_after_viewing": []} | expected_related,
    }


def test_cumulative_times_are_written_as_sorted_tsv(spark, tiny, strained, tmp_path):
    operations.metrics_running_times(spark, tiny.dir, str(tmp_path))
    expected = [
        "\t".join(map(str, row)) for row in EXPECTED[operations.metrics_running_times]
    ]
    assert _read_output_lines(tmp_path / "running_times") == expected


def test_enforce_catalog_writes_only_valid_elements(spark, tiny, tmp_path):
    maintenance.enforce_catalog(spark, tiny.dir, str(tmp_path))
    valid_vertices = [
        row for row in tiny.rows("graph_vertices") if row["vertex_id"] not in (BO, SHOP)
    ]
    assert_same_rows(Dataset(tmp_path).rows("graph_vertices"), valid_vertices)
    assert_same_rows(
        Dataset(tmp_path).rows("graph_edges"), tiny.rows("graph_edges")[:-1]
    )
