"""Test table upserts against a reference model that applies record versions sequentially."""

import shutil
from collections import Counter, defaultdict

import pytest

from shelfgraph.plans import maintenance, upserts
from shelfgraph.sources.tables import read_edges
from tests.support import model
from tests.support.compare import assert_same_rows
from tests.support.dataset import Dataset


def _get_expected_vertex_outcomes(data, label, properties, versions):
    stored = {
        vertex["vertex_id"]: model.select_fields(vertex, properties)
        for vertex in data.rows("graph_vertices")
        if vertex["label"] == label
    }
    for vertex_id, merged in model.apply_in_order([*stored.items(), *versions]).items():
        outcome = "unchanged" if merged == stored.get(vertex_id) else "updated"
        yield vertex_id, *merged.values(), (
            outcome if vertex_id in stored else "inserted"
        )


def _get_expected_edge_outcomes(data, *labels):
    stored = {
        (e["label"], e["src"], e["dst"]) for e in model.stored_edges(data, *labels)
    }
    incoming = {
        e
        for r in model.valid_records(data, "metadata")
        for e in model.product_edges(r.doc, labels)
    }
    outcomes = {
        "inserted": incoming - stored,
        "matched": incoming & stored,
        "untouched": stored - incoming,
    }
    return [(*edge, outcome) for outcome, edges in outcomes.items() for edge in edges]


def _get_stored_vertex_ids(data):
    return {vertex["vertex_id"] for vertex in data.rows("graph_vertices")}


def test_item_upsert_keeps_latest_value_per_property(spark, data):
    expected = _get_expected_vertex_outcomes(
        data, "Item", model.ITEM_FIELDS, model.item_versions(data)
    )
    assert_same_rows(upserts.upsert_item_vertices(spark, data.dir), expected)


def test_customer_upsert_uses_name_from_latest_review(spark, data):
    expected = _get_expected_vertex_outcomes(
        data, "Customer", ["customer_name"], model.customer_versions(data)
    )
    assert_same_rows(upserts.upsert_customer_vertices(spark, data.dir), expected)


def test_category_upsert_inserts_new_vertices_and_counts_mentions(spark, data):
    stored = {
        v["vertex_id"] for v in data.rows("graph_vertices") if v["label"] == "Category"
    }
    mention_counts = Counter(
        category
        for record in model.valid_records(data, "metadata")
        for _, _, category in model.product_edges(record.doc, ["belongs_in_category"])
    )
    expected = [
        (
            category,
            mention_counts[category],
            "unchanged" if category in stored else "inserted",
        )
        for category in stored | set(mention_counts)
    ]
    assert_same_rows(upserts.upsert_category_vertices(spark, data.dir), expected)


def test_late_arriving_question_does_not_overwrite_newer_version(spark, data):
    stored = _get_stored_vertex_ids(data)
    expected = [
        (k, *v.values(), k not in stored)
        for k, v in model.merged_questions(data).items()
    ]
    assert_same_rows(upserts.upsert_question_vertices(spark, data.dir), expected)


def test_stubs_are_inserted_only_for_unknown_products(spark, data):
    known_ids = _get_stored_vertex_ids(data)
    referrers = defaultdict(set)
    for record in model.valid_records(data, "metadata"):
        known_ids.add(f"Item:{record.doc['asin']}")
        for _, src, dst in model.product_edges(record.doc, model.RELATED_LISTS):
            referrers[dst].add(src)
    expected = [
        (item, len(sources))
        for item, sources in referrers.items()
        if item not in known_ids
    ]
    assert_same_rows(upserts.insert_item_stubs(spark, data.dir), expected)


def test_reviews_merge_into_one_edge_per_customer_and_product(spark, data):
    stored = {(e["src"], e["dst"]) for e in model.stored_edges(data, "reviewed")}
    expected = [
        (*k, *v.values(), k not in stored)
        for k, v in model.merged_reviews(data).items()
    ]
    assert_same_rows(upserts.upsert_reviewed_edges(spark, data.dir), expected)


def test_review_history_stores_each_record_exactly_once(spark, data, tmp_path):
    version_counts, expected = Counter(), []
    for record in model.reviews_by_review_time(data):
        endpoints = model.review_ends(record.doc)
        version_counts[endpoints] += 1
        properties = model.review_properties(record.doc).values()
        expected.append(
            (
                record.partition,
                record.offset,
                *endpoints,
                version_counts[endpoints],
                *properties,
            )
        )
    for _ in ("load", "load again"):
        assert_same_rows(
            upserts.reviewed_multi_edges(spark, data.dir, str(tmp_path)), expected
        )


def test_upserts_category_edges(spark, data):
    expected = [
        row[1:] for row in _get_expected_edge_outcomes(data, "belongs_in_category")
    ]
    assert_same_rows(upserts.upsert_category_edges(spark, data.dir), expected)


def test_upserts_related_edges(spark, data):
    expected = _get_expected_edge_outcomes(data, *model.RELATED_LISTS)
    assert_same_rows(upserts.upsert_related_edges(spark, data.dir), expected)


def test_sales_rank_upsert_reports_previous_rank(spark, data):
    stored = model.apply_in_order(model.stored_ranks(data))
    expected = [
        (
            *endpoints,
            merged["sales_rank"],
            stored.get(endpoints, {}).get("sales_rank"),
            endpoints not in stored,
        )
        for endpoints, merged in model.merged_ranks(data).items()
    ]
    assert_same_rows(upserts.upsert_sales_rank_edges(spark, data.dir), expected)


@pytest.mark.parametrize(
    "job, table, labels",
    [
        (upserts.upsert_item_vertices, "graph_vertices", {"Item"}),
        (upserts.upsert_customer_vertices, "graph_vertices", {"Customer"}),
        (upserts.upsert_category_vertices, "graph_vertices", {"Category"}),
        (upserts.upsert_question_vertices, "graph_vertices", {"Question"}),
        (upserts.insert_item_stubs, "graph_vertices", {"Item"}),
        (
            maintenance.repair_missing_ends,
            "graph_vertices",
            {"Item", "Customer", "Category"},
        ),
        (upserts.upsert_reviewed_edges, "graph_edges", {"reviewed"}),
        (upserts.upsert_category_edges, "graph_edges", {"belongs_in_category"}),
        (upserts.upsert_related_edges, "graph_edges", set(model.RELATED_LISTS)),
        (upserts.upsert_sales_rank_edges, "graph_edges", {"has_salesRank"}),
    ],
)
def test_upsert_preserves_other_labels_and_is_idempotent(
    spark, odd_data, tmp_path, job, table, labels
):
    job(spark, odd_data.dir, str(tmp_path / "first"))
    stored = odd_data.rows(table)
    written = Dataset(tmp_path / "first").rows(table)
    assert_same_rows(
        *([r for r in rows if r["label"] not in labels] for rows in (written, stored))
    )
    ids = [next(iter(row.values())) for row in written]
    assert None not in ids and len(set(ids)) == len(ids)

    merged = odd_data.replacing(tmp_path / "merged", **{table: written})
    job(spark, merged.dir, str(tmp_path / "second"))
    assert_same_rows(Dataset(tmp_path / "second").rows(table), written)


def test_upsert_preserves_unaffected_partitions_and_is_retry_safe(
    spark, odd_data, tmp_path
):
    data_dir = str(tmp_path)
    upserts.upsert_category_edges(spark, odd_data.dir, data_dir)
    shutil.copy(odd_data.folder / "metadata_topic.parquet", data_dir)
    edges = {"split": read_edges(spark, data_dir)}
    for step in ("merge", "retry"):
        upserts.upsert_sales_rank_edges(spark, data_dir, data_dir)
        edges[step] = read_edges(spark, data_dir)
    assert_same_rows(edges["retry"], edges["merge"])
    rewritten_files = set(edges["retry"].inputFiles()) ^ set(
        edges["split"].inputFiles()
    )
    rewritten_partitions = {file.split("/")[-2] for file in rewritten_files}
    assert rewritten_partitions - {"folder=other"} == {"folder=has_salesRank"}


def test_upsert_refuses_to_overwrite_plain_parquet_table(spark, odd_data):
    with pytest.raises(FileExistsError):
        upserts.upsert_item_vertices(spark, odd_data.dir, odd_data.dir)


def test_removes_edges_missing_from_latest_metadata_lists(spark, data, tmp_path):
    latest_lists = {}
    for record in model.valid_records(data, "metadata"):
        doc, related = record.doc, record.doc["related"] or {}
        entries_by_label = {
            label: related.get(name) for label, name in model.RELATED_LISTS.items()
        }
        entries_by_label |= {
            "belongs_in_category": doc["categories"],
            "has_salesRank": doc["salesRank"],
        }
        for label in (
            label for label, entries in entries_by_label.items() if entries is not None
        ):
            listed_keys = set(model.product_edges(doc, [label]))
            latest_lists[label, f"Item:{doc['asin']}"] = record.time, listed_keys
    stale_edges, retained_edges = [], []
    for edge in data.rows("graph_edges"):
        key = edge["label"], edge["src"], edge["dst"]
        listed_at, listed_keys = latest_lists.get(key[:2], (None, {key}))
        if key in listed_keys:
            retained_edges.append(edge)
        else:
            stale_edges.append((edge["edge_id"], *key, listed_at))
    assert_same_rows(
        upserts.retire_stale_edges(spark, data.dir, str(tmp_path)), stale_edges
    )
    assert_same_rows(Dataset(tmp_path).rows("graph_edges"), retained_edges)
    shutil.copy(data.folder / "metadata_topic.parquet", tmp_path)
    assert stale_edges and upserts.retire_stale_edges(spark, str(tmp_path)).isEmpty()


def test_edge_compaction_is_idempotent(spark, odd_data, tmp_path):
    compacted_df = maintenance.compact_parallel_edges(
        spark, odd_data.dir, str(tmp_path)
    )
    recompacted_df = maintenance.compact_parallel_edges(spark, str(tmp_path))
    assert_same_rows(recompacted_df.drop("copy_count"), compacted_df.drop("copy_count"))
    assert (tmp_path / "graph_edges.parquet" / "folder=reviewed").is_dir()
