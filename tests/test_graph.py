"""Test catalog validation, commit semantics and compaction of the graph tables."""

import pytest

from shelfgraph import labels as L
from shelfgraph.catalog import Catalog, CatalogViolation, declare_edge, declare_vertex
from shelfgraph.files import Manifest
from shelfgraph.functions.versions import numbered_version
from shelfgraph.loading import Loader, LoadOptions
from shelfgraph.plans import maintenance
from shelfgraph.plans.inputs import read_records_by_topic
from shelfgraph.sinks import change_log
from shelfgraph.sinks.change_log import ChangeLog, BatchKey
from shelfgraph.sinks.graph import Graph
from shelfgraph.sinks.metrics import RunMetrics
from tests.support import model
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.dataset import Dataset


@pytest.fixture
def graph(spark, tmp_path) -> Graph:
    return Graph.open_or_create(spark, str(tmp_path / "graph"))


def _create_df(spark, columns: str, values: str):
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({columns})")


def _create_versioned_tea_df(
    spark, version: int, title: str = "NULL", price: str = "NULL"
):
    values = f"('Item:tea', 'Item', string({title}), double({price}))"
    df = _create_df(spark, "vertex_id, label, title, price", values)
    return df.select("*", numbered_version(str(version)))


@pytest.mark.parametrize(
    "kind, columns, values",
    [
        (L.VERTEX, "vertex_id, label", "('Item:a', 'Item'), ('Seller:a', 'Seller')"),
        (L.VERTEX, "vertex_id, label", "('Item:a', 'Item'), (NULL, 'Item')"),
        (L.VERTEX, "vertex_id, label", "('Item:a', 'Item'), ('Item:b', NULL)"),
        (L.VERTEX, "vertex_id, label, colour", "('Item:a', 'Item', 'red')"),
        (L.VERTEX, "vertex_id, label, price", "('a', 'Item', 1), ('b', 'Customer', 2)"),
        (L.EDGE, "label, src, dst", "('reviewed', 'Item:a', 'Item:b')"),
        (L.EDGE, "label, src, dst, rating", "('also_bought', 'Item:a', 'Item:b', 3)"),
    ],
)
def test_catalog_violation_rejects_entire_write(spark, graph, kind, columns, values):
    with pytest.raises(CatalogViolation, match="the catalog refuses"):
        graph.upsert(
            kind, _create_df(spark, columns, values).select("*", numbered_version("1"))
        )
    assert graph.elements().isEmpty()


def test_graph_persists_custom_catalog(spark, tmp_path):
    entries = (
        *declare_vertex("Shop", {"floors": "Int"}),
        *declare_edge("near/by", "Shop", "Shop"),
    )
    Graph.create(spark, str(tmp_path), Catalog(entries))
    graph = Graph.open(spark, str(tmp_path))
    assert graph.vertices().schema.toDDL() == "vertex_id STRING,label STRING,floors INT"

    graph.upsert(
        L.EDGE, _create_df(spark, "label, src, dst", "('near/by', 'Shop:a', 'Shop:b')")
    )
    assert_same_rows(graph.edges("near/by"), [("near/by", "Shop:a", "Shop:b")])
    graph.compact()
    assert_same_rows(graph.edges(), [("near/by", "Shop:a", "Shop:b")])
    with pytest.raises(CatalogViolation):
        graph.upsert(
            L.VERTEX, _create_df(spark, "vertex_id, label", "('Item:a', 'Item')")
        )


def test_opening_missing_graph_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Graph.open(spark, str(tmp_path))


def test_late_arriving_update_merges_in_version_order_after_compaction(spark, graph):
    graph.upsert(L.VERTEX, _create_versioned_tea_df(spark, 1, "'first'", "1"))
    graph.upsert(L.VERTEX, _create_versioned_tea_df(spark, 3, price="3"))
    graph.compact()
    graph.upsert(L.VERTEX, _create_versioned_tea_df(spark, 2, "'second'", "2"))
    assert_same_rows(graph.vertices().select("title", "price"), [("second", 3.0)])


def test_writes_are_idempotent_and_visible_only_after_commit(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path / "with space, comma"), "id bigint")
    duplicate = log.stage(spark.range(2))
    accepted = log.stage(spark.range(3))
    assert log.read().isEmpty()
    assert (
        accepted.commit(BatchKey("batch"))
        == duplicate.commit(BatchKey("batch"))
        == accepted.write_id
    )
    log.write(spark.range(4), BatchKey("batch"))
    assert_same_rows(log.read().select("id"), [(0,), (1,), (2,)])


def test_interleaved_manifest_writers_do_not_lose_updates(spark, tmp_path):
    writers = [Manifest(spark, str(tmp_path), []) for _ in range(2)]
    for i in range(21):
        writers[i % 3 == 0].update(lambda entries: [*entries, len(entries)])
        assert Manifest(spark, str(tmp_path)).read() == list(range(i + 1))


def test_incremental_compaction_limits_part_count_and_preserves_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "PARTS_PER_COMPACTION", 2)
    log = ChangeLog(spark, str(tmp_path), "id bigint")
    part_counts = []
    for batch_id in range(7):
        log.write(
            spark.range(batch_id, batch_id + 1, 1, 1), BatchKey("stream", (batch_id,))
        )
        log.tidy(lambda df: df)
        part_counts.append(len(log.writes()))
    assert part_counts == [1] * 7

    reopened = ChangeLog(spark, str(tmp_path), "id bigint")
    reopened.write(spark.range(1), BatchKey("stream", (0,)))
    assert_same_rows(reopened.read().select("id"), [(i,) for i in range(7)])
    active_files = reopened.read().inputFiles()
    assert len(reopened.superseded_folders()) == 12
    assert not any(
        folder in file
        for folder in reopened.superseded_folders()
        for file in active_files
    )


def test_incremental_compaction_runs_one_job_and_skips_large_compacted_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "PARTS_PER_COMPACTION", 2)
    log = ChangeLog(spark, str(tmp_path), "id bigint")

    def write_and_compact(batch_id: int) -> list[int]:
        compacted_row_counts = []
        log.write(
            spark.range(batch_id, batch_id + 1, 1, 1), BatchKey("stream", (batch_id,))
        )
        log.tidy(lambda df: compacted_row_counts.append(df.count()) or df)
        return compacted_row_counts

    assert [write_and_compact(batch_id) for batch_id in range(4)] == [[], [2], [3], [4]]
    monkeypatch.setattr(change_log, "SMALL_FOLD_BYTES", 1)
    assert [write_and_compact(batch_id) for batch_id in range(4, 7)] == [[5], [], [2]]
    assert_same_rows(log.read().select("id"), [(i,) for i in range(7)])


def test_reload_and_compaction_preserve_query_results_and_counts(
    spark, graph, odd_data
):
    options = LoadOptions(L.ALL_PRODUCT_LABELS)
    Loader(graph, options).load_records(read_records_by_topic(spark, odd_data.dir))
    readers = graph.vertices, graph.edges, graph.receipts
    results_before = [to_sorted_tuples(read()) for read in readers]
    row_count_before = graph.versions(L.EDGE).count()

    with RunMetrics(graph) as metrics:
        Loader(graph, options, metrics).load_records(
            read_records_by_topic(spark, odd_data.dir)
        )
        graph.compact()
    for read, expected in zip(readers, results_before):
        assert_same_rows(read(), expected)
    assert graph.versions(L.EDGE).count() < row_count_before

    graph_size = len(results_before[0]), len(results_before[1])
    counts = (
        metrics.rows()
        .orderBy("row_no")
        .select("vertices_loaded", "edges_loaded")
        .collect()
    )
    assert counts == [graph_size, *[(0, 0)] * 16, graph_size]


def test_snapshot_is_valid_input_for_jobs(spark, graph, odd_data, tmp_path):
    loader = Loader(graph, LoadOptions(stub_reviewed_items=True))
    loader.load_records(read_records_by_topic(spark, odd_data.dir))
    snapshot = Dataset(tmp_path / "snapshot")
    graph.write_snapshot(snapshot.dir)

    loaded = model.loaded_keys(odd_data)
    stubs = {
        model.vertex_key(dst) for _, label, _, dst in loaded if label == "reviewed"
    }
    assert model.stored_keys(snapshot) == loaded | stubs
    edge_ids = [edge["edge_id"] for edge in snapshot.rows("graph_edges")]
    assert len(set(edge_ids)) == len(edge_ids)
    assert maintenance.dangling_edges(spark, snapshot.dir).isEmpty()
    assert maintenance.enforce_catalog(spark, snapshot.dir).isEmpty()
