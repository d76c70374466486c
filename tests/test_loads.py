"""Test end-to-end loads against a reference graph built from the source documents."""

from collections import Counter, defaultdict

import pytest

from shelfgraph.plans import loads, reads
from shelfgraph.sinks.graph import Graph
from tests.support import model
from tests.support.compare import assert_same_rows, to_dicts
from tests.support.dataset import write_rows


def _graph(spark, output_dir) -> Graph:
    return Graph.open(spark, str(output_dir / "graph"))


def _with_stored_labels(data, keys):
    """Return the loaded element keys, preserving the label of any vertex already stored."""
    stored = {key[2]: key for key in model.stored_keys(data) if key[0] == "vertex"}
    return {stored.get(key[2], key) if key[0] == "vertex" else key for key in keys}


def _count_by_label(*key_sets):
    counts = [Counter(key[:2] for key in keys) for keys in key_sets]
    return [
        (*label, *(count[label] for count in counts)) for label in set().union(*counts)
    ]


def _size(keys):
    counts_by_kind = Counter(key[0] for key in keys)
    return counts_by_kind["vertex"], counts_by_kind["edge"]


def _assert_reviews_merged(graph, data):
    reviews_df = graph.edges("reviewed").select("src", "dst", *model.REVIEW_PROPERTIES)
    assert_same_rows(
        reviews_df, [(*k, *v.values()) for k, v in model.merged_reviews(data).items()]
    )


def test_streaming_both_topics_builds_graph_and_metrics(spark, data, tmp_path, capsys):
    expected = model.loaded_keys(data)
    assert_same_rows(loads.stream_graph_load(spark, data.dir, str(tmp_path)), expected)

    graph = _graph(spark, tmp_path)
    invalid = [r for r in model.records(data) if r.reason]
    quarantined = [
        (r.topic, None, r.partition, r.offset, r.reason, r.payload) for r in invalid
    ]
    assert_same_rows(graph.quarantine(), quarantined)

    start, *steps, final = rows = to_dicts(graph.metrics().orderBy("row_no"))
    assert (start["phase"], start["vertices_loaded"], start["edges_loaded"]) == (
        "Start",
        0,
        0,
    )
    assert (final["phase"], final["vertices_loaded"], final["edges_loaded"]) == (
        "Final",
        *_size(expected),
    )
    for column in (
        "vertices_loaded",
        "edges_loaded",
        "vertex_seconds",
        "total_seconds",
    ):
        assert sum(step[column] for step in steps) == pytest.approx(final[column])
    printed = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert printed == [[str(value) for value in list(row.values())[2:]] for row in rows]


def test_streaming_products_loads_properties_and_edges(spark, data):
    keys = model.loaded_keys(data, "metadata")
    out_degree, in_degree = (
        Counter(k[i] for k in keys if k[0] == "edge") for i in (2, 3)
    )
    items = model.apply_in_order(model.item_versions(data))
    stub = dict.fromkeys(model.ITEM_FIELDS)
    expected = [
        (
            vertex,
            label,
            *items.get(vertex, stub).values(),
            out_degree[vertex],
            in_degree[vertex],
        )
        for kind, label, vertex, _ in keys
        if kind == "vertex"
    ]
    assert_same_rows(loads.stream_metadata_load(spark, data.dir), expected)


def test_streaming_reviews_loads_edges_and_customer_names(spark, data):
    customers = model.apply_in_order(model.customer_versions(data))
    edges = {
        model.review_ends(record.doc) for record in model.valid_records(data, "reviews")
    }
    expected = [(src, dst, customers[src]["customer_name"]) for src, dst in edges]
    assert_same_rows(loads.stream_review_load(spark, data.dir), expected)


def test_resumed_load_processes_each_record_exactly_once(spark, data, tmp_path):
    partitions = defaultdict(list)
    for record in model.records(data):
        partitions[record.topic, record.partition].append(record)
    expected = []
    for partition, records in partitions.items():
        invalid_count = sum(record.doc is None for record in records)
        expected.append(
            (
                *partition,
                len(records) - invalid_count,
                invalid_count,
                max(r.offset for r in records),
            )
        )
    assert_same_rows(
        loads.stream_restart_resume(spark, data.dir, str(tmp_path)), expected
    )

    graph = _graph(spark, tmp_path)
    assert_same_rows(graph.elements(), model.loaded_keys(data))
    first_run, resumed_run = (
        graph.metrics().filter("phase = 'Final'").orderBy("run_id").collect()
    )
    assert 0 < first_run.edges_loaded < resumed_run.edges_loaded


def test_replay_is_idempotent(spark, data, tmp_path):
    keys_before = model.stored_keys(data)
    keys_after = keys_before | _with_stored_labels(data, model.loaded_keys(data))
    result_df = loads.stream_replay_load(spark, data.dir, str(tmp_path))
    assert_same_rows(result_df, _count_by_label(keys_before, keys_after, keys_after))
    _assert_reviews_merged(_graph(spark, tmp_path), data)


def _get_load_steps(records):
    """Return the step number, phase, topic and elements for each load step."""
    products = [r.doc for r in records if r.doc and r.topic == "metadata"]
    reviews = {
        model.review_ends(r.doc) for r in records if r.doc and r.topic == "reviews"
    }
    steps = [
        ("Item vertex loading", "metadata", {f"Item:{doc['asin']}" for doc in products})
    ]
    for label in model.CORE_LABELS:
        edges = {edge for doc in products for edge in model.product_edges(doc, [label])}
        name = "Category" if label == "belongs_in_category" else label
        steps.append(
            (f"{name} vertex loading", "metadata", {dst for _, _, dst in edges})
        )
        steps.append((f"{label} edge loading", "metadata", edges))
    steps.append(("Customer vertex loading", "reviews", {src for src, _ in reviews}))
    steps.append(
        (
            "reviewed edge loading",
            "reviews",
            {("reviewed", *endpoints) for endpoints in reviews},
        )
    )
    return [(step_no, *step) for step_no, step in enumerate(steps, start=1)]


def test_batch_report_covers_all_records(spark, data):
    partitions = defaultdict(list)
    for record in model.records(data):
        partitions[record.topic, record.partition].append(record.offset)
    expected = [
        (*key, min(offsets), max(offsets), len(offsets), max(offsets), 0)
        for key, offsets in partitions.items()
    ]
    report_df = loads.live_broker_load(spark, data.dir).filter("batch_seconds > 0")
    assert_same_rows(report_df.drop("loaded_at", "batch_seconds"), expected)


def test_backlog_drain_reports_each_batch_and_step(spark, data):
    records = model.records(data)
    positions = Counter()
    batches = defaultdict(list)
    rate = max(Counter((r.topic, r.partition) for r in records).values()) * 2 // 5
    for record in sorted(records, key=lambda record: record.offset):
        batches[positions[record.topic, record.partition] // rate].append(record)
        positions[record.topic, record.partition] += 1
    expected, loaded_elements = [], set()
    for batch_no, batch in sorted(batches.items()):
        for step_no, phase, topic, elements in _get_load_steps(batch):
            if partition_ids := [
                record.partition for record in batch if record.topic == topic
            ]:
                new_count = len(elements - loaded_elements)
                added = (new_count, 0) if "vertex" in phase else (0, new_count)
                expected.append(
                    (
                        batch_no,
                        step_no,
                        phase,
                        rate,
                        len(partition_ids),
                        len(set(partition_ids)),
                        *added,
                    )
                )
                loaded_elements |= elements
    result_df = loads.stream_backlog_drain(spark, data.dir, max_rate=rate).filter(
        "total_seconds > 0"
    )
    assert_same_rows(result_df.drop("total_seconds"), expected)


def _with_properties(df, keys, *property_maps):
    """Yield each key with its properties for the columns of ``df``, by vertex ID or edge key."""
    properties_by_key = {
        key: values for mapping in property_maps for key, values in mapping.items()
    }
    for key in keys:
        properties = properties_by_key.get(
            key[2] if key[0] == "vertex" else key[1:], {}
        )
        yield *key, *map(properties.get, df.columns[4:])


def test_stream_applies_updates_on_top_of_backfill(spark, data, tmp_path):
    dump_rows = defaultdict(list)
    for line in data.rows("dump_lines"):
        position = {
            "partition_id": -1,
            "record_offset": line["line_id"],
            "record_time": -(2**55),
        }
        dump_rows[model.TOPIC_TABLES.get(line["feed"])].append(
            position | {"payload": line["line_text"]}
        )
    dumps = data.replacing(
        tmp_path / "dumps", **{t: dump_rows[t] for t in model.TOPIC_TABLES.values()}
    )
    combined_tables = {
        t: dump_rows[t] + data.rows(t) for t in model.TOPIC_TABLES.values()
    }
    combined = data.replacing(tmp_path / "both", **combined_tables, graph_edges=[])
    result_df = loads.backfill_then_stream(spark, data.dir, str(tmp_path)).cache()
    vertices = model.apply_in_order(
        model.item_versions(combined) + model.customer_versions(combined)
    )
    reviews = {
        ("reviewed", *endpoints): values
        for endpoints, values in model.merged_reviews(combined).items()
    }
    keys = model.loaded_keys(combined)
    elements_df = result_df.drop("is_new")
    assert_same_rows(
        elements_df, _with_properties(elements_df, keys, vertices, reviews)
    )
    new_keys_df = result_df.filter("is_new").select(result_df.columns[:4])
    assert_same_rows(new_keys_df, keys - model.loaded_keys(dumps))
    result_df.unpersist()

    writes = _graph(spark, tmp_path).logs["edge"].writes()
    loads.backfill_then_stream(spark, data.dir, str(tmp_path))
    assert _graph(spark, tmp_path).logs["edge"].writes() == writes


def test_snapshot_contains_all_elements_and_properties(spark, data):
    result_df = loads.graph_snapshot_tables(spark, data.dir)
    stored = [(vertex["vertex_id"], vertex) for vertex in data.rows("graph_vertices")]
    streamed = model.item_versions(data) + model.customer_versions(data)
    vertices = model.apply_in_order(stored + streamed)
    sorted_edges = sorted(
        data.rows("graph_edges"),
        key=lambda e: (model.nulls_first_key(e["reviewed_at"]), e["edge_id"]),
    )
    edges = model.apply_in_order(
        ((e["label"], e["src"], e["dst"]), e) for e in sorted_edges
    )
    for endpoints, values in model.merged_reviews(data).items():
        edges.setdefault(("reviewed", *endpoints), {}).update(values)
    keys = model.stored_keys(data) | _with_stored_labels(data, model.loaded_keys(data))
    assert_same_rows(result_df, _with_properties(result_df, keys, vertices, edges))


def test_snapshot_is_queryable_and_overwritten_on_rerun(spark, tmp_path):
    for table in ("graph_vertices", "graph_edges", "review_topic"):
        write_rows(tmp_path / f"{table}.parquet", table, [])
    for price in (12, 15):
        # Synthetic product whose price changes between snapshots.
        payload = f'{{"asin": "tea", "price": {price}}}'
        record = {
            "partition_id": 0,
            "record_offset": price,
            "record_time": 0,
            "payload": payload,
        }
        path = tmp_path / "metadata_topic.parquet" / f"{price}.parquet"
        write_rows(path, "metadata_topic", [record])
        loads.graph_snapshot_tables(spark, str(tmp_path), str(tmp_path / "out"))
        items_df = reads.items_by_price(spark, str(tmp_path / "out"))
        assert_same_rows(
            items_df.select("vertex_id", "price"), [("Item:tea", float(price))]
        )


def test_step_metrics_count_only_new_elements(spark, data):
    def count_by_kind(elements):
        vertex_count = sum(isinstance(element, str) for element in elements)
        return vertex_count, len(elements) - vertex_count

    loaded_elements = {
        key[2] if key[0] == "vertex" else key[1:] for key in model.stored_keys(data)
    }
    expected = [("Start", *count_by_kind(loaded_elements))]
    for _, phase, _, elements in _get_load_steps(model.records(data)):
        expected.append((phase, *count_by_kind(elements - loaded_elements)))
        loaded_elements |= elements
    expected.append(("Final", *count_by_kind(loaded_elements)))

    rows = loads.load_phase_metrics(spark, data.dir).orderBy("step_no").collect()
    assert [
        (row.phase, row.vertices_loaded, row.edges_loaded) for row in rows
    ] == expected
    assert [(row.step_no, row.ingestion_rate) for row in rows] == [
        (n, 10_000) for n in range(13)
    ]
    for row in rows[:-1]:
        assert (row.vertex_seconds > 0) == ("vertex" in row.phase)
        assert (row.edge_seconds > 0) == ("edge" in row.phase)
    assert all(
        row.total_seconds == row.vertex_seconds + row.edge_seconds for row in rows
    )
    assert rows[-1].edge_seconds == pytest.approx(
        sum(row.edge_seconds for row in rows[:-1])
    )


def test_full_load_writes_every_label_and_property(spark, data, tmp_path):
    deliveries = {
        row["delivery_id"]: row["question_key"] for row in data.rows("question_docs")
    }
    questions = {
        model.vertex_key(f"Question:{k}")
        for k in deliveries.values()
        if model.filled(k)
    }
    incoming = _with_stored_labels(
        data, model.loaded_keys(data, labels=model.ALL_LABELS) | questions
    )
    stored = model.stored_keys(data)
    result_df = loads.full_catalog_load(spark, data.dir, str(tmp_path))
    assert_same_rows(
        result_df,
        _count_by_label(incoming - stored, incoming & stored, stored - incoming),
    )

    graph = _graph(spark, tmp_path)
    assert_same_rows(
        graph.vertices("Question").select("vertex_id", *model.QUESTION_PROPERTIES),
        [
            (key, *values.values())
            for key, values in model.merged_questions(data).items()
        ],
    )
    assert_same_rows(
        graph.edges("has_salesRank").select("src", "dst", "sales_rank"),
        [
            (*endpoints, *rank.values())
            for endpoints, rank in model.merged_ranks(data).items()
        ],
    )
    assert_same_rows(
        graph.quarantine().filter("topic = 'questions'").select("record_offset"),
        [
            (delivery_id,)
            for delivery_id, key in deliveries.items()
            if not model.filled(key)
        ],
    )
    writes = [log.writes() for log in graph.logs.values()]
    loads.full_catalog_load(spark, data.dir, str(tmp_path))
    assert [log.writes() for log in graph.logs.values()] == writes


def test_closed_graph_load_includes_all_labels_repairs_literals_and_stubs_reviewed_items(
    spark, data
):
    expected = set()
    for record in model.records(data):
        if doc := model.read_payload(record.payload, record.topic, python_forms=True)[
            1
        ]:
            expected.update(model.element_keys(record.topic, doc, model.ALL_LABELS))
            expected.add(model.vertex_key(f"Item:{doc['asin']}"))
    assert_same_rows(loads.stream_closed_graph_load(spark, data.dir), expected)


def test_compaction_reduces_rows_and_preserves_elements_and_properties(
    spark, data, tmp_path
):
    result_df = loads.graph_log_compaction(spark, data.dir, str(tmp_path))
    elements = model.stored_keys(data) | _with_stored_labels(
        data, model.loaded_keys(data)
    )
    rows = result_df.collect()
    assert_same_rows(
        [(r.kind, r.label, r.elements) for r in rows], _count_by_label(elements)
    )
    assert all(row.elements <= row.rows_after <= row.rows_before for row in rows)
    (membership_stats,) = (row for row in rows if row.label == "belongs_in_category")
    assert (
        membership_stats.elements
        == membership_stats.rows_after
        < membership_stats.rows_before
    )
    _assert_reviews_merged(_graph(spark, tmp_path), data)


def test_recreating_graph_resets_it_to_empty(spark, odd_data, tmp_path):
    loads.stream_review_load(spark, odd_data.dir, str(tmp_path))
    summary_rows = loads.graph_create_reset(
        spark, odd_data.dir, str(tmp_path)
    ).collect()
    assert len(summary_rows) == 11 and {row.element_count for row in summary_rows} == {
        0
    }
    sales_rank_schema = "src string, dst string, sales_rank int"
    assert (
        "edge",
        "has_salesRank",
        sales_rank_schema,
        "Item",
        "Category",
        0,
    ) in summary_rows
    customer_schema = "vertex_id string, customer_name string"
    assert ("vertex", "Customer", customer_schema, None, None, 0) in summary_rows
    assert _graph(spark, tmp_path).quarantine().isEmpty()
    assert not loads.stream_review_load(spark, odd_data.dir, str(tmp_path)).isEmpty()
