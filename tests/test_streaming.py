"""Test streaming loads: crash recovery, rate limits, idle detection, and file and Kafka sources."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql.streaming import StreamingQuery

from shelfgraph.loading import Loader
from shelfgraph.plans import loads, operations
from shelfgraph.sinks import change_log
from shelfgraph.sinks.graph import Graph
from shelfgraph.sinks.metrics import RunMetrics
from shelfgraph.sources.tables import read_edges, read_vertices
from shelfgraph.sources.topics import (
    FileTopic,
    KafkaTopic,
    get_file_topics,
    records_from_kafka,
)
from shelfgraph.streaming.job import IdleTracker
from shelfgraph.streaming.loader import BatchReport, LoadingJob, load_until_idle
from tests.support import model
from tests.support.compare import assert_same_rows, to_dicts
from tests.support.dataset import write_rows
from tests.support.faults import fails_after


@pytest.fixture
def graph(spark, tmp_path) -> Graph:
    return Graph.open_or_create(spark, str(tmp_path / "graph"))


def _write_reviews(path, offsets, partition: int = 0) -> None:
    """Write synthetic reviews of one product, with a different customer for each offset."""
    rows = [
        {
            "partition_id": partition,
            "record_offset": offset,
            "record_time": offset,
            "payload": json.dumps(
                {"reviewerID": f"c{1000 * partition + offset}", "asin": "tea"}
            ),
        }
        for offset in offsets
    ]
    write_rows(path, "review_topic", rows)


def test_batch_is_loaded_exactly_once_despite_repeated_crashes(graph, odd_data):
    """Inject a failure before the first commit, then after each of the three commits."""

    def load() -> int:
        job = LoadingJob(Loader(graph), get_file_topics(odd_data.dir))
        job.drain()
        return job.batches_done

    expected = model.loaded_keys(odd_data)
    vertex_keys = {key for key in expected if key[0] == "vertex"}
    for method, committed_keys in [
        ("stage", set()),
        ("commit", vertex_keys),
        ("commit", expected),
    ]:
        with fails_after(method, 1):
            load()
        assert_same_rows(graph.elements(), committed_keys)
        assert graph.receipts().isEmpty()
    with fails_after("commit", 1):
        load()

    assert (load(), load()) == (1, 0)
    assert_same_rows(graph.elements(), expected)
    assert [len(log.writes()) for log in (*graph.logs.values(), graph.receipt_log)] == [
        1,
        1,
        1,
    ]
    delivery_count = sum(
        len(odd_data.rows(table)) for table in model.TOPIC_TABLES.values()
    )
    assert graph.receipt_log.read().count() == delivery_count


def _collect_batch_metrics(report: BatchReport) -> list[tuple]:
    metrics_df = report.result().orderBy("loaded_at", "partition_id")
    return metrics_df.select(
        "partition_id", "first_offset", "record_count", "lag"
    ).collect()


def test_rate_limit_applies_per_partition_including_large_late_files(graph, tmp_path):
    _write_reviews(tmp_path / "reviews" / "0.parquet", [9, 8, 7, 4, 4, 3, 2, 0, 9])
    _write_reviews(tmp_path / "reviews" / "1.parquet", [5], partition=1)
    (tmp_path / "metadata").mkdir()
    topics = {name: FileTopic(str(tmp_path / name)) for name in ("metadata", "reviews")}
    job = LoadingJob(Loader(graph), topics, max_rate=5)
    report = BatchReport(graph, job)
    report_batch = job.on_batch_loaded

    def report_and_write_late_file(batch):
        report_batch(batch)
        if job.batches_loaded == 1:
            _write_reviews(tmp_path / "reviews" / "2.parquet", range(8), partition=2)

    job.on_batch_loaded = report_and_write_late_file
    job.run_until_idle(idle_windows=2)
    first_fetch = [(0, 0, 5, 2), (1, 5, 1, 0), (0, 8, 2, 0)]
    second_fetch = [(2, 0, 5, 3), (2, 5, 3, 0)]
    assert _collect_batch_metrics(report) == first_fetch + second_fetch
    assert graph.size() == {"vertex": 16, "edge": 16}


def _get_current_micro_batch(spark) -> tuple[str, str]:
    """Return the streaming query ID and micro-batch ID for the current thread."""
    property_names = "sql.streaming.queryId", "streaming.sql.batchId"
    return tuple(map(spark.sparkContext.getLocalProperty, property_names))


def test_each_backlog_chunk_runs_as_separate_micro_batch(spark, graph, tmp_path):
    _write_reviews(tmp_path / "reviews" / "0.parquet", range(5))
    job = LoadingJob(
        Loader(graph), {"reviews": FileTopic(str(tmp_path / "reviews"))}, max_rate=2
    )
    offsets = {}

    def capture_offsets(batch):
        offsets[_get_current_micro_batch(spark)] = sorted(
            row.record_offset for row in batch.records.collect()
        )

    job.on_batch_loaded = capture_offsets
    job.drain()
    assert list(offsets.values()) == [[0, 1], [2, 3], [4]]
    assert not spark.streams.active


def test_backlog_is_recovered_after_external_query_stop(graph, tmp_path, monkeypatch):
    _write_reviews(tmp_path / "reviews" / "0.parquet", range(5))
    topics = {"reviews": FileTopic(str(tmp_path / "reviews"))}
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="before its last cut"
    ):
        patch.setattr(StreamingQuery, "processAllAvailable", StreamingQuery.stop)
        LoadingJob(Loader(graph), topics, max_rate=2).drain()
    LoadingJob(Loader(graph), topics).drain()
    assert graph.receipts().count() == 5


@pytest.mark.parametrize("first, max_rate", [(12, 20), (12, 10), (5, 10)])
def test_resumed_load_ingests_new_records(spark, tmp_path, first, max_rate):
    write_rows(tmp_path / "metadata_topic.parquet", "metadata_topic", [])
    for name, offsets in (("a", range(first)), ("b", range(first, 17))):
        _write_reviews(tmp_path / "review_topic.parquet" / f"{name}.parquet", offsets)
        elements_df = loads.stream_graph_load(
            spark, str(tmp_path), str(tmp_path / "out"), max_rate
        )
    assert elements_df.filter("label = 'reviewed'").count() == 17


def test_long_run_compacts_own_writes_and_preserves_base(
    spark, graph, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "PARTS_PER_COMPACTION", 2)
    graph.adopt(read_vertices(spark, odd_data.dir), read_edges(spark, odd_data.dir))
    base_writes = [log.writes() for log in graph.logs.values()]
    _write_reviews(tmp_path / "reviews" / "0.parquet", range(7))
    # The last batch repeats the customer from offset 0.
    _write_reviews(tmp_path / "reviews" / "1.parquet", range(-1006, -999), partition=1)
    metrics_df = load_until_idle(
        graph, {"reviews": FileTopic(str(tmp_path / "reviews"))}, max_rate=2
    )

    start, *steps, final = metrics_df.orderBy("row_no").collect()
    assert [row.row_no for row in (start, *steps, final)] == list(range(14))
    assert [row.edges_loaded for row in steps] == [*[0, 0, 4] * 3, 0, 0, 1]
    assert final.edges_loaded == start.edges_loaded + 13 == graph.edges().count()
    assert [log.writes()[:-1] for log in graph.logs.values()] == base_writes


def test_interrupted_run_persists_metrics(spark, graph, tmp_path):
    _write_reviews(tmp_path / "reviews" / "0.parquet", range(5))
    topics = {"reviews": FileTopic(str(tmp_path / "reviews"))}
    with pytest.raises(KeyboardInterrupt), RunMetrics(graph, 2) as metrics:
        job = LoadingJob(Loader(graph, metrics=metrics), topics, max_rate=2)
        job.on_batch_loaded = lambda batch: job.stop_soon()
        job.drain()
        raise KeyboardInterrupt

    def collect_edge_counts(df):
        return list(
            map(tuple, df.orderBy("row_no").select("phase", "edges_loaded").collect())
        )

    steps = [("parse", 0), ("Customer vertex loading", 0)]
    assert collect_edge_counts(metrics.rows()) == [
        ("Start", 0),
        *steps,
        ("reviewed edge loading", 2),
    ]
    graph.write_snapshot(str(tmp_path / "tables"))
    (run,) = to_dicts(
        operations.metrics_run_reconciliation(spark, str(tmp_path / "tables"))
    )
    assert (run["finished"], run["step_count"], run["step_edges"]) == (False, 3, 2)

    expected_after_resume = [
        ("Start", 2),
        *steps,
        ("reviewed edge loading", 3),
        ("Final", 5),
    ]
    assert (
        collect_edge_counts(load_until_idle(graph, topics, max_rate=100))
        == expected_after_resume
    )
    assert not [
        f for f in graph.metrics().inputFiles() if "/edges/" in f or "/vertices/" in f
    ]


def test_idle_windows_are_counted_from_last_record():
    tracker = IdleTracker()
    polls = [
        (0.0, False, 0),
        (1.5, False, 0),
        (2.0, True, 0),
        (3.0, False, 1),
        (5.1, False, 1),
    ]
    assert [tracker.idle_windows(*poll) for poll in polls] == [1, 2, 0, 1, 3]
    # A batch that starts and finishes between two polls also resets the idle count.
    assert tracker.idle_windows(9.0, False, 2) == 1


def test_wait_for_data_ignores_initial_idle_period():
    tracker = IdleTracker(wait_for_data=True)
    polls = [(0.0, False, 0), (60.0, False, 0), (61.0, False, 1)]
    assert [tracker.idle_windows(*poll) for poll in polls] == [0, 0, 1]


def test_kafka_topic_starts_from_earliest_offsets():
    topic = KafkaTopic("broker.invalid:9092", "reviews", {"client.id": "loader"})
    assert topic.source_options(tasks=16) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.client.id": "loader",
        "subscribe": "reviews",
        "startingOffsets": "earliest",
        "minPartitions": "16",
    }


def test_kafka_rows_convert_to_file_topic_schema(spark, odd_data):
    timestamp = datetime(1970, 1, 1, 0, 0, 2, tzinfo=timezone.utc)
    kafka_df = spark.createDataFrame(
        [
            (b"key", "café".encode(), "t", 1, 7, timestamp, 0),
            (None, None, "t", 0, 8, timestamp, 0),
        ],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
    )
    records_df = records_from_kafka(kafka_df)
    assert (
        records_df.dtypes == get_file_topics(odd_data.dir)["reviews"].read(spark).dtypes
    )
    assert_same_rows(records_df, [(1, 7, 2_000_000, "café"), (0, 8, 2_000_000, None)])
