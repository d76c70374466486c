"""Test that aggregations over all graph keys scale task count, not task size, with the input."""

import uuid

import pytest

from shelfgraph import workspace
from shelfgraph.frames import conform_to_schema, empty_table
from shelfgraph.operators import census, traffic
from shelfgraph.sinks.graph import Graph
from shelfgraph.sources.tables import SCHEMAS
from tests.support.compare import to_sorted_tuples


@pytest.fixture(autouse=True)
def tiny_tasks(strained, monkeypatch):
    monkeypatch.setattr(workspace, "TASK_SHUFFLE_BYTES", 16 << 10, raising=False)


def _create_edges(spark, num_edges):
    columns = (
        "id AS edge_id",
        "'also_bought' AS label",
        "md5(string(id)) AS src",
        "'x' AS dst",
    )
    return workspace.materialize(spark.range(0, num_edges, 1, 1).selectExpr(*columns))


def _get_rows_and_max_tasks(spark, job):
    """Run a job and return its rows and the maximum task count across its stages."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        rows = to_sorted_tuples(job())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = (
        tracker.getStageInfo(stage_id) for info in jobs for stage_id in info.stageIds
    )
    return rows, max(stage.numTasks for stage in stages if stage)


def test_change_count_parallelism_scales_with_graph_size(spark, tmp_path):
    def measure_max_tasks(num_edges):
        graph = Graph.open_or_create(spark, str(tmp_path / str(num_edges)))
        edges_df = conform_to_schema(
            _create_edges(spark, num_edges),
            empty_table(spark, SCHEMAS["graph_edges"]).schema,
        )
        graph.adopt(empty_table(spark, SCHEMAS["graph_vertices"]), edges_df)
        rows, max_tasks = _get_rows_and_max_tasks(
            spark, lambda: census.count_changes_since_import(graph)
        )
        assert rows == [("edge", "also_bought", 0, 0, num_edges)]
        return max_tasks

    assert measure_max_tasks(12_000) > 2 * measure_max_tasks(3_000)


def test_graph_growth_parallelism_scales_with_input_size(spark):
    def measure_max_tasks(num_edges):
        keys_df = _create_edges(spark, num_edges).selectExpr(
            "*", "'edge' AS kind", "timestamp_seconds(edge_id % 2) AS record_time"
        )
        deliveries_df = spark.range(0, 2, 1, 1).selectExpr(
            "'metadata' AS topic",
            "0 AS partition_id",
            "id AS record_offset",
            "timestamp_seconds(id) AS record_time",
        )
        rows, max_tasks = _get_rows_and_max_tasks(
            spark, lambda: traffic.compute_graph_growth(deliveries_df, keys_df)
        )
        half = num_edges // 2
        assert [row[1:] for row in sorted(rows)] == [
            (1, 0, half, 0, half),
            (1, 0, half, 0, num_edges),
        ]
        return max_tasks

    assert measure_max_tasks(12_000) > 2 * measure_max_tasks(3_000)


def test_small_tasks_respects_session_overrides_and_restores_config(spark, tmp_path):
    path = str(tmp_path / "name with spaces")
    spark.range(3).write.parquet(path)
    df = spark.read.parquet(path)
    conf_key = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(conf_key, "1g")
    try:
        original_conf = spark.conf.getAll
        with workspace.small_tasks(df):
            assert spark.conf.get(conf_key) == "1g"
            assert spark.conf.getAll != original_conf
        assert spark.conf.getAll == original_conf
    finally:
        spark.conf.unset(conf_key)
