"""Test the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from shelfgraph import labels as L
from shelfgraph.loading import Loader
from shelfgraph.plans import documents, insights, maintenance, operations, reads
from shelfgraph.plans.inputs import read_records_by_topic
from shelfgraph.sinks.graph import Graph


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        documents.schema_drift_report,
        insights.approx_category_reach,
        insights.category_best_sellers,
        insights.category_scorecard,
        insights.cross_category_purchases,
        insights.relation_overlap,
        maintenance.dangling_edges,
        maintenance.verify_load,
        operations.idle_stop_points,
        operations.rate_limited_batches,
        operations.topic_idle_streaks,
        reads.price_range_lookups,
        reads.vertex_neighbors,
    ],
)
def test_no_cross_join_forced_broadcast_or_python_udf(
    spark, odd_data, strained, plan_of, job
):
    plan = plan_of(job(spark, odd_data.dir))
    assert not re.search("CartesianProduct|Broadcast|EvalPython|InPandas|InArrow", plan)


def test_json_is_reparsed_only_after_parse_failure(spark, odd_data, plan_of):
    plan = plan_of(documents.category_hierarchy(spark, odd_data.dir))
    initial_parse, fallback_parse = (
        line for line in plan.splitlines() if "from_json(" in line
    )
    assert initial_parse.count("from_json(") == 1
    guard = fallback_parse.partition("from_json(")[0]
    assert re.search(r"CASE WHEN \(isnotnull\(document#\d+\._unparsed", guard)


def test_top_n_pushes_down_filter_and_limits_before_shuffle(spark, odd_data, plan_of):
    plan = plan_of(reads.item_latest_reviews(spark, odd_data.dir))
    assert re.search(r"PushedFilters: .*EqualTo\(label,reviewed\)", plan)
    assert "review_text" not in plan
    assert "row_number(), 3, Partial" in plan


def test_offset_audit_prunes_payload_column(spark, odd_data, plan_of):
    assert "payload" not in plan_of(operations.topic_offset_audit(spark, odd_data.dir))


def test_index_reads_use_predicate_pushdown_and_partition_pruning(
    spark, odd_data, plan_of
):
    price_plan = plan_of(reads.items_by_price(spark, odd_data.dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(price,10.0\)", price_plan)
    answer_type_plan = plan_of(reads.questions_by_answer_type(spark, odd_data.dir))
    assert re.search(r"PartitionFilters: .*folder#\d+ = Y", answer_type_plan)


def test_graph_reads_prune_partitions_and_columns(spark, odd_data, tmp_path, plan_of):
    graph = Graph.open_or_create(spark, str(tmp_path))
    Loader(graph).load_records(read_records_by_topic(spark, odd_data.dir))
    plan = plan_of(graph.edges(L.REVIEWED).select("rating"))
    assert re.search(r"PartitionFilters: .*folder#\d+ = reviewed", plan)
    assert "review_text" not in plan
    assert "version" not in plan_of(graph.elements())
