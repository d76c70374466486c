"""Graph statistics: element counts, degree distributions and changes made by loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph import labels as L
from shelfgraph.catalog import COLUMN_TYPES
from shelfgraph.frames import literal_table, union_all
from shelfgraph.functions.values import null_to_zero
from shelfgraph.functions.versions import WRITTEN_AT
from shelfgraph.operators.elements import union_graph_keys
from shelfgraph.operators.ordered import OrderedGroups
from shelfgraph.operators.upsert import aggregate_versions
from shelfgraph.sinks.graph import IMPORTED_AT, Graph
from shelfgraph.workspace import materialize, small_tasks


def count_elements(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Count rows and distinct elements per label, with a total for each kind."""
    edge_counts = edges.groupBy(*L.KEYS[L.EDGE]).agg(F.count("*").alias("rows"))
    label_counts = (
        vertices.select(F.lit(L.VERTEX).alias("kind"), "label", F.lit(1).alias("rows"))
        .union(edge_counts.select(F.lit(L.EDGE), "label", "rows"))
        .groupBy("kind", "label")
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("elements"))
    )
    zero_totals = literal_table(
        vertices.sparkSession,
        (
            {"kind": kind, "is_total": True, "rows": 0, "elements": 0}
            for kind in L.KINDS
        ),
        "kind string, label string, rows bigint, elements bigint, is_total boolean",
    )
    label = F.when(F.col("is_total"), "").otherwise(F.col("label")).alias("label")
    return (
        label_counts.withColumn("is_total", F.explode(F.lit([False, True])))
        .unionByName(zero_totals)
        .groupBy("kind", "is_total", label)
        .agg(F.sum("rows").alias("row_count"), F.sum("elements").alias("element_count"))
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    """Return one row per endpoint of each distinct edge."""
    distinct_edges = edges.select(*L.KEYS[L.EDGE]).distinct()
    endpoints_sql = "stack(2, src, true, dst, false) AS (vertex_id, is_out)"
    return distinct_edges.selectExpr("label AS edge_label", endpoints_sql)


def compute_degrees(edges: DataFrame, per_label: bool = True) -> DataFrame:
    """Compute the out-degree and in-degree of each endpoint. Parallel edges count once."""
    is_out = F.col("is_out")
    return (
        _explode_endpoints(edges)
        .groupBy("vertex_id", *(["edge_label"] if per_label else []))
        .agg(
            F.count_if(is_out).alias("out_degree"),
            F.count_if(~is_out).alias("in_degree"),
        )
    )


def degree_distribution(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute a degree histogram per vertex label, using power-of-two buckets."""
    degrees = (
        _explode_endpoints(edges).groupBy("vertex_id").agg(F.count("*").alias("degree"))
    )
    degree_floor = null_to_zero(F.pow(2, F.length(F.bin("degree")) - 1).cast("bigint"))
    return (
        vertices.select("vertex_id", "label")
        .join(degrees, "vertex_id", "left")
        .groupBy("label", degree_floor.alias("degree_floor"))
        .agg(
            F.count("*").alias("vertex_count"),
            F.sum(null_to_zero("degree")).alias("degree_sum"),
            F.max(null_to_zero("degree")).alias("max_degree"),
        )
    )


def compare_row_counts(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per label in snapshots shaped like `Graph.elements`, one column per snapshot."""
    tagged_dfs = (
        df.withColumn("snapshot", F.lit(name)) for name, df in snapshots.items()
    )
    return (
        union_all(tagged_dfs)
        .groupBy("kind", "label")
        .agg(*(F.count_if(F.col("snapshot") == name).alias(name) for name in snapshots))
    )


def count_changes_since_import(graph: Graph) -> DataFrame:
    """Count the elements inserted, matched or untouched by loads since the import, per label.

    Classification relies on write timestamps, so call this before compacting the graph.
    """
    flags = (
        F.expr(f"bool_or({WRITTEN_AT} = {IMPORTED_AT}) AS is_stored"),
        F.expr(f"bool_or({WRITTEN_AT} > {IMPORTED_AT}) AS is_loaded"),
    )
    versions = {kind: graph.versions(kind) for kind in L.KINDS}
    vertices, edges = (
        aggregate_versions(df, kind, *flags) for kind, df in versions.items()
    )
    is_stored = F.col("is_stored")
    is_loaded = F.col("is_loaded")
    changes = (
        union_graph_keys(vertices, edges, "is_stored", "is_loaded")
        .groupBy("kind", "label")
        .agg(
            F.count_if(~is_stored).alias("inserted_count"),
            F.count_if(is_stored & is_loaded).alias("matched_count"),
            F.count_if(~is_loaded).alias("untouched_count"),
        )
    )
    with small_tasks(*versions.values()):
        return materialize(changes)


def describe_graph(graph: Graph) -> DataFrame:
    """Return each declared label with its field types, endpoint labels and element count."""
    type_name = F.coalesce(
        *(
            F.when(F.col("field_type") == field_type, column_type.simpleString())
            for field_type, column_type in COLUMN_TYPES.items()
        ),
        F.lit("string"),
    )
    field = F.struct(
        "entry_id", F.concat_ws(" ", "field_name", type_name).alias("text")
    )
    endpoint_labels = (
        F.min(F.when(F.col("field_name") == endpoint, F.col("end_label"))).alias(
            f"{endpoint}_label"
        )
        for endpoint in L.ENDS
    )
    field_list = F.array_join(F.sort_array(F.collect_list(field)).text, ", ").alias(
        "field_list"
    )
    schemas = (
        graph.catalog_table().groupBy("kind", "label").agg(field_list, *endpoint_labels)
    )
    counts = (
        graph.elements()
        .groupBy("kind", "label")
        .agg(F.count("*").alias("element_count"))
    )
    return schemas.join(counts, ["kind", "label"], "left").fillna(0, "element_count")


def summarize_receipts(graph: Graph) -> DataFrame:
    """Return distinct loaded and quarantined counts and the last offset per topic partition."""
    return (
        graph.receipts()
        .groupBy("topic", "partition_id")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("loaded_records"),
            F.count("reason").alias("quarantined_records"),
            F.max("record_offset").alias("last_offset"),
        )
    )


def get_batch_steps(graph: Graph) -> DataFrame:
    """Return load step metrics for all recorded runs, numbering batches from 0 across runs."""
    steps = graph.steps().filter(F.col("step_no").isNotNull())
    batches = OrderedGroups.by_range(
        steps.select("batch_id").distinct(), [], ["batch_id"]
    )
    return steps.join(batches.numbered("batch_no", start=0).rows, "batch_id").select(
        "batch_no",
        "step_no",
        "phase",
        "ingestion_rate",
        "record_count",
        "partition_count",
        "vertices_loaded",
        "edges_loaded",
        "total_seconds",
    )
