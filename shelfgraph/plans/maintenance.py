"""Validation, profiling and repair jobs for the stored graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfgraph import labels as L
from shelfgraph.catalog import Catalog
from shelfgraph.frames import union_all
from shelfgraph.operators import census, integrity, upsert
from shelfgraph.plans.inputs import get_expected_elements
from shelfgraph.session import map_concurrently
from shelfgraph.sinks.tables import FOLDER, write_partitioned_table, write_table
from shelfgraph.sources.tables import (
    GRAPH_TABLES,
    read_edges,
    read_table,
    read_vertices,
    table_path,
)
from shelfgraph.workspace import materialize, resolve_output_folder


def _read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog.from_table(read_table(spark, data_dir, "graph_catalog"))


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored graph against the elements expected from the topics, by label."""
    vertices = read_vertices(spark, data_dir)
    edges = read_edges(spark, data_dir)
    return integrity.verify_load(
        get_expected_elements(spark, data_dir), vertices, edges
    )


COMPACT_PARALLEL_EDGES_SQL = """
SELECT label, src, dst, min(edge_id) AS edge_id, count(*) AS copy_count,
       any_value(COLUMNS(* EXCLUDE (label, src, dst, edge_id))
                 ORDER BY reviewed_at DESC NULLS LAST, edge_id DESC)
FROM graph_edges GROUP BY label, src, dst
"""


def compact_parallel_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate parallel edges and write the edge table partitioned by label."""
    deduplicated_edges = upsert.deduplicate_edges(read_edges(spark, data_dir))
    path = table_path(resolve_output_folder(spark, output_dir), "graph_edges")
    return write_partitioned_table(deduplicated_edges, path, "label").drop(FOLDER)


ENFORCE_CATALOG_SQL = """
WITH cells AS (
    SELECT 'vertex' AS kind, vertex_id AS element_id, label, field_name, content
    FROM (SELECT COLUMNS(*)::VARCHAR FROM graph_vertices)
    UNPIVOT (content FOR field_name IN (COLUMNS(* EXCLUDE (vertex_id, label))))
    UNION ALL
    SELECT 'edge', edge_id, label, field_name, content
    FROM (SELECT COLUMNS(*)::VARCHAR FROM graph_edges)
    UNPIVOT (content FOR field_name IN (COLUMNS(* EXCLUDE (edge_id, label))))
)
SELECT kind, element_id, 'undeclared_label' AS problem, 'label' AS field_name
FROM (SELECT 'vertex' AS kind, vertex_id AS element_id, label FROM graph_vertices
      UNION ALL SELECT 'edge', edge_id::VARCHAR, label FROM graph_edges)
ANTI JOIN graph_catalog USING (kind, label)
UNION
SELECT kind, element_id, 'undeclared_property', field_name
FROM (FROM cells SEMI JOIN graph_catalog USING (kind, label))
ANTI JOIN graph_catalog USING (kind, label, field_name)
WHERE field_name NOT IN ('src', 'dst')
UNION
SELECT kind, element_id, 'wrong_end', field_name
FROM cells JOIN graph_catalog USING (kind, label, field_name)
WHERE field_name IN ('src', 'dst') AND NOT starts_with(content, end_label || ':')
"""


def enforce_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write elements that conform to the catalog, quarantine the rest, and return violations."""
    output_path = resolve_output_folder(spark, output_dir)
    catalog = _read_catalog(spark, data_dir)

    def validate_and_write(kind: str) -> DataFrame:
        table = GRAPH_TABLES[kind]
        valid_rows, invalid_rows = integrity.validate_rows(
            read_table(spark, data_dir, table), kind, catalog
        )
        valid_rows.write.parquet(table_path(output_path, table))
        quarantine = write_table(
            invalid_rows, table_path(output_path, f"quarantined_{table}")
        )
        return integrity.list_violations(quarantine, kind)

    return union_all(map_concurrently(spark, validate_and_write, L.KINDS))


DANGLING_EDGES_SQL = """
SELECT edge_id, label, src, dst,
       src NOT IN (SELECT vertex_id FROM graph_vertices) AS src_missing,
       dst NOT IN (SELECT vertex_id FROM graph_vertices) AS dst_missing
FROM graph_edges WHERE src_missing OR dst_missing
"""


def dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges whose source or destination vertex is missing."""
    return integrity.find_dangling_edges(
        read_vertices(spark, data_dir), read_edges(spark, data_dir)
    )


REPAIR_MISSING_ENDS_SQL = """
SELECT id AS vertex_id, min(end_label) AS label, count(DISTINCT (e.label, src, dst)) AS edge_count
FROM (SELECT label, src, dst, 'src' AS field_name, src AS id FROM graph_edges
      UNION ALL SELECT label, src, dst, 'dst', dst FROM graph_edges) e
JOIN graph_catalog c ON c.kind = 'edge' AND c.label = e.label AND c.field_name = e.field_name
WHERE starts_with(id, end_label || ':') AND id NOT IN (SELECT vertex_id FROM graph_vertices)
GROUP BY id
"""


def repair_missing_ends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the vertex table with a key-only stub per missing endpoint, and return the stubs."""
    vertices = read_vertices(spark, data_dir)
    edges = read_edges(spark, data_dir)
    stubs = materialize(
        integrity.build_missing_endpoint_stubs(
            vertices, edges, _read_catalog(spark, data_dir)
        )
    )
    path = table_path(resolve_output_folder(spark, output_dir), "graph_vertices")
    integrity.with_stubs(vertices, stubs).write.parquet(path)
    return stubs


GRAPH_ELEMENT_COUNTS_SQL = """
SELECT 'vertex' AS kind, grouping(v.label) = 1 AS is_total, coalesce(v.label, '') AS label,
       count(*) AS row_count, count(DISTINCT vertex_id) AS element_count
FROM graph_vertices v GROUP BY ROLLUP (v.label)
UNION ALL
SELECT 'edge', grouping(e.label) = 1, coalesce(e.label, ''), count(*), count(DISTINCT element)
FROM (SELECT label, (label, src, dst) AS element FROM graph_edges) e GROUP BY ROLLUP (e.label)
"""


def graph_element_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices and edges, per label and in total."""
    return census.count_elements(
        read_vertices(spark, data_dir), read_edges(spark, data_dir)
    )


DEGREE_DISTRIBUTION_SQL = """
WITH degrees AS (
    SELECT vertex_id, count(*) AS degree
    FROM (SELECT unnest([src, dst]) AS vertex_id
          FROM (SELECT DISTINCT label, src, dst FROM graph_edges))
    GROUP BY vertex_id
)
SELECT label, coalesce(1::BIGINT << floor(log2(degree))::INT, 0) AS degree_floor,
       count(*) AS vertex_count, coalesce(sum(degree), 0)::BIGINT AS degree_sum,
       coalesce(max(degree), 0) AS max_degree
FROM graph_vertices LEFT JOIN degrees USING (vertex_id) GROUP BY ALL
"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices by label and power-of-two degree bucket to measure skew."""
    return census.degree_distribution(
        read_vertices(spark, data_dir), read_edges(spark, data_dir)
    )
