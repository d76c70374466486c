"""Validate a graph's schema, referential integrity and completeness, and stub missing vertices."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph import labels as L
from shelfgraph.catalog import Catalog
from shelfgraph.frames import literal_table
from shelfgraph.operators import elements, skew
from shelfgraph.operators.edges import ends, filter_by_label
from shelfgraph.operators.skew import HotKeys, salted_join
from shelfgraph.workspace import materialize_with_metric

# The labels written by a standard load of both topics.
LOADED_LABELS = {
    L.VERTEX: (L.ITEM, L.CATEGORY, L.CUSTOMER),
    L.EDGE: (*L.CORE_PRODUCT_LABELS, L.REVIEWED),
}


class ValidationResult(NamedTuple):
    """Rows split by validity. ``violating`` rows keep all columns and add ``violations``."""

    conforming: DataFrame
    violating: DataFrame


def validate_rows(df: DataFrame, kind: str, catalog: Catalog) -> ValidationResult:
    """Validate rows against the catalog with a row-level filter, so no join or shuffle is needed."""
    properties = L.property_columns(df.columns)
    is_allowed = catalog.allows(kind, properties)
    violations = catalog.violations(kind, properties).alias("violations")
    return ValidationResult(
        df.filter(is_allowed), df.filter(~is_allowed).select("*", violations)
    )


def list_violations(invalid_rows: DataFrame, kind: str) -> DataFrame:
    """Explode the rows rejected by `validate_rows` into one row per violation."""
    element_id = F.col("vertex_id" if kind == L.VERTEX else "edge_id").cast("string")
    return invalid_rows.select(
        F.lit(kind).alias("kind"),
        element_id.alias("element_id"),
        F.inline("violations"),
    )


def find_dangling_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the edges with an endpoint that is missing from the vertex table.

    Missing ids are found among the distinct endpoints and materialized so that Spark knows their
    size. If there are few enough to broadcast, the edges are scanned for them without a shuffle.
    """
    degrees = ends(edges).groupBy(F.col("id").alias("vertex_id")).count()
    known_ids = vertices.select("vertex_id", F.lit(True).alias("is_known"))
    is_hub = F.col("count") > skew.HOT_ROWS
    missing_or_hubs = degrees.join(known_ids, "vertex_id", "left").filter(
        F.col("is_known").isNull() | is_hub
    )
    missing_or_hubs, max_degree = materialize_with_metric(
        missing_or_hubs, F.max("count")
    )
    missing = missing_or_hubs.filter("is_known IS NULL")
    edge_cols = ("edge_id", "label", "src", "dst")
    hubs = HotKeys.hubs(edges, max_degree or 0)
    flagged = edges.select(*edge_cols)
    for endpoint in L.ENDS:
        flags = missing.select(
            F.col("vertex_id").alias(endpoint), F.lit(True).alias(f"{endpoint}_missing")
        )
        flagged = salted_join(flagged, flags, endpoint, "left", hubs).fillna(
            False, f"{endpoint}_missing"
        )
    return flagged.filter("src_missing OR dst_missing").select(
        *edge_cols, "src_missing", "dst_missing"
    )


def _declared_endpoint(catalog: Catalog, endpoint: str) -> Column:
    """Return an endpoint's id and its catalog label, which is null unless the id prefix matches."""
    label = F.lit(None).cast("string")
    for vertex_label, edge_labels in sorted(catalog.end_labels(endpoint).items()):
        is_match = F.col("label").isin(edge_labels) & F.col(endpoint).startswith(
            f"{vertex_label}:"
        )
        label = F.coalesce(label, F.when(is_match, vertex_label))
    return F.struct(F.col(endpoint).alias("vertex_id"), label.alias("end_label"))


def build_missing_endpoint_stubs(
    vertices: DataFrame, edges: DataFrame, catalog: Catalog
) -> DataFrame:
    """Build a stub and edge count for each missing endpoint whose label the catalog determines."""
    src, dst = (_declared_endpoint(catalog, endpoint) for endpoint in L.ENDS)
    self_loop = F.array(
        src.withField("end_label", F.least(src.end_label, dst.end_label))
    )
    distinct_endpoints = F.when(F.col("src") == F.col("dst"), self_loop).otherwise(
        F.array(src, dst)
    )
    return (
        edges.select(*L.KEYS[L.EDGE])
        .distinct()
        .select(F.inline(distinct_endpoints))
        .filter(F.col("end_label").isNotNull())
        .groupBy("vertex_id")
        .agg(F.min("end_label").alias("label"), F.count("*").alias("edge_count"))
        .join(vertices.select("vertex_id"), "vertex_id", "left_anti")
    )


def build_missing_item_stubs(products: DataFrame, vertices: DataFrame) -> DataFrame:
    """Build a key-only Item for each referenced product that has no document and no vertex.

    ``referrer_count`` is the number of products that reference it.
    """
    referrer = F.when(F.col("edge_label").isNotNull(), F.col("asin")).alias("referrer")
    return (
        elements.extract_referenced_vertices(products, L.RELATED_LABELS)
        .select("vertex_id", referrer)
        .distinct()
        .groupBy("vertex_id")
        .agg(
            F.count("referrer").alias("referrer_count"),
            F.bool_or(F.col("referrer").isNull()).alias("is_described"),
        )
        .filter(~F.col("is_described"))
        .join(vertices.select("vertex_id"), "vertex_id", "left_anti")
        .select("vertex_id", F.lit(L.ITEM).alias("label"), "referrer_count")
    )


def with_stubs(vertices: DataFrame, stubs: DataFrame) -> DataFrame:
    """Return the vertex table with key-only stub rows appended for missing ids."""
    return vertices.unionByName(
        stubs.select("vertex_id", "label"), allowMissingColumns=True
    )


def verify_load(
    expected: DataFrame, vertices: DataFrame, edges: DataFrame
) -> DataFrame:
    """Reconcile each loaded label with ``expected`` keys from `elements.extract_element_keys`."""
    stored = elements.union_graph_keys(
        filter_by_label(vertices, *LOADED_LABELS[L.VERTEX]),
        filter_by_label(edges, *LOADED_LABELS[L.EDGE]),
    )
    tagged_keys = expected.withColumn("in_graph", F.lit(False)).unionByName(
        stored.withColumn("in_graph", F.lit(True))
    )
    compared = tagged_keys.groupBy("kind", "label", "src", "dst").agg(
        F.bool_or(~F.col("in_graph")).alias("is_expected"),
        F.bool_or("in_graph").alias("is_stored"),
    )
    all_labels = literal_table(
        expected.sparkSession,
        (
            {"kind": kind, "label": label}
            for kind in L.KINDS
            for label in LOADED_LABELS[kind]
        ),
        "kind string, label string",
    )
    is_expected = F.col("is_expected")
    is_stored = F.col("is_stored")
    return (
        compared.unionByName(all_labels, allowMissingColumns=True)
        .groupBy("kind", "label")
        .agg(
            F.count_if(is_expected).alias("expected_count"),
            F.count_if(is_expected & is_stored).alias("present_count"),
            F.count_if(is_expected & ~is_stored).alias("missing_count"),
            F.count_if(is_stored & ~is_expected).alias("extra_count"),
        )
    )
