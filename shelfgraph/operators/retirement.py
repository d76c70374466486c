"""Find stale edges missing from a product's latest adjacency lists. Upserts never remove them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph import labels as L
from shelfgraph.functions.versions import last_non_null
from shelfgraph.operators.edges import filter_by_label
from shelfgraph.operators.elements import build_adjacency_lists
from shelfgraph.operators.skew import HotKeys, salted_join
from shelfgraph.workspace import materialize


def get_latest_adjacency_lists(products: DataFrame) -> DataFrame:
    """Return the latest adjacency list (``ends``) and its timestamp per ``src`` and ``label``."""
    adjacency_lists = build_adjacency_lists(products, L.ALL_PRODUCT_LABELS).filter(
        F.col("ends").isNotNull()
    )
    order = "struct(record_time, partition_id, record_offset)"
    return adjacency_lists.groupBy("src", "label").agg(
        last_non_null("ends", order), F.max("record_time").alias("listed_at")
    )


def find_stale_edges(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Return the id, key and ``listed_at`` of each edge missing from its latest adjacency list.

    Lists from `get_latest_adjacency_lists` are exploded before the join, so a long list is not
    copied to each of its edges.
    """
    latest_lists = materialize(get_latest_adjacency_lists(products))
    current_keys = latest_lists.select(
        "src", "label", F.explode(F.array_distinct("ends")).alias("dst")
    )
    product_edges = filter_by_label(edges, *L.ALL_PRODUCT_LABELS).select(
        "edge_id", *L.KEYS[L.EDGE]
    )
    hot_keys = HotKeys.of(product_edges, "src")
    with_listed_at = salted_join(
        product_edges, latest_lists.drop("ends"), ["src", "label"], hot=hot_keys
    )
    stale_edges = salted_join(
        with_listed_at, current_keys, ["src", "label", "dst"], "left_anti", hot_keys
    )
    return stale_edges.select(*product_edges.columns, "listed_at")
