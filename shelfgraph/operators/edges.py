"""Views of an edge table that may contain parallel edges and self-loops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph import labels as L


def filter_by_label(df: DataFrame, *labels: str) -> DataFrame:
    """Filter vertices or edges to the given labels."""
    return df.filter(F.col("label").isin(*labels))


def get_distinct_pairs(edges: DataFrame, *labels: str) -> DataFrame:
    """Return the distinct (src, dst) pairs of edges with the given labels."""
    return filter_by_label(edges, *labels).select("src", "dst").distinct()


def get_distinct_links(edges: DataFrame, *labels: str) -> DataFrame:
    """Return the same pairs as `get_distinct_pairs`, excluding self-loops."""
    return get_distinct_pairs(edges.filter(F.col("src") != F.col("dst")), *labels)


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Emit each (src, dst) pair and its reverse in a single pass."""
    reverse_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(F.inline(F.array(F.struct("src", "dst"), reverse_edge)))


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges, normalized to src < dst and excluding self-loops."""
    normalized = edges.select(F.least("src", "dst"), F.greatest("src", "dst")).toDF(
        "src", "dst"
    )
    return normalized.filter(F.col("src") != F.col("dst")).distinct()


def ends(edges: DataFrame) -> DataFrame:
    """Return both endpoints of every edge as ``id``, including duplicates."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id"))


def get_latest_reviews(edges: DataFrame, *properties: str) -> DataFrame:
    """Return the latest review per (src, dst) by ``reviewed_at``, breaking ties by ``edge_id``.

    Rows have ``src``, ``dst``, ``reviewed_at`` and the given properties; no others are shuffled.
    """
    latest = F.max(F.struct("reviewed_at", "edge_id", *properties)).alias("latest")
    reviews = filter_by_label(edges, L.REVIEWED).groupBy("src", "dst").agg(latest)
    return reviews.select("src", "dst", "latest.*").drop("edge_id")
