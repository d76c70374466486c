"""Product graph analytics: PageRank, connected components, communities, k-cores and similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfgraph import labels as L
from shelfgraph.algorithms import components, propagation, similarity, triangles
from shelfgraph.operators.edges import (
    filter_by_label,
    get_distinct_links,
    get_distinct_pairs,
    to_undirected,
)
from shelfgraph.plans.sql_fragments import RELATED_LABELS_SQL
from shelfgraph.sources.tables import read_edges, read_requests, read_vertices


def _read_related_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_links(read_edges(spark, data_dir), *L.RELATED_LABELS)


def _read_co_purchase_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_undirected(
        filter_by_label(read_edges(spark, data_dir), *L.CO_PURCHASE_LABELS)
    )


def item_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute each product's PageRank in the related-product graph."""
    scores = propagation.pagerank(_read_related_links(spark, data_dir), iterations)
    return scores.toDF("item_id", "score")


def item_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the related-product graph."""
    edges = filter_by_label(read_edges(spark, data_dir), *L.RELATED_LABELS)
    items = filter_by_label(read_vertices(spark, data_dir), L.ITEM).select("vertex_id")
    assignments = components.connected_components(edges, items)
    return assignments.toDF("item_id", "component_id", "component_size")


def also_bought_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the also-bought graph."""
    assignments = components.strongly_connected_components(
        filter_by_label(read_edges(spark, data_dir), L.ALSO_BOUGHT)
    )
    return assignments.toDF("item_id", "component_id", "component_size")


def hops_from_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products reachable from the requested origins, with hop count and nearest origin."""
    origins = read_requests(spark, data_dir, "origin").select("vertex_id")
    distances = propagation.multi_source_bfs(
        origins, _read_related_links(spark, data_dir)
    )
    return distances.toDF("vertex_id", "hops", "origin_id")


def item_communities(
    spark: SparkSession, data_dir: str, iterations: int = 5
) -> DataFrame:
    """Assign each product to a co-purchase community using label propagation."""
    communities = propagation.label_propagation(
        _read_co_purchase_links(spark, data_dir), iterations
    )
    return communities.toDF("item_id", "community_id", "community_size")


def item_dense_core(
    spark: SparkSession, data_dir: str, min_degree: int = 5
) -> DataFrame:
    """Return the products in the k-core of the co-purchase graph, where k is ``min_degree``."""
    core = propagation.k_core(_read_co_purchase_links(spark, data_dir), min_degree)
    return core.toDF("item_id", "core_degree", "full_degree")


ITEM_TRIANGLES_SQL = """
WITH neighbours AS (
    SELECT DISTINCT unnest([src, dst]) AS a, unnest([dst, src]) AS b
    FROM graph_edges WHERE label IN ('also_bought', 'purchased_with') AND src <> dst
)
SELECT a AS item_id, d AS neighbor_count, coalesce(closed, 0) AS triangle_count,
       if(d = 1, 0, triangle_count / (d * (d - 1) / 2)) AS clustering
FROM (SELECT a, count(*) AS d FROM neighbours GROUP BY a)
LEFT JOIN (SELECT x.a, count(*) AS closed
           FROM neighbours x JOIN neighbours y ON x.a = y.a AND x.b < y.b
           JOIN neighbours z ON z.a = x.b AND z.b = y.b GROUP BY x.a) USING (a)
"""


def item_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's co-purchase triangle count and local clustering coefficient."""
    counts = triangles.count_triangles(_read_co_purchase_links(spark, data_dir))
    return counts.withColumnRenamed("id", "item_id")


CO_REVIEWED_ITEMS_SQL = """
WITH reviews AS (
    SELECT *, count(*) OVER (PARTITION BY dst) AS size
    FROM (SELECT DISTINCT src, dst FROM graph_edges WHERE label = 'reviewed')
)
SELECT a.dst AS item_a, b.dst AS item_b, count(*) AS shared_reviewers,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM reviews a JOIN reviews b ON a.src = b.src AND a.dst < b.dst
GROUP BY a.dst, b.dst, a.size, b.size HAVING count(*) >= 2
"""


def co_reviewed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with at least two reviewers in common."""
    item_reviewers = get_distinct_pairs(read_edges(spark, data_dir), L.REVIEWED).select(
        "dst", "src"
    )
    pairs = similarity.find_overlapping_pairs(item_reviewers)
    return pairs.toDF("item_a", "item_b", "shared_reviewers", "jaccard")


SIMILAR_ITEMS_SQL = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY src) AS size
    FROM (SELECT DISTINCT src, dst FROM graph_edges
          WHERE label IN {RELATED_LABELS_SQL} AND src <> dst)
    QUALIFY size >= 5
)
SELECT a.src AS item_a, b.src AS item_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.size, b.size HAVING jaccard >= 0.5
"""


def similar_items(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.5, min_size: int = 5
) -> DataFrame:
    """Find all substitute product pairs by the Jaccard similarity of their related-product sets."""
    pairs = similarity.find_similar_pairs(
        _read_related_links(spark, data_dir), min_jaccard, min_size
    )
    return pairs.drop("shared").toDF("item_a", "item_b", "jaccard")
