"""Exact and approximate graph analytics jobs for categories, products and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfgraph.operators import categories, recommendations, relations, sketches
from shelfgraph.plans.inputs import get_expected_elements
from shelfgraph.plans.sql_fragments import (
    LATEST_REVIEWS_SQL,
    MEMBERSHIPS_SQL,
    RELATED_LABELS_SQL,
)
from shelfgraph.sources.tables import read_edges, read_vertices

CATEGORY_SCORECARD_SQL = f"""
WITH members AS ({MEMBERSHIPS_SQL})
SELECT *
FROM (SELECT category_id, count(*) AS item_count,
             avg(price) FILTER (isfinite(price) AND price > 0) AS mean_price
      FROM members LEFT JOIN graph_vertices ON vertex_id = item_id GROUP BY category_id)
JOIN (SELECT category_id, count(src) AS review_count, count(DISTINCT src) AS customer_count,
             avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
      FROM members LEFT JOIN ({LATEST_REVIEWS_SQL}) ON dst = item_id GROUP BY category_id)
USING (category_id)
"""


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product count, mean price and review metrics for each category."""
    return categories.build_scorecard(
        read_vertices(spark, data_dir), read_edges(spark, data_dir)
    )


CATEGORY_BEST_SELLERS_SQL = """
SELECT category_id,
       row_number() OVER (PARTITION BY category_id ORDER BY sales_rank, item_id)::INT AS place,
       item_id, sales_rank, title, price
FROM (SELECT dst AS category_id, src AS item_id, arg_max(sales_rank, edge_id) AS sales_rank
      FROM graph_edges WHERE label = 'has_salesRank' AND sales_rank IS NOT NULL GROUP BY ALL)
LEFT JOIN graph_vertices ON vertex_id = item_id
WHERE sales_rank >= 1 QUALIFY place <= 10
"""


def category_best_sellers(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top products by sales rank in each category, with title and price."""
    vertices = read_vertices(spark, data_dir)
    edges = read_edges(spark, data_dir)
    return categories.find_best_sellers(vertices, edges, limit)


RELATION_OVERLAP_SQL = f"""
WITH links AS (SELECT DISTINCT label, src, dst FROM graph_edges WHERE src <> dst),
compared AS (
    SELECT label_a, label_b,
           (SELECT count(*) FROM links WHERE label = label_a) AS edge_count,
           (SELECT count(*) FROM links a JOIN links b USING (src, dst)
            WHERE a.label = label_a AND b.label = label_b) AS same_count,
           (SELECT count(*) FROM links a JOIN links b ON a.src = b.dst AND a.dst = b.src
            WHERE a.label = label_a AND b.label = label_b) AS reverse_count,
           (SELECT count(DISTINCT (src, dst)) FROM links WHERE label IN (label_a, label_b)) AS both_
    FROM (SELECT label_a, unnest({RELATED_LABELS_SQL}) AS label_b
          FROM (SELECT unnest({RELATED_LABELS_SQL}) AS label_a))
)
SELECT * EXCLUDE (both_), same_count / nullif(both_, 0) AS jaccard FROM compared
"""


def relation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise overlap and reciprocity of the four item-to-item relations."""
    return relations.compute_label_overlap(read_edges(spark, data_dir))


CROSS_CATEGORY_PURCHASES_SQL = f"""
WITH members AS ({MEMBERSHIPS_SQL}),
links AS (
    SELECT DISTINCT (src, dst) AS link, a.category_id AS from_category, b.category_id AS to_category
    FROM graph_edges JOIN members a ON a.item_id = src JOIN members b ON b.item_id = dst
    WHERE label = 'purchased_with' AND src <> dst
)
SELECT from_category, to_category, count(*) AS link_count,
       count(*) * (SELECT count(DISTINCT link) FROM links) / leaving / entering AS lift
FROM links
JOIN (SELECT from_category, count(DISTINCT link) AS leaving FROM links GROUP BY ALL)
     USING (from_category)
JOIN (SELECT to_category, count(DISTINCT link) AS entering FROM links GROUP BY ALL)
     USING (to_category)
GROUP BY from_category, to_category, leaving, entering
"""


def cross_category_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-purchase counts and lift for category pairs."""
    return categories.count_cross_purchases(read_edges(spark, data_dir))


CUSTOMER_RECOMMENDATIONS_SQL = f"""
WITH reviews AS ({LATEST_REVIEWS_SQL})
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, item_id)::INT AS place,
       item_id, score
FROM (SELECT r.src AS customer_id, e.dst AS item_id, count(DISTINCT e.src) AS score
      FROM reviews r JOIN graph_edges e ON e.src = r.dst AND e.label = 'also_bought'
      WHERE r.rating BETWEEN 4 AND 5 GROUP BY ALL)
ANTI JOIN reviews ON src = customer_id AND dst = item_id
QUALIFY place <= 5
"""


def customer_recommendations(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Recommend products by following also-bought edges from those each customer rated highly."""
    return recommendations.recommend(read_edges(spark, data_dir), limit)


CHEAPER_ALTERNATIVES_SQL = f"""
WITH offers AS (
    SELECT vertex_id AS id, price, avg(rating) AS rating
    FROM graph_vertices v JOIN ({LATEST_REVIEWS_SQL}) ON dst = vertex_id
    WHERE v.label = 'Item' AND isfinite(price) AND price > 0 AND rating BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT a.id AS item_id, count(DISTINCT b.id) AS alternative_count,
       first(b.id ORDER BY b.price, b.id) AS alternative_id, a.price - min(b.price) AS saving,
       first(b.rating ORDER BY b.price, b.id) AS alternative_rating
FROM graph_edges JOIN offers a ON a.id = src JOIN offers b ON b.id = dst
WHERE label = 'viewed_with' AND b.price < a.price AND b.rating >= a.rating - 1e-9
GROUP BY a.id, a.price
"""


def cheaper_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's cheapest co-viewed alternative with an equal or higher rating."""
    vertices = read_vertices(spark, data_dir)
    edges = read_edges(spark, data_dir)
    return relations.find_cheaper_alternatives(vertices, edges)


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many elements of each label the topics would load, without building a graph."""
    return sketches.estimate_graph_size(get_expected_elements(spark, data_dir))


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per category, by year and overall."""
    return sketches.estimate_category_reach(read_edges(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price quantiles to help choose bounds for price range queries."""
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    vertices = read_vertices(spark, data_dir)
    edges = read_edges(spark, data_dir)
    return sketches.estimate_price_quantiles(vertices, edges, quantiles)


def approx_hub_vertices(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Estimate which vertices are the destination of at least ``min_share`` of all edge writes."""
    return sketches.find_hub_vertices(read_edges(spark, data_dir), min_share)
