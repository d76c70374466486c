"""Query the stored graph by price, rating, time, text, answer type or neighbourhood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfgraph.operators import census, export, reads
from shelfgraph.plans.sql_fragments import LATEST_REVIEWS_SQL
from shelfgraph.sources.tables import read_edges, read_requests, read_vertices
from shelfgraph.workspace import materialize, resolve_output_folder

ITEMS_BY_PRICE_SQL = """
SELECT vertex_id, title, brand, price, row_number() OVER (ORDER BY price, vertex_id) AS place
FROM graph_vertices WHERE label = 'Item' AND price BETWEEN 10 AND 25
"""


def items_by_price(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    low: float = 10,
    high: float = 25,
) -> DataFrame:
    """Write the price index and query it for products in a price range, ranked by price."""
    path = f"{resolve_output_folder(spark, output_dir)}/items_by_price"
    index = reads.write_price_index(read_vertices(spark, data_dir), path)
    return reads.items_in_price_range(index, low, high)


PRICE_RANGE_LOOKUPS_SQL = """
SELECT request_id, count(v.vertex_id) AS item_count,
       first(v.vertex_id ORDER BY price, v.vertex_id) AS cheapest_id, min(price) AS cheapest_price
FROM read_requests r
LEFT JOIN (FROM graph_vertices WHERE label = 'Item' AND isfinite(price)) v
  ON price >= coalesce(min_price, '-inf') AND price <= coalesce(max_price, 'inf')
     AND NOT coalesce(isnan(max_price), false)
WHERE kind = 'price' GROUP BY request_id
"""


def price_range_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and cheapest product for each price range request."""
    requests = read_requests(spark, data_dir, "price")
    return reads.lookup_price_ranges(requests, read_vertices(spark, data_dir))


CUSTOMER_TOP_REVIEWS_SQL = f"""
SELECT src, row_number() OVER (PARTITION BY src ORDER BY rating DESC, dst)::INT AS place,
       dst, rating, summary
FROM ({LATEST_REVIEWS_SQL}) WHERE rating BETWEEN 4 AND 5 QUALIFY place <= 3
"""


def customer_top_reviews(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return each customer's top-rated products among those they rated four to five stars."""
    return reads.top_reviews_by_customer(
        read_edges(spark, data_dir), limit, low=4, high=5
    )


ITEM_REVIEWS_BY_TEXT_SQL = """
SELECT request_id, edge_id, src, rating, reviewed_at
FROM read_requests JOIN graph_edges ON dst = vertex_id AND review_text = match_text
WHERE kind = 'text' AND label = 'reviewed'
"""


def item_reviews_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each text request, return the product's reviews that match the text exactly."""
    requests = read_requests(spark, data_dir, "text")
    return reads.reviews_by_text(requests, read_edges(spark, data_dir))


ITEM_LATEST_REVIEWS_SQL = f"""
SELECT dst, row_number() OVER (PARTITION BY dst ORDER BY reviewed_at DESC, src)::INT AS place,
       src, reviewed_at, rating, summary
FROM ({LATEST_REVIEWS_SQL}) WHERE reviewed_at IS NOT NULL QUALIFY place <= 3
"""


def item_latest_reviews(
    spark: SparkSession, data_dir: str, limit: int = 3
) -> DataFrame:
    """Return the latest reviews for each product."""
    return reads.latest_reviews_by_item(read_edges(spark, data_dir), limit)


ITEM_REVIEWS_IN_PERIOD_SQL = f"""
SELECT request_id, count(edge_id) AS review_count,
       avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating, max(reviewed_at) AS newest_at
FROM read_requests LEFT JOIN ({LATEST_REVIEWS_SQL})
  ON dst = vertex_id AND reviewed_at >= coalesce(from_time, '-infinity')
     AND reviewed_at < coalesce(to_time, 'infinity')
WHERE kind = 'period' GROUP BY request_id
"""


def item_reviews_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product's review count, mean rating and latest review time per period request."""
    requests = read_requests(spark, data_dir, "period")
    return reads.reviews_in_period(requests, read_edges(spark, data_dir))


ITEM_RATING_HISTOGRAM_SQL = f"""
SELECT dst, rating, count(*) AS review_count,
       count(*) / sum(count(*)) OVER (PARTITION BY dst) AS review_share
FROM ({LATEST_REVIEWS_SQL}) WHERE isfinite(rating) GROUP BY dst, rating
"""


def item_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating distribution for each product."""
    return reads.rating_histogram(read_edges(spark, data_dir))


QUESTIONS_BY_ANSWER_TYPE_SQL = """
SELECT vertex_id, question_type, question, answer, posted_at
FROM graph_vertices WHERE label = 'Question' AND answer_type = 'Y'
"""


def questions_by_answer_type(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    answer_type: str = "Y",
) -> DataFrame:
    """Write the answer-type index and query it for questions with the given answer type."""
    path = f"{resolve_output_folder(spark, output_dir)}/questions_by_answer_type"
    index = reads.write_answer_type_index(read_vertices(spark, data_dir), path)
    return reads.questions_with_answer_type(index, answer_type)


VERTEX_NEIGHBORS_SQL = """
SELECT DISTINCT request_id, side, e.label AS edge_label, far AS neighbor_id,
       v.label AS neighbor_label, title AS neighbor_title
FROM read_requests r
JOIN (SELECT label, 'out' AS side, src AS near, dst AS far FROM graph_edges
      UNION ALL SELECT label, 'in', dst, src FROM graph_edges) e ON near = r.vertex_id
LEFT JOIN graph_vertices v ON v.vertex_id = far
WHERE kind = 'neighbors' AND direction IN (side, 'both') AND coalesce(r.edge_label = e.label, true)
"""


def vertex_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjacent vertices for each neighbourhood request, including high-degree ones."""
    requests = read_requests(spark, data_dir, "neighbors")
    return reads.get_neighbors(
        requests, read_vertices(spark, data_dir), read_edges(spark, data_dir)
    )


VERTEX_DEGREES_SQL = """
SELECT vertex_id, label AS edge_label,
       count(DISTINCT target) AS out_degree, count(DISTINCT origin) AS in_degree
FROM (SELECT label, src AS vertex_id, dst AS target, NULL AS origin FROM graph_edges
      UNION ALL SELECT label, dst, NULL, src FROM graph_edges)
GROUP BY ALL
"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's out-degree and in-degree per edge label."""
    return census.compute_degrees(read_edges(spark, data_dir))


EXPORT_ITEM_DOCUMENTS_SQL = """
WITH entries AS (
    SELECT DISTINCT label AS via, src, substr(dst, length(prefix) + 1) AS key
    FROM (SELECT *, if(label = 'belongs_in_category', 'Category:', 'Item:') AS prefix
          FROM graph_edges)
    WHERE starts_with(dst, prefix)
)
SELECT substr(vertex_id, 6) AS asin, title, price, brand,
       coalesce(list(key ORDER BY key) FILTER (via = 'belongs_in_category'), []) AS category_names,
       coalesce(list(key ORDER BY key) FILTER (via = 'viewed_with'), []) AS also_viewed,
       coalesce(list(key ORDER BY key) FILTER (via = 'also_bought'), []) AS also_bought,
       coalesce(list(key ORDER BY key) FILTER (via = 'purchased_with'), []) AS bought_together,
       coalesce(list(key ORDER BY key) FILTER (via = 'bought_after_viewing'), [])
           AS buy_after_viewing
FROM graph_vertices LEFT JOIN entries ON src = vertex_id
WHERE label = 'Item' AND starts_with(vertex_id, 'Item:') GROUP BY vertex_id, title, price, brand
"""


def export_item_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export products as nested JSON documents, for backup or loading into another graph."""
    vertices = read_vertices(spark, data_dir)
    edges = read_edges(spark, data_dir)
    documents = materialize(export.build_product_documents(vertices, edges))
    export.write_product_dump(
        documents, f"{resolve_output_folder(spark, output_dir)}/metadata"
    )
    return documents.select(
        "asin", "title", "price", "brand", *export.LIST_COLUMNS.values()
    )
