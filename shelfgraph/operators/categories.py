"""Category reports. Most products are in the largest category, so joins are salted for skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgraph import labels as L
from shelfgraph.algorithms.adjacency import assign_node_numbers
from shelfgraph.functions.values import (
    is_blank,
    is_finite,
    null_to_zero,
    valid_rating_or_null,
)
from shelfgraph.functions.versions import last_non_null
from shelfgraph.operators.edges import (
    filter_by_label,
    get_latest_reviews,
    get_distinct_links,
    get_distinct_pairs,
)
from shelfgraph.operators.ordered import top_n_per_group
from shelfgraph.operators.skew import HotKeys, salted_join


def get_memberships(edges: DataFrame) -> DataFrame:
    """Return the distinct (``item_id``, ``category_id``) pairs."""
    return get_distinct_pairs(edges, L.BELONGS_IN_CATEGORY).toDF(
        "item_id", "category_id"
    )


def build_hierarchy(products: DataFrame) -> DataFrame:
    """Extract parent-child links from the products' category paths."""
    links = (
        products.select("asin", F.explode("categories").alias("path"))
        .select("asin", "path", F.posexplode("path").alias("index", "parent_name"))
        .withColumn("depth", F.col("index") + 1)
        .withColumn("child_name", F.get("path", "depth"))
        .filter(~is_blank("parent_name") & ~is_blank("child_name"))
    )
    return links.groupBy("parent_name", "child_name").agg(
        F.count_distinct("asin").alias("product_count"),
        F.min("depth").alias("min_depth"),
    )


def build_scorecard(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the product count, mean price and latest-review statistics per category.

    Reviews are pre-aggregated by product before the join fans them out to categories.
    """
    hot_keys = HotKeys.hubs(filter_by_label(edges, L.BELONGS_IN_CATEGORY, L.REVIEWED))
    memberships = get_memberships(edges)
    prices = vertices.filter(is_finite("price") & (F.col("price") > 0)).select(
        F.col("vertex_id").alias("item_id"), "price"
    )
    reviews = get_latest_reviews(edges, "rating").select(
        "src", F.col("dst").alias("item_id"), "rating"
    )
    review_stats = reviews.groupBy("item_id").agg(
        F.count("*").alias("reviews"),
        F.count(valid_rating_or_null("rating")).alias("ratings"),
        F.sum(valid_rating_or_null("rating")).alias("stars"),
    )
    totals = (
        salted_join(
            memberships,
            prices.join(review_stats, "item_id", "full"),
            "item_id",
            "left",
            hot_keys,
        )
        .groupBy("category_id")
        .agg(
            F.count("*").alias("item_count"),
            F.avg("price").alias("mean_price"),
            null_to_zero(F.sum("reviews")).alias("review_count"),
            F.try_divide(F.sum("stars"), F.sum("ratings")).alias("mean_rating"),
        )
    )
    customer_counts = _count_distinct_customers(
        get_distinct_pairs(edges, L.REVIEWED).toDF("src", "item_id"),
        memberships,
        hot_keys,
    )
    return (
        totals.join(customer_counts, "category_id", "left")
        .fillna(0, "customer_count")
        .select(*totals.columns[:-1], "customer_count", "mean_rating")
    )


def _count_distinct_customers(
    reviewers: DataFrame, memberships: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Compute the exact count of distinct customers (``src``) per category.

    Each product's categories are packed into 64-bit bitmasks, so a review fans out per bitmask
    rather than per category. Customers are counted by bitmask before the bits are unpacked.
    """
    category_index = assign_node_numbers(memberships.select("category_id").distinct())
    category_bits = category_index.selectExpr(
        "*", "number div 64 AS word", "1L << int(number % 64) AS bit"
    )
    item_bitmasks = (
        salted_join(memberships, category_bits, "category_id", hot=hot_keys)
        .groupBy("item_id", "word")
        .agg(F.bit_or("bit").alias("bits"))
    )
    return (
        salted_join(reviewers, item_bitmasks, "item_id", hot=hot_keys)
        .groupBy("src", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("word", "bits")
        .count()
        .withColumn("bit", F.expr("explode(transform(sequence(0, 63), n -> 1L << n))"))
        .filter("bits & bit <> 0")
        .groupBy("word", "bit")
        .agg(F.sum("count").alias("customer_count"))
        .join(category_bits, ["word", "bit"])
        .select("category_id", "customer_count")
    )


def find_best_sellers(vertices: DataFrame, edges: DataFrame, limit: int) -> DataFrame:
    """Return the top products per category by sales rank, joining details only for those rows."""
    ranks = (
        filter_by_label(edges, L.HAS_SALES_RANK)
        .groupBy(F.col("dst").alias("category_id"), F.col("src").alias("item_id"))
        .agg(last_non_null("sales_rank", "edge_id"))
        .filter(F.col("sales_rank") >= 1)
    )
    details = vertices.select(F.col("vertex_id").alias("item_id"), "title", "price")
    return (
        top_n_per_group(ranks, "category_id", ["sales_rank", "item_id"], limit)
        .join(details, "item_id", "left")
        .select("category_id", "place", "item_id", "sales_rank", "title", "price")
    )


def count_cross_purchases(edges: DataFrame) -> DataFrame:
    """Compute the co-purchase count and lift for each pair of categories.

    Links are aggregated by destination category before joining the source category, which avoids
    expanding each link into all its category pairs. Every categorized product is also assigned a
    null category meaning "any", which provides the marginal totals needed for the lift.
    """
    hot_keys = HotKeys.hubs(filter_by_label(edges, L.PURCHASED_WITH))
    memberships = (
        filter_by_label(edges, L.BELONGS_IN_CATEGORY)
        .select("src", F.explode(F.array("dst", F.lit(None))))
        .distinct()
    )
    purchases = get_distinct_links(edges, L.PURCHASED_WITH)
    partial_counts = (
        salted_join(
            purchases, memberships.toDF("dst", "to_category"), "dst", hot=hot_keys
        )
        .groupBy("src", "to_category")
        .count()
    )
    pair_counts = (
        salted_join(
            partial_counts,
            memberships.toDF("src", "from_category"),
            "src",
            hot=hot_keys,
        )
        .groupBy("from_category", "to_category")
        .agg(F.sum("count").alias("link_count"))
    )

    def get_marginal(value_col: str, partition_col: str, rollup_col: str) -> Column:
        return F.max(F.when(F.col(rollup_col).isNull(), F.col(value_col))).over(
            Window.partitionBy(partition_col)
        )

    lift = (
        F.col("link_count").cast("double")
        * F.col("all")
        / F.col("leaving")
        / F.col("entering")
    )
    return (
        pair_counts.withColumn(
            "entering", get_marginal("link_count", "to_category", "from_category")
        )
        .withColumn(
            "leaving", get_marginal("link_count", "from_category", "to_category")
        )
        .withColumn("all", get_marginal("entering", "from_category", "to_category"))
        .dropna(subset=["from_category", "to_category"])
        .select("from_category", "to_category", "link_count", lift.alias("lift"))
    )
