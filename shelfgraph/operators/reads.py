"""Batch versions of the queries that a graph database would serve from indexes.

Range queries avoid a range join between requests and rows. Request bounds are sorted together with
the data rows, and each result is the difference between the running totals at its two bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph import labels as L
from shelfgraph.functions.values import (
    RATING_DECIMAL_TYPE,
    is_finite,
    valid_rating_or_null,
)
from shelfgraph.operators import ordered
from shelfgraph.operators.edges import filter_by_label, get_latest_reviews
from shelfgraph.operators.ordered import (
    OrderedGroups,
    assign_range_partitions,
    top_n_per_group,
)
from shelfgraph.operators.skew import HotKeys, salted_join
from shelfgraph.sinks.tables import (
    filter_partitions,
    write_partitioned_table,
    write_table,
)

_PRICE_ORDER = ("price", "vertex_id")
_INFINITY = float("inf")
_MAX_TIMESTAMP = 2**63 - 1


def write_price_index(vertices: DataFrame, path: str) -> DataFrame:
    """Write priced Items sorted by price, so range queries can skip non-matching row groups."""
    priced_items = filter_by_label(vertices, L.ITEM).filter(F.col("price") <= _INFINITY)
    columns = ("vertex_id", "title", "description", "im_url", "brand", "price")
    partitioned = assign_range_partitions(priced_items.select(*columns), _PRICE_ORDER)
    return write_table(partitioned.sortWithinPartitions(*_PRICE_ORDER), path)


def items_in_price_range(price_index: DataFrame, low: float, high: float) -> DataFrame:
    """Return Items priced in ``[low, high]``, with their rank by price and then id in ``place``."""
    matches = price_index.filter(F.col("price").between(low, high)).drop(
        "description", "im_url"
    )
    return OrderedGroups.from_blocks(matches, [], _PRICE_ORDER).numbered("place").rows


def write_answer_type_index(vertices: DataFrame, path: str) -> DataFrame:
    """Write the Questions partitioned by answer type."""
    columns = (
        "vertex_id",
        "question_type",
        "question",
        "answer_type",
        "answer",
        "posted_at",
    )
    questions = filter_by_label(vertices, L.QUESTION).select(*columns, "time_text")
    return write_partitioned_table(questions, path, "answer_type")


def questions_with_answer_type(
    answer_type_index: DataFrame, answer_type: str
) -> DataFrame:
    """Return the Questions whose answer type exactly matches ``answer_type``."""
    questions = filter_partitions(answer_type_index, "answer_type", [answer_type])
    return questions.select(
        "vertex_id", "question_type", "question", "answer", "posted_at"
    )


def _request_bounds(lower: Column, upper: Column, includes_upper: bool) -> Column:
    """Explode a request into one row per bound.

    ``tier`` is a tiebreaker that sorts a bound before or after data rows (tier 0) of equal value.
    """
    return F.inline(
        F.array(
            F.struct(lower.alias("at"), F.lit(-2).alias("tier")),
            F.struct(
                upper.alias("at"), F.lit(1 if includes_upper else -1).alias("tier")
            ),
        )
    )


def _value_at_lower_bound(name: str) -> Column:
    return F.min_by(name, "tier")


def _value_at_upper_bound(name: str) -> Column:
    return F.max_by(name, "tier")


def lookup_price_ranges(requests: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the Item count and cheapest Item in each request's ``[min_price, max_price]``.

    A null bound leaves that side unbounded; a NaN bound matches nothing.
    """
    prices = (
        filter_by_label(vertices, L.ITEM)
        .filter(is_finite("price"))
        .groupBy(F.col("price").alias("at"), F.lit(0).alias("tier"))
        .agg(
            F.count("*").alias("items"),
            F.min(F.struct(*_PRICE_ORDER)).alias("first_item"),
        )
    )
    lower = F.nanvl(F.coalesce("min_price", F.lit(-_INFINITY)), F.lit(_INFINITY))
    upper = F.nanvl(F.coalesce("max_price", F.lit(_INFINITY)), F.lit(-_INFINITY))
    bounds = requests.select(
        "request_id", _request_bounds(lower, upper, includes_upper=True)
    )
    prices_and_bounds = prices.unionByName(bounds, allowMissingColumns=True)
    running_totals = OrderedGroups.by_range(
        prices_and_bounds, [], ["at", "tier", "request_id"]
    ).after(dearer=ordered.total("items"), next_item=ordered.running_min("first_item"))
    match_count = _value_at_lower_bound("dearer") - _value_at_upper_bound("dearer")
    cheapest = F.when(match_count > 0, _value_at_lower_bound("next_item"))
    return (
        running_totals.rows.filter(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            F.greatest(match_count, F.lit(0)).alias("item_count"),
            cheapest.vertex_id.alias("cheapest_id"),
            cheapest.price.alias("cheapest_price"),
        )
    )


def reviews_in_period(requests: DataFrame, edges: DataFrame) -> DataFrame:
    """For each request, aggregate its product's latest reviews in ``[from_time, to_time)``."""
    review_cols = (*L.KEYS[L.EDGE], "edge_id", "reviewed_at", "rating")
    reviews = filter_by_label(edges, L.REVIEWED).select(*review_cols)
    products = requests.select(F.col("vertex_id").alias("dst")).distinct()
    requested_reviews = salted_join(reviews, products, "dst", "left_semi")
    stats_by_time = (
        get_latest_reviews(requested_reviews, "rating")
        .filter(F.col("reviewed_at").isNotNull())
        .groupBy(
            F.col("dst").alias("vertex_id"), F.unix_micros("reviewed_at").alias("at")
        )
        .agg(
            F.lit(0).alias("tier"),
            F.count("*").alias("reviews"),
            F.count(valid_rating_or_null("rating")).alias("ratings"),
            F.sum(valid_rating_or_null("rating").cast(RATING_DECIMAL_TYPE)).alias(
                "stars"
            ),
        )
    )
    lower = F.coalesce(F.unix_micros("from_time"), F.lit(-_MAX_TIMESTAMP))
    upper = F.coalesce(F.unix_micros("to_time"), F.lit(_MAX_TIMESTAMP))
    bounds = requests.select(
        "request_id", "vertex_id", _request_bounds(lower, upper, includes_upper=False)
    )
    stats_and_bounds = stats_by_time.unionByName(bounds, allowMissingColumns=True)
    running_totals = OrderedGroups.by_range(
        stats_and_bounds, ["vertex_id"], ["at", "tier", "request_id"]
    ).before(
        older_reviews=ordered.total("reviews"),
        older_ratings=ordered.total("ratings"),
        older_stars=ordered.total("stars"),
        newest=ordered.running_max(F.when(F.col("tier") == 0, F.col("at"))),
    )

    def sum_in_period(name: str) -> Column:
        return _value_at_upper_bound(f"older_{name}") - _value_at_lower_bound(
            f"older_{name}"
        )

    has_reviews = sum_in_period("reviews") > 0
    mean_rating = F.try_divide(
        sum_in_period("stars").cast("double"), sum_in_period("ratings")
    )
    return (
        running_totals.rows.filter(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(
            F.greatest(sum_in_period("reviews"), F.lit(0)).alias("review_count"),
            F.when(has_reviews, mean_rating).alias("mean_rating"),
            F.when(
                has_reviews, F.timestamp_micros(_value_at_upper_bound("newest"))
            ).alias("newest_at"),
        )
    )


def reviews_by_text(requests: DataFrame, edges: DataFrame) -> DataFrame:
    """For each request, return its product's reviewed edges whose text equals ``match_text``."""
    lookup_keys = requests.select(
        "request_id",
        F.col("vertex_id").alias("dst"),
        F.col("match_text").alias("review_text"),
    )
    review_cols = ("edge_id", "src", "rating", "reviewed_at")
    reviews = filter_by_label(edges, L.REVIEWED).select(
        "dst", "review_text", *review_cols
    )
    return salted_join(reviews, lookup_keys, ["dst", "review_text"]).select(
        "request_id", *review_cols
    )


def top_reviews_by_customer(
    edges: DataFrame, limit: int, low: float, high: float
) -> DataFrame:
    """Return each customer's top-rated products among those rated in ``[low, high]``."""
    in_range = get_latest_reviews(edges, "rating", "summary").filter(
        F.col("rating").between(low, high)
    )
    top_reviews = top_n_per_group(in_range, "src", [F.desc("rating"), "dst"], limit)
    return top_reviews.select("src", "place", "dst", "rating", "summary")


def latest_reviews_by_item(edges: DataFrame, limit: int) -> DataFrame:
    """Return each product's latest reviews, at most one per customer."""
    dated_reviews = get_latest_reviews(edges, "rating", "summary").filter(
        F.col("reviewed_at").isNotNull()
    )
    latest_reviews = top_n_per_group(
        dated_reviews, "dst", [F.desc("reviewed_at"), "src"], limit
    )
    return latest_reviews.select(
        "dst", "place", "src", "reviewed_at", "rating", "summary"
    )


def rating_histogram(edges: DataFrame) -> DataFrame:
    """Return the rating distribution of each product's latest reviews."""
    rated_reviews = get_latest_reviews(edges, "rating").filter(is_finite("rating"))
    rating_counts = rated_reviews.groupBy("dst", "rating").agg(
        F.count("*").alias("review_count")
    )
    totals = rating_counts.groupBy("dst").agg(F.sum("review_count").alias("reviews"))
    share = (F.col("review_count") / F.col("reviews")).alias("review_share")
    hot_keys = HotKeys.of(filter_by_label(edges, L.REVIEWED), "dst")
    return salted_join(rating_counts, totals, "dst", hot=hot_keys).select(
        "dst", "rating", "review_count", share
    )


def get_neighbors(
    requests: DataFrame, vertices: DataFrame, edges: DataFrame
) -> DataFrame:
    """For each request, return its vertex's neighbors in the requested ``direction``.

    A vertex's neighbors are found and looked up once, regardless of the number of requests. A null
    ``edge_label`` matches any label. The label is part of the join key, so a request is joined only
    to matching edges.
    """
    direction = F.col("direction")
    directions = F.when(direction == "both", F.lit(["out", "in"])).otherwise(
        F.array(direction)
    )
    lookup_keys = requests.select(
        "request_id",
        "vertex_id",
        F.explode(directions).alias("side"),
        F.array("edge_label").alias("wanted"),
    )
    stack_expr = (
        "stack(2, 'out', src, dst, 'in', dst, src) AS (side, vertex_id, neighbor_id)"
    )
    # Keep edge_id so that parallel edges are spread across salt buckets.
    incident_edges = edges.selectExpr("edge_id", "label AS edge_label", stack_expr)
    neighbor_details = vertices.select(
        F.col("vertex_id").alias("neighbor_id"),
        F.col("label").alias("neighbor_label"),
        F.col("title").alias("neighbor_title"),
    )
    hubs = HotKeys.hubs(edges)
    join_keys = ["vertex_id", "side"]
    neighbors = salted_join(
        incident_edges,
        lookup_keys.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
        hubs,
    )
    neighbors = neighbors.drop("edge_id").distinct()
    candidates = salted_join(
        neighbors, neighbor_details, "neighbor_id", "left", hubs
    ).withColumn(
        "wanted", F.explode(F.array(F.array("edge_label"), F.array(F.lit(None))))
    )
    return salted_join(
        candidates, lookup_keys, [*join_keys, "wanted"], hot=hubs
    ).select(
        "request_id",
        "side",
        "edge_label",
        "neighbor_id",
        "neighbor_label",
        "neighbor_title",
    )
