"""Recommend products by traversing also-bought edges from the products that a customer liked.

A popular product with a very long also-bought list would fan out the whole list to every customer
who liked it. To avoid this without changing the result, a customer's longest list over `LONG_LIST`
entries, their *anchor*, is not traversed. Instead, a lookup adds its vote to the candidates from
their other lists. Every other product on the anchor scores exactly 1, and ties are broken by the
smallest id, so only the first entries of the list can reach the top N.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph import labels as L
from shelfgraph.functions.values import null_to_zero
from shelfgraph.operators.edges import (
    filter_by_label,
    get_latest_reviews,
    get_distinct_pairs,
)
from shelfgraph.operators.ordered import OrderedGroups, top_n_per_group
from shelfgraph.operators.skew import HotKeys, salted_join
from shelfgraph.workspace import materialize, materialize_with_count

# An also-bought list with more entries than this can be an anchor.
LONG_LIST = 500

_CANDIDATE = ["customer_id", "item_id"]


def recommend(edges: DataFrame, limit: int, min_rating: float = 4) -> DataFrame:
    """Return each customer's top unreviewed products, by how many liked products link to them."""
    hubs = HotKeys.hubs(filter_by_label(edges, L.REVIEWED, L.ALSO_BOUGHT))
    positive_reviews = get_latest_reviews(edges, "rating").filter(
        F.col("rating").between(min_rating, 5)
    )
    likes = positive_reviews.select("src", "dst").toDF("customer_id", "liked_id")
    reviewed = filter_by_label(edges, L.REVIEWED).select("src", "dst").toDF(*_CANDIDATE)
    also_bought = get_distinct_pairs(edges, L.ALSO_BOUGHT).toDF("liked_id", "item_id")
    list_sizes = (
        filter_by_label(edges, L.ALSO_BOUGHT)
        .groupBy(F.col("src").alias("liked_id"))
        .count()
    )
    long_lists, long_list_count = materialize_with_count(
        list_sizes.filter(F.col("count") > LONG_LIST)
    )

    if long_list_count:
        likes = materialize(likes)
        anchors = _select_anchors(likes, long_lists, reviewed, hubs)
        likes = materialize(salted_join(likes, anchors, "customer_id", "left", hubs))
        entries = salted_join(
            also_bought, long_lists.select("liked_id"), "liked_id", hot=hubs
        )
        unanchored_votes = salted_join(
            likes.filter("anchor_id IS NULL"), also_bought, "liked_id"
        )
        other_list_votes = salted_join(
            likes.filter("liked_id <> anchor_id"), also_bought, "liked_id"
        )
        anchored_scores = _score_anchored_candidates(
            other_list_votes, anchors, entries, limit
        )
        unreviewed_scores = anchored_scores.join(
            reviewed.distinct(), _CANDIDATE, "left_anti"
        )
        scores = _score_unreviewed_candidates(unanchored_votes, reviewed).unionByName(
            unreviewed_scores
        )
    else:
        scores = _score_unreviewed_candidates(
            salted_join(likes, also_bought, "liked_id", hot=hubs), reviewed
        )
    top_candidates = top_n_per_group(
        scores, "customer_id", [F.desc("score"), "item_id"], limit
    )
    return top_candidates.select("customer_id", "place", "item_id", "score")


def _score() -> Column:
    """Return an aggregate that counts the liked products linking to a candidate."""
    return F.count("liked_id").alias("score")


def _score_unreviewed_candidates(votes: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Score unreviewed candidates. Reviews are unioned in as exclusion markers to avoid a join."""
    return (
        votes.unionByName(reviewed, allowMissingColumns=True)
        .groupBy(*_CANDIDATE)
        .agg(_score(), F.bool_or(F.isnull("liked_id")).alias("is_reviewed"))
        .filter("NOT is_reviewed")
        .drop("is_reviewed")
    )


def _select_anchors(
    likes: DataFrame, long_lists: DataFrame, reviewed: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Return the anchor and reviewed-product count for each customer who has an anchor."""
    anchor_id = F.max(F.struct("count", "liked_id")).liked_id.alias("anchor_id")
    review_count = F.count_distinct("item_id").alias("review_count")
    review_counts = reviewed.groupBy("customer_id").agg(review_count)
    candidates = salted_join(likes, long_lists, "liked_id", hot=hubs)
    return materialize(
        candidates.groupBy("customer_id")
        .agg(anchor_id)
        .join(review_counts, "customer_id")
    )


def _score_anchored_candidates(
    other_list_votes: DataFrame, anchors: DataFrame, entries: DataFrame, limit: int
) -> DataFrame:
    """Score candidates for customers with an anchor, adding its vote to those of other lists."""
    entries = entries.withColumnRenamed("liked_id", "anchor_id")
    ordered_entries = OrderedGroups.by_range(entries, ["anchor_id"], ["item_id"])
    anchor_candidates = _top_anchor_candidates(
        anchors, ordered_entries.numbered("place").rows, limit
    )
    votes = other_list_votes.unionByName(anchor_candidates, allowMissingColumns=True)
    scores = materialize(votes.groupBy(*_CANDIDATE, "anchor_id").agg(_score()))
    anchor_votes = ordered_entries.rows.withColumn("vote", F.lit(1))
    joined = salted_join(scores, anchor_votes, ["anchor_id", "item_id"], "left")
    return joined.select(
        *_CANDIDATE, (F.col("score") + null_to_zero("vote")).alias("score")
    )


def _top_anchor_candidates(
    anchors: DataFrame, entries: DataFrame, limit: int
) -> DataFrame:
    """Return enough unscored candidates from each anchor to leave ``limit`` unreviewed ones.

    Ranks are bucketed by bit length, which turns the range condition "rank <= n" into an equi-join
    that fetches fewer than twice the required rows.
    """
    max_rank = F.col("review_count") + limit
    buckets = F.explode(F.sequence(F.lit(1), F.length(F.bin(max_rank))))
    bucketed_entries = entries.withColumn("tier", F.length(F.bin("place")))
    candidates = salted_join(
        anchors.withColumn("tier", buckets), bucketed_entries, ["anchor_id", "tier"]
    )
    return candidates.filter(F.col("place") <= max_rank).select(
        *_CANDIDATE, "anchor_id"
    )
