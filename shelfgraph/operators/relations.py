"""Analyze item-to-item relations: label overlap and cheaper alternatives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph import labels as L
from shelfgraph.frames import literal_table
from shelfgraph.functions.values import is_finite, valid_rating_or_null
from shelfgraph.operators.edges import (
    filter_by_label,
    get_latest_reviews,
    get_distinct_links,
)
from shelfgraph.operators.skew import HotKeys, salted_join
from shelfgraph.workspace import materialize

# Mean ratings within this tolerance are treated as equal.
RATING_TOLERANCE = 1e-9


def compute_label_overlap(
    edges: DataFrame, labels: tuple[str, ...] = L.RELATED_LABELS
) -> DataFrame:
    """Count the links shared by each ordered pair of labels, in the same and reverse direction.

    One aggregation builds a label bitmask per direction for each linked pair of ids. All label
    pairs (sixteen by default) are then compared using the counts of these few masks, with no join.
    """
    label_array = F.lit(list(labels))
    label_bit = F.pow(2, F.array_position(label_array, F.col("label")) - 1).cast("int")
    is_ascending = F.col("src") < F.col("dst")
    bitmask_counts = (
        filter_by_label(edges, *labels)
        .filter(F.col("src") != F.col("dst"))
        .groupBy(F.least("src", "dst"), F.greatest("src", "dst"))
        .agg(
            F.bit_or(F.when(is_ascending, label_bit).otherwise(0)).alias("up"),
            F.bit_or(F.when(~is_ascending, label_bit).otherwise(0)).alias("down"),
        )
        .groupBy("up", "down")
        .count()
    )
    zero_row = literal_table(
        edges.sparkSession,
        [{"up": 0, "down": 0, "count": 0}],
        "up int, down int, count bigint",
    )
    up_a, down_a, up_b, down_b = (
        F.getbit(mask_col, bit_col) for bit_col in "ab" for mask_col in ("up", "down")
    )

    def count_links(flags: Column) -> Column:
        return F.sum(F.col("count") * flags)

    same_count = count_links(up_a * up_b + down_a * down_b)
    bit_positions = F.explode(F.lit(list(range(len(labels)))))
    return (
        bitmask_counts.unionByName(zero_row)
        .withColumn("a", bit_positions)
        .withColumn("b", bit_positions)
        .groupBy(
            F.get(label_array, "a").alias("label_a"),
            F.get(label_array, "b").alias("label_b"),
        )
        .agg(
            count_links(up_a + down_a).alias("edge_count"),
            same_count.alias("same_count"),
            count_links(up_a * down_b + down_a * up_b).alias("reverse_count"),
            F.try_divide(
                same_count, count_links(up_a + down_a + up_b + down_b) - same_count
            ).alias("jaccard"),
        )
    )


def find_cheaper_alternatives(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each product's cheapest co-viewed alternative that costs less and is rated no lower."""
    ratings = (
        get_latest_reviews(edges, "rating")
        .groupBy(F.col("dst").alias("vertex_id"))
        .agg(F.avg(valid_rating_or_null("rating")).alias("rating"))
        .dropna()
    )
    priced_items = filter_by_label(vertices, L.ITEM).filter(
        is_finite("price") & (F.col("price") > 0)
    )
    rated_items = materialize(
        priced_items.select("vertex_id", "price").join(ratings, "vertex_id")
    )
    hubs = HotKeys.hubs(filter_by_label(edges, L.VIEWED_WITH))
    co_viewed = get_distinct_links(edges, L.VIEWED_WITH)
    with_src_details = salted_join(
        co_viewed, rated_items.toDF("src", "price", "rating"), "src", hot=hubs
    )
    item_pairs = salted_join(
        with_src_details,
        rated_items.toDF("dst", "other_price", "other_rating"),
        "dst",
        hot=hubs,
    )
    saving = (F.col("price") - F.col("other_price")).alias("saving")
    return (
        item_pairs.filter(F.col("other_price") < F.col("price"))
        .filter(F.col("other_rating") >= F.col("rating") - RATING_TOLERANCE)
        .groupBy(F.col("src").alias("item_id"))
        .agg(
            F.count("*").alias("alternative_count"),
            F.min(F.struct("other_price", "dst", saving, "other_rating")).alias(
                "cheapest"
            ),
        )
        .select(
            "item_id",
            "alternative_count",
            F.col("cheapest.dst").alias("alternative_id"),
            "cheapest.saving",
            F.col("cheapest.other_rating").alias("alternative_rating"),
        )
    )
