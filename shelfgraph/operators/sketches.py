"""Sketch-based approximate aggregations that scan all rows but shuffle only small summaries."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph import labels as L
from shelfgraph.functions.values import is_finite, utc_year
from shelfgraph.operators.categories import get_memberships
from shelfgraph.operators.edges import filter_by_label
from shelfgraph.operators.skew import HotKeys, salted_join

# HyperLogLog sketches use 2 ** SKETCH_BITS registers, giving a standard error of 0.8%.
SKETCH_BITS = 14

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Number of per-partition frequency sketches in each partial merge before the final merge.
_SKETCHES_PER_MERGE = 1_024


def _distinct_sketch(*columns: str) -> Column:
    return F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)


def estimate_graph_size(element_keys: DataFrame) -> DataFrame:
    """Estimate distinct elements per label from the output of `elements.extract_element_keys`."""
    estimate = F.hll_sketch_estimate(_distinct_sketch("src", "dst")).alias(
        "estimated_count"
    )
    return element_keys.groupBy("kind", "label").agg(estimate)


def estimate_category_reach(edges: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per category, by year and overall (``all``).

    Customers are pre-aggregated into sketches by product and year before the category join, so
    even a heavily reviewed product contributes only a few rows and does not skew the join.
    """
    year = utc_year("reviewed_at").cast("string").alias("year")
    item_sketches = (
        filter_by_label(edges, L.REVIEWED)
        .groupBy(F.col("dst").alias("item_id"), year)
        .agg(_distinct_sketch("src").alias("customers"))
    )
    merged_sketch = F.hll_union_agg("customers")
    return (
        item_sketches.join(get_memberships(edges), "item_id")
        .groupBy("category_id", "year")
        .agg(merged_sketch.alias("customers"))
        .withColumn(
            "time_span", F.explode(F.array_compact(F.array("year", F.lit("all"))))
        )
        .groupBy("category_id", "time_span")
        .agg(F.hll_sketch_estimate(merged_sketch).alias("estimated_customers"))
    )


def estimate_price_quantiles(
    vertices: DataFrame, edges: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate the named quantiles of finite prices per category, without interpolation."""
    prices = filter_by_label(vertices, L.ITEM).filter(is_finite("price"))
    hot_keys = HotKeys.of(filter_by_label(edges, L.BELONGS_IN_CATEGORY), "src")
    category_prices = salted_join(
        get_memberships(edges),
        prices.select(F.col("vertex_id").alias("item_id"), "price"),
        "item_id",
        hot=hot_keys,
    )
    estimates = F.percentile_approx(
        "price", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return category_prices.groupBy("category_id").agg(
        F.count("*").alias("priced_items"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def find_hub_vertices(edges: DataFrame, min_share: float) -> DataFrame:
    """Find vertices that are the ``dst`` of at least ``min_share`` of all edge rows.

    Vertices with less than half that share are never returned. A frequent-items sketch with M
    counters has an error of at most 3.5 / M of the row count; M is chosen to keep this below a
    quarter of ``min_share``.
    """
    num_counters = math.ceil(20 / min_share)
    num_candidates = math.ceil(2 / min_share)
    sketch = F.expr(f"approx_top_k_accumulate(dst, {num_counters}) AS sketch")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch")
    return (
        edges.withColumn("group", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("group")
        .agg(sketch, F.count("*").alias("rows"))
        # Group by a constant so empty input yields no rows; zero sketches cannot be combined.
        .groupBy(F.lit("all"))
        .agg(merged_sketch, F.sum("rows").alias("rows"))
        .select(
            "rows", F.expr(f"inline(approx_top_k_estimate(sketch, {num_candidates}))")
        )
        .filter(F.col("count") >= 0.75 * min_share * F.col("rows"))
        .select(
            F.col("item").alias("vertex_id"), F.col("count").alias("estimated_edges")
        )
    )
