"""Triangle counts and local clustering coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.algorithms.adjacency import assign_node_numbers, relabel_endpoints
from shelfgraph.functions.values import null_to_zero
from shelfgraph.operators.edges import ends
from shelfgraph.operators.skew import HotKeys, salted_join
from shelfgraph.workspace import materialize, materialize_with_count


def count_triangles(links: DataFrame) -> DataFrame:
    """Return the degree, triangle count and local clustering coefficient of each ``id``.

    Expects edges as returned by `to_undirected`. Each edge is oriented away from its lower-degree
    endpoint, so with m edges no adjacency list exceeds sqrt(2m) entries and a hub's list is nearly
    empty. Each triangle is found once, by intersecting the adjacency lists of its two lowest-ranked
    nodes, without enumerating pairs of neighbours.
    """
    links, link_count = materialize_with_count(links)
    degrees = ends(links).groupBy("id").agg(F.count("*").alias("neighbor_count"))
    nodes = assign_node_numbers(degrees.orderBy("neighbor_count", "id"))
    encoded_links = relabel_endpoints(
        links, nodes.select("id", "number"), HotKeys.hubs(links, link_count)
    )
    adjacency = materialize(
        encoded_links.groupBy(F.least("src", "dst").alias("low")).agg(
            F.sort_array(F.collect_list(F.greatest("src", "dst"))).alias("higher")
        )
    )

    neighbours_after_middle = F.slice("higher", F.col("index") + 2, F.size("higher"))
    candidates = (
        adjacency.select("*", F.posexplode("higher").alias("index", "middle"))
        .select("low", "middle", neighbours_after_middle.alias("open"))
        .filter(F.size("open") > 0)
    )
    hot_keys = HotKeys.of(candidates, "middle", row_count=link_count)
    joined = salted_join(
        candidates, adjacency.toDF("middle", "higher"), "middle", hot=hot_keys
    )
    triangle_counts = (
        joined.select(
            "low",
            "middle",
            F.explode(F.array_intersect("open", "higher")).alias("high"),
        )
        .select(F.explode(F.array("low", "middle", "high")).alias("number"))
        .groupBy("number")
        .count()
    )
    degree = F.col("neighbor_count")
    count = null_to_zero("count")
    return nodes.join(triangle_counts, "number", "left").select(
        "id",
        "neighbor_count",
        count.alias("triangle_count"),
        null_to_zero(F.try_divide(count, degree / 2 * (degree - 1))).alias(
            "clustering"
        ),
    )
