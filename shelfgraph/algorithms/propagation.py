"""Iterative message-passing graph algorithms.

Each iteration is one join and one aggregation. Results are materialized to shared storage to
truncate their lineage, and any metric that controls the loop is observed during that write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.algorithms.adjacency import Adjacency
from shelfgraph.frames import union_all
from shelfgraph.functions.values import null_to_zero
from shelfgraph.operators.edges import add_reverse_edges, ends
from shelfgraph.operators.skew import HotKeys, salted_join
from shelfgraph.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# After this many levels, BFS prunes the edges that point to visited nodes.
_LEVELS_PER_PHASE = 16


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank ``score`` of each ``id`` from distinct directed edges.

    Scores sum to 1. A dangling node (no outgoing edges) distributes its score across all nodes.
    """
    edges, edge_count = materialize_with_count(edges)
    is_source = F.col("end") == 0
    nodes, counts = materialize_with_metric(
        edges.select(F.posexplode(F.array("src", "dst")).alias("end", "id"))
        .groupBy("id")
        .agg(F.count_if(is_source).alias("out_degree")),
        F.struct(F.count("*"), F.count_if(F.col("out_degree") == 0)),
    )
    node_count, dangling_count = counts
    uniform_score = 1 / max(node_count, 1)
    scores = nodes.withColumn("score", F.lit(uniform_score))
    dangling_mass = dangling_count * uniform_score
    dangling_mass_expr = null_to_zero(
        F.sum(F.when(F.col("out_degree") == 0, F.col("score")))
    )
    with Adjacency(edges, edge_count) as graph:
        for _ in range(iterations):
            contributions = scores.select(
                "id", F.try_divide("score", "out_degree").alias("inflow")
            )
            base_score = (1 - damping + damping * dangling_mass) * uniform_score
            updated_scores = (
                graph.send(contributions.dropna())
                .unionByName(nodes, allowMissingColumns=True)
                .groupBy("id")
                .agg(
                    F.max("out_degree").alias("out_degree"),
                    (base_score + damping * null_to_zero(F.sum("inflow"))).alias(
                        "score"
                    ),
                )
            )
            scores, dangling_mass = materialize_with_metric(
                updated_scores, dangling_mass_expr
            )
    return scores.select("id", "score")


def multi_source_bfs(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``id`` with its nearest ``origin_id`` and the distance in ``hops``.

    Ties go to the smallest ``origin_id``. The breadth-first search runs until the frontier is
    empty, and only the frontier sends messages. Nodes visited in earlier phases are not checked
    again because their incoming edges have been pruned.
    """
    edges, edge_count = materialize_with_count(edges)
    origin_ids = origins.toDF("id").dropna().distinct()
    frontier, frontier_size = materialize_with_count(
        origin_ids.withColumn("origin_id", F.col("id"))
    )
    hops, phases = 0, []
    levels = [frontier.withColumn("hops", F.lit(hops))]
    while True:
        with Adjacency(edges, edge_count) as graph:
            while frontier_size and len(levels) < _LEVELS_PER_PHASE:
                hops += 1
                candidates = (
                    graph.send(frontier)
                    .groupBy("id")
                    .agg(F.min("origin_id").alias("origin_id"))
                )
                unvisited = (
                    candidates.join(union_all(levels), "id", "left_anti")
                    if levels
                    else candidates
                )
                frontier, frontier_size = materialize_with_count(unvisited)
                levels.append(frontier.withColumn("hops", F.lit(hops)))
        if not frontier_size:
            return union_all([*phases, *levels]).select("id", "hops", "origin_id")
        phases.append(materialize(union_all(levels)))
        visited = phases[-1].select(F.col("id").alias("dst"))
        levels = []
        hubs = HotKeys.of(edges, "dst", row_count=edge_count)
        remaining_edges = salted_join(edges, visited, "dst", "left_anti", hubs)
        edges, edge_count = materialize_with_count(remaining_edges)


def label_propagation(edges: DataFrame, iterations: int) -> DataFrame:
    """Run label propagation and return each ``id``, its ``community`` and the community ``size``.

    Expects edges from `to_undirected`. All nodes synchronously adopt the most frequent label among
    their neighbours and themselves. Ties go to the smallest label.
    """
    edges, edge_count = materialize_with_count(edges)
    labels = ends(edges).distinct().withColumn("community", F.col("id"))
    top_label = F.min(F.struct(-F.col("count"), "community")).community.alias(
        "community"
    )
    with Adjacency(add_reverse_edges(edges), 2 * edge_count) as graph:
        for _ in range(iterations):
            votes = (
                graph.send(labels)
                .unionByName(labels)
                .groupBy("id", "community")
                .count()
            )
            labels = materialize(votes.groupBy("id").agg(top_label))
    sizes = labels.groupBy("community").agg(F.count("*").alias("size"))
    large_communities = HotKeys.of(labels, "community", row_count=2 * edge_count)
    return salted_join(labels, sizes, "community", hot=large_communities).select(
        "id", "community", "size"
    )


def k_core(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return the largest node set in which every node has at least ``min_degree`` neighbours.

    Expects edges from `to_undirected`. Nodes below the minimum degree are removed iteratively. A
    removed node only decrements its neighbours' degrees, so each edge is traversed at most once in
    each direction. Only nodes that have lost a neighbour are carried between iterations.
    """
    edges, edge_count = materialize_with_count(edges)
    below_min_degree = F.col("full_degree") < min_degree
    degrees = ends(edges).groupBy("id").agg(F.count("*").alias("full_degree"))
    nodes, removed_count = materialize_with_metric(
        degrees, F.count_if(below_min_degree)
    )
    removed = nodes.filter(below_min_degree)
    candidates = nodes.filter(~below_min_degree)
    # Attach the destination's degree to each edge to avoid a lookup in every iteration.
    targets = candidates.select(
        F.col("id").alias("dst"), F.struct("id", "full_degree").alias("node")
    )
    hubs = HotKeys.hubs(edges, 2 * edge_count)
    edges_with_degree = salted_join(
        add_reverse_edges(edges), targets, "dst", hot=hubs
    ).select("src", "node")
    remaining_degree = F.col("full_degree") - null_to_zero("lost")
    is_newly_removed = (remaining_degree < min_degree) & (
        remaining_degree + F.col("just_lost") >= min_degree
    )
    changed = candidates.limit(0).withColumn("lost", F.lit(0))
    with Adjacency(
        materialize(edges_with_degree.toDF("src", "dst")), 2 * edge_count
    ) as graph:
        while removed_count:
            decrements = graph.send(removed.select("id")).selectExpr(
                "id.*", "1 AS lost", "1 AS news"
            )
            total_decrements = (
                union_all([changed.drop("just_lost"), decrements])
                .groupBy("id", "full_degree")
                .agg(F.sum("lost").alias("lost"), F.count("news").alias("just_lost"))
            )
            changed, removed_count = materialize_with_metric(
                total_decrements, F.count_if(is_newly_removed)
            )
            removed = changed.filter(is_newly_removed)
    return (
        candidates.join(changed.select("id", "lost"), "id", "left")
        .select("id", remaining_degree.alias("core_degree"), "full_degree")
        .filter(F.col("core_degree") >= min_degree)
    )
