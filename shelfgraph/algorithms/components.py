"""Connected and strongly connected components, with no limit on path length.

Both algorithms number the nodes in hash order rather than id order, and use the smallest number as
the component's leader (representative). A long chain then shrinks by a fraction of its length in
each iteration, rather than by one node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.algorithms.adjacency import (
    Adjacency,
    join_endpoint_values,
    disable_broadcast,
    assign_node_numbers,
    relabel_endpoints,
)
from shelfgraph.operators.edges import add_reverse_edges, ends, to_undirected
from shelfgraph.operators.skew import HotKeys, salted_join
from shelfgraph.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)


def _number_nodes_by_hash(ids: DataFrame) -> DataFrame:
    return assign_node_numbers(ids.distinct().sortWithinPartitions(F.xxhash64("id")))


def _encode_edges(distinct_links: DataFrame, nodes: DataFrame) -> tuple[DataFrame, int]:
    links, link_count = materialize_with_count(distinct_links)
    return (
        materialize(relabel_endpoints(links, nodes, HotKeys.hubs(links, link_count))),
        link_count,
    )


def _label_components(nodes: DataFrame, leaders: DataFrame) -> DataFrame:
    """Label each ``id`` with the smallest id in its component and the component's size.

    A node without a leader forms a singleton component.
    """
    members, node_count = materialize_with_count(
        nodes.join(
            disable_broadcast(leaders.toDF("number", "leader")), "number", "left"
        ).select("id", F.coalesce("leader", "number").alias("leader"))
    )
    components = members.groupBy("leader").agg(
        F.min("id").alias("component"), F.count("*").alias("size")
    )
    hot_keys = HotKeys.of(members, "leader", row_count=node_count)
    labelled = salted_join(
        members, disable_broadcast(components), "leader", hot=hot_keys
    )
    return labelled.select("id", "component", "size")


def connected_components(
    edges: DataFrame, extra_ids: DataFrame | None = None
) -> DataFrame:
    """Return the ``component`` and its ``size`` for each edge endpoint and each of ``extra_ids``.

    Each iteration maps every node to the smallest number among itself and its neighbours and
    contracts the graph with that mapping, until no edges remain. The graph shrinks each time, so
    the first iteration does most of the work. The mappings are then composed in reverse order.
    """
    edges = edges.select("src", "dst")
    nodes = _number_nodes_by_hash(
        ends(edges) if extra_ids is None else ends(edges).union(extra_ids)
    )
    links, link_count = _encode_edges(to_undirected(edges), nodes)
    mappings = []
    while link_count:
        min_neighbours = (
            add_reverse_edges(links).groupBy("src").agg(F.least("src", F.min("dst")))
        )
        mapping, node_count = materialize_with_count(
            min_neighbours.toDF("node", "leader")
        )
        mappings.append((mapping, node_count))
        contracted = relabel_endpoints(links, mapping, HotKeys.hubs(links, link_count))
        links, link_count = materialize_with_count(to_undirected(contracted))

    leaders = links.toDF("node", "leader")
    for mapping, node_count in reversed(mappings):
        hot_keys = HotKeys.of(mapping, "leader", row_count=node_count)
        final_leaders = disable_broadcast(leaders.toDF("leader", "last"))
        composed = salted_join(mapping, final_leaders, "leader", "left", hot_keys)
        leaders = composed.select("node", F.coalesce("last", "leader").alias("leader"))
    return _label_components(nodes, leaders)


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected ``component`` and its ``size`` for each edge endpoint.

    Each pass finds every node's minimum ancestor and minimum descendant. If the two are equal,
    that number is the leader of the node's component. Nodes in the same unresolved component share
    both values, so edges whose endpoints differ on either are removed. The next pass processes all
    remaining subgraphs together.
    """
    edges = edges.select("src", "dst")
    nodes = _number_nodes_by_hash(ends(edges))
    links, link_count = _encode_edges(edges.filter("src <> dst").distinct(), nodes)
    leaders = links.limit(0)
    while link_count:
        links, link_count = _trim_sources_and_sinks(links, link_count)
        if not link_count:
            break
        min_reachable = _find_min_reachable(links, link_count)
        is_resolved = F.col("ancestor") == F.col("descendant")
        leaders = leaders.union(
            min_reachable.filter(is_resolved).select("node", "ancestor")
        )
        subgraphs = min_reachable.filter(~is_resolved).select(
            "node", F.struct("ancestor", "descendant")
        )
        labelled_links = join_endpoint_values(
            links, subgraphs, HotKeys.hubs(links, link_count)
        )
        internal_links = labelled_links.filter(F.col("src_value") == F.col("dst_value"))
        links, link_count = materialize_with_count(internal_links.select("src", "dst"))
    return _label_components(nodes, leaders)


def _trim_sources_and_sinks(links: DataFrame, link_count: int) -> tuple[DataFrame, int]:
    """Drop edges incident to source or sink nodes, which cannot be part of a cycle."""
    hot_keys = HotKeys.hubs(links, link_count)
    with_incoming = disable_broadcast(
        links.select(F.col("dst").alias("src")).distinct()
    )
    with_outgoing = disable_broadcast(
        links.select(F.col("src").alias("dst")).distinct()
    )
    trimmed = salted_join(links, with_incoming, "src", "left_semi", hot_keys)
    return materialize_with_count(
        salted_join(trimmed, with_outgoing, "dst", "left_semi", hot_keys)
    )


def _find_min_reachable(links: DataFrame, link_count: int) -> DataFrame:
    """Return the minimum ``ancestor`` and ``descendant`` of each ``node``, including itself.

    Both directions are computed in the same iterations using two copies of the graph: node n is 2n
    in the forward copy and 2n + 1 in the reversed copy.
    """
    src, dst = 2 * F.col("src"), 2 * F.col("dst")
    link_copies = F.array(
        F.struct(src.alias("src"), dst.alias("dst")),
        F.struct((dst + 1).alias("src"), (src + 1).alias("dst")),
    )
    min_ancestors = _find_min_ancestors(
        links.select(F.inline(link_copies)), 2 * link_count
    )
    is_forward = F.col("id") % 2 == 0
    decoded_min = F.shiftright("lowest", 1)
    return materialize(
        min_ancestors.groupBy(F.shiftright("id", 1).alias("node")).agg(
            F.min(F.when(is_forward, decoded_min)).alias("ancestor"),
            F.min(F.when(~is_forward, decoded_min)).alias("descendant"),
        )
    )


def _find_min_ancestors(links: DataFrame, link_count: int) -> DataFrame:
    """Return the smallest node number that can reach each ``id``, as ``lowest``.

    Each node receives messages from in-neighbours whose value changed in the previous iteration,
    and also adopts the value of its smallest known ancestor. This pointer jumping lets a value
    propagate several hops per iteration.
    """
    min_value = F.min("lowest")
    agg_exprs = min_value.alias("lowest"), (min_value < F.max("old")).alias(
        "is_changed"
    )
    parents = links.select(F.col("dst").alias("id"), F.col("src").alias("lowest"))
    initial = ends(links).select(
        "id", F.col("id").alias("lowest"), F.col("id").alias("old")
    )
    metrics = F.struct(F.count("*"), F.count_if("is_changed"))
    state, (node_count, changed_count) = materialize_with_metric(
        initial.unionByName(parents, allowMissingColumns=True)
        .groupBy("id")
        .agg(*agg_exprs),
        metrics,
    )
    with Adjacency(links, link_count) as graph:
        while changed_count:
            messages = state.filter("is_changed").select("id", "lowest")
            current = state.select("id", F.col("lowest").alias("old"))
            hot_keys = HotKeys.of(current, "old", row_count=node_count)
            ancestor_values = disable_broadcast(
                state.select(F.col("id").alias("old"), "lowest")
            )
            shortcuts = salted_join(current, ancestor_values, "old", hot=hot_keys)
            candidates = shortcuts.unionByName(
                graph.send(messages), allowMissingColumns=True
            )
            state, (_, changed_count) = materialize_with_metric(
                candidates.groupBy("id").agg(*agg_exprs), metrics
            )
    return state
