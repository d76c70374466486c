"""Test the graph algorithms against reference implementations built on Python sets."""

from collections import Counter, defaultdict

from shelfgraph.algorithms import components
from shelfgraph.plans import structure
from shelfgraph.workspace import materialize
from tests.support import model
from tests.support.compare import assert_same_rows


def _build_directed_adjacency(data, *labels, reverse=False):
    """Map each endpoint of the edges with the given labels to its out-neighbours, excluding itself."""
    graph = defaultdict(set)
    for edge in model.stored_edges(data, *labels):
        src, dst = (edge["dst"], edge["src"]) if reverse else (edge["src"], edge["dst"])
        graph[src] |= {dst} - {src}
        graph[dst] |= set()
    return graph


def _build_undirected_adjacency(data, *labels):
    forward = _build_directed_adjacency(data, *labels)
    backward = _build_directed_adjacency(data, *labels, reverse=True)
    return defaultdict(set, {node: forward[node] | backward[node] for node in forward})


def _build_co_purchase_graph(data):
    graph = _build_undirected_adjacency(data, "also_bought", "purchased_with")
    return {node: neighbours for node, neighbours in graph.items() if neighbours}


def _find_reachable_nodes(graph, start, allowed_nodes=None):
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = {
            dst
            for src in frontier
            for dst in graph[src]
            if allowed_nodes is None or dst in allowed_nodes
        } - visited
    return visited


def _assign_components(nodes, find_component):
    unassigned = set(nodes)
    while unassigned:
        component = find_component(unassigned.pop())
        unassigned -= component
        component_id = min(component)
        yield from ((node, component_id, len(component)) for node in component)


def test_pagerank(spark, data):
    linked_nodes = {
        node
        for node, neighbours in _build_undirected_adjacency(
            data, *model.RELATED_LISTS
        ).items()
        if neighbours
    }
    graph = {
        node: targets
        for node, targets in _build_directed_adjacency(
            data, *model.RELATED_LISTS
        ).items()
        if node in linked_nodes
    }
    scores = {node: 1 / len(graph) for node in graph}
    for _ in range(10):
        dangling_mass, contributions = (
            sum(scores[node] for node in graph if not graph[node]),
            Counter(),
        )
        for node, targets in graph.items():
            contributions.update(
                dict.fromkeys(targets, scores[node] / max(len(targets), 1))
            )
        scores = {
            n: 0.15 / len(graph)
            + 0.85 * (contributions[n] + dangling_mass / len(graph))
            for n in graph
        }
    assert_same_rows(structure.item_pagerank(spark, data.dir), scores.items())


def test_connected_components(spark, data):
    graph = _build_undirected_adjacency(data, *model.RELATED_LISTS)
    item_ids = {
        v["vertex_id"] for v in data.rows("graph_vertices") if v["label"] == "Item"
    }
    expected = _assign_components(
        item_ids | set(graph), lambda node: _find_reachable_nodes(graph, node)
    )
    assert_same_rows(structure.item_components(spark, data.dir), expected)


def test_strongly_connected_components(spark, data):
    forward, backward = (
        _build_directed_adjacency(data, "also_bought", reverse=r) for r in (False, True)
    )
    expected = _assign_components(
        forward,
        lambda n: _find_reachable_nodes(backward, n, _find_reachable_nodes(forward, n)),
    )
    assert_same_rows(structure.also_bought_strong_components(spark, data.dir), expected)


def test_components_do_not_broadcast_nodes_or_edges(spark, written_plans):
    cycle_with_tail = "stack(3, 'a', 'b', 'b', 'a', 'b', 'c') AS (src, dst)"
    edges_df = spark.range(1).selectExpr(cycle_with_tail)
    strong_components_df = components.strongly_connected_components(edges_df)
    components_df = components.connected_components(edges_df)
    assert_same_rows(
        materialize(strong_components_df), [("a", "a", 2), ("b", "a", 2), ("c", "c", 1)]
    )
    assert_same_rows(materialize(components_df), [(node, "a", 3) for node in "abc"])
    assert sum("BroadcastExchange" in plan for plan in written_plans) == 0


def test_hops_from_origins(spark, data):
    graph = _build_directed_adjacency(data, *model.RELATED_LISTS)
    origins = {
        r["vertex_id"] for r in data.rows("read_requests") if r["kind"] == "origin"
    } - {None}
    queue, visited = [(origin, 0, origin) for origin in sorted(origins)], set(origins)
    for node, hops, origin in queue:
        queue += [(target, hops + 1, origin) for target in graph[node] - visited]
        visited |= graph[node]
    assert_same_rows(structure.hops_from_origins(spark, data.dir), queue)


def test_label_propagation_communities(spark, data):
    graph = _build_co_purchase_graph(data)
    community_by_node = {node: node for node in graph}
    for _ in range(5):
        label_counts = {
            node: Counter(community_by_node[n] for n in {node, *graph[node]})
            for node in graph
        }
        community_by_node = {
            node: max(sorted(counts), key=counts.get)
            for node, counts in label_counts.items()
        }
    sizes = Counter(community_by_node.values())
    expected = [
        (node, community_id, sizes[community_id])
        for node, community_id in community_by_node.items()
    ]
    assert_same_rows(structure.item_communities(spark, data.dir), expected)


def test_k_core(spark, data):
    graph = _build_co_purchase_graph(data)
    core = set(graph)
    while low_degree_nodes := {node for node in core if len(graph[node] & core) < 5}:
        core -= low_degree_nodes
    expected = [(node, len(graph[node] & core), len(graph[node])) for node in core]
    assert_same_rows(structure.item_dense_core(spark, data.dir), expected)
