"""Graph embeddings in which products with similar neighbourhoods have similar vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph import labels as L
from shelfgraph.algorithms.adjacency import Adjacency
from shelfgraph.operators.edges import (
    add_reverse_edges,
    ends,
    filter_by_label,
    to_undirected,
)
from shelfgraph.operators.skew import HotKeys
from shelfgraph.workspace import materialize, materialize_with_count

# Each dimension is initialised from one bit of the node's hash, so the maximum is 64.
DIMENSIONS = 32

# Within a task, each dimension is a separate column so Spark can sum it in generated code.
_DIMENSION_COLUMNS = [f"x{dim}" for dim in range(DIMENSIONS)]
_VECTOR_SQL = f"array({', '.join(_DIMENSION_COLUMNS)})"

_NODE_ATTRIBUTES = ("degree", "items")

# Target number of vectors to aggregate per task.
_MESSAGES_PER_TASK = 4_000_000


def _scale_to_norm(nodes: DataFrame, norm_sql: str) -> DataFrame:
    """Scale each node's vector to the L2 norm given by the SQL expression ``norm_sql``."""
    sum_of_squares = " + ".join(f"{dim} * {dim}" for dim in _DIMENSION_COLUMNS)
    with_scale = nodes.selectExpr(
        "*", f"{norm_sql} / greatest(sqrt({sum_of_squares}), 1e-12) AS scale"
    )
    other_cols = (name for name in nodes.columns if name not in _DIMENSION_COLUMNS)
    return with_scale.selectExpr(
        *other_cols, *(f"float({dim} * scale) AS {dim}" for dim in _DIMENSION_COLUMNS)
    )


def _encode_as_signs(nodes: DataFrame) -> tuple[DataFrame, list[str]]:
    """Pack initial vectors as sign bits and one magnitude; also return SQL for each dimension."""
    packed = nodes.selectExpr(
        "id",
        *_NODE_ATTRIBUTES,
        "xxhash64(id) AS signs",
        f"abs({_DIMENSION_COLUMNS[0]}) AS size",
    )
    return packed, [
        f"(2 * getbit(signs, {bit}) - 1) * size" for bit in range(DIMENSIONS)
    ]


def _encode_as_arrays(nodes: DataFrame) -> tuple[DataFrame, list[str]]:
    """Pack vectors as arrays to halve their shuffle size; also return SQL for each dimension."""
    packed = nodes.selectExpr("id", *_NODE_ATTRIBUTES, f"{_VECTOR_SQL} AS vector")
    return packed, [f"vector[{i}]" for i in range(DIMENSIONS)]


def _aggregate_messages(
    messages: DataFrame, agg_exprs: list[Column], hot_keys: HotKeys, num_partitions: int
) -> DataFrame:
    """Aggregate messages by ``id`` using ``agg_exprs``.

    Most nodes receive too few messages per task to benefit from partial sums, which are doubles.
    Their messages are shuffled unaggregated, and copies of a vector in one partition compress very
    well. Only hot keys are pre-aggregated before the shuffle, to avoid skew.
    """
    is_hot = hot_keys.is_hot("id")
    non_hot_sums = (
        messages.filter(~is_hot)
        .repartition(num_partitions, "id")
        .groupBy("id")
        .agg(*agg_exprs)
    )
    return non_hot_sums.union(messages.filter(is_hot).groupBy("id").agg(*agg_exprs))


def compute_item_embeddings(
    vertices: DataFrame, edges: DataFrame, steps: int = 3
) -> DataFrame:
    """Compute a unit-length embedding for each Item, so dot products give cosine similarity.

    Uses iterated random projection (Chen et al., "Fast and Accurate Network Embeddings via Very
    Sparse Random Projection", 2019). Each vertex is initialised with random signs from a hash of
    its id, then repeatedly updated to the normalised sum over itself and its neighbours, including
    customers and categories. High-degree neighbours are down-weighted so that hubs do not make all
    products similar. The vectors stay distributed throughout, and the result is deterministic.

    An Item with a ``neighbor_count`` of 0 keeps its random vector, which is unrelated to any other.
    """
    undirected_edges, edge_count = materialize_with_count(to_undirected(edges))
    items = filter_by_label(vertices, L.ITEM).selectExpr(
        "vertex_id AS id", "0 AS degree", "1 AS items"
    )
    sign_exprs = (
        f"getbit(xxhash64(id), {bit}) - 0.5D AS {dim}"
        for bit, dim in enumerate(_DIMENSION_COLUMNS)
    )
    attribute_sums = [F.sum(name).alias(name) for name in _NODE_ATTRIBUTES]
    node_occurrences = items.union(ends(undirected_edges).selectExpr("id", "1", "0"))
    nodes = materialize(node_occurrences.groupBy("id").agg(*attribute_sums)).selectExpr(
        "*", *sign_exprs
    )

    hot_keys = HotKeys.hubs(undirected_edges, edge_count)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, 1 + 2 * edge_count // _MESSAGES_PER_TASK)
    with Adjacency(add_reverse_edges(undirected_edges), 2 * edge_count) as graph:
        for step in range(steps):
            weighted = _scale_to_norm(nodes, "1 / sqrt(degree + 1)")
            packed, dim_exprs = (
                _encode_as_arrays(materialize(weighted))
                if step
                else _encode_as_signs(weighted)
            )
            messages = packed.unionByName(
                graph.send(packed.drop(*_NODE_ATTRIBUTES)), allowMissingColumns=True
            )
            dim_sums = [
                F.expr(f"sum({expr}) AS {dim}")
                for expr, dim in zip(dim_exprs, _DIMENSION_COLUMNS)
            ]
            nodes = _aggregate_messages(
                messages, attribute_sums + dim_sums, hot_keys, num_partitions
            )
        embeddings = materialize(_scale_to_norm(nodes.filter("items > 0"), "1"))
    return embeddings.selectExpr(
        "id AS item_id", "degree AS neighbor_count", f"{_VECTOR_SQL} AS embedding"
    )
