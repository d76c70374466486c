"""Shared helpers for iterative graph algorithms: pre-partitioned edges and numeric node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.operators.skew import HotKeys, salted_join
from shelfgraph.session import shuffle_partitions
from shelfgraph.workspace import materialize

# Minimum number of edges that justifies the overhead of an additional partition.
_MIN_PARTITION_LINKS = 25_000


class Adjacency:
    """Context manager for iterative message passing along (src, dst) edges.

    The edges are partitioned and sorted by ``src`` once, with hot keys salted, and then cached, so
    each iteration shuffles only the messages. ``links`` should be a materialized table, from which
    Spark can recompute cached partitions if an executor is lost.
    """

    def __init__(self, links: DataFrame, link_count: int):
        self._hubs = HotKeys.of(links, "src", row_count=link_count)
        join_keys = self._hubs.join_columns("src")
        target_partitions = 1 + link_count // _MIN_PARTITION_LINKS
        num_partitions = min(target_partitions, shuffle_partitions(links.sparkSession))
        salted = self._hubs.spread(links.select("src", "dst"), "src")
        self._links = salted.repartition(
            num_partitions, *join_keys
        ).sortWithinPartitions(*join_keys)

    def __enter__(self) -> Adjacency:
        self._links.persist()
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._links.unpersist()

    def send(self, messages: DataFrame) -> DataFrame:
        """Send each message from node ``id`` to its out-neighbours, setting ``id`` to the recipient."""
        outgoing = disable_broadcast(messages.withColumnRenamed("id", "src"))
        delivered = self._hubs.join(self._links, outgoing, ["src"])
        return delivered.drop("src").withColumnRenamed("dst", "id")


def disable_broadcast(nodes: DataFrame) -> DataFrame:
    """Force the next join with ``nodes`` to be a sort-merge join, regardless of size estimates.

    Millions of node numbers can compress to below Spark's broadcast threshold. Without the hint,
    every iteration would collect them on the driver and build a hash table there.
    """
    return nodes.hint("merge")


def assign_node_numbers(nodes: DataFrame) -> DataFrame:
    """Add a monotonically increasing ``number`` column, materialized to keep its values stable.

    Numeric ids are much faster to shuffle and aggregate than string ids.
    """
    return materialize(nodes.withColumn("number", F.monotonically_increasing_id()))


def join_endpoint_values(
    links: DataFrame, mapping: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add ``src_value`` and ``dst_value`` to each edge from a (node, value) mapping table."""
    for endpoint in ("src", "dst"):
        values = disable_broadcast(mapping.toDF(endpoint, f"{endpoint}_value"))
        links = salted_join(links, values, endpoint, hot=hot_keys)
    return links


def relabel_endpoints(
    links: DataFrame, mapping: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace both endpoints of each edge with their values from a (node, value) mapping table."""
    return (
        join_endpoint_values(links, mapping, hot_keys)
        .select("src_value", "dst_value")
        .toDF("src", "dst")
    )
