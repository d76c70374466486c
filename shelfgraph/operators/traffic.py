"""Analyze recorded topic traffic for batch sizes, offset gaps and idle periods.

``deliveries`` contains topic rows with a ``topic`` column, including redelivered duplicates. Topic
partitions may be heavily skewed, so these operators never sort a partition in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph import labels as L
from shelfgraph.operators import ordered
from shelfgraph.operators.ordered import OrderedGroups
from shelfgraph.sources.topics import RECORD_KEY
from shelfgraph.workspace import materialize, small_tasks

_PARTITION = ("topic", "partition_id")


def window_second() -> Column:
    """Return the start of a record's one-second window in epoch seconds."""
    return F.unix_seconds("record_time").alias("second")


def audit_offsets(deliveries: DataFrame) -> DataFrame:
    """Report redeliveries, offset gaps, late records and the resume offset for each partition."""
    records = deliveries.groupBy(*RECORD_KEY, "record_time").agg(
        F.count("*").alias("copies")
    )
    with_previous = OrderedGroups.by_number(
        records, _PARTITION, "record_offset"
    ).before(
        previous_offset=ordered.running_max("record_offset"),
        latest_time=ordered.running_max("record_time"),
    )
    gap_size = F.coalesce(
        F.col("record_offset") - F.col("previous_offset") - 1, F.lit(0)
    )
    return with_previous.rows.groupBy(*_PARTITION).agg(
        F.sum("copies").alias("delivery_count"),
        F.count("*").alias("record_count"),
        F.min("record_offset").alias("first_offset"),
        (F.max("record_offset") + 1).alias("next_offset"),
        F.sum(gap_size).alias("missing_offsets"),
        F.count_if(gap_size > 0).alias("hole_count"),
        F.count_if(F.col("record_time") < F.col("latest_time")).alias("late_records"),
    )


def simulate_rate_limited_batches(
    deliveries: DataFrame, max_rates: Sequence[int]
) -> DataFrame:
    """Split each partition's backlog into batches for each rate limit in ``max_rates``."""
    payload_size = F.coalesce(F.octet_length("payload"), F.lit(0)).alias("size")
    records = deliveries.select(*RECORD_KEY, payload_size).distinct()
    numbered = OrderedGroups.by_number(records, _PARTITION, "record_offset").numbered(
        "place", 0
    )
    return (
        numbered.rows.withColumn("max_rate", F.explode(F.lit(sorted(set(max_rates)))))
        .groupBy(
            "max_rate", *_PARTITION, F.expr("place div max_rate").alias("batch_no")
        )
        .agg(
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            F.count("*").alias("record_count"),
            F.sum("size").alias("payload_bytes"),
        )
    )


def find_idle_periods(deliveries: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Find consecutive empty one-second windows per topic, within the time range of all topics.

    Idle periods are computed as gaps between active windows, without enumerating empty windows.
    """
    active_windows = deliveries.select("topic", window_second()).distinct()
    sentinels = (
        active_windows.agg(
            F.array(F.min("second") - 1, F.max("second") + 1).alias("outside")
        )
        .withColumn("topic", F.explode(F.lit(list(topics))))
        .select("topic", F.explode(F.array_compact("outside")).alias("second"))
    )
    windows = OrderedGroups.by_number(
        active_windows.unionByName(sentinels), ["topic"], "second"
    )
    gaps = windows.before(previous=ordered.running_max("second")).rows
    return gaps.select(
        "topic",
        F.timestamp_seconds(F.col("previous") + 1).alias("idle_from"),
        F.timestamp_seconds("second").alias("idle_until"),
        (F.col("second") - F.col("previous") - 1).alias("idle_windows"),
    ).filter(F.col("idle_windows") > 0)


def simulate_idle_timeouts(
    deliveries: DataFrame, idle_timeouts: Sequence[int]
) -> DataFrame:
    """Compute when a loader would stop and how many records it would read for each idle timeout."""
    counts = (
        deliveries.select(*RECORD_KEY, window_second())
        .distinct()
        .groupBy("second")
        .count()
    )
    with_next = OrderedGroups.by_number(counts, [], "second").after(
        next_busy=ordered.running_min("second"), records_left=ordered.total("count")
    )
    timeout = F.col("max_idle_windows")
    timed_out = F.coalesce(F.col("next_busy") - F.col("second") > timeout, F.lit(True))
    return (
        with_next.rows.withColumn(
            "max_idle_windows", F.explode(F.lit(sorted(set(idle_timeouts))))
        )
        .groupBy("max_idle_windows")
        .agg(
            F.min(F.when(timed_out, F.col("second"))).alias("last_busy"),
            F.max(F.when(timed_out, F.col("records_left"))).alias("records_left"),
            F.sum("count").alias("records"),
        )
        .select(
            "max_idle_windows",
            F.timestamp_seconds(F.col("last_busy") + 1 + timeout).alias("stop_time"),
            (F.col("records") - F.col("records_left")).alias("records_read"),
            "records_left",
        )
    )


def compute_graph_growth(deliveries: DataFrame, element_keys: DataFrame) -> DataFrame:
    """Count new and cumulative vertices and edges per one-second window, from an empty graph.

    ``element_keys`` must include ``record_time``. Each element counts as new in the window where
    it first appears, which avoids comparing every window against the graph.
    """
    records = deliveries.select(*RECORD_KEY, window_second()).distinct()
    first_seen = element_keys.groupBy("kind", "label", "src", "dst").agg(
        F.min("record_time").alias("record_time")
    )
    kind = F.col("kind")
    windows = (
        first_seen.select(window_second(), "kind")
        .unionByName(records.select("second"), allowMissingColumns=True)
        .groupBy("second")
        .agg(
            F.count_if(kind.isNull()).alias("record_count"),
            F.count_if(kind == L.VERTEX).alias("new_vertices"),
            F.count_if(kind == L.EDGE).alias("new_edges"),
        )
    )
    with small_tasks(element_keys):
        windows = materialize(windows)
    running_totals = OrderedGroups.by_number(windows, [], "second").before(
        old_vertices=ordered.total("new_vertices"), old_edges=ordered.total("new_edges")
    )
    return running_totals.rows.select(
        F.timestamp_seconds("second").alias("window_start"),
        "record_count",
        "new_vertices",
        "new_edges",
        (F.col("old_vertices") + F.col("new_vertices")).alias("total_vertices"),
        (F.col("old_edges") + F.col("new_edges")).alias("total_edges"),
    )
