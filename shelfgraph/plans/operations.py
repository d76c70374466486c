"""Operational reports on topic traffic and metrics from past loader runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfgraph.operators import run_metrics, traffic
from shelfgraph.plans.inputs import read_deliveries, get_expected_elements
from shelfgraph.plans.sql_fragments import DELIVERIES_SQL
from shelfgraph.sources.tables import read_table
from shelfgraph.sources.topics import DEFAULT_MAX_RATE, TOPICS
from shelfgraph.workspace import materialize, resolve_output_folder


def batch_graph_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new vertices and edges per second of traffic, starting from an empty graph."""
    element_keys = get_expected_elements(spark, data_dir, "record_time")
    return traffic.compute_graph_growth(read_deliveries(spark, data_dir), element_keys)


RATE_LIMITED_BATCHES_SQL = f"""
WITH records AS (
    SELECT *, row_number() OVER (PARTITION BY topic, partition_id ORDER BY record_offset) - 1 AS n
    FROM (SELECT DISTINCT * FROM ({DELIVERIES_SQL}))
)
SELECT max_rate, topic, partition_id, n // max_rate AS batch_no,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       count(*) AS record_count, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM (SELECT *, unnest([100, 10000]) AS max_rate FROM records) GROUP BY ALL
"""


def rate_limited_batches(
    spark: SparkSession,
    data_dir: str,
    max_rates: Sequence[int] = (100, DEFAULT_MAX_RATE),
) -> DataFrame:
    """Simulate batching the backlog at each rate limit, and return offset ranges and sizes."""
    return traffic.simulate_rate_limited_batches(
        read_deliveries(spark, data_dir), max_rates
    )


TOPIC_OFFSET_AUDIT_SQL = f"""
WITH records AS (
    SELECT *, record_offset - lag(record_offset) OVER earlier - 1 AS skipped,
           record_time < max(record_time) OVER earlier AS is_late
    FROM (SELECT *, count(*) AS copies FROM ({DELIVERIES_SQL}) GROUP BY ALL)
    WINDOW earlier AS (PARTITION BY topic, partition_id ORDER BY record_offset)
)
SELECT topic, partition_id, sum(copies)::BIGINT AS delivery_count, count(*) AS record_count,
       min(record_offset) AS first_offset, max(record_offset) + 1 AS next_offset,
       next_offset - first_offset - record_count AS missing_offsets,
       count(*) FILTER (skipped > 0) AS hole_count, count(*) FILTER (is_late) AS late_records
FROM records GROUP BY topic, partition_id
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries, offset gaps, late records and the resume offset per topic partition."""
    return traffic.audit_offsets(read_deliveries(spark, data_dir))


_RECORD_SECONDS_SQL = f"""
    SELECT DISTINCT topic, partition_id, record_offset, floor(epoch(record_time))::BIGINT AS s
    FROM ({DELIVERIES_SQL})
"""

TOPIC_IDLE_STREAKS_SQL = f"""
WITH records AS ({_RECORD_SECONDS_SQL}),
idle AS (
    SELECT unnest(['metadata', 'reviews']) AS topic, s
    FROM (SELECT unnest(range(min(s), max(s) + 1)) AS s FROM records)
    EXCEPT SELECT topic, s FROM records
)
SELECT topic, to_timestamp(min(s)) AS idle_from, to_timestamp(max(s) + 1) AS idle_until,
       count(*) AS idle_windows
FROM (SELECT *, s - row_number() OVER (PARTITION BY topic ORDER BY s) AS streak FROM idle)
GROUP BY topic, streak
"""


def topic_idle_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each topic's idle periods: consecutive one-second windows with no records."""
    return traffic.find_idle_periods(read_deliveries(spark, data_dir), TOPICS)


IDLE_STOP_POINTS_SQL = f"""
WITH records AS ({_RECORD_SECONDS_SQL}),
silences AS (
    SELECT s, lead(s) OVER (ORDER BY s) - s - 1 AS silent FROM (SELECT DISTINCT s FROM records)
),
stops AS (
    SELECT n, min(s) + 1 + n AS stop
    FROM (SELECT *, unnest([1, 10, 60, 300, 600]) AS n FROM silences)
    WHERE silent IS NULL OR silent >= n GROUP BY n
)
SELECT n AS max_idle_windows, to_timestamp(stop) AS stop_time,
       (SELECT count(*) FROM records WHERE s < stop) AS records_read,
       (SELECT count(*) FROM records WHERE s >= stop) AS records_left
FROM stops
"""


def idle_stop_points(
    spark: SparkSession,
    data_dir: str,
    idle_limits: Sequence[int] = (1, 10, 60, 300, 600),
) -> DataFrame:
    """Simulate each idle timeout, and report the loader's stop time and unread record count."""
    return traffic.simulate_idle_timeouts(read_deliveries(spark, data_dir), idle_limits)


_STEPS_SQL = "SELECT DISTINCT * FROM load_metrics WHERE phase NOT IN ('Start', 'Final')"

METRICS_RUNNING_TIMES_SQL = f"""
SELECT run_id, row_no, phase,
       sum(if(isfinite(vertex_seconds), vertex_seconds, 0)) OVER so_far AS vertex_seconds_so_far,
       sum(if(isfinite(edge_seconds), edge_seconds, 0)) OVER so_far AS edge_seconds_so_far,
       vertex_seconds_so_far + edge_seconds_so_far AS total_seconds_so_far
FROM ({_STEPS_SQL}) WINDOW so_far AS (PARTITION BY run_id ORDER BY row_no)
"""


def metrics_running_times(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each run's steps with cumulative load times, and write them as TSV."""
    report = materialize(
        run_metrics.running_times(read_table(spark, data_dir, "load_metrics"))
    )
    report.orderBy("run_id", "row_no").write.csv(
        f"{resolve_output_folder(spark, output_dir)}/running_times",
        sep="\t",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return report


METRICS_RUN_RECONCILIATION_SQL = """
SELECT run_id, bool_or(phase = 'Final') AS finished, count(*) FILTER (is_step) AS step_count,
       coalesce(sum(vertices_loaded) FILTER (is_step), 0)::BIGINT AS step_vertices,
       coalesce(sum(edges_loaded) FILTER (is_step), 0)::BIGINT AS step_edges,
       arg_max(vertices_loaded, row_no) FILTER (phase = 'Final') - step_vertices
           - arg_min(vertices_loaded, row_no) FILTER (phase = 'Start') AS vertex_gap,
       arg_max(edges_loaded, row_no) FILTER (phase = 'Final') - step_edges
           - arg_min(edges_loaded, row_no) FILTER (phase = 'Start') AS edge_gap
FROM (SELECT DISTINCT *, phase NOT IN ('Start', 'Final') AS is_step FROM load_metrics)
GROUP BY run_id
"""


def metrics_run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's Start and step counts with its Final counts, and flag crashed runs."""
    return run_metrics.reconcile_runs(read_table(spark, data_dir, "load_metrics"))


METRICS_THROUGHPUT_BY_RATE_SQL = f"""
SELECT ingestion_rate, phase, count(*) AS step_count,
       sum(vertices_loaded + edges_loaded)::BIGINT AS element_count,
       sum(total_seconds) AS seconds_spent,
       element_count / nullif(seconds_spent, 0) AS elements_per_second,
       list_sort(list(total_seconds))[(step_count + 1) // 2] AS median_seconds,
       list_sort(list(total_seconds))[(95 * step_count + 99) // 100] AS p95_seconds
FROM ({_STEPS_SQL}) WHERE isfinite(total_seconds) AND total_seconds >= 0
GROUP BY ingestion_rate, phase
"""


def metrics_throughput_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput and latency by ingestion rate and load phase, for tuning the rate limit."""
    return run_metrics.throughput_by_rate(read_table(spark, data_dir, "load_metrics"))
