"""Reports on loader run metrics. Rows with the same run id and row number are duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.functions.values import is_finite, null_to_zero
from shelfgraph.operators import ordered
from shelfgraph.operators.ordered import OrderedGroups
from shelfgraph.sinks.metrics import FINAL, START


def _is_step() -> Column:
    return ~F.col("phase").isin(START, FINAL)


def _deduplicate_metrics(metrics: DataFrame, *columns: Column | str) -> DataFrame:
    return metrics.select("run_id", "row_no", "phase", *columns).distinct()


def running_times(metrics: DataFrame) -> DataFrame:
    """Return each step with its run's cumulative load time. Non-finite durations count as 0."""
    time_cols = ("vertex_seconds", "edge_seconds")
    finite_times = (
        F.when(is_finite(name), F.col(name)).otherwise(0.0).alias(name)
        for name in time_cols
    )
    steps = _deduplicate_metrics(metrics.filter(_is_step()), *finite_times)
    running_totals = OrderedGroups.by_number(steps, ["run_id"], "row_no").before(
        **{f"earlier_{name}": ordered.total(name) for name in time_cols}
    )
    vertex_time, edge_time = (
        F.col(f"earlier_{name}") + F.col(name) for name in time_cols
    )
    return running_totals.rows.select(
        "run_id",
        "row_no",
        "phase",
        vertex_time.alias("vertex_seconds_so_far"),
        edge_time.alias("edge_seconds_so_far"),
        (vertex_time + edge_time).alias("total_seconds_so_far"),
    )


def reconcile_runs(metrics: DataFrame) -> DataFrame:
    """Reconcile each run's Final counts against its Start counts plus its step totals."""
    start_row = F.when(F.col("phase") == START, F.col("row_no"))
    final_row = F.when(F.col("phase") == FINAL, F.col("row_no"))

    def sum_steps(count_col: str) -> Column:
        return null_to_zero(F.sum(F.when(_is_step(), F.col(count_col))))

    def compute_discrepancy(count_col: str) -> Column:
        return (
            F.max_by(count_col, final_row)
            - F.min_by(count_col, start_row)
            - sum_steps(count_col)
        )

    return (
        _deduplicate_metrics(metrics, "vertices_loaded", "edges_loaded")
        .groupBy("run_id")
        .agg(
            F.bool_or(F.col("phase") == FINAL).alias("finished"),
            F.count_if(_is_step()).alias("step_count"),
            sum_steps("vertices_loaded").alias("step_vertices"),
            sum_steps("edges_loaded").alias("step_edges"),
            compute_discrepancy("vertices_loaded").alias("vertex_gap"),
            compute_discrepancy("edges_loaded").alias("edge_gap"),
        )
    )


def throughput_by_rate(metrics: DataFrame) -> DataFrame:
    """Compute throughput and exact latency percentiles per ingestion rate and phase.

    The groups are few and very large, so percentiles are computed from running counts over the
    distinct durations instead of collecting the durations into a list.
    """
    group_cols = ["ingestion_rate", "phase"]
    seconds = F.col("total_seconds")
    elements = (F.col("vertices_loaded") + F.col("edges_loaded")).alias("elements")
    valid_steps = metrics.filter(
        _is_step() & is_finite("total_seconds") & (seconds >= 0)
    )
    durations = (
        _deduplicate_metrics(valid_steps, "ingestion_rate", "total_seconds", elements)
        .groupBy(*group_cols, "total_seconds")
        .agg(F.count("*").alias("steps"), F.sum("elements").alias("elements"))
    )
    running_counts = (
        OrderedGroups.by_range(durations, group_cols, ["total_seconds"])
        .before(faster=ordered.total("steps"))
        .after(slower=ordered.total("steps"))
    )

    def percentile(percent: int) -> Column:
        cumulative_steps = F.col("faster") + F.col("steps")
        return F.min(
            F.when(
                cumulative_steps * 100
                >= (cumulative_steps + F.col("slower")) * percent,
                seconds,
            )
        )

    total_duration = F.sum(seconds * F.col("steps"))
    return running_counts.rows.groupBy(*group_cols).agg(
        F.sum("steps").alias("step_count"),
        F.sum("elements").alias("element_count"),
        total_duration.alias("seconds_spent"),
        F.try_divide(F.sum("elements"), total_duration).alias("elements_per_second"),
        percentile(50).alias("median_seconds"),
        percentile(95).alias("p95_seconds"),
    )
