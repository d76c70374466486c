"""Jobs that run a streaming monitor over all available topic records and return its results.

Rerunning with the same ``output_dir`` resumes the monitor and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfgraph.sources.tables import read_edges, read_vertices
from shelfgraph.sources.topics import REVIEWS, get_file_topics
from shelfgraph.streaming import monitors
from shelfgraph.workspace import resolve_output_folder


def stream_batch_row_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count records per topic and second, along with the vertex and edge rows they produce."""
    output_path = resolve_output_folder(spark, output_dir)
    return monitors.RowCounts(spark, get_file_topics(data_dir), output_path).catch_up()


def stream_first_seen_vertices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one row for each streamed vertex that is not already in the stored graph."""
    vertices = read_vertices(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    return monitors.FirstSeenVertices(
        get_file_topics(data_dir), vertices, output_path
    ).catch_up()


def stream_reviews_before_item(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return reviews that arrived before their product, and how long their edges were dangling."""
    vertices = read_vertices(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    return monitors.EarlyReviews(
        get_file_topics(data_dir), vertices, output_path
    ).catch_up()


def stream_item_rating_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each product's reviewers and average their latest ratings."""
    output_path = resolve_output_folder(spark, output_dir)
    return monitors.RatingTotals(
        spark, get_file_topics(data_dir)[REVIEWS], output_path
    ).catch_up()


def stream_category_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate review activity by category over ten-minute windows sliding every five minutes."""
    edges = read_edges(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    return monitors.CategoryActivity(
        get_file_topics(data_dir)[REVIEWS], edges, output_path
    ).catch_up()
