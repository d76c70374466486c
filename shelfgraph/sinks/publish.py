"""Publish dump lines to a topic for the streaming load to consume."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfgraph import files
from shelfgraph.operators.ordered import OrderedGroups
from shelfgraph.sources.dumps import LINE_ORDER, read_dump
from shelfgraph.sources.topics import DEFAULT_MAX_RATE, FileTopic


def _next_offset(spark: SparkSession, topic: FileTopic) -> int:
    if not files.exists(spark, topic.path):
        return 0
    first_partition = topic.read(spark).filter(F.col("partition_id") == 0)
    last_offset = first_partition.agg(F.max("record_offset")).first()[0]
    return 0 if last_offset is None else last_offset + 1


def publish_lines(
    lines: OrderedGroups, topic: FileTopic, rows_per_file: int = DEFAULT_MAX_RATE
) -> None:
    """Append each line's ``payload`` to partition 0, in order, with contiguous offsets.

    Lines are not parsed or filtered. Extra columns are preserved alongside the record columns.
    """
    first_offset = _next_offset(lines.rows.sparkSession, topic)
    records = lines.numbered("place", first_offset).rows.withColumns(
        {
            "partition_id": F.lit(0).cast("bigint"),
            "record_offset": F.col("place"),
            "record_time": F.current_timestamp(),
        }
    )
    topic.append(records.drop("place"), rows_per_file)


def publish_dump(
    spark: SparkSession,
    folder: str,
    topic: FileTopic,
    rows_per_file: int = DEFAULT_MAX_RATE,
) -> None:
    """Publish all files under ``folder`` in file name order; see `publish_lines`."""
    lines = OrderedGroups.by_range(read_dump(spark, folder), [], LINE_ORDER)
    publish_lines(lines, topic, rows_per_file)
