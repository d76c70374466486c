"""Readers for line-delimited dump files, plain or compressed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sort key for `read_dump` output: by file, then by position within the file.
LINE_ORDER = ("file_name", "partition_id", "record_offset")

# Extensions of non-splittable files, which must each be decompressed by a single task.
_UNSPLITTABLE_FILE_PATTERN = r"\.(gz|deflate|lz4|snappy|zst)$"

# Sentinel timestamp, in epoch microseconds, that is earlier than any real record time.
_FIRST_DUMP_TIME = -(2**62)


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").text(folder)


def _as_records(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS partition_id",
        "monotonically_increasing_id() AS record_offset",
        "timestamp(NULL) AS record_time",
        "value AS payload",
    )


def read_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` as one record per line, including its ``file_name``.

    Uncompressed files are read in splits: ``partition_id`` is the split's starting byte offset, and
    ``record_offset`` increases within the split. ``record_time`` is null; see `with_dump_time`.
    """
    return _as_records(_read_lines(spark, folder))


def select_dump_feed(dump_lines: DataFrame, feed: str) -> DataFrame:
    """Return one feed's dump lines as records with a null partition and ``line_id`` as the offset."""
    return dump_lines.filter(F.col("feed") == feed).selectExpr(
        "file_name",
        "bigint(NULL) AS partition_id",
        "line_id AS record_offset",
        "line_text AS payload",
    )


def with_dump_time(lines: DataFrame, dump_number: int) -> DataFrame:
    """Set a ``record_time`` that sorts after lower-numbered dumps and before all streamed records."""
    return lines.withColumn(
        "record_time", F.timestamp_micros(F.lit(_FIRST_DUMP_TIME + dump_number))
    )


def read_dump_in_parallel(spark: SparkSession, folder: str) -> DataFrame:
    """Variant of `read_dump` for work that costs much more than decompression, such as parsing.

    A single gzip file may hold much of a dump and cannot be split, so lines from non-splittable
    files are repartitioned across all tasks. Lines from splittable files are not shuffled.
    """
    lines = _read_lines(spark, folder)
    is_unsplittable = F.col("_metadata.file_name").rlike(_UNSPLITTABLE_FILE_PATTERN)
    repartitioned = _as_records(lines.filter(is_unsplittable)).repartition(
        "record_offset"
    )
    return _as_records(lines.filter(~is_unsplittable)).unionByName(repartitioned)
