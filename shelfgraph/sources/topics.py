"""Topic sources backed by Kafka or by Parquet files. Both produce the same record schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.sources.tables import RECORD_SCHEMA, stream_files, table_path

METADATA = "metadata"
REVIEWS = "reviews"
TOPICS = (METADATA, REVIEWS)

# Name of the table that stores each topic in a data directory.
TOPIC_TABLES = {METADATA: "metadata_topic", REVIEWS: "review_topic"}

# Maximum records per partition in each one-second batch.
DEFAULT_MAX_RATE = 10_000

RECORD_KEY = ("topic", "partition_id", "record_offset")


class Topic(Protocol):
    """A source of records: ``partition_id``, ``record_offset``, ``record_time``, ``payload``."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records from the earliest offset. Each micro-batch reads all available records."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str
    client_settings: Mapping[str, str] = field(default_factory=dict)

    def source_options(self, tasks: int) -> dict[str, str]:
        """Build the Kafka source options. Offsets are checkpointed, never committed to the broker.

        Each batch is split into about ``tasks`` offset ranges to read a hot partition in parallel.
        """
        client_config = {"bootstrap.servers": self.servers, **self.client_settings}
        options = {f"kafka.{key}": value for key, value in client_config.items()}
        options.update(
            subscribe=self.name, startingOffsets="earliest", minPartitions=str(tasks)
        )
        return options

    def stream(self, spark: SparkSession) -> DataFrame:
        """See `Topic.stream`."""
        options = self.source_options(spark.sparkContext.defaultParallelism)
        return records_from_kafka(
            spark.readStream.format("kafka").options(**options).load()
        )


def records_from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the record schema."""
    return kafka_df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_time"),
        F.col("value").cast("string").alias("payload"),
    )


@dataclass(frozen=True)
class FileTopic:
    """A Parquet-backed topic: a single file, or a folder that producers append files to."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all current records as a batch DataFrame."""
        return spark.read.schema(RECORD_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """See `Topic.stream`."""
        return stream_files(spark, self.path, RECORD_SCHEMA)

    def append(
        self, records: DataFrame, max_records_per_file: int = DEFAULT_MAX_RATE
    ) -> None:
        """Append records in offset order, with at most ``max_records_per_file`` in each file.

        Range partitioning by offset lets even one very large partition be written in parallel.
        """
        (
            records.repartitionByRange("partition_id", "record_offset")
            .sortWithinPartitions("partition_id", "record_offset")
            .write.mode("append")
            .option("maxRecordsPerFile", max_records_per_file)
            .parquet(self.path)
        )


def get_file_topics(data_dir: str) -> dict[str, FileTopic]:
    """Return the metadata and review topics of a data directory, keyed by name."""
    return {
        name: FileTopic(table_path(data_dir, table))
        for name, table in TOPIC_TABLES.items()
    }
