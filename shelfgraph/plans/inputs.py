"""Readers that load job inputs from the recorded topics in a data directory."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.frames import union_all
from shelfgraph.operators import documents, elements
from shelfgraph.sources.topics import TOPICS, get_file_topics


def records(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read a topic's records, including redelivered duplicates."""
    return get_file_topics(data_dir)[topic].read(spark)


def read_records_by_topic(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the `records` of both topics, keyed by topic name."""
    return {topic: records(spark, data_dir, topic) for topic in TOPICS}


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the `records` of both topics, adding a ``topic`` column."""
    return union_all(
        df.select(F.lit(topic).alias("topic"), "*")
        for topic, df in read_records_by_topic(spark, data_dir).items()
    )


def read_valid_documents(
    spark: SparkSession, data_dir: str, topic: str, texts: Collection[str] | None = None
) -> DataFrame:
    """Read a topic's valid documents, including redelivered duplicates; see `documents.parse`."""
    return documents.filter_valid(
        documents.parse(records(spark, data_dir, topic), topic, texts)
    )


def get_expected_elements(
    spark: SparkSession, data_dir: str, *passthrough_cols: str
) -> DataFrame:
    """Return the keys of the elements that a standard load of both topics would write.

    See `elements.extract_element_keys`.
    """
    return union_all(
        elements.extract_element_keys(
            read_valid_documents(spark, data_dir, topic, texts=()),
            topic,
            *passthrough_cols,
        )
        for topic in TOPICS
    )
