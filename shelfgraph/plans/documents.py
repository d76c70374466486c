"""Jobs that parse, quarantine, repair and inspect raw documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.frames import union_all
from shelfgraph.operators import categories, documents, drift, history
from shelfgraph.plans.inputs import read_deliveries, records, read_valid_documents
from shelfgraph.sinks.tables import filter_partitions, write_partitioned_table
from shelfgraph.sources.topics import METADATA, RECORD_KEY, REVIEWS, TOPICS
from shelfgraph.workspace import materialize, resolve_output_folder


def parse_metadata_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid product record into a typed, nested row."""
    parsed = documents.parse(records(spark, data_dir, METADATA).distinct(), METADATA)
    return documents.flatten_products(documents.filter_valid(parsed))


def parse_review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid review record into a typed row."""
    parsed = documents.parse(records(spark, data_dir, REVIEWS).distinct(), REVIEWS)
    return documents.flatten_reviews(documents.filter_valid(parsed))


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write records to valid and quarantine partitions in one pass; return the quarantined rows."""
    status = (
        F.when(F.col("reason").isNull(), "valid")
        .otherwise("quarantine")
        .alias("verdict")
    )
    parsed = union_all(
        documents.parse(records(spark, data_dir, topic).distinct(), topic, texts=())
        for topic in TOPICS
    )
    classified = parsed.select(*RECORD_KEY, "record_time", "reason", "payload", status)
    written = write_partitioned_table(
        classified, f"{resolve_output_folder(spark, output_dir)}/records", "verdict"
    )
    return filter_partitions(written, "verdict", ["quarantine"]).select(
        *RECORD_KEY, "reason", "payload"
    )


def repair_literal_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover product records serialized as Python literals and write them as strict JSON."""
    recovered = documents.recover_python_literals(
        records(spark, data_dir, METADATA), METADATA
    )
    recovered = materialize(recovered.drop("payload"))
    json_lines = recovered.select(documents.product_to_json())
    json_lines.write.text(
        f"{resolve_output_folder(spark, output_dir)}/recovered_metadata"
    )
    return recovered.select(
        "partition_id",
        "record_offset",
        "asin",
        "title",
        "description",
        "price",
        "brand",
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's observed fields and JSON types, and whether its schema declares them."""
    return drift.profile_fields(read_deliveries(spark, data_dir))


def item_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of each product's title, price and brand, with validity periods."""
    products = read_valid_documents(
        spark, data_dir, METADATA, texts=history.TRACKED_PROPERTIES
    )
    return history.build_item_history(products)


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract parent-child category links, which the flat Category vertices do not preserve."""
    return categories.build_hierarchy(
        read_valid_documents(spark, data_dir, METADATA, texts=())
    )
