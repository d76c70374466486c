"""Upsert jobs that each merge one type of vertex or edge into the stored tables.

Each job publishes the merged table to ``output_dir`` under its standard name, so the next job can
use it as input; any table previously published there is replaced. The table is written once,
partitioned by label, and later merges rewrite only the partitions for their own labels. Each job
returns the merge outcome for the affected elements.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph import labels as L
from shelfgraph.operators import elements, integrity, upsert
from shelfgraph.operators.history import ReviewHistory
from shelfgraph.operators.retirement import find_stale_edges
from shelfgraph.plans.inputs import read_valid_documents
from shelfgraph.sinks.graph_tables import LabelRewrite
from shelfgraph.sinks.tables import replace_table
from shelfgraph.sources.tables import read_edges, read_table, table_path
from shelfgraph.sources.topics import METADATA, RECORD_KEY, REVIEWS
from shelfgraph.workspace import materialize, resolve_output_folder


def _publish_merge(
    rewrite: LabelRewrite, merge: upsert.MergeResult, audit_cols: Sequence[Column]
) -> DataFrame:
    """Publish the merge result and read back the merged rows with their audit columns."""
    return (
        rewrite.publish(merge.table(*audit_cols))
        .filter("merge IS NOT NULL")
        .select("*", "merge.*")
    )


def _merge_vertices(
    incoming: DataFrame,
    label: str,
    data_dir: str,
    output_dir: str | None,
    *audit_cols: Column,
    remembered: Sequence[str] = (),
) -> DataFrame:
    spark = incoming.sparkSession
    rewrite = LabelRewrite(
        spark, L.VERTEX, [label], data_dir, resolve_output_folder(spark, output_dir)
    )
    merge = upsert.merge_vertices(rewrite.stored, incoming, label, remembered)
    merged = _publish_merge(rewrite, merge, [F.col("incoming_rows"), *audit_cols])
    return merged.filter((F.col("label") == label) | (F.col("incoming_rows") > 0))


def _merge_edges(
    incoming: DataFrame,
    labels: Sequence[str],
    data_dir: str,
    output_dir: str | None,
    *audit_cols: Column,
    remembered: Sequence[str] = (),
) -> DataFrame:
    spark = incoming.sparkSession
    rewrite = LabelRewrite(
        spark, L.EDGE, labels, data_dir, resolve_output_folder(spark, output_dir)
    )
    existing_edges = read_edges(spark, data_dir)
    merge = upsert.merge_edges(
        rewrite.stored, incoming, labels, existing_edges, remembered
    )
    return _publish_merge(rewrite, merge, audit_cols)


def _read_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_valid_documents(spark, data_dir, METADATA, texts=())


def upsert_item_vertices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert Item vertices from product documents, per property. Nulls never overwrite values."""
    items = elements.item_vertices(read_valid_documents(spark, data_dir, METADATA))
    properties = L.property_columns(items.columns)
    outcome = upsert.vertex_outcome(properties)
    merged = _merge_vertices(
        items, L.ITEM, data_dir, output_dir, outcome, remembered=properties
    )
    return merged.select("vertex_id", *properties, "outcome")


def upsert_customer_vertices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a Customer vertex for each reviewer, keeping their latest name."""
    reviews = read_valid_documents(spark, data_dir, REVIEWS, texts=["reviewerName"])
    customers = elements.customer_vertices(reviews)
    properties = ["customer_name"]
    outcome = upsert.vertex_outcome(properties)
    merged = _merge_vertices(
        customers, L.CUSTOMER, data_dir, output_dir, outcome, remembered=properties
    )
    return merged.select("vertex_id", *properties, "outcome")


def upsert_category_vertices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a Category for each name in the product category paths and count its mentions."""
    records = (
        _read_product_lists(spark, data_dir)
        .select(*RECORD_KEY, "categories")
        .distinct()
    )
    mentions = elements.build_listed_vertices(records, [L.BELONGS_IN_CATEGORY])
    merged = _merge_vertices(
        mentions, L.CATEGORY, data_dir, output_dir, upsert.vertex_outcome()
    )
    return merged.select(
        "vertex_id", F.col("incoming_rows").alias("mention_count"), "outcome"
    )


def upsert_question_vertices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert Question vertices by posting time and quarantine records with a missing key."""
    output_folder = resolve_output_folder(spark, output_dir)
    question_docs = read_table(spark, data_dir, "question_docs")
    rejected = elements.reject_keyless_questions(question_docs).distinct()
    replace_table(rejected, table_path(output_folder, "quarantine"))
    questions = elements.build_question_vertices(question_docs)
    merged = _merge_vertices(
        questions, L.QUESTION, data_dir, output_folder, upsert.is_new()
    )
    return merged.select("vertex_id", *L.property_columns(questions.columns), "is_new")


def insert_item_stubs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert a key-only Item for each product that appears only in related-product lists."""
    rewrite = LabelRewrite(
        spark, L.VERTEX, [L.ITEM], data_dir, resolve_output_folder(spark, output_dir)
    )
    products = _read_product_lists(spark, data_dir)
    stubs = materialize(integrity.build_missing_item_stubs(products, rewrite.stored))
    rewrite.publish(integrity.with_stubs(rewrite.stored, stubs))
    return stubs.select("vertex_id", "referrer_count")


def upsert_reviewed_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert one review edge per customer and product, resolving conflicts by review time."""
    reviews = elements.reviewed_edges(read_valid_documents(spark, data_dir, REVIEWS))
    merged = _merge_edges(reviews, [L.REVIEWED], data_dir, output_dir, upsert.is_new())
    return merged.select("src", "dst", *L.property_columns(reviews.columns), "is_new")


def reviewed_multi_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every review, including edits, as a separate edge. Reruns are idempotent."""
    history = ReviewHistory(
        spark, f"{resolve_output_folder(spark, output_dir)}/review_history"
    )
    history.add(read_valid_documents(spark, data_dir, REVIEWS))
    return history.edges()


def upsert_category_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the category membership edges for each product."""
    labels = [L.BELONGS_IN_CATEGORY]
    incoming = elements.build_listed_edges(_read_product_lists(spark, data_dir), labels)
    merged = _merge_edges(incoming, labels, data_dir, output_dir, upsert.edge_outcome())
    return merged.select("src", "dst", "outcome")


def upsert_related_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert item-to-item edges from the four related-product lists."""
    incoming = elements.build_listed_edges(
        _read_product_lists(spark, data_dir), L.RELATED_LABELS
    )
    merged = _merge_edges(
        incoming, L.RELATED_LABELS, data_dir, output_dir, upsert.edge_outcome()
    )
    return merged.select("label", "src", "dst", "outcome")


def upsert_sales_rank_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each product's sales rank per category and return it with the previous rank."""
    incoming = elements.sales_rank_edges(_read_product_lists(spark, data_dir))
    audit_cols = F.col("previous.sales_rank").alias("previous_rank"), upsert.is_new()
    merged = _merge_edges(
        incoming,
        [L.HAS_SALES_RANK],
        data_dir,
        output_dir,
        *audit_cols,
        remembered=["sales_rank"],
    )
    return merged.select("src", "dst", "sales_rank", "previous_rank", "is_new")


def retire_stale_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete and return edges that are missing from the product's latest list for their label.

    An empty list deletes all of the product's edges with that label. A missing list deletes none.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    rewrite = LabelRewrite(spark, L.EDGE, L.ALL_PRODUCT_LABELS, data_dir, output_folder)
    stale_edges = materialize(
        find_stale_edges(rewrite.stored, _read_product_lists(spark, data_dir))
    )
    is_product_edge = F.col("label").isin(*L.ALL_PRODUCT_LABELS)
    active_edges = rewrite.stored.filter(is_product_edge).join(
        stale_edges, "edge_id", "left_anti"
    )
    rewrite.publish(active_edges.unionByName(rewrite.stored.filter(~is_product_edge)))
    return stale_edges
