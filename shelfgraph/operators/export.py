"""Convert the graph's products back into the nested documents that the loader reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph import labels as L
from shelfgraph.functions.values import is_finite, extract_vertex_key
from shelfgraph.functions.versions import last_non_null
from shelfgraph.operators.documents import RELATED_SCHEMA
from shelfgraph.operators.edges import filter_by_label
from shelfgraph.operators.elements import RELATED_LISTS

LIST_COLUMNS = {L.BELONGS_IN_CATEGORY: "category_names", **RELATED_LISTS}


def _collect_sorted_list(label: str, entry: Column) -> Column:
    return F.sort_array(F.collect_list(F.when(F.col("label") == label, entry)))


def build_product_documents(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per Item, with its properties and a sorted list per outgoing edge label.

    Parallel edges are deduplicated first, so a task collects no more than the document contains.
    """
    is_related = F.col("label").isin(*RELATED_LISTS)
    key = F.when(is_related, extract_vertex_key(L.ITEM, "dst")).otherwise(
        extract_vertex_key(L.CATEGORY, "dst")
    )
    adjacency_lists = (
        filter_by_label(edges, *L.ALL_PRODUCT_LABELS)
        .filter(key.isNotNull())
        .groupBy(F.col("src").alias("vertex_id"), "label", key.alias("key"))
        .agg(last_non_null("sales_rank", "edge_id"))
        .groupBy("vertex_id")
        .agg(
            *(
                _collect_sorted_list(label, F.col("key")).alias(name)
                for label, name in LIST_COLUMNS.items()
            ),
            _collect_sorted_list(L.HAS_SALES_RANK, F.struct("key", "sales_rank")).alias(
                "sales_ranks"
            ),
        )
    )
    items = filter_by_label(vertices, L.ITEM).filter(
        F.col("vertex_id").startswith(f"{L.ITEM}:")
    )
    return items.join(adjacency_lists, "vertex_id", "left").select(
        extract_vertex_key(L.ITEM, "vertex_id").alias("asin"),
        "title",
        "description",
        "im_url",
        "price",
        "brand",
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in (*LIST_COLUMNS.values(), "sales_ranks")
        ),
    )


def write_product_dump(documents: DataFrame, path: str) -> None:
    """Write the output of `build_product_documents` as line-delimited JSON for a backfill to load.

    The graph does not store category paths, so each category becomes a single-element path.
    Non-finite prices are omitted because JSON cannot represent NaN or infinity.
    """
    documents.select(
        "asin",
        "title",
        "description",
        F.col("im_url").alias("imUrl"),
        F.when(is_finite("price"), F.col("price")).alias("price"),
        "brand",
        F.when(F.size("sales_ranks") > 0, F.map_from_entries("sales_ranks")).alias(
            "salesRank"
        ),
        F.transform("category_names", lambda name: F.array(name)).alias("categories"),
        F.struct(*RELATED_SCHEMA.names).alias("related"),
    ).write.json(path)
