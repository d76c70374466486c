"""Build vertices and edges from valid documents using shuffle-free, streaming-safe transforms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph import labels as L
from shelfgraph.functions.json_text import deduplicate_entries
from shelfgraph.functions.values import (
    epoch_timestamp,
    helpful_vote_ratio,
    is_blank,
    vertex_id,
)
from shelfgraph.functions.versions import numbered_version, record_version
from shelfgraph.sources.topics import REVIEWS

# Maps each item-to-item edge label to its source array under ``related``.
RELATED_LISTS = {
    L.VIEWED_WITH: "also_viewed",
    L.ALSO_BOUGHT: "also_bought",
    L.PURCHASED_WITH: "bought_together",
    L.BOUGHT_AFTER_VIEWING: "buy_after_viewing",
}


def _dst_keys_sql(label: str) -> str:
    """Return SQL for a product's destination keys for a label, including blanks and duplicates."""
    if label == L.BELONGS_IN_CATEGORY:
        # Drop null paths first, since flatten returns null if any path is null.
        return "flatten(array_compact(categories))"
    if label == L.HAS_SALES_RANK:
        return "map_keys(salesRank)"
    return f"related.{RELATED_LISTS[label]}"


def _key_list_sql(edge_label: str | None, vertex_label: str, keys_sql: str) -> str:
    edge_label_sql = f"'{edge_label}'" if edge_label else "string(NULL)"
    return f"struct({edge_label_sql} AS edge_label, '{vertex_label}' AS label, {keys_sql} AS keys)"


def _product_lists_sql(labels: Sequence[str]) -> list[str]:
    return [
        _key_list_sql(
            label,
            L.ITEM if label in RELATED_LISTS else L.CATEGORY,
            _dst_keys_sql(label),
        )
        for label in labels
    ]


def _explode_lists(documents: DataFrame, list_exprs: Sequence[str]) -> DataFrame:
    """Explode to one row per non-blank key, with ``vertex_id``, ``label`` and ``edge_label``."""
    return (
        documents.selectExpr("*", f"inline(array({', '.join(list_exprs)}))")
        .selectExpr("*", "explode(keys) AS key")
        .filter(~is_blank("key"))
        .selectExpr("*", "concat(label, ':', key) AS vertex_id")
    )


def item_vertices(products: DataFrame) -> DataFrame:
    """Build an Item vertex with its properties for each product document."""
    return products.select(
        vertex_id(L.ITEM, "asin").alias("vertex_id"),
        F.lit(L.ITEM).alias("label"),
        "title",
        "description",
        F.col("imUrl").alias("im_url"),
        "price",
        "brand",
        record_version(),
    )


def build_listed_vertices(products: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Build a key-only vertex (category or item stub) for each product edge's destination."""
    exploded = _explode_lists(products, _product_lists_sql(labels))
    return exploded.select("vertex_id", "label")


def customer_vertices(reviews: DataFrame) -> DataFrame:
    """Build a Customer vertex per review, versioned so upserts keep the latest review's name."""
    return reviews.select(
        vertex_id(L.CUSTOMER, "reviewerID").alias("vertex_id"),
        F.lit(L.CUSTOMER).alias("label"),
        F.col("reviewerName").alias("customer_name"),
        record_version("unixReviewTime"),
    )


def build_reviewed_item_stubs(reviews: DataFrame) -> DataFrame:
    """Build a key-only Item vertex per review, for loads that must avoid dangling edges."""
    item_id = vertex_id(L.ITEM, "asin")
    return reviews.select(item_id.alias("vertex_id"), F.lit(L.ITEM).alias("label"))


def build_question_vertices(deliveries: DataFrame) -> DataFrame:
    """Build a Question vertex for each delivery that has a key."""
    timestamped = deliveries.withColumn("posted_at", epoch_timestamp("unix_time"))
    return timestamped.filter(~is_blank("question_key")).select(
        vertex_id(L.QUESTION, "question_key").alias("vertex_id"),
        F.lit(L.QUESTION).alias("label"),
        "question_type",
        "question",
        "answer_type",
        "answer",
        "posted_at",
        "time_text",
        numbered_version("delivery_id", event_time="unix_micros(posted_at)"),
    )


def reject_keyless_questions(deliveries: DataFrame) -> DataFrame:
    """Return deliveries without a key as rejected records, with the full row as a JSON payload."""
    return deliveries.filter(is_blank("question_key")).select(
        F.lit("questions").alias("topic"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(0).cast("bigint").alias("partition_id"),
        F.col("delivery_id").alias("record_offset"),
        F.lit("no_key").alias("reason"),
        F.to_json(F.struct(*deliveries.columns)).alias("payload"),
    )


def build_listed_edges(products: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Build an edge without properties from each product to every key it lists for these labels."""
    return _explode_lists(products, _product_lists_sql(labels)).select(
        F.col("edge_label").alias("label"),
        vertex_id(L.ITEM, "asin").alias("src"),
        F.col("vertex_id").alias("dst"),
    )


def build_adjacency_lists(products: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Build one row per product and edge ``label``, with ``src`` and destination IDs in ``ends``.

    ``ends`` is null if the document has no list for that label. Input columns are preserved.
    """
    dst_ids_sql = "transform(filter(keys, key -> trim(key) <> ''), key -> concat(label, ':', key))"
    return (
        products.selectExpr(
            "*", f"inline(array({', '.join(_product_lists_sql(labels))}))"
        )
        .withColumns({"src": vertex_id(L.ITEM, "asin"), "ends": F.expr(dst_ids_sql)})
        .withColumn("label", F.col("edge_label"))
    )


def count_listed_edges(labels: Sequence[str]) -> Column:
    """Count the rows `build_listed_edges` would produce for a document, without exploding it."""
    arrays_sql = ", ".join(
        f"coalesce({_dst_keys_sql(label)}, array())" for label in labels
    )
    return F.expr(f"size(filter(concat({arrays_sql}), key -> trim(key) <> ''))")


def sales_rank_edges(products: DataFrame) -> DataFrame:
    """Build an edge to each category a product is ranked in. Ranks overflowing int32 are null."""
    return (
        products.select("*", F.inline(deduplicate_entries(F.map_entries("salesRank"))))
        .filter(~is_blank("key"))
        .select(
            F.lit(L.HAS_SALES_RANK).alias("label"),
            vertex_id(L.ITEM, "asin").alias("src"),
            vertex_id(L.CATEGORY, "key").alias("dst"),
            F.col("value").try_cast("int").alias("sales_rank"),
            record_version(),
        )
    )


def reviewed_edges(reviews: DataFrame, *carried: str) -> DataFrame:
    """Build a customer-to-product edge per review, passing through the ``carried`` columns."""
    return reviews.withColumn("reviewed_at", epoch_timestamp("unixReviewTime")).select(
        F.lit(L.REVIEWED).alias("label"),
        vertex_id(L.CUSTOMER, "reviewerID").alias("src"),
        vertex_id(L.ITEM, "asin").alias("dst"),
        F.col("overall").alias("rating"),
        helpful_vote_ratio("helpful").alias("helpful"),
        "summary",
        F.col("reviewText").alias("review_text"),
        "reviewed_at",
        F.col("reviewTime").alias("time_text"),
        record_version("unix_micros(reviewed_at)"),
        *carried,
    )


def extract_referenced_vertices(
    products: DataFrame, labels: Sequence[str] = L.CORE_PRODUCT_LABELS
) -> DataFrame:
    """Extract each product's own vertex and every vertex it references in a single pass.

    Each row has the document's columns, the vertex's ``vertex_id`` and ``label``, and the
    ``edge_label`` of the reference, which is null for the product's own vertex.
    """
    product_key_sql = _key_list_sql(None, L.ITEM, "array(asin)")
    return _explode_lists(products, [product_key_sql, *_product_lists_sql(labels)])


def extract_element_keys(documents: DataFrame, topic: str, *carried: str) -> DataFrame:
    """Return the keys of the elements a default load of a topic writes, including duplicates.

    Rows are (``kind``, ``label``, ``src``, ``dst``); a vertex has its ID in ``src`` and an empty
    ``dst``. A review references its product but does not create a vertex for it.
    """
    item_id_sql = f"concat('{L.ITEM}:', asin)"
    if topic == REVIEWS:
        vertices = documents.withColumn(
            "vertex_id", vertex_id(L.CUSTOMER, "reviewerID")
        )
        label_sql = f"'{L.CUSTOMER}'"
        edge_sql = f"'{L.REVIEWED}', vertex_id, {item_id_sql}"
    else:
        vertices = extract_referenced_vertices(documents)
        label_sql = "label"
        edge_sql = f"edge_label, {item_id_sql}, vertex_id"
    stack_sql = (
        f"stack(2, '{L.VERTEX}', {label_sql}, vertex_id, '', '{L.EDGE}', {edge_sql})"
    )
    keys = vertices.selectExpr(f"{stack_sql} AS (kind, label, src, dst)", *carried)
    return keys.filter("label IS NOT NULL")


def union_graph_keys(vertices: DataFrame, edges: DataFrame, *carried: str) -> DataFrame:
    """Union a vertex table and an edge table using the output schema of `extract_element_keys`."""
    vertex_keys = (f"'{L.VERTEX}' AS kind", "label", "vertex_id AS src", "'' AS dst")
    edge_keys = (f"'{L.EDGE}' AS kind", "label", "src", "dst")
    return vertices.selectExpr(*vertex_keys, *carried).union(
        edges.selectExpr(*edge_keys, *carried)
    )


def union_graph_rows(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Apply `union_graph_keys`, keeping both tables' properties. Missing properties are null."""
    schema_df = vertices.unionByName(edges, allowMissingColumns=True).limit(0)
    aligned_dfs = (
        schema_df.unionByName(df, allowMissingColumns=True) for df in (vertices, edges)
    )
    return union_graph_keys(*aligned_dfs, *L.property_columns(schema_df.columns))
