"""Track the history that upserts overwrite: previous versions of products and reviews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph import labels as L
from shelfgraph.functions.values import vertex_id
from shelfgraph.operators import ordered
from shelfgraph.operators.elements import reviewed_edges
from shelfgraph.operators.ordered import OrderedGroups
from shelfgraph.operators.skew import HotKeys
from shelfgraph.sinks.change_log import ChangeLog
from shelfgraph.workspace import materialize_with_count

RECORD_ORDER = ("record_time", "partition_id", "record_offset")
TRACKED_PROPERTIES = ("title", "price", "brand")


def build_item_history(
    products: DataFrame, tracked_cols: tuple[str, ...] = TRACKED_PROPERTIES
) -> DataFrame:
    """Build an SCD Type 2 history of each product's tracked properties, with validity periods.

    A property missing from a document keeps its previous value. A document that changes nothing
    produces no row.
    """
    item_id = vertex_id(L.ITEM, "asin").alias("vertex_id")
    deduplicated = products.select(item_id, *RECORD_ORDER, *tracked_cols).distinct()
    documents, document_count = materialize_with_count(deduplicated)
    hot_keys = HotKeys.of(documents, "vertex_id", row_count=document_count)
    last_value_aggs = {
        f"held_{name}": ordered.running_max(
            F.when(F.col(name).isNotNull(), F.struct(*RECORD_ORDER, name))
        )
        for name in tracked_cols
    }
    with_previous = OrderedGroups.mostly_small(
        documents, ["vertex_id"], RECORD_ORDER, hot_keys
    ).before(earlier_documents=ordered.count(), **last_value_aggs)

    old_values = {name: F.col(f"held_{name}")[name] for name in tracked_cols}
    new_values = {name: F.coalesce(name, old_values[name]) for name in tracked_cols}
    is_change = reduce(
        lambda acc, name: acc | ~new_values[name].eqNullSafe(old_values[name]),
        tracked_cols,
        F.col("earlier_documents") == 0,
    )
    changes = with_previous.transform(
        lambda df: df.filter(is_change).withColumns(new_values).drop(*last_value_aggs)
    )
    numbered = changes.pinned().numbered("version_no")
    versions = numbered.after(valid_to=ordered.running_min("record_time")).rows
    valid_from = F.col("record_time").alias("valid_from")
    return versions.select(
        "vertex_id", "version_no", *tracked_cols, valid_from, "valid_to"
    )


class ReviewHistory:
    """An edge table with one reviewed edge per record, including edits.

    Edges are keyed by their record's partition and offset, which are stable across replays.
    """

    _IDENTITY = ["partition_id", "record_offset"]
    _PROPERTIES = [
        "rating",
        "helpful",
        "summary",
        "review_text",
        "reviewed_at",
        "time_text",
    ]
    _SCHEMA = (
        "partition_id bigint, record_offset bigint, record_time timestamp, src string, dst string, "
        "unix_review_time bigint, rating double, helpful double, summary string, "
        "review_text string, reviewed_at timestamp, time_text string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.log = ChangeLog(spark, path, self._SCHEMA)

    def add(self, reviews: DataFrame) -> None:
        """Write an edge for each valid review document that is not already in the table."""
        edges = reviewed_edges(reviews, *RECORD_ORDER, "unixReviewTime")
        new_edges = (
            edges.withColumnRenamed("unixReviewTime", "unix_review_time")
            .select(*self.log.schema.names)
            .distinct()
            .join(self.log.read().select(*self._IDENTITY), self._IDENTITY, "left_anti")
        )
        self.log.write(new_edges)

    def edges(self) -> DataFrame:
        """Return the edges, versioned per (src, dst) on read, so late records can renumber them."""
        df = self.log.read()
        order = ["unix_review_time", *RECORD_ORDER]
        versions = OrderedGroups.mostly_small(
            df, L.ENDS, order, HotKeys.of(df, *L.ENDS)
        )
        numbered = versions.numbered("version_no").rows
        return numbered.select(
            *self._IDENTITY, "src", "dst", "version_no", *self._PROPERTIES
        )
