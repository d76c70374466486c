"""Streaming jobs that monitor the topics alongside the loader.

Each monitor stores its tables and checkpoint in one folder. Run its ``job`` and call ``result()``
at any time. No watermarks are set, so late records are never dropped.

Per-key data is held in Spark's state store, which reads only the keys that a batch needs. The
stored graph bootstraps that state through an additional stream, once, when a monitor first starts.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph import labels as L
from shelfgraph.frames import union_all
from shelfgraph.functions.values import (
    RATING_DECIMAL_TYPE,
    null_to_zero,
    valid_rating_or_null,
    vertex_id,
)
from shelfgraph.functions.versions import VERSION_TYPE, record_version
from shelfgraph.operators import documents, elements
from shelfgraph.operators.categories import get_memberships
from shelfgraph.operators.skew import salted_join
from shelfgraph.operators.traffic import window_second
from shelfgraph.sinks.change_log import ChangeLog, BatchKey
from shelfgraph.sources.tables import stream_files
from shelfgraph.sources.topics import METADATA, RECORD_KEY, REVIEWS, Topic
from shelfgraph.streaming.job import Batch, StreamJob
from shelfgraph.streaming.running_table import IncrementalAggregateTable
from shelfgraph.workspace import cached

_RATING_SUMS = "rated_count bigint, star_sum decimal(38,16)"


def _item_id() -> Column:
    return vertex_id(L.ITEM, "asin").alias("item_id")


def _star_sum(rating_col: str) -> Column:
    return null_to_zero(
        F.sum(valid_rating_or_null(rating_col).cast(RATING_DECIMAL_TYPE))
    )


def _mean_rating() -> Column:
    return F.try_divide(F.col("star_sum").cast("double"), "rated_count").alias(
        "mean_rating"
    )


def _read_parsed_stream(
    spark: SparkSession, topic_name: str, topic: Topic
) -> DataFrame:
    """Stream a topic's parsed records, skipping the free-text fields, which no monitor needs."""
    return documents.parse(topic.stream(spark), topic_name, texts=())


def _read_valid_stream(spark: SparkSession, topic_name: str, topic: Topic) -> DataFrame:
    return documents.filter_valid(_read_parsed_stream(spark, topic_name, topic))


def _stream_snapshot(df: DataFrame, folder: str) -> DataFrame:
    """Snapshot ``df`` on first start and return a stream that emits it all in the first batch."""
    snapshot = ChangeLog(df.sparkSession, f"{folder}/stored", df.schema)
    batch_key = BatchKey("stored")
    snapshot.write(df, batch_key)
    return stream_files(
        df.sparkSession,
        snapshot.folder(snapshot.last_write(batch_key.source)),
        snapshot.schema,
    )


def _batch_time() -> Column:
    """Return the micro-batch timestamp in epoch microseconds, which is stable across retries."""
    return F.unix_micros(F.current_timestamp())


class Monitor(ABC):
    """Base class for a streaming ``job`` and the result table it maintains."""

    job: StreamJob

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the monitor's current result."""

    def catch_up(self) -> DataFrame:
        """Process all available records and return the result."""
        self.job.drain()
        return self.result()


class RowCounts(Monitor):
    """Counts records, and the vertex and edge rows they fan out to, per topic and second."""

    def __init__(self, spark: SparkSession, topics: Mapping[str, Topic], folder: str):
        self._counts = IncrementalAggregateTable(
            spark,
            f"{folder}/row_counts",
            ["topic", "window_start"],
            "topic string, window_start timestamp, record_count bigint, valid_count bigint, "
            "vertex_rows bigint, edge_rows bigint",
            merge=F.sum,
        )
        records = union_all(
            self._fan_out(_read_parsed_stream(spark, name, topic), name)
            for name, topic in topics.items()
        )
        deduplicated = records.dropDuplicates(list(RECORD_KEY))
        self.job = StreamJob(deduplicated, self._update, f"{folder}/progress")

    @staticmethod
    def _fan_out(parsed: DataFrame, topic_name: str) -> DataFrame:
        is_valid = F.col("reason").isNull()
        edge_count = (
            F.lit(1)
            if topic_name == REVIEWS
            else elements.count_listed_edges(L.CORE_PRODUCT_LABELS)
        )
        vertex_count = F.lit(1) if topic_name == REVIEWS else edge_count + 1
        return parsed.select(
            *RECORD_KEY,
            F.timestamp_seconds(window_second()).alias("window_start"),
            is_valid.alias("is_valid"),
            F.when(is_valid, vertex_count).otherwise(0).alias("vertex_rows"),
            F.when(is_valid, edge_count).otherwise(0).alias("edge_rows"),
        )

    def _update(self, batch: Batch) -> None:
        increments = batch.rows.groupBy(*self._counts.keys).agg(
            F.count("*").alias("record_count"),
            F.count_if("is_valid").alias("valid_count"),
            F.sum("vertex_rows").alias("vertex_rows"),
            F.sum("edge_rows").alias("edge_rows"),
        )
        self._counts.upsert(batch, increments)

    def result(self) -> DataFrame:
        """Return the current counts."""
        return self._counts.read()


class FirstSeenVertices(Monitor):
    """Emits each vertex missing from the stored graph once, in the first batch to reference it."""

    def __init__(
        self, topics: Mapping[str, Topic], stored_vertices: DataFrame, folder: str
    ):
        spark = stored_vertices.sparkSession
        self._announced = IncrementalAggregateTable(
            spark,
            f"{folder}/new_vertices",
            ["vertex_id"],
            "vertex_id string, label string",
            merge=F.min,
        )
        element_keys = union_all(
            elements.extract_element_keys(_read_valid_stream(spark, name, topic), name)
            for name, topic in topics.items()
        )
        vertices = element_keys.filter(F.col("kind") == L.VERTEX).selectExpr(
            "src AS vertex_id"
        )
        snapshot = _stream_snapshot(stored_vertices.select("vertex_id"), folder)
        first_seen = (
            vertices.withColumn("seen_at", _batch_time())
            .union(snapshot.withColumn("seen_at", F.lit(0)))
            .groupBy("vertex_id")
            .agg(F.min("seen_at").alias("seen_at"))
            .filter(F.col("seen_at") == _batch_time())
        )
        self.job = StreamJob(first_seen, self._announce, f"{folder}/progress")

    def _announce(self, batch: Batch) -> None:
        label = F.substring_index("vertex_id", ":", 1)
        self._announced.upsert(batch, batch.rows.withColumn("label", label))

    def result(self) -> DataFrame:
        """Return all vertices emitted so far."""
        return self._announced.log.read().select("vertex_id", "label")


class EarlyReviews(Monitor):
    """Detects reviews that precede any metadata for their product, with no limit on the delay."""

    def __init__(
        self, topics: Mapping[str, Topic], stored_vertices: DataFrame, folder: str
    ):
        spark = stored_vertices.sparkSession
        self._items = IncrementalAggregateTable(
            spark,
            f"{folder}/unstored_items",
            ["item_id"],
            "item_id string, described_at timestamp",
            merge=F.min,
        )
        self._waiting = IncrementalAggregateTable(
            spark,
            f"{folder}/waiting_reviews",
            ["partition_id", "record_offset", "item_id"],
            "partition_id bigint, record_offset bigint, item_id string, record_time timestamp",
            merge=F.min,
        )
        records = union_all(
            _read_valid_stream(spark, name, topic).select(
                *RECORD_KEY, "record_time", _item_id()
            )
            for name, topic in topics.items()
        )
        is_metadata = F.col("topic") == METADATA
        snapshot = _stream_snapshot(
            stored_vertices.select(F.col("vertex_id").alias("item_id")), folder
        )
        new_items = (
            union_all([records, snapshot])
            .groupBy("item_id")
            .agg(
                F.min(F.when(is_metadata, F.col("record_time"))).alias("described_at"),
                F.bool_or(F.col("topic").isNull()).alias("is_stored"),
            )
            .filter("NOT is_stored")
        )
        # Each batch holds its reviews, plus a null-topic row for each new product it references.
        combined = union_all([records.filter(~is_metadata), new_items])
        self.job = StreamJob(combined, self._update, f"{folder}/progress")

    def _update(self, batch: Batch) -> None:
        items = batch.rows.filter("topic IS NULL")
        reviews = batch.rows.filter("topic IS NOT NULL")
        items = items.select("item_id", "described_at")
        self._items.upsert(batch, items)
        # described_at can only decrease, so a review that is not early now never will be.
        self._waiting.upsert(batch, self._early(reviews.drop("described_at"), items))

    @staticmethod
    def _early(reviews: DataFrame, items: DataFrame) -> DataFrame:
        is_early = F.coalesce(F.col("described_at") > F.col("record_time"), F.lit(True))
        return salted_join(reviews, items, "item_id").filter(is_early)

    def result(self) -> DataFrame:
        """Return the early reviews and their wait times, which are null until metadata arrives."""
        wait_micros = F.unix_micros("described_at") - F.unix_micros("record_time")
        return self._early(self._waiting.read(), self._items.read()).select(
            "partition_id",
            "record_offset",
            "item_id",
            "described_at",
            wait_micros.alias("wait_micros"),
        )


class RatingTotals(Monitor):
    """Maintains each product's reviewer count and mean rating. Updates replace earlier ratings.

    The state store holds the rating for each (product, customer) pair and identifies new or changed
    ratings. Each batch applies the deltas to the totals. The previous rating is looked up only for
    updates, scanning only the writes made since the pair was first seen.
    """

    _PAIR = ["item_id", "customer_key"]

    def __init__(self, spark: SparkSession, reviews: Topic, folder: str):
        self._ratings = IncrementalAggregateTable(
            spark,
            f"{folder}/current_ratings",
            self._PAIR,
            "item_id string, customer_key string, "
            f"rating struct<version:{VERSION_TYPE.simpleString()},overall:double>",
            merge=F.max,
        )
        self._totals = IncrementalAggregateTable(
            spark,
            f"{folder}/rating_totals",
            ["item_id"],
            f"item_id string, reviewer_count bigint, {_RATING_SUMS}",
            merge=F.sum,
        )
        versioned_rating = F.struct(record_version("unixReviewTime"), "overall")
        rating = F.when(F.col("overall").isNotNull(), versioned_rating)
        ratings = _read_valid_stream(spark, REVIEWS, reviews).select(
            _item_id(),
            F.col("reviewerID").alias("customer_key"),
            rating.alias("rating"),
        )
        # Break ties by earliest arrival so that a redelivered record is a no-op.
        latest_rating = F.max(
            F.struct("rating", (-F.col("seen_at")).alias("age"))
        ).alias("current")
        changed_ratings = (
            ratings.withColumn("seen_at", _batch_time())
            .groupBy(*self._PAIR)
            .agg(latest_rating, F.min("seen_at").alias("first_seen"))
            .filter(-F.col("current.age") == _batch_time())
            .withColumn("since", F.nullif("first_seen", _batch_time()))
            .select(*self._PAIR, "current.rating", "since")
        )
        self.job = StreamJob(changed_ratings, self._update, f"{folder}/progress")

    def _update(self, batch: Batch) -> None:
        updates = batch.rows.filter("since IS NOT NULL")
        since_micros = updates.agg(F.min("since")).first()[0]
        if since_micros is None:
            changes = batch.rows.withColumn(
                "old", F.when(F.lit(False), F.col("rating"))
            )
        else:
            previous_ratings = self._ratings.lookup(
                updates, 1000 * since_micros
            ).withColumnRenamed("rating", "old")
            changes = batch.rows.join(previous_ratings, self._PAIR, "left")
        new_col, old_col = "rating.overall", "old.overall"
        with cached(changes):
            increments = changes.groupBy("item_id").agg(
                F.count_if(F.col("since").isNull()).alias("reviewer_count"),
                (
                    F.count(valid_rating_or_null(new_col))
                    - F.count(valid_rating_or_null(old_col))
                ).alias("rated_count"),
                (_star_sum(new_col) - _star_sum(old_col)).alias("star_sum"),
            )
            # Write the ratings last: until they change, a retried batch computes the same deltas.
            self._totals.upsert(batch, increments)
            self._ratings.upsert(batch, changes)

    def result(self) -> DataFrame:
        """Return the current totals per product."""
        totals = self._totals.read()
        return totals.select("item_id", "reviewer_count", "rated_count", _mean_rating())


class CategoryActivity(Monitor):
    """Tracks review activity for each stored category over sliding windows.

    Each batch is pre-aggregated by product and window before the category join, so a popular
    product contributes only a few rows. The state store supplies categories for just those products.
    """

    def __init__(
        self,
        reviews: Topic,
        stored_edges: DataFrame,
        folder: str,
        window: str = "10 minutes",
        slide: str = "5 minutes",
    ):
        spark = stored_edges.sparkSession
        self._window = F.window("record_time", window, slide)
        self._totals = IncrementalAggregateTable(
            spark,
            f"{folder}/category_activity",
            ["window_start", "category_id"],
            "window_start timestamp, category_id string, review_count bigint, low_count bigint, "
            + _RATING_SUMS,
            merge=F.sum,
        )
        records = _read_valid_stream(spark, REVIEWS, reviews).select(
            *RECORD_KEY, "record_time", _item_id(), "overall"
        )
        snapshot = _stream_snapshot(get_memberships(stored_edges), folder)
        categories = (
            union_all(
                [
                    records.select("item_id", _batch_time().alias("reviewed_at")),
                    snapshot,
                ]
            )
            .groupBy("item_id")
            .agg(
                F.expr("collect_set(category_id) AS categories"),
                F.expr("max(reviewed_at) last"),
            )
            .filter(F.col("last") == _batch_time())
        )
        combined = union_all([records.dropDuplicates(list(RECORD_KEY)), categories])
        self.job = StreamJob(combined, self._update, f"{folder}/progress")

    def _update(self, batch: Batch) -> None:
        memberships = batch.rows.select(
            "item_id", F.explode("categories").alias("category_id")
        )
        reviews = batch.rows.filter("topic IS NOT NULL")
        item_totals = reviews.groupBy("item_id", self._window).agg(
            F.count("*").alias("review_count"),
            F.count_if(F.col("overall").between(1, 2)).alias("low_count"),
            F.count(valid_rating_or_null("overall")).alias("rated_count"),
            _star_sum("overall").alias("star_sum"),
        )
        increments = (
            item_totals.join(memberships, "item_id")
            .groupBy(F.col("window.start").alias("window_start"), "category_id")
            .agg(*(F.sum(name).alias(name) for name in self._totals.values))
        )
        self._totals.upsert(batch, increments)

    def result(self) -> DataFrame:
        """Return the current totals per window and category."""
        return self._totals.read().select(
            "window_start", "category_id", "review_count", "low_count", _mean_rating()
        )
