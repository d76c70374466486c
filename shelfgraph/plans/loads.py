"""End-to-end load jobs: create a graph and ingest the topics in streaming or batch mode."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph import files
from shelfgraph import labels as L
from shelfgraph.catalog import Catalog
from shelfgraph.frames import union_all
from shelfgraph.loading import Loader, LoadOptions
from shelfgraph.operators import census, documents
from shelfgraph.operators.elements import (
    extract_element_keys,
    union_graph_keys,
    union_graph_rows,
)
from shelfgraph.operators.ordered import OrderedGroups
from shelfgraph.operators.skew import HotKeys, salted_join
from shelfgraph.plans.inputs import read_deliveries, read_records_by_topic
from shelfgraph.session import run_concurrently, map_concurrently
from shelfgraph.sinks.graph import Graph
from shelfgraph.sinks.metrics import RunMetrics
from shelfgraph.sinks.publish import publish_lines
from shelfgraph.sources.dumps import select_dump_feed
from shelfgraph.sources.tables import (
    GRAPH_TABLES,
    RECORD_SCHEMA,
    read_edges,
    read_table,
    read_vertices,
    table_path,
)
from shelfgraph.sources.topics import (
    DEFAULT_MAX_RATE,
    METADATA,
    REVIEWS,
    TOPIC_TABLES,
    TOPICS,
    FileTopic,
    KafkaTopic,
    get_file_topics,
)
from shelfgraph.streaming.job import DEFAULT_IDLE_WINDOWS
from shelfgraph.streaming.loader import BatchReport, LoadingJob, load_until_idle
from shelfgraph.streaming.pacing import Fetch
from shelfgraph.workspace import resolve_output_folder, small_tasks

_PRODUCT_FIELDS = ("title", "description", "im_url", "price", "brand")


def _open_output_graph(spark: SparkSession, output_dir: str | None) -> Graph:
    return Graph.open_or_create(
        spark, f"{resolve_output_folder(spark, output_dir)}/graph"
    )


def _import_stored_graph(graph: Graph, data_dir: str) -> Graph:
    graph.adopt(read_vertices(graph.spark, data_dir), read_edges(graph.spark, data_dir))
    return graph


def _fingerprint_tables(spark: SparkSession, data_dir: str, *tables: str) -> str:
    return files.fingerprint(spark, *(table_path(data_dir, table) for table in tables))


def _load_topics_once(loader: Loader, data_dir: str) -> None:
    spark = loader.graph.spark
    fingerprint = _fingerprint_tables(spark, data_dir, *TOPIC_TABLES.values())
    loader.load_records(read_records_by_topic(spark, data_dir), fingerprint)


def stream_graph_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_rate: int = DEFAULT_MAX_RATE,
    idle_windows: int = DEFAULT_IDLE_WINDOWS,
) -> DataFrame:
    """Stream both topics into a graph until they are idle, and return its vertices and edges.

    Micro-batches trigger every second, with at most ``max_rate`` records per partition. Run
    metrics are printed as TSV, with one row per batch and label. Rerunning with the same
    ``output_dir`` resumes the stream and loads any new records.
    """
    graph = _open_output_graph(spark, output_dir)
    load_until_idle(
        graph, get_file_topics(data_dir), max_rate, idle_windows, report=sys.stdout
    )
    return graph.elements()


def stream_backlog_drain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_rate: int = DEFAULT_MAX_RATE,
) -> DataFrame:
    """Drain both topics at ``max_rate`` per partition, and report additions by batch and label.

    Results come from the graph's metrics table, so they include earlier and interrupted runs.
    """
    graph = _open_output_graph(spark, output_dir)
    with RunMetrics(graph, max_rate) as metrics:
        LoadingJob(
            Loader(graph, metrics=metrics), get_file_topics(data_dir), max_rate
        ).drain()
    return census.get_batch_steps(graph)


def backfill_then_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a graph from the dump, stream both topics, and return its elements with properties.

    Streamed values take precedence over backfilled ones, except for reviews, where the latest
    review date wins regardless of source. ``is_new`` flags elements that are not in the dump.
    Rerunning skips the backfill and resumes the stream.
    """
    graph = _open_output_graph(spark, output_dir)
    dump_lines = read_table(spark, data_dir, "dump_lines")
    lines_by_topic = {topic: select_dump_feed(dump_lines, topic) for topic in TOPICS}
    Loader(graph).load_dump_lines(
        lines_by_topic, _fingerprint_tables(spark, data_dir, "dump_lines")
    )
    LoadingJob(Loader(graph), get_file_topics(data_dir)).drain()
    dump_keys = union_all(
        extract_element_keys(
            documents.filter_valid(documents.parse(lines, topic, texts=())), topic
        )
        for topic, lines in lines_by_topic.items()
    )
    vertices = graph.vertices().select(
        "vertex_id", "label", *_PRODUCT_FIELDS, "customer_name"
    )
    elements = union_graph_rows(vertices, graph.edges().drop("sales_rank"))
    return (
        elements.join(
            dump_keys.distinct().withColumn("is_new", F.lit(False)),
            dump_keys.columns,
            "left",
        )
        .fillna(True, "is_new")
        .select(
            *dump_keys.columns, "is_new", *elements.drop(*dump_keys.columns).columns
        )
    )


def graph_snapshot_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream both topics into a copy of the stored graph, then write and return a snapshot.

    The snapshot tables are written to ``output_dir``, which read jobs can then use as their
    ``data_dir``. Rerunning loads any new records and overwrites the tables.
    """
    output_path = resolve_output_folder(spark, output_dir)
    graph = _import_stored_graph(_open_output_graph(spark, output_path), data_dir)
    LoadingJob(Loader(graph), get_file_topics(data_dir)).drain()
    graph.write_snapshot(output_path)
    return union_graph_rows(
        read_vertices(spark, output_path), read_edges(spark, output_path)
    )


def stream_closed_graph_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all usable topic data into a graph with no dangling edges, and return its elements.

    Unlike the default load, this includes every declared edge label, repairs Python-literal
    payloads, and adds a stub vertex for each reviewed product.
    """
    options = LoadOptions(
        L.ALL_PRODUCT_LABELS, stub_reviewed_items=True, repair_literals=True
    )
    graph = _open_output_graph(spark, output_dir)
    LoadingJob(
        Loader(graph, options), get_file_topics(data_dir), consumer="closed"
    ).drain()
    return graph.elements()


def _stream_one_topic(graph: Graph, data_dir: str, topic: str) -> Graph:
    LoadingJob(
        Loader(graph), {topic: get_file_topics(data_dir)[topic]}, consumer=topic
    ).drain()
    return graph


def stream_metadata_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the metadata topic into a graph, and return vertices with properties and degrees."""
    graph = _stream_one_topic(_open_output_graph(spark, output_dir), data_dir, METADATA)
    degrees = census.compute_degrees(graph.versions(L.EDGE), per_label=False)
    return (
        graph.vertices()
        .select("vertex_id", "label", *_PRODUCT_FIELDS)
        .join(degrees.toDF("vertex_id", "out_edges", "in_edges"), "vertex_id", "left")
        .fillna(0, ["out_edges", "in_edges"])
    )


def stream_review_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the review topic into a graph, and return its review edges with customer names."""
    graph = _stream_one_topic(_open_output_graph(spark, output_dir), data_dir, REVIEWS)
    customers = graph.vertices(L.CUSTOMER).select(
        F.col("vertex_id").alias("src"), "customer_name"
    )
    reviews = graph.versions(L.EDGE, L.REVIEWED).select("src", "dst")
    return salted_join(
        reviews.distinct(), customers, "src", "left", HotKeys.of(reviews, "src")
    )


def stream_restart_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check restart recovery: stop after one batch, resume, and summarize the records processed.

    The first run is rate-limited so that its batch reads half of the largest partition. The
    second run recovers solely from the first run's persisted state and has no rate limit.
    """
    output_path = resolve_output_folder(spark, output_dir)
    topics = get_file_topics(data_dir)
    partitions = Fetch(read_deliveries(spark, data_dir)).partitions
    max_rate = max([1, *(partition.records // 2 for partition in partitions)])

    graph = _open_output_graph(spark, output_path)
    with RunMetrics(graph, max_rate) as metrics:
        job = LoadingJob(Loader(graph, metrics=metrics), topics, max_rate)
        job.on_batch_loaded = lambda batch: job.stop_soon()
        job.drain()

    reopened_graph = _open_output_graph(spark, output_path)
    with RunMetrics(reopened_graph) as metrics:
        LoadingJob(Loader(reopened_graph, metrics=metrics), topics).drain()
    return census.summarize_receipts(reopened_graph)


def stream_replay_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the topics into a copy of the stored graph twice, and compare element counts.

    This checks idempotency: the replay has no checkpoint and rewrites every record, but must
    leave all counts unchanged.
    """
    graph = _import_stored_graph(_open_output_graph(spark, output_dir), data_dir)
    snapshots = {"before_load": graph.elements()}
    for consumer in ("load", "replay"):
        LoadingJob(Loader(graph), get_file_topics(data_dir), consumer=consumer).drain()
        snapshots[f"after_{consumer}"] = graph.elements()
    return census.compare_row_counts(snapshots)


def live_broker_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Load until the topics are idle, and report the offsets, lag and duration of each batch.

    Reads from Kafka if ``bootstrap_servers`` is set. Otherwise, reads the topic directories in
    ``data_dir``, where producers may keep adding files. See `BatchReport`.
    """
    graph = _open_output_graph(spark, output_dir)
    if bootstrap_servers:
        topics = {name: KafkaTopic(bootstrap_servers, name) for name in TOPICS}
    else:
        topics = get_file_topics(data_dir)
    job = LoadingJob(Loader(graph), topics, DEFAULT_MAX_RATE)
    report = BatchReport(graph, job)
    job.run_until_idle()
    return report.result()


def load_phase_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both topics label by label into a copy of the stored graph, and return step metrics."""
    graph = _import_stored_graph(_open_output_graph(spark, output_dir), data_dir)
    with RunMetrics(
        graph, DEFAULT_MAX_RATE, report=sys.stdout, times_parsing=False
    ) as metrics:
        loader = Loader(graph, LoadOptions(step_per_label=True), metrics)
        loader.load_records(read_records_by_topic(spark, data_dir))
    step_no = F.col("row_no").cast("int").alias("step_no")
    return metrics.rows().select(step_no, "*").drop("run_id", "row_no")


def full_catalog_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all declared labels and properties into a copy of the stored graph, and count changes.

    Conflicts are resolved by version rather than write order, so the import and the loads run
    concurrently. Rerunning on unchanged tables writes nothing.
    """
    graph = _open_output_graph(spark, output_dir)
    loader = Loader(graph, LoadOptions(L.ALL_PRODUCT_LABELS))
    questions = read_table(spark, data_dir, "question_docs")

    def load_sources() -> None:
        loader.load_questions(
            questions, _fingerprint_tables(spark, data_dir, "question_docs")
        )
        _load_topics_once(loader, data_dir)

    # Share one context, or the first job to finish would reset the other's task size settings.
    tables = (*TOPIC_TABLES.values(), *GRAPH_TABLES.values())
    with small_tasks(
        questions, *(read_table(spark, data_dir, table) for table in tables)
    ):
        run_concurrently(
            spark, load_sources, lambda: _import_stored_graph(graph, data_dir)
        )
    return census.count_changes_since_import(graph)


def graph_log_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both topics into a copy of the stored graph, compact it, and compare counts by label.

    ``rows_after`` exceeds ``elements`` only where an element's values come from multiple versions.
    """
    graph = _import_stored_graph(_open_output_graph(spark, output_dir), data_dir)
    _load_topics_once(Loader(graph), data_dir)
    rows_before = union_graph_keys(*map(graph.versions, L.KINDS))
    graph.compact()
    rows_after = union_graph_keys(*map(graph.versions, L.KINDS))
    return census.compare_row_counts(
        {
            "rows_before": rows_before,
            "rows_after": rows_after,
            "elements": graph.elements(),
        }
    )


def graph_create_reset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create and describe an empty graph from the catalog table, replacing any existing graph."""
    path = f"{resolve_output_folder(spark, output_dir)}/graph"
    Graph.create(
        spark, path, Catalog.from_table(read_table(spark, data_dir, "graph_catalog"))
    )
    return census.describe_graph(Graph.open(spark, path))


DUMP_PUBLISH_TO_TOPICS_SQL = """
SELECT feed AS topic, 0::BIGINT AS partition_id,
       row_number() OVER (PARTITION BY feed ORDER BY line_id) - 1 AS record_offset,
       line_id, line_text AS payload
FROM dump_lines WHERE feed IN ('metadata', 'reviews')
"""


def dump_publish_to_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each feed's dump lines to a file topic in order, and return the published records."""
    output_path = resolve_output_folder(spark, output_dir)
    lines = read_table(spark, data_dir, "dump_lines")

    def publish_feed(feed: str) -> DataFrame:
        topic = FileTopic(f"{output_path}/topics/{feed}")
        feed_lines = lines.filter(F.col("feed") == feed).select(
            "line_id", lines.line_text.alias("payload")
        )
        publish_lines(OrderedGroups.by_number(feed_lines, [], "line_id"), topic)
        records = spark.read.schema(f"{RECORD_SCHEMA}, line_id bigint").parquet(
            topic.path
        )
        return records.select(
            F.lit(feed).alias("topic"),
            "partition_id",
            "record_offset",
            "line_id",
            "payload",
        )

    return union_all(map_concurrently(spark, publish_feed, TOPICS))
