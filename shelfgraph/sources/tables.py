"""Input tables of a data directory. Each is stored as ``<name>.parquet``, a file or a directory.

Tables written by this library also have a manifest that lists their active folders. This allows
atomic partial or full overwrites without deleting any files; see `sinks.tables`.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfgraph import files
from shelfgraph import labels as L
from shelfgraph.frames import empty_table

# Table name for each element kind in the stored graph.
GRAPH_TABLES = {L.VERTEX: "graph_vertices", L.EDGE: "graph_edges"}

RECORD_SCHEMA = (
    "partition_id bigint, record_offset bigint, record_time timestamp, payload string"
)

# Explicit schemas avoid a schema inference job and make incompatible files fail loudly.
SCHEMAS = {
    "metadata_topic": RECORD_SCHEMA,
    "review_topic": RECORD_SCHEMA,
    "dump_lines": "line_id bigint, feed string, file_name string, line_text string",
    "question_docs": (
        "delivery_id bigint, question_key string, question_type string, question string, "
        "answer_type string, answer string, unix_time bigint, time_text string"
    ),
    "graph_vertices": (
        "vertex_id string, label string, title string, description string, im_url string, "
        "price double, brand string, customer_name string, question_type string, "
        "question string, answer_type string, answer string, posted_at timestamp, time_text string"
    ),
    "graph_edges": (
        "edge_id bigint, label string, src string, dst string, rating double, helpful double, "
        "summary string, review_text string, reviewed_at timestamp, time_text string, "
        "sales_rank int"
    ),
    "graph_catalog": (
        "entry_id bigint, kind string, label string, field_name string, field_type string, "
        "end_label string"
    ),
    "load_metrics": (
        "run_id bigint, row_no bigint, phase string, ingestion_rate int, vertices_loaded bigint, "
        "vertex_seconds double, edges_loaded bigint, edge_seconds double, total_seconds double"
    ),
    "read_requests": (
        "request_id bigint, kind string, vertex_id string, edge_label string, direction string, "
        "min_price double, max_price double, from_time timestamp, to_time timestamp, "
        "match_text string"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def get_manifest(spark: SparkSession, path: str) -> files.Manifest:
    """Return the manifest of a table's folders, which reads as None for a plain Parquet table.

    Folders inside the table directory are listed by relative path.
    """
    return files.Manifest(spark, f"{path}/_manifest")


def list_active_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the data paths in a table's manifest, or the table path if it has no manifest."""
    entries = get_manifest(spark, path).read()
    if entries is None:
        return [path]
    return [
        path + folder[1:] if folder.startswith("./") else folder for folder in entries
    ]


def read_folders(
    spark: SparkSession, folders: list[str], schema: StructType | str
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else empty_table(spark, schema)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return read_folders(
        spark,
        list_active_folders(spark, table_path(data_dir, table_name)),
        SCHEMAS[table_name],
    )


def stream_files(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet file or folder as a stream, processing each file once regardless of age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    # The file source requires a directory or a glob, so wrap a single file name in a glob pattern.
    is_file = files.is_file(spark, path)
    return reader.parquet(re.sub(r"([^/]+)$", r"{\1}", path) if is_file else path)


def read_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vertices of the stored graph."""
    return read_table(spark, data_dir, GRAPH_TABLES[L.VERTEX])


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the edges of the stored graph, including parallel edges."""
    return read_table(spark, data_dir, GRAPH_TABLES[L.EDGE])


def read_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Return the read requests of the given kind."""
    return read_table(spark, data_dir, "read_requests").filter(F.col("kind") == kind)
