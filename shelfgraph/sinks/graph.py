"""A property graph stored as Spark tables: vertices, edges, record receipts and load metrics."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from shelfgraph import files
from shelfgraph import labels as L
from shelfgraph.catalog import PRODUCT_CATALOG, Catalog, CatalogViolation
from shelfgraph.frames import conform_to_schema, empty_table, union_all
from shelfgraph.functions.versions import VERSION_TYPE, WRITTEN_AT, stored_version
from shelfgraph.operators import upsert
from shelfgraph.operators.elements import union_graph_keys
from shelfgraph.session import map_concurrently
from shelfgraph.sinks.change_log import (
    WRITE_ID,
    ChangeLog,
    CompactionFn,
    BatchKey,
    StagedWrite,
)
from shelfgraph.sinks.graph_tables import label_folder
from shelfgraph.sinks.tables import FOLDER, filter_partitions, replace_table
from shelfgraph.sources.tables import GRAPH_TABLES, SCHEMAS, table_path
from shelfgraph.workspace import materialize, small_tasks

# The ``written_at`` value for rows imported from a graph's initial tables.
IMPORTED_AT = 0

# Rows from step n of a write are timestamped n nanoseconds after the start of that write.
STEP = "step_no"

LOADED = "loaded"
QUARANTINED = "quarantined"

RECEIPT_SCHEMA = (
    "topic string, file_name string, partition_id bigint, record_offset bigint, "
    "status string, reason string, payload string"
)

_STEP_SCHEMA = (
    f"{SCHEMAS['load_metrics']}, batch_id bigint, step_no int, record_count bigint, "
    f"partition_count bigint, kind string, {WRITTEN_AT} bigint"
)
_GROWTH_SCHEMA = f"kind string, {WRITTEN_AT} bigint, added bigint"

_IMPORT_BATCH_KEY = BatchKey("adopted")
_COUNTED = "counted"
_MAX_STEP = 127
_GENERATION_PREFIX = "generation-"
_CATALOG_FILE = "catalog.json"
_CATALOG_ERROR_PREFIX = "the catalog refuses"


@lru_cache(maxsize=32)
def _validate_label(catalog: Catalog, kind: str, properties: tuple[str, ...]) -> Column:
    """Return a label column that raises on catalog violations, avoiding a separate pass."""
    has_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in L.KEYS[kind]))
    element_key = F.concat_ws(", ", *dict.fromkeys(("label", *L.KEYS[kind])))
    error_expr = F.raise_error(
        F.concat(F.lit(f"{_CATALOG_ERROR_PREFIX} the {kind} "), element_key)
    )
    return F.when(has_key & catalog.allows(kind, properties), F.col("label")).otherwise(
        error_expr
    )


def _log_schema(catalog: Catalog, kind: str) -> StructType:
    schema = catalog.table_schema(kind).add("version", VERSION_TYPE)
    return schema.add(WRITTEN_AT, "long").add(STEP, "byte")


def _with_written_at(rows: DataFrame) -> DataFrame:
    """Populate ``written_at`` for change log rows. Only imported and compacted rows store it."""
    written_at = F.expr(f"coalesce({WRITTEN_AT}, {WRITE_ID} + {STEP}, {WRITE_ID})")
    return rows.withColumn(WRITTEN_AT, written_at).drop(WRITE_ID, STEP, FOLDER)


def _compact_versions(rows: DataFrame, kind: str) -> DataFrame:
    return upsert.compact_versions(_with_written_at(rows), kind)


def _deduplicate_receipts(rows: DataFrame) -> DataFrame:
    return rows.drop(WRITE_ID, FOLDER).distinct()


class Graph:
    """A graph stored in a folder. Use `create`, `open` or `open_or_create` to get an instance.

    Upserts append versioned rows to a change log that is merged on read, so loading a batch never
    reads or rewrites the graph. `tidy` and `compact` keep the merge-on-read cost low.
    """

    def __init__(self, spark: SparkSession, folder: str, catalog: Catalog):
        self.spark = spark
        self.folder = folder
        self.catalog = catalog
        self.logs = {
            kind: ChangeLog(
                spark, f"{folder}/{table}", _log_schema(catalog, kind), "label"
            )
            for kind, table in ((L.VERTEX, "vertices"), (L.EDGE, "edges"))
        }
        self.receipt_log = ChangeLog(
            spark, f"{folder}/receipts", RECEIPT_SCHEMA, split_by="status"
        )
        self.metrics_folder = f"{folder}/metrics"

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, catalog: Catalog = PRODUCT_CATALOG
    ) -> Graph:
        """Create a graph with empty, typed tables, replacing any existing graph at ``path``.

        The new graph is the next *generation* at that path. The previous generation's data and
        checkpoints are no longer read, but its files are left for the owner to delete.
        """
        graph = cls._declare(spark, path, catalog)
        map_concurrently(spark, ChangeLog.create, graph.logs.values())
        return graph

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Graph:
        """Open the latest generation of the graph at ``path`` using its stored catalog."""
        for generation in reversed(files.list_names(spark, path, _GENERATION_PREFIX)):
            folder = f"{path}/{_GENERATION_PREFIX}{generation}"
            if files.exists(spark, f"{folder}/{_CATALOG_FILE}"):
                catalog_json = files.read_text(spark, f"{folder}/{_CATALOG_FILE}")
                return cls(spark, folder, Catalog.from_json_lines(catalog_json))
        raise FileNotFoundError(f"there is no graph at {path}")

    @classmethod
    def open_or_create(cls, spark: SparkSession, path: str) -> Graph:
        """Open the graph at ``path``, or create a product graph whose first load writes its tables."""
        try:
            return cls.open(spark, path)
        except FileNotFoundError:
            return cls._declare(spark, path, PRODUCT_CATALOG)

    @classmethod
    def _declare(cls, spark: SparkSession, path: str, catalog: Catalog) -> Graph:
        generations = files.list_names(spark, path, _GENERATION_PREFIX)
        folder = f"{path}/{_GENERATION_PREFIX}{int(generations[-1]) + 1 if generations else 1:06d}"
        files.write_text(spark, f"{folder}/{_CATALOG_FILE}", catalog.to_json_lines())
        return cls(spark, folder, catalog)

    def adopt(self, vertices: DataFrame, edges: DataFrame) -> None:
        """Import plain graph tables once, as the initial state. Labels are not validated."""
        if self.logs[L.EDGE].has(_IMPORT_BATCH_KEY):
            return
        tables = {L.VERTEX: vertices, L.EDGE: edges}

        def stage_import(kind: str) -> StagedWrite:
            version = stored_version(kind, dates_all_edges=True)
            metadata_cols = version, F.lit(IMPORTED_AT).alias(WRITTEN_AT)
            return self.logs[kind].stage(tables[kind].select("*", *metadata_cols))

        with small_tasks(vertices, edges):
            for staged in map_concurrently(self.spark, stage_import, tables):
                staged.commit(_IMPORT_BATCH_KEY)

    def upsert(self, kind: str, rows: DataFrame) -> None:
        """Atomically upsert vertices or edges; see `stage`."""
        self.stage(kind, rows).commit()

    def stage(self, kind: str, rows: DataFrame) -> StagedWrite:
        """Stage vertices or edges, which become visible once committed.

        Rows with properties require a ``version``. Raises `CatalogViolation` if any row has a null
        key, an undeclared label or property, or an endpoint with the wrong label.
        """
        log = self.logs[kind]
        properties = L.property_columns(rows.columns)
        undeclared_cols = [
            name for name in rows.columns if name not in log.schema.names
        ]
        if undeclared_cols:
            raise CatalogViolation(
                f"{_CATALOG_ERROR_PREFIX} the {kind} columns {', '.join(undeclared_cols)}"
            )
        if properties and "version" not in rows.columns:
            raise ValueError("rows with properties need a version")
        label = _validate_label(self.catalog, kind, tuple(properties))
        try:
            return log.stage(rows.withColumn("label", label))
        except Exception as error:
            if violation_match := re.search(
                rf"{_CATALOG_ERROR_PREFIX} .*?(?= SQLSTATE)", str(error)
            ):
                raise CatalogViolation(violation_match.group()) from error
            raise

    def stage_receipts(self, parsed_records: DataFrame) -> StagedWrite:
        """Stage a receipt for each parsed record, quarantining rejected ones with their payload.

        A line's position in a dump file depends on Spark's input splits, so it is omitted.
        """
        receipts = parsed_records.selectExpr(
            "topic",
            "file_name",
            "if(file_name IS NULL, partition_id, NULL) AS partition_id",
            "if(file_name IS NULL OR partition_id IS NULL, record_offset, NULL) AS record_offset",
            f"if(reason IS NULL, '{LOADED}', '{QUARANTINED}') AS status",
            "reason",
            "if(reason IS NULL, NULL, payload) AS payload",
        )
        return self.receipt_log.stage(receipts)

    def versions(self, kind: str, *labels: str) -> DataFrame:
        """Return unmerged vertex or edge versions, pruning partitions to ``labels`` if given."""
        rows = self.logs[kind].read()
        return _with_written_at(
            filter_partitions(rows, "label", labels) if labels else rows
        )

    def vertices(self, *labels: str) -> DataFrame:
        """Return the current vertices, optionally filtered by label."""
        return upsert.get_current_state(self.versions(L.VERTEX, *labels), L.VERTEX)

    def edges(self, *labels: str) -> DataFrame:
        """Return the current edges, optionally filtered by label."""
        return upsert.get_current_state(self.versions(L.EDGE, *labels), L.EDGE)

    def elements(self) -> DataFrame:
        """Every vertex and edge as (kind, label, src, dst). No property column is read."""
        vertices = self.logs[L.VERTEX].read().select("vertex_id", "label")
        edges = self.logs[L.EDGE].read().select(*L.KEYS[L.EDGE])
        return union_graph_keys(
            upsert.get_current_state(vertices, L.VERTEX), edges.distinct()
        )

    def receipts(self) -> DataFrame:
        """Return one row per processed record, with its ``status``."""
        return _deduplicate_receipts(self.receipt_log.read())

    def quarantine(self) -> DataFrame:
        """Return one row per rejected record, with its source, reason and payload."""
        rows = filter_partitions(self.receipt_log.read(), "status", [QUARANTINED])
        return _deduplicate_receipts(rows.drop("status"))

    def size(self) -> dict[str, int]:
        """Return the element count for each kind, saving any newly computed counts for reuse."""
        log = self._growth_log()
        pending_counts, high_water_marks = self._uncounted_growth(log)
        if pending_counts:
            log.write(union_all(pending_counts), BatchKey(_COUNTED, high_water_marks))
            log.tidy(lambda rows: rows)
        return dict(log.read().groupBy("kind").sum("added").collect())

    def growth(self) -> DataFrame:
        """Return the number of elements ``added`` per ``kind`` and ``written_at``.

        The counts are exact provided that no loads write to the graph concurrently.
        """
        log = self._growth_log()
        return union_all([log.read().drop(WRITE_ID), *self._uncounted_growth(log)[0]])

    def _growth_log(self) -> ChangeLog:
        # Imported rows are treated as the oldest, so an import invalidates any earlier counts.
        baseline = "adopted" if self.logs[L.EDGE].has(_IMPORT_BATCH_KEY) else "empty"
        return ChangeLog(
            self.spark, f"{self.folder}/growth/from-{baseline}", _GROWTH_SCHEMA
        )

    def _uncounted_growth(
        self, growth_log: ChangeLog
    ) -> tuple[list[DataFrame], tuple[int, ...]]:
        """Return the growth since the last `size` call and the latest write ID covered per kind."""
        high_water_marks = list(growth_log.position(_COUNTED) or (0, 0))
        pending_counts = []
        for i, (kind, log) in enumerate(self.logs.items()):
            writes, keys = log.writes(), list(L.KEYS[kind])
            if not (
                new_writes := [
                    write_id for write_id in writes if write_id > high_water_marks[i]
                ]
            ):
                continue
            new_keys = (
                _with_written_at(log.read(new_writes))
                .groupBy(*keys)
                .agg(F.min(WRITTEN_AT).alias(WRITTEN_AT))
            )
            if high_water_marks[i]:
                # Materialize the new keys so Spark knows their size. If they are small enough to
                # broadcast, the existing keys are scanned without a shuffle. The filter is needed
                # because a compacted write may include rows that were already counted.
                new_keys = materialize(
                    new_keys.filter(F.col(WRITTEN_AT) > high_water_marks[i] + _MAX_STEP)
                )
                existing_keys = log.read(
                    [write_id for write_id in writes if write_id not in new_writes]
                ).select(*keys)
                new_keys = new_keys.join(
                    existing_keys.join(new_keys, keys, "left_semi").distinct(),
                    keys,
                    "left_anti",
                )
            added_counts = new_keys.groupBy(WRITTEN_AT).agg(F.count("*").alias("added"))
            pending_counts.append(added_counts.withColumn("kind", F.lit(kind)))
            high_water_marks[i] = max(new_writes)
        return pending_counts, tuple(high_water_marks)

    def steps(self) -> DataFrame:
        """Return `metrics` with each step's ``batch_id``, ``step_no``, record and partition counts."""
        if not files.exists(self.spark, self.metrics_folder):
            return empty_table(self.spark, _STEP_SCHEMA)
        step_metrics = self.spark.read.schema(_STEP_SCHEMA).json(self.metrics_folder)
        loaded_counts = {
            name: F.expr(f"if(kind = '{kind}', coalesce(added, 0), {name})")
            for kind, name in ((L.VERTEX, "vertices_loaded"), (L.EDGE, "edges_loaded"))
        }
        return step_metrics.join(
            self.growth(), ["kind", WRITTEN_AT], "left"
        ).withColumns(loaded_counts)

    def metrics(self) -> DataFrame:
        """Return the metrics for all recorded load runs on this graph, including incomplete runs."""
        return conform_to_schema(
            self.steps(), DataType.fromDDL(SCHEMAS["load_metrics"])
        )

    def catalog_table(self) -> DataFrame:
        """Return the graph's stored catalog as a DataFrame."""
        reader = self.spark.read.schema(SCHEMAS["graph_catalog"])
        return reader.json(f"{self.folder}/{_CATALOG_FILE}")

    def write_snapshot(self, data_dir: str) -> None:
        """Export the graph as plain tables in ``data_dir``, replacing any previous snapshot."""
        # Snapshot edges before vertices so that a concurrent load cannot cause dangling edges.
        edges = self.edges().select(
            F.monotonically_increasing_id().alias("edge_id"), "*"
        )
        tables = {
            GRAPH_TABLES[L.EDGE]: (edges, label_folder(L.EDGE)),
            GRAPH_TABLES[L.VERTEX]: (self.vertices(), label_folder(L.VERTEX)),
            "graph_catalog": (self.catalog_table(), None),
            "load_metrics": (self.metrics(), None),
        }

        def export_table(name: str) -> None:
            rows, partition_expr = tables[name]
            replace_table(rows, table_path(data_dir, name), partition_expr)

        map_concurrently(self.spark, export_table, tables)

    def compact(self) -> None:
        """Compact each table into one write, dropping outdated versions. Reads are unaffected."""
        map_concurrently(
            self.spark, lambda log_and_fn: ChangeLog.compact(*log_and_fn), self._folds()
        )

    def tidy(self) -> None:
        """Compact only the tables with many small streaming writes; see `ChangeLog.tidy`."""
        for log, compaction_fn in self._folds():
            log.tidy(compaction_fn)

    def superseded_folders(self) -> list[str]:
        """Return the folders replaced by compaction, which the graph owner may expire."""
        return [
            folder for log, _ in self._folds() for folder in log.superseded_folders()
        ]

    def _folds(self) -> Iterator[tuple[ChangeLog, CompactionFn]]:
        for kind, log in self.logs.items():
            yield log, partial(_compact_versions, kind=kind)
        yield self.receipt_log, _deduplicate_receipts
