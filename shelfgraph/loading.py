"""Load records into a graph. Shared entry point for streaming, backfill and batch loads."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfgraph import files
from shelfgraph import labels as L
from shelfgraph.frames import union_all
from shelfgraph.operators import documents, elements
from shelfgraph.session import map_concurrently
from shelfgraph.sinks.change_log import BatchKey, StagedWrite
from shelfgraph.sinks.graph import STEP, Graph
from shelfgraph.sinks.metrics import PARSE, RunMetrics, StepRecord
from shelfgraph.sources.dumps import with_dump_time, read_dump_in_parallel
from shelfgraph.sources.topics import METADATA, REVIEWS
from shelfgraph.workspace import cached, small_tasks

# Maps each topic in a batch to the record counts of its non-empty partitions.
Sizes = Mapping[str, Sequence[int]]


@dataclass(frozen=True)
class LoadOptions:
    """Options controlling what a load extracts and the granularity of its timing metrics."""

    # Edge labels to extract from product documents.
    product_labels: tuple[str, ...] = L.CORE_PRODUCT_LABELS
    # Whether each review creates a key-only Item stub, to prevent dangling edges.
    stub_reviewed_items: bool = False
    # Whether each step is written and timed separately. Otherwise there is one write for vertices
    # and one for edges, and each write's duration is split across its steps by row count.
    step_per_label: bool = False
    # Whether documents serialized as Python literals are loaded rather than quarantined.
    repair_literals: bool = False


class LoadStep(NamedTuple):
    """A step that loads the vertices or edges for one label and produces one metrics row."""

    number: int
    label: str
    kind: str
    topic: str


class WriteBatch(NamedTuple):
    """Rows for steps of the same kind, each tagged with the first step that produces it."""

    steps: Sequence[LoadStep]
    rows: DataFrame

    @property
    def kind(self) -> str:
        return self.steps[0].kind


def _plan_steps(options: LoadOptions) -> list[LoadStep]:
    specs = [(L.ITEM, L.VERTEX, METADATA)]
    specs += [
        (label, kind, METADATA) for label in options.product_labels for kind in L.KINDS
    ]
    specs.append((L.CUSTOMER, L.VERTEX, REVIEWS))
    if options.stub_reviewed_items:
        specs.append((L.REVIEWED, L.VERTEX, REVIEWS))
    specs.append((L.REVIEWED, L.EDGE, REVIEWS))
    return [LoadStep(number, *fields) for number, fields in enumerate(specs, start=1)]


# Steps with a dedicated row builder. The rest share one pass over the products' list fields.
_BUILDERS = {
    (L.ITEM, L.VERTEX): elements.item_vertices,
    (L.CUSTOMER, L.VERTEX): elements.customer_vertices,
    (L.REVIEWED, L.VERTEX): lambda reviews: elements.build_reviewed_item_stubs(
        reviews
    ).distinct(),
    (L.REVIEWED, L.EDGE): elements.reviewed_edges,
    (L.HAS_SALES_RANK, L.EDGE): elements.sales_rank_edges,
}


def _build_write_batch(parsed: DataFrame, steps: Sequence[LoadStep]) -> WriteBatch:
    dfs, list_steps = [], {}
    for step in steps:
        if builder := _BUILDERS.get((step.label, step.kind)):
            df = builder(documents.filter_valid(parsed, step.topic))
            dfs.append(df.withColumn(STEP, F.lit(step.number)))
        else:
            list_steps[step.label] = step.number
    if list_steps:
        edges = elements.build_listed_edges(
            documents.filter_valid(parsed, METADATA), list(list_steps)
        )
        cases = " ".join(
            f"WHEN '{label}' THEN {number}" for label, number in list_steps.items()
        )
        df = edges.withColumn(STEP, F.expr(f"CASE label {cases} END"))
        if steps[0].kind == L.VERTEX:
            dst_ids = df.groupBy(F.col("dst").alias("vertex_id")).agg(
                F.min(STEP).alias(STEP)
            )
            df = dst_ids.withColumn("label", F.substring_index("vertex_id", ":", 1))
        dfs.append(df)
    return WriteBatch(steps, union_all(dfs))


@dataclass(frozen=True)
class Loader:
    """Loads batches into a graph, recording each step in ``metrics`` if provided.

    Each batch is parsed once. Writes are committed in a fixed order: vertices before the edges
    that reference them, and receipts only after all the data they acknowledge.

    The ``origin`` argument identifies the input, for example by its `files.fingerprint`.
    Loads are idempotent for a given origin and options.
    """

    graph: Graph
    options: LoadOptions = LoadOptions()
    metrics: RunMetrics | None = None

    def parse(self, records: Mapping[str, DataFrame]) -> DataFrame:
        """Parse records, keyed by topic, into the format that `load_parsed` expects."""
        return documents.parse_for_loading(records, self.options.repair_literals)

    def load_records(
        self, records: Mapping[str, DataFrame], origin: str | None = None
    ) -> None:
        """Load records, keyed by topic, as a single batch."""
        with small_tasks(*records.values()), cached(self.parse(records)) as parsed:
            self.load_parsed(parsed, self._part_for(origin))

    def load_parsed(
        self, parsed: DataFrame, batch_key: BatchKey, sizes: Sizes | None = None
    ) -> None:
        """Load the cached output of `parse`, skipping the batch if it is already loaded.

        If ``sizes`` is provided, steps for topics with no records are skipped.
        """
        steps = [
            step
            for step in _plan_steps(self.options)
            if sizes is None or step.topic in sizes
        ]
        if self.options.step_per_label:
            groups = [[step] for step in steps]
        else:
            groups = [[step for step in steps if step.kind == kind] for kind in L.KINDS]
        self._load(
            parsed,
            [_build_write_batch(parsed, group) for group in groups],
            batch_key,
            sizes or {},
        )

    def load_dump_lines(
        self, lines: Mapping[str, DataFrame], origin: str | None = None
    ) -> None:
        """Load dump lines, keyed by topic, versioned as newer than all previously loaded dumps."""
        dump_number = self.graph.receipt_log.source_count()
        self.load_records(
            {t: with_dump_time(df, dump_number) for t, df in lines.items()}, origin
        )

    def load_dumps(self, folders: Mapping[str, str]) -> None:
        """Load one folder of line-delimited files per topic using `load_dump_lines`."""
        spark = self.graph.spark
        origin = sorted(
            (topic, files.fingerprint(spark, path)) for topic, path in folders.items()
        )
        lines = {
            topic: read_dump_in_parallel(spark, path) for topic, path in folders.items()
        }
        self.load_dump_lines(lines, repr(origin))

    def load_questions(self, deliveries: DataFrame, origin: str | None = None) -> None:
        """Upsert question deliveries, and quarantine those without a key."""
        df = elements.build_question_vertices(deliveries).withColumn(STEP, F.lit(1))
        write = WriteBatch([LoadStep(1, L.QUESTION, L.VERTEX, "questions")], df)
        with small_tasks(deliveries):
            self._load(
                elements.reject_keyless_questions(deliveries),
                [write],
                self._part_for(origin),
                {},
            )

    def _part_for(self, origin: str | None) -> BatchKey:
        identity = repr((origin or uuid.uuid4(), self.options))
        return BatchKey(f"batch-{hashlib.sha256(identity.encode()).hexdigest()[:32]}")

    def _load(
        self,
        parsed: DataFrame,
        writes: Sequence[WriteBatch],
        batch_key: BatchKey,
        sizes: Sizes,
    ) -> None:
        if self.graph.receipt_log.has(batch_key):
            return
        # Stage receipts before starting other writes, since this action populates the parse cache.
        receipts = self.graph.stage_receipts(parsed)
        if self.options.step_per_label:
            staged = [self._stage(write) for write in writes]
        else:
            staged = map_concurrently(self.graph.spark, self._stage, writes)
        step_records = []
        for write, (staged_write, row_counts) in zip(writes, staged):
            step_suffix = "-".join(str(step.number) for step in write.steps)
            write_id = staged_write.commit(
                batch_key._replace(source=f"{batch_key.source}-{step_suffix}")
            )
            step_records += _build_step_records(
                write.steps, write_id, staged_write.seconds, row_counts, sizes
            )
        if self.metrics:
            step_records.sort(key=lambda record: record.step_no)
            self.metrics.note_batch(
                batch_key, [StepRecord(PARSE, receipts.seconds), *step_records]
            )
        receipts.commit(batch_key)

    def _stage(self, write: WriteBatch) -> tuple[StagedWrite, list[int]]:
        """Stage the rows and collect per-step row counts in the same pass."""
        observation = Observation()
        counts_sql = ", ".join(
            f"count_if({STEP} = {step.number})" for step in write.steps
        )
        df = write.rows.observe(observation, F.expr(f"array({counts_sql}) AS counts"))
        return self.graph.stage(write.kind, df), observation.get["counts"]


def _build_step_records(
    steps: Sequence[LoadStep],
    write_id: int,
    seconds: float,
    row_counts: Sequence[int],
    sizes: Sizes,
) -> Iterator[StepRecord]:
    seconds_per_row = seconds / (sum(row_counts) + len(steps))
    for step, row_count in zip(steps, row_counts):
        is_category = (step.label, step.kind) == (L.BELONGS_IN_CATEGORY, L.VERTEX)
        phase = f"{L.CATEGORY if is_category else step.label} {step.kind} loading"
        input_counts = (sum(sizes[step.topic]), len(sizes[step.topic])) if sizes else ()
        step_seconds = (row_count + 1) * seconds_per_row
        yield StepRecord(
            phase,
            step_seconds,
            step.kind,
            write_id + step.number,
            step.number,
            *input_counts,
        )


def backfill(
    spark: SparkSession,
    graph_path: str,
    folders: Mapping[str, str],
    options: LoadOptions = LoadOptions(),
) -> Graph:
    """Load one folder of dump files per topic into a graph, creating the graph if needed.

    Invalid lines are quarantined with their file name. Values overwrite those from earlier dumps,
    but never streamed values. Rerunning on the same unchanged files is a no-op.
    """
    graph = Graph.open_or_create(spark, graph_path)
    Loader(graph, options).load_dumps(folders)
    return graph
