"""Metrics for a single loader run: a Start row, one row per step, and a Final row."""

from __future__ import annotations

import json
import time
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import suppress
from typing import NamedTuple, TextIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph import files
from shelfgraph import labels as L
from shelfgraph.sinks.change_log import BatchKey
from shelfgraph.sinks.graph import Graph

START = "Start"
PARSE = "parse"
FINAL = "Final"


class StepRecord(NamedTuple):
    """Metrics for one step of a batch: input counts, logical write time and duration."""

    phase: str
    seconds: float
    kind: str | None = None
    written_at: int | None = None
    step_no: int | None = None
    record_count: int | None = None
    partition_count: int | None = None


class RunMetrics:
    """Context manager that appends step metrics to the graph's metrics table during a load.

    The Start row is written on entry and step rows are written with each batch, so a killed run
    lacks only its Final row. Batches do not count graph elements: per-step counts are filled in
    from `Graph.growth` at read time.
    """

    def __init__(
        self,
        graph: Graph,
        ingestion_rate: int = 0,
        report: TextIO | None = None,
        times_parsing: bool = True,
    ):
        """An ``ingestion_rate`` of 0 means no rate limit. ``report`` receives the rows as TSV."""
        self.run_id = time.time_ns()
        self._graph = graph
        self._ingestion_rate = ingestion_rate
        self._report = report
        self._times_parsing = times_parsing
        self._seconds: Counter = Counter()
        self._row_count = 0

    def __enter__(self) -> RunMetrics:
        self._append(f"start-{self.run_id}", [self._row(START, self._graph.size(), {})])
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is not None:
            return
        self._append(
            f"final-{self.run_id}",
            [self._row(FINAL, self._graph.size(), self._seconds)],
        )
        if self._report is not None:
            for row in (
                self.rows().orderBy("row_no").drop("run_id", "row_no").toLocalIterator()
            ):
                print(*row, sep="\t", file=self._report)

    def note_batch(self, batch_key: BatchKey, steps: Iterable[StepRecord]) -> None:
        """Record a batch's step metrics, unless a previous attempt already recorded them."""
        steps = [step for step in steps if self._times_parsing or step.phase != PARSE]
        batch_fields = {"batch_id": time.time_ns()}
        rows = [
            s._asdict() | batch_fields | self._row(s.phase, {}, {s.kind: s.seconds})
            for s in steps
        ]
        with suppress(FileExistsError):
            self._append(
                "-".join(map(str, (batch_key.source, *batch_key.position))), rows
            )
            for step in steps:
                self._seconds[step.kind] += step.seconds

    def rows(self) -> DataFrame:
        """Return the metrics rows for this run."""
        return self._graph.metrics().filter(F.col("run_id") == self.run_id)

    def _row(self, phase: str, counts: Mapping, seconds: Mapping) -> dict[str, object]:
        return {
            "phase": phase,
            "ingestion_rate": self._ingestion_rate,
            "vertices_loaded": counts.get(L.VERTEX, 0),
            "vertex_seconds": seconds.get(L.VERTEX, 0.0),
            "edges_loaded": counts.get(L.EDGE, 0),
            "edge_seconds": seconds.get(L.EDGE, 0.0),
            "total_seconds": float(sum(seconds.values())),
        }

    def _append(self, file_stem: str, rows: list[dict[str, object]]) -> None:
        lines = (
            json.dumps({"run_id": self.run_id, "row_no": row_no, **row}) + "\n"
            for row_no, row in enumerate(rows, start=self._row_count)
        )
        path = f"{self._graph.metrics_folder}/{file_stem}.json"
        files.write_text(self._graph.spark, path, "".join(lines))
        self._row_count += len(rows)
