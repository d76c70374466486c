"""Merge vertex and edge versions, keeping the latest non-null value of each property.

Each merge is a single aggregation by element key. Spark's map-side partial aggregation prevents
skew from hubs and frequently updated elements.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph import labels as L
from shelfgraph.functions.values import null_to_zero
from shelfgraph.functions.versions import (
    WRITTEN_AT,
    last_non_null,
    numbered_version,
    stored_version,
)


class MergeResult(NamedTuple):
    """An unversioned vertex or edge table after a merge, split into merged and untouched rows.

    Both DataFrames have the table's columns. ``merged`` also has ``is_stored``, ``incoming_rows``
    and ``previous``, which holds the pre-merge values of any tracked properties.
    """

    merged: DataFrame
    untouched: DataFrame

    def table(self, *audit_cols: Column) -> DataFrame:
        """Return all rows, with ``audit_cols`` in a ``merge`` struct (null for untouched rows)."""
        merged = self.merged.select(
            *self.untouched.columns, F.struct(*audit_cols).alias("merge")
        )
        return merged.unionByName(self.untouched, allowMissingColumns=True)


def resolve_label() -> Column:
    """Return an aggregate expression that selects a vertex's label.

    Only a stored label can differ from the ID prefix, and it takes precedence when it does.
    """
    return F.expr("max_by(label, label <> substring_index(vertex_id, ':', 1)) AS label")


def aggregate_versions(
    versions: DataFrame, kind: str, *aggregates: Column
) -> DataFrame:
    """Aggregate versions into one row per element with its key, label and ``aggregates``."""
    if kind == L.VERTEX:
        aggregates = (resolve_label(), *aggregates)
    if not aggregates:
        return versions.select(*L.KEYS[kind]).distinct()
    return versions.groupBy(*L.KEYS[kind]).agg(*aggregates)


def _last_values(versions: DataFrame, order: str = "version") -> list[Column]:
    return [last_non_null(name, order) for name in L.property_columns(versions.columns)]


def get_current_state(versions: DataFrame, kind: str) -> DataFrame:
    """Return one row per element with the latest non-null value of each property."""
    return aggregate_versions(versions, kind, *_last_values(versions))


def compact_versions(versions: DataFrame, kind: str) -> DataFrame:
    """Keep only versions that contain a current value, and set superseded values to null.

    Most elements compact to one row. Unlike `get_current_state`, this preserves each value's
    version, so late-arriving records are still merged in the correct order. Every row of an
    element gets the element's earliest write time.
    """
    names = L.property_columns(versions.columns)
    latest_values = (
        F.expr(
            f"max(if(`{name}` IS NULL, NULL, struct(version, `{name}` AS value)))"
        ).alias(name)
        for name in names
    )
    merged = aggregate_versions(
        versions, kind, F.min(WRITTEN_AT).alias(WRITTEN_AT), *latest_values
    )
    live_versions = F.array_distinct(
        F.array_compact(F.array(*(F.col(name).version for name in names)))
    )
    return merged.withColumn("version", F.explode_outer(live_versions)).withColumns(
        {
            name: F.when(F.col(name).version == F.col("version"), F.col(name).value)
            for name in names
        }
    )


def _merge(
    stored: DataFrame,
    incoming: DataFrame,
    kind: str,
    tracked_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    if "version" not in incoming.columns:
        incoming = incoming.select("*", numbered_version())
    versions = stored.select("*", stored_version(kind)).unionByName(
        incoming, allowMissingColumns=True
    )
    previous = [
        last_non_null(n, "if(version.is_incoming, NULL, version)") for n in tracked_cols
    ]
    return aggregate_versions(
        versions,
        kind,
        *aggregates,
        *_last_values(versions),
        F.expr("bool_or(NOT version.is_incoming) AS is_stored"),
        F.expr("count_if(version.is_incoming) AS incoming_rows"),
        *([F.struct(*previous).alias("previous")] if previous else []),
    )


def merge_vertices(
    stored: DataFrame, incoming: DataFrame, label: str, tracked_cols: Sequence[str] = ()
) -> MergeResult:
    """Upsert vertices with the given label. Other rows pass through without a shuffle."""
    matches_label = (F.col("label") == label) | F.col("vertex_id").startswith(
        f"{label}:"
    )
    merged = _merge(stored.filter(matches_label), incoming, L.VERTEX, tracked_cols)
    return MergeResult(merged, stored.filter(~matches_label))


def merge_edges(
    stored: DataFrame,
    incoming: DataFrame,
    labels: Sequence[str],
    existing_ids: DataFrame,
    tracked_cols: Sequence[str] = (),
) -> MergeResult:
    """Upsert edges with the given labels. Other rows pass through without a shuffle.

    Parallel stored edges are deduplicated, keeping the smallest ID. New edges get IDs greater than
    every ``edge_id`` in ``existing_ids``. New IDs are nondeterministic until the result is written.
    """
    matches_label = F.col("label").isin(*labels)
    min_id = F.min("edge_id").alias("edge_id")
    merged = _merge(
        stored.filter(matches_label), incoming, L.EDGE, tracked_cols, min_id
    )
    max_existing_id = null_to_zero(existing_ids.select(F.max("edge_id")).scalar())
    new_id = max_existing_id + 1 + F.monotonically_increasing_id()
    with_ids = merged.withColumn("edge_id", F.coalesce("edge_id", new_id))
    return MergeResult(with_ids, stored.filter(~matches_label))


def vertex_outcome(properties: Sequence[str] = ()) -> Column:
    """Classify a merged vertex as inserted, updated or unchanged, comparing only ``properties``."""
    outcome = F.when(~F.col("is_stored"), "inserted")
    for name in properties:
        outcome = outcome.when(
            F.expr(f"{name} IS DISTINCT FROM previous.{name}"), "updated"
        )
    return outcome.otherwise("unchanged").alias("outcome")


def edge_outcome() -> Column:
    """Classify a merged edge as inserted (incoming only), untouched (stored only) or matched."""
    return (
        F.when(~F.col("is_stored"), "inserted")
        .when(F.col("incoming_rows") > 0, "matched")
        .otherwise("untouched")
        .alias("outcome")
    )


def is_new() -> Column:
    """Return a boolean column that is true for elements inserted by the merge."""
    return (~F.col("is_stored")).alias("is_new")


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """One edge per (label, src, dst), with the smallest id and the number of rows it replaces."""
    return aggregate_versions(
        edges,
        L.EDGE,
        F.min("edge_id").alias("edge_id"),
        F.count("*").alias("copy_count"),
        *_last_values(edges.drop("copy_count"), order="struct(reviewed_at, edge_id)"),
    )
