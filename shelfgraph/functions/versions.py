"""Version ordering for last-write-wins merges of graph elements.

Every row merged into the graph has a ``version`` struct, and each property takes the non-null
value with the highest version. A version is derived only from the record itself, never from the
batch it arrived in. As a result, replays, redeliveries and batch boundaries cannot change the
graph.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from shelfgraph import labels as L

# Versions are compared field by field, with nulls first.
VERSION_TYPE = (
    StructType()
    .add("event_time", LongType())
    .add("is_incoming", BooleanType())
    .add("record_time", LongType())
    .add("file_name", StringType())
    .add("partition_id", LongType())
    .add("record_offset", LongType())
)

# Column recording when a row was written to the graph. It does not affect version ordering.
WRITTEN_AT = "written_at"


def _version(**field_exprs: str) -> Column:
    """Build a version struct from per-field SQL expressions. Omitted fields are null."""
    fields_sql = ", ".join(field_exprs.get(name, "NULL") for name in VERSION_TYPE.names)
    return F.expr(
        f"CAST(struct({fields_sql}) AS {VERSION_TYPE.simpleString()}) AS version"
    )


def record_version(event_time: str = "NULL") -> Column:
    """Build a parsed record's version, ordered by event time (if given), then record order.

    Lines without a partition have offsets that are global across files, so the file name is ignored.
    """
    return _version(
        event_time=event_time,
        is_incoming="true",
        record_time="unix_micros(record_time)",
        file_name="if(partition_id IS NULL, NULL, file_name)",
        partition_id="partition_id",
        record_offset="record_offset",
    )


def numbered_version(sequence_number: str = "NULL", event_time: str = "NULL") -> Column:
    """Build an incoming row's version from its sequence number, which key-only rows may omit."""
    return _version(
        event_time=event_time, is_incoming="true", record_offset=sequence_number
    )


def stored_version(kind: str, dates_all_edges: bool = False) -> Column:
    """Build the version for a row of an unversioned vertex or edge table.

    Incoming rows take precedence over stored rows, except for questions and reviews. These have
    an event time, so late-arriving data does not overwrite a newer stored row. Parallel edges with
    other labels are ordered by id, or by ``reviewed_at`` and then id if ``dates_all_edges`` is set.
    """
    if kind == L.VERTEX:
        posted_at = (
            f"if(startswith(vertex_id, '{L.QUESTION}:'), unix_micros(posted_at), NULL)"
        )
        return _version(event_time=posted_at, is_incoming="false")
    reviewed_at = f"if(label = '{L.REVIEWED}', unix_micros(reviewed_at), NULL)"
    record_time = "unix_micros(reviewed_at)" if dates_all_edges else "NULL"
    return _version(
        event_time=reviewed_at,
        is_incoming="false",
        record_time=record_time,
        record_offset="edge_id",
    )


def last_non_null(col_name: str, order_by: str = "version") -> Column:
    """Aggregate a column to its latest non-null value by the SQL expression ``order_by``.

    Rows where ``order_by`` is null are ignored. Partial aggregation runs before the shuffle, so
    elements with many versions do not cause skew.
    """
    return F.expr(
        f"max_by(`{col_name}`, if(`{col_name}` IS NULL, NULL, {order_by})) AS `{col_name}`"
    )
