"""Helpers for running vectorized code in Spark tasks on size-bounded blocks of rows."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from shelfgraph.llm.arrays import lengths_to_offsets, is_run_start

# Target bytes of text per block. Processing a block takes tens of times as much memory.
BLOCK_BYTES = 4 << 20

Batches = Iterable[pa.RecordBatch]
Schema = StructType | str


def _propagate_import_path(spark: SparkSession) -> None:
    """Add this checkout to the workers' PYTHONPATH, in case it was not installed or shipped."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def map_partitions(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: Schema
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    _propagate_import_path(rows.sparkSession)
    # Spark parses dots in column names as nested field access, so use placeholder names.
    names = rows.columns
    renamed_df = rows.toDF(*(f"column{i}" for i in range(len(names))))
    return renamed_df.mapInArrow(
        lambda batches: func(b.rename_columns(names) for b in batches), schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: Schema,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    _propagate_import_path(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def iter_text_blocks(batches: Batches, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield blocks of rows with about ``block_bytes`` of ``text`` each, never splitting a text."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        )
        n_blocks = -(-offsets[-1] // block_bytes)
        block_starts = np.flatnonzero(
            is_run_start(offsets[:-1] * n_blocks // offsets[-1])
        )
        for start, end in pairwise([*block_starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_blocks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: Schema
) -> DataFrame:
    """Apply ``func`` to each block from `iter_text_blocks`."""
    return map_partition_blocks(rows, lambda blocks: map(func, blocks), schema)


def map_partition_blocks(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: Schema
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of blocks from `iter_text_blocks`."""
    block_bytes = BLOCK_BYTES
    return map_partitions(
        rows, lambda batches: func(iter_text_blocks(batches, block_bytes)), schema
    )


def extend_schema(schema: StructType, fields_ddl: str) -> StructType:
    """Return ``schema`` with new fields appended, replacing same-named ones (case-insensitive)."""
    fields = DataType.fromDDL(fields_ddl).fields
    new_names = {field.name.lower() for field in fields}
    return StructType(
        [field for field in schema if field.name.lower() not in new_names] + fields
    )


def with_columns(
    block: pa.RecordBatch, schema: StructType, **new_columns
) -> pa.RecordBatch:
    """Add ``new_columns`` to a block and project it onto a schema from `extend_schema`."""
    columns = [
        new_columns[name] if name in new_columns else block[name]
        for name in schema.names
    ]
    return pa.record_batch(columns, names=schema.names)


def annotate(
    rows: DataFrame, func: Callable[[pa.Array], dict], fields_ddl: str
) -> DataFrame:
    """Add the columns that ``func`` computes from each block's ``text`` column."""
    return _with_computed_columns(rows, func, extend_schema(rows.schema, fields_ddl))


def replace_text(
    rows: DataFrame, func: Callable[[pa.Array], dict], fields_ddl: str
) -> DataFrame:
    """Like `annotate`, but drop the input ``text`` column so it is not sent back to the JVM."""
    return _with_computed_columns(
        rows, func, extend_schema(rows.drop("text").schema, fields_ddl)
    )


def _with_computed_columns(
    rows: DataFrame, func: Callable[[pa.Array], dict], schema: StructType
) -> DataFrame:
    return map_blocks(
        rows, lambda block: with_columns(block, schema, **func(block["text"])), schema
    )
