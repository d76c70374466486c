"""Read and write a directory of input tables without Spark."""

from __future__ import annotations

import json
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfgraph.sources.tables import SCHEMAS
from tests.support.compare import to_dicts

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write one Parquet file using the named table's schema. Timestamps are epoch microseconds."""
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


class Dataset:
    def __init__(self, folder: Path):
        self.folder = Path(folder)
        self.dir = str(folder)

    @classmethod
    def write(cls, folder: Path, tables: dict[str, list[dict]]) -> Dataset:
        """Write all input tables, creating empty ones for any not provided."""
        for table in SCHEMAS:
            write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
        return cls(folder)

    def replacing(self, folder: Path, **overrides: list[dict]) -> Dataset:
        """Copy the dataset to ``folder``, replacing the rows of the given tables."""
        return Dataset.write(
            folder, {table: self.rows(table) for table in SCHEMAS} | overrides
        )

    def rows(self, table: str) -> list[dict]:
        path = self.folder / f"{table}.parquet"
        if not (manifests := sorted(path.glob("_manifest/*.json"))):
            return to_dicts(pq.read_table(path, coerce_int96_timestamp_unit="us"))
        column_names = [column.split()[0] for column in SCHEMAS[table].split(", ")]
        manifest_entries = json.loads(manifests[-1].read_text())
        data_dirs = (path / entry.removeprefix("file:") for entry in manifest_entries)
        parts = (
            pq.read_table(d, columns=column_names, coerce_int96_timestamp_unit="us")
            for d in data_dirs
        )
        return [row for part in parts for row in to_dicts(part)]

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.register(
                    table, pq.read_table(self.folder / f"{table}.parquet")
                )
                connection.execute(f"CREATE TABLE copy AS FROM {table}")
                connection.unregister(table)
                connection.execute(f"ALTER TABLE copy RENAME TO {table}")
            return connection.sql(statement).to_arrow_table()
