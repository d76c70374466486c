"""Compare results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame


def to_dicts(table: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dicts, with timestamps as epoch microseconds."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names).to_pylist()


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def to_sorted_tuples(table: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as nested tuples in a deterministic order."""
    rows = to_dicts(table) if isinstance(table, DataFrame | pa.Table) else table

    def sort_key(row: tuple) -> tuple:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(_to_hashable, rows), key=sort_key)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-15) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    assert len(actual_rows) == len(expected_rows), (
        f"{len(actual_rows)} rows instead of {len(expected_rows)}; "
        f"extra {list(set(actual_rows) - set(expected_rows))[:3]}, missing {list(set(expected_rows) - set(actual_rows))[:3]}"
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
