"""Helpers for building and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Select and cast ``fields`` in order, filling columns missing from ``df`` with null."""
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_cols.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        )
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return DataType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan."""
    return conform_to_schema(spark.range(0), _to_struct_type(schema)).limit(0)


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Embed a few rows as a plan literal. Unlike ``createDataFrame``, this runs no Python task."""
    rows_literal = F.from_json(
        F.lit(json.dumps(list(rows))), ArrayType(_to_struct_type(schema))
    )
    return spark.range(0, 1, 1, 1).select(F.inline(rows_literal))
