"""Detect schema drift by profiling the fields and JSON types observed in each topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.functions.json_text import (
    STRING_TAG,
    json_type,
    deduplicate_entries,
    tag_strings,
    untag,
)
from shelfgraph.operators.documents import (
    DOCUMENT_TYPES,
    JSON_OPTIONS,
    RELATED_SCHEMA,
    evaluate_once,
)
from shelfgraph.sources.topics import METADATA, RECORD_KEY

_NESTED_FIELD = "related"


def _parse_fields(tagged_json: Column) -> Column:
    """Parse JSON into (key, value) entries, keeping duplicate keys; null if unparseable."""
    return evaluate_once(
        F.map_entries(F.from_json(tagged_json, "map<string,string>", JSON_OPTIONS))
    )


def _infer_field_types(fields_col: str) -> Column:
    """Replace each field's value with its JSON type."""
    return F.transform(
        fields_col,
        lambda field: F.struct(
            field.key.alias("key"), json_type(field.value).alias("type")
        ),
    ).alias(fields_col)


def _list_field_types(schema_col: str, prefix: str = "") -> Column:
    """Return the name and type of each deduplicated field, or an empty array for a null schema."""

    def describe_field(field: Column) -> Column:
        name = F.concat(F.lit(prefix), untag(field.key))
        return F.struct(name.alias("field_name"), field.type.alias("json_type"))

    return F.coalesce(
        F.transform(deduplicate_entries(F.col(schema_col)), describe_field), F.array()
    )


def _is_declared() -> Column:
    declared_fields = {
        topic: list(doc_type.schema.names) for topic, doc_type in DOCUMENT_TYPES.items()
    }
    declared_fields[METADATA] += [
        f"{_NESTED_FIELD}.{name}" for name in RELATED_SCHEMA.names
    ]
    is_declared = F.lit(False)
    for topic, names in declared_fields.items():
        is_declared |= (F.col("topic") == topic) & F.col("field_name").isin(names)
    return is_declared


def profile_fields(deliveries: DataFrame) -> DataFrame:
    """Count parseable records per topic, field and JSON type, with first and last seen times.

    Covers top-level fields and those in a product's ``related`` object. Each record is reduced to
    its observed schema (field names and types) before any shuffle. Records are counted per schema,
    so only the few distinct schemas are exploded into fields.
    """
    nested_entries = F.filter(
        "top", lambda field: field.key == STRING_TAG + _NESTED_FIELD
    )
    nested_json = F.when(
        F.col("topic") == METADATA, F.try_element_at(nested_entries, F.lit(-1)).value
    )
    schema_counts = (
        deliveries.withColumn("top", _parse_fields(tag_strings("payload")))
        .filter(F.col("top").isNotNull())
        .withColumn("inner", evaluate_once(nested_json))
        .withColumn(
            "inner",
            _parse_fields(F.when(F.col("inner").startswith("{"), F.col("inner"))),
        )
        .select(
            *RECORD_KEY,
            "record_time",
            _infer_field_types("top"),
            _infer_field_types("inner"),
        )
        .distinct()
        .groupBy("topic", "top", "inner")
        .agg(
            F.count("*").alias("records"),
            F.min("record_time").alias("first_seen"),
            F.max("record_time").alias("last_seen"),
        )
    )
    return (
        schema_counts.select(
            "*",
            F.inline(
                F.array_union(
                    _list_field_types("top"),
                    _list_field_types("inner", f"{_NESTED_FIELD}."),
                )
            ),
        )
        .groupBy("topic", "field_name", "json_type")
        .agg(
            F.sum("records").alias("record_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("is_declared", _is_declared())
    )
