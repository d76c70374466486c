"""Parse records against fixed schemas and flag invalid documents for quarantine."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from shelfgraph.frames import union_all
from shelfgraph.functions.json_text import (
    deduplicate_entries,
    python_literal_to_json,
    quote_fractions,
    deduplicate_fields,
)
from shelfgraph.sources.topics import METADATA, REVIEWS

_STRING = StringType()
_STRING_ARRAY = ArrayType(_STRING)

RELATED_SCHEMA = (
    StructType()
    .add("also_viewed", _STRING_ARRAY)
    .add("also_bought", _STRING_ARRAY)
    .add("buy_after_viewing", _STRING_ARRAY)
    .add("bought_together", _STRING_ARRAY)
)

METADATA_SCHEMA = (
    StructType()
    .add("asin", _STRING)
    .add("title", _STRING)
    .add("description", _STRING)
    .add("imUrl", _STRING)
    .add("price", DoubleType())
    .add("brand", _STRING)
    .add("salesRank", MapType(_STRING, LongType()))
    .add("categories", ArrayType(_STRING_ARRAY))
    .add("related", RELATED_SCHEMA)
)

REVIEW_SCHEMA = (
    StructType()
    .add("reviewerID", _STRING)
    .add("asin", _STRING)
    .add("reviewerName", _STRING)
    .add("helpful", ArrayType(LongType()))
    .add("reviewText", _STRING)
    .add("overall", DoubleType())
    .add("summary", _STRING)
    .add("unixReviewTime", LongType())
    .add("reviewTime", _STRING)
)


class DocumentType(NamedTuple):
    """The schema and required key fields of a topic's documents."""

    schema: StructType
    key_fields: tuple[str, ...]
    # SQL expressions for the string arrays in a parsed ``document``.
    text_lists: tuple[str, ...] = ()

    def fields(self, texts: Collection[str] | None) -> list[StructField]:
        """Return the fields to parse, limiting string fields to the keys and ``texts`` if given."""
        if texts is None:
            return list(self.schema)
        required = {*self.key_fields, *texts}
        return [
            field
            for field in self.schema
            if field.dataType != _STRING or field.name in required
        ]


_PRODUCT_LISTS = (
    "flatten(array_compact(document.categories))",
    *(f"document.related.{name}" for name in RELATED_SCHEMA.names),
)

DOCUMENT_TYPES = {
    METADATA: DocumentType(METADATA_SCHEMA, ("asin",), _PRODUCT_LISTS),
    REVIEWS: DocumentType(REVIEW_SCHEMA, ("reviewerID", "asin")),
}

_CORRUPT_RECORD_COLUMN = "_unparsed"

# Matches a comma-delimited number that the parser may have reformatted when coercing it to a
# string. This affects any number that is not a plain integer.
_COERCED_NUMBER_PATTERN = r',(?:0|-?\d+\.\d+(?:E-?\d+)?|"-?Infinity"),'

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
}


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, even if downstream filters reference it.

    Predicate pushdown inlines a regular expression into every filter, but Spark does not push down
    filters on a generator's output.
    """
    return F.explode(F.array(expr))


@cache
def _parse_payload(
    topic: str, names: tuple[str, ...], repair_literals: bool
) -> tuple[Column, Column]:
    """Build expressions to parse the named ``payload`` fields and repair the parsed ``document``.

    Spark rejects a duplicate field if an earlier value has the wrong type, and reformats numbers
    coerced to strings. Only the few documents that may be affected are reparsed.
    """
    document_type = DOCUMENT_TYPES[topic]
    fields = [document_type.schema[name] for name in names]
    schema = StructType([*fields, StructField(_CORRUPT_RECORD_COLUMN, _STRING)])
    payload = python_literal_to_json("payload") if repair_literals else F.col("payload")
    string_fields = [field.name for field in fields if field.dataType == _STRING]
    values_sql = ", ".join(
        [*(f"left(document.{n}, 25)" for n in string_fields), *document_type.text_lists]
    )
    has_number = F.expr(f"concat_ws(',', '', {values_sql}, '')").rlike(
        _COERCED_NUMBER_PATTERN
    )
    quoted_payload = quote_fractions(
        payload, string_fields, in_lists=bool(document_type.text_lists)
    )
    reparsed = F.from_json(
        deduplicate_fields(quoted_payload, JSON_OPTIONS), schema, JSON_OPTIONS
    )
    parsed = F.col("document")
    repaired = F.coalesce(
        F.when(parsed[_CORRUPT_RECORD_COLUMN].isNotNull() | has_number, reparsed),
        parsed,
    )
    return evaluate_once(F.from_json(payload, schema, JSON_OPTIONS)), evaluate_once(
        repaired
    )


def parse(
    records: DataFrame,
    topic: str,
    texts: Collection[str] | None = None,
    repair_literals: bool = False,
) -> DataFrame:
    """Parse batch or streaming records, adding ``topic``, ``reason`` and the document fields.

    The rejection reason is null for a valid document, otherwise ``empty``, ``malformed``
    (unparseable, or a known field has the wrong type) or ``no_key``. The schema is fixed rather
    than inferred, so a row's result never depends on other records in the batch.

    If ``texts`` is given, other non-key string fields are skipped, cutting parse time by a third.
    Rejection reasons are unaffected, because any JSON value can be read as a string. With
    ``repair_literals``, documents serialized as Python literals are also parsed.
    """
    document_type = DOCUMENT_TYPES[topic]
    fields = document_type.fields(texts)
    has_keys = " AND ".join(
        f"trim(document.{name}) <> ''" for name in document_type.key_fields
    )
    reason_sql = rf"""
        CASE WHEN document IS NOT NULL AND document.{_CORRUPT_RECORD_COLUMN} IS NULL
             THEN if({has_keys}, NULL, 'no_key')
             WHEN payload RLIKE '[^ \t\r\n]' THEN 'malformed'
             ELSE 'empty' END AS reason
    """
    parsed, repaired = _parse_payload(
        topic, tuple(field.name for field in fields), repair_literals
    )
    return (
        records.withColumn("document", parsed)
        .withColumn("document", repaired)
        .selectExpr(
            *records.columns,
            *([] if "file_name" in records.columns else ["string(NULL) AS file_name"]),
            f"'{topic}' AS topic",
            reason_sql,
            *(f"document.{field.name}" for field in fields),
        )
    )


def parse_for_loading(
    records: Mapping[str, DataFrame], repair_literals: bool = False
) -> DataFrame:
    """Apply `parse` to each topic and union the results, including the fields of all topics.

    Only rejected records keep their payload, which halves the amount of data to cache.
    """
    combined = union_all(
        parse(df, topic, repair_literals=repair_literals)
        for topic, df in records.items()
    )
    missing_cols = {
        field.name: F.expr(f"CAST(NULL AS {field.dataType.simpleString()})")
        for document_type in DOCUMENT_TYPES.values()
        for field in document_type.schema
        if field.name not in combined.columns
    }
    return combined.withColumns(
        {"payload": F.expr("if(reason IS NULL, NULL, payload)"), **missing_cols}
    )


def filter_valid(parsed: DataFrame, topic: str | None = None) -> DataFrame:
    """Filter parsed records to valid documents, optionally for a single topic."""
    documents = parsed.filter("reason IS NULL")
    return documents if topic is None else documents.filter(f"topic = '{topic}'")


def recover_python_literals(records: DataFrame, topic: str) -> DataFrame:
    """Recover documents rejected only because they were serialized as Python literals."""
    malformed = parse(records, topic, texts=()).filter("reason = 'malformed'")
    deduplicated = malformed.select(*records.columns).distinct()
    return filter_valid(parse(deduplicated, topic, repair_literals=True))


def product_to_json() -> Column:
    """Serialize a parsed product document as single-line strict JSON, using its full schema."""
    document = F.struct(*METADATA_SCHEMA.names)
    return F.to_json(
        document.withField("salesRank", F.map_from_entries(_sorted_sales_ranks()))
    )


def _sorted_sales_ranks() -> Column:
    return F.sort_array(deduplicate_entries(F.map_entries("salesRank")))


def flatten_products(products: DataFrame) -> DataFrame:
    """Flatten product documents, unnesting ``related`` and sorting sales ranks by category."""
    sales_ranks = _sorted_sales_ranks().cast(
        "array<struct<category:string,sales_rank:bigint>>"
    )
    return products.select(
        "partition_id",
        "record_offset",
        "asin",
        "title",
        "description",
        F.col("imUrl").alias("im_url"),
        "price",
        "brand",
        sales_ranks.alias("sales_ranks"),
        "categories",
        "related.*",
    )


def flatten_reviews(reviews: DataFrame) -> DataFrame:
    """Flatten review documents into table rows."""
    return reviews.select(
        "partition_id",
        "record_offset",
        F.col("reviewerID").alias("reviewer_key"),
        "asin",
        F.col("reviewerName").alias("reviewer_name"),
        "helpful",
        F.col("reviewText").alias("review_text"),
        "overall",
        "summary",
        F.col("unixReviewTime").alias("unix_review_time"),
        F.col("reviewTime").alias("time_text"),
    )
