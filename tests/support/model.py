"""Reference implementation of document parsing and upserts, applied one record at a time."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

from tests.support.dataset import Dataset
from tests.support.plain_json import JsonFloat, parse_object

MICROS_PER_SECOND = 1_000_000

TOPIC_TABLES = {"metadata": "metadata_topic", "reviews": "review_topic"}
RELATED_LISTS = {
    "viewed_with": "also_viewed",
    "also_bought": "also_bought",
    "purchased_with": "bought_together",
    "bought_after_viewing": "buy_after_viewing",
}
CORE_LABELS = ("belongs_in_category", "viewed_with", "also_bought", "purchased_with")
ALL_LABELS = (*CORE_LABELS, "bought_after_viewing", "has_salesRank")

ITEM_FIELDS = {
    "title": "title",
    "description": "description",
    "im_url": "imUrl",
    "price": "price",
    "brand": "brand",
}
QUESTION_PROPERTIES = (
    "question_type question answer_type answer posted_at time_text".split()
)
REVIEW_PROPERTIES = (
    "rating",
    "helpful",
    "summary",
    "review_text",
    "reviewed_at",
    "time_text",
)

# Schema notation: a list denotes an array, a tuple a map, and a dict a struct.
DOCUMENT_SCHEMAS = {
    "metadata": {
        **dict.fromkeys(("asin", "title", "description", "imUrl", "brand"), str),
        "price": float,
        "salesRank": (int,),
        "categories": [[str]],
        "related": dict.fromkeys(RELATED_LISTS.values(), [str]),
    },
    "reviews": {
        **dict.fromkeys(
            ("reviewerID", "asin", "reviewerName", "reviewText", "summary"), str
        ),
        "overall": float,
        "helpful": [int],
        "unixReviewTime": int,
        "reviewTime": str,
    },
}
KEY_FIELDS = {"metadata": ["asin"], "reviews": ["reviewerID", "asin"]}


class Record(NamedTuple):
    time: int
    partition: int
    offset: int
    topic: str
    payload: str | None
    reason: str | None
    doc: dict | None


def filled(text: str | None) -> bool:
    return bool(text and text.strip(" "))


def _coerce_to_schema(value, schema):
    if value is None:
        return None
    if schema is str and isinstance(value, JsonFloat):
        return value.text
    if schema is str:
        is_string = isinstance(value, str)
        return (
            value
            if is_string
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )
    if schema is float and type(value) in (int, JsonFloat):
        return float(value)
    if schema is int and type(value) is int and -(2**63) <= value < 2**63:
        return value
    if isinstance(schema, list) and isinstance(value, list):
        return [_coerce_to_schema(element, schema[0]) for element in value]
    if isinstance(schema, tuple) and isinstance(value, dict):
        return {
            key: _coerce_to_schema(element, schema[0]) for key, element in value.items()
        }
    if isinstance(schema, dict) and isinstance(value, dict):
        return {
            name: _coerce_to_schema(value.get(name), field_schema)
            for name, field_schema in schema.items()
        }
    raise TypeError(value)


@cache
def read_payload(payload: str | None, topic: str, python_forms: bool = False) -> tuple:
    """Parse a payload, returning (None, document) if valid or (rejection reason, None) otherwise."""
    if not (payload or "").strip(" \t\r\n"):
        return "empty", None
    try:
        doc = _coerce_to_schema(
            parse_object(payload, python_forms), DOCUMENT_SCHEMAS[topic]
        )
    except TypeError:
        doc = None
    if doc is None:
        return "malformed", None
    return (
        (None, doc)
        if all(filled(doc[key]) for key in KEY_FIELDS[topic])
        else ("no_key", None)
    )


def records(data: Dataset, *topics: str) -> list[Record]:
    """Return deduplicated records for the topics (default: both), sorted by time, partition and offset."""
    payloads_by_key = {
        (row["record_time"], row["partition_id"], row["record_offset"], topic): row[
            "payload"
        ]
        for topic in topics or TOPIC_TABLES
        for row in data.rows(TOPIC_TABLES[topic])
    }
    return [
        Record(*key, payload, *read_payload(payload, topic=key[-1]))
        for key, payload in sorted(payloads_by_key.items())
    ]


def valid_records(data: Dataset, *topics: str) -> list[Record]:
    return [record for record in records(data, *topics) if record.doc]


def nulls_first_key(value) -> tuple:
    return (value is not None, value or 0)


def epoch_micros(seconds: int | None) -> int | None:
    in_range = seconds is not None and -62_135_596_800 <= seconds < 253_402_300_800
    return seconds * MICROS_PER_SECOND if in_range else None


def product_edges(doc: dict, labels: Iterable[str] = CORE_LABELS) -> Iterator[tuple]:
    """The (label, src, dst) of a product document, repeats included."""
    for label in labels:
        if label == "belongs_in_category":
            keys = [name for path in doc["categories"] or [] for name in path or []]
        elif label == "has_salesRank":
            keys = doc["salesRank"] or {}
        else:
            keys = (doc["related"] or {}).get(RELATED_LISTS[label]) or []
        dst_label = "Item" if label in RELATED_LISTS else "Category"
        yield from (
            (label, f"Item:{doc['asin']}", f"{dst_label}:{k}")
            for k in keys
            if filled(k)
        )


def review_ends(doc: dict) -> tuple[str, str]:
    return f"Customer:{doc['reviewerID']}", f"Item:{doc['asin']}"


def review_properties(doc: dict) -> dict:
    votes = [*(doc["helpful"] or []), None, None]
    helpful_ratio = votes[0] / votes[1] if votes[0] is not None and votes[1] else None
    reviewed_at = epoch_micros(doc["unixReviewTime"])
    values = (
        doc["overall"],
        helpful_ratio,
        doc["summary"],
        doc["reviewText"],
        reviewed_at,
        doc["reviewTime"],
    )
    return dict(zip(REVIEW_PROPERTIES, values))


def vertex_key(vertex_id: str) -> tuple:
    return "vertex", vertex_id.split(":")[0], vertex_id, ""


def element_keys(
    topic: str, doc: dict, labels: Iterable[str] = CORE_LABELS
) -> Iterator[tuple]:
    """The (kind, label, src, dst) of a document, repeats included."""
    if topic == "reviews":
        yield vertex_key(review_ends(doc)[0])
        yield "edge", "reviewed", *review_ends(doc)
        return
    yield vertex_key(f"Item:{doc['asin']}")
    for edge in product_edges(doc, labels):
        yield vertex_key(edge[2])
        yield "edge", *edge


def loaded_keys(
    data: Dataset, *topics: str, labels: Iterable[str] = CORE_LABELS
) -> set[tuple]:
    return {
        key
        for r in valid_records(data, *topics)
        for key in element_keys(r.topic, r.doc, labels)
    }


def stored_keys(data: Dataset) -> set[tuple]:
    vertex_keys = {
        ("vertex", v["label"], v["vertex_id"], "") for v in data.rows("graph_vertices")
    }
    return vertex_keys | {
        ("edge", e["label"], e["src"], e["dst"]) for e in data.rows("graph_edges")
    }


def apply_in_order(versions: Iterable[tuple]) -> dict:
    """Upsert (key, properties) pairs in order and return the final state. Nulls never overwrite values."""
    state: dict = {}
    for key, properties in versions:
        current = state.setdefault(key, dict.fromkeys(properties))
        current.update(
            {name: value for name, value in properties.items() if value is not None}
        )
    return state


def item_versions(data: Dataset) -> list[tuple]:
    return [
        (
            f"Item:{r.doc['asin']}",
            {name: r.doc[field] for name, field in ITEM_FIELDS.items()},
        )
        for r in valid_records(data, "metadata")
    ]


def reviews_by_review_time(data: Dataset) -> list[Record]:
    return sorted(
        valid_records(data, "reviews"),
        key=lambda r: nulls_first_key(r.doc["unixReviewTime"]),
    )


def customer_versions(data: Dataset) -> list[tuple]:
    return [
        (review_ends(r.doc)[0], {"customer_name": r.doc["reviewerName"]})
        for r in reviews_by_review_time(data)
    ]


def merged_questions(data: Dataset) -> dict:
    existing = [v for v in data.rows("graph_vertices") if v["label"] == "Question"]
    incoming = [
        row
        | {"vertex_id": f"Question:{key}", "posted_at": epoch_micros(row["unix_time"])}
        for row in sorted(
            data.rows("question_docs"), key=lambda row: row["delivery_id"]
        )
        if filled(key := row["question_key"])
    ]
    versions = sorted(
        existing + incoming, key=lambda row: nulls_first_key(row["posted_at"])
    )
    return apply_in_order(
        (v["vertex_id"], select_fields(v, QUESTION_PROPERTIES)) for v in versions
    )


def stored_edges(data: Dataset, *labels: str) -> list[dict]:
    edges = (edge for edge in data.rows("graph_edges") if edge["label"] in labels)
    return sorted(edges, key=lambda edge: edge["edge_id"])


def merged_reviews(data: Dataset) -> dict:
    existing = stored_edges(data, "reviewed")
    versions = [
        *(
            ((e["src"], e["dst"]), select_fields(e, REVIEW_PROPERTIES))
            for e in existing
        ),
        *(
            (review_ends(r.doc), review_properties(r.doc))
            for r in valid_records(data, "reviews")
        ),
    ]
    return apply_in_order(
        sorted(versions, key=lambda v: nulls_first_key(v[1]["reviewed_at"]))
    )


def stored_ranks(data: Dataset) -> list[tuple]:
    edges = stored_edges(data, "has_salesRank")
    return [((e["src"], e["dst"]), select_fields(e, ["sales_rank"])) for e in edges]


def merged_ranks(data: Dataset) -> dict:
    versions = stored_ranks(data)
    for record in valid_records(data, "metadata"):
        for category, rank in (record.doc["salesRank"] or {}).items():
            fits_int32 = rank is not None and -(2**31) <= rank < 2**31
            if filled(category):
                endpoints = f"Item:{record.doc['asin']}", f"Category:{category}"
                versions.append(
                    (endpoints, {"sales_rank": rank if fits_int32 else None})
                )
    return apply_in_order(versions)


def select_fields(row: dict, names: Iterable[str]) -> dict:
    return {name: row[name] for name in names}


def rating_count_and_mean(ratings: Iterable[float | None]) -> tuple[int, float | None]:
    """Return the count and mean of the ratings between 1 and 5 inclusive."""
    valid_ratings = [
        rating for rating in ratings if rating is not None and 1 <= rating <= 5
    ]
    return len(valid_ratings), (
        sum(valid_ratings) / len(valid_ratings) if valid_ratings else None
    )
