"""Test document parsing, quarantine, repair and reports against a per-record reference model."""

import json
from collections import defaultdict
from itertools import pairwise

from shelfgraph.frames import literal_table
from shelfgraph.operators.documents import parse
from shelfgraph.plans import documents, maintenance, operations
from tests.support import model
from tests.support.compare import assert_same_rows
from tests.support.plain_json import JsonFloat, parse_object

JSON_TYPES = {
    str: "string",
    int: "integer",
    JsonFloat: "decimal",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def test_parses_product_documents_into_typed_rows(spark, data):
    def build_expected_row(record):
        doc = record.doc
        related = record.doc["related"] or {}
        ranks = None if doc["salesRank"] is None else sorted(doc["salesRank"].items())
        related_fields = (
            "also_viewed",
            "also_bought",
            "buy_after_viewing",
            "bought_together",
        )
        return (
            record.partition,
            record.offset,
            *(doc[field] for field in ("asin", *model.ITEM_FIELDS.values())),
            ranks,
            doc["categories"],
            *map(related.get, related_fields),
        )

    expected = map(build_expected_row, model.valid_records(data, "metadata"))
    assert_same_rows(documents.parse_metadata_documents(spark, data.dir), expected)


def test_parses_review_documents_into_typed_rows(spark, data):
    fields = [
        "reviewerID",
        "asin",
        "reviewerName",
        "helpful",
        "reviewText",
        "overall",
        "summary",
    ]
    fields += ["unixReviewTime", "reviewTime"]
    expected = [
        (r.partition, r.offset, *map(r.doc.get, fields))
        for r in model.valid_records(data, "reviews")
    ]
    assert_same_rows(documents.parse_review_documents(spark, data.dir), expected)


def _assert_parsed(
    spark, topic: str, columns: list[str], cases: dict[str, tuple]
) -> None:
    records_df = literal_table(
        spark, ({"payload": payload} for payload in cases), "payload string"
    )
    parsed_df = (
        parse(records_df, topic).filter("reason IS NULL").select("payload", *columns)
    )
    assert_same_rows(
        parsed_df, [(payload, *row) for payload, row in cases.items() if row]
    )


def test_duplicate_keys_use_last_value_and_string_fields_preserve_number_format(spark):
    """Payloads are synthetic; an empty expected tuple means the payload must be rejected."""
    product_cases = {
        '{"asin":"a","price":"x","price":3}': ("a", 3.0, None),
        '{"asin":"a","price":3,"price":"x"}': (),
        """{'asin':'it\\'s " a','price':[],'price':1e2} rest""": (
            "it's \" a",
            100.0,
            None,
        ),
        '{"asin":"a","related":{"also_bought":1,"also_bought":["b"]}}': (
            "a",
            None,
            ["b"],
        ),
        '{"asin":1.50}': ("1.50", None, None),
        '{"asin":1e2,"price":1.50}': ("1e2", 1.5, None),
        '{"asin":"a","related":{"also_bought":[2.50,"[1.0]"]}}': (
            "a",
            None,
            ["2.50", "[1.0]"],
        ),
        '{"asin":1.50': (),
    }
    _assert_parsed(
        spark, "metadata", ["asin", "price", "related.also_bought"], product_cases
    )
    review_cases = {
        '{"reviewerID":"c","asin":"a","overall":"x","overall":3}': ("c", "a", 3.0),
        '{"reviewerID":1.50,"asin":1e2,"overall":4.0}': ("1.50", "1e2", 4.0),
        '{"reviewerID":1.50,"asin":"a","helpful":[1.5]}': (),
    }
    _assert_parsed(spark, "reviews", ["reviewerID", "asin", "overall"], review_cases)


def test_every_record_is_either_valid_or_quarantined(spark, data, tmp_path):
    rows = [
        (r.topic, r.partition, r.offset, r.reason, r.payload)
        for r in model.records(data)
    ]
    quarantine_df = documents.quarantine_bad_records(spark, data.dir, str(tmp_path))
    assert_same_rows(quarantine_df, [row for row in rows if row[3]])
    valid_df = spark.read.parquet(str(tmp_path / "records" / "folder=valid"))
    assert_same_rows(
        valid_df.select(*quarantine_df.columns), [row for row in rows if not row[3]]
    )


def test_python_literals_are_recovered_as_strict_json(spark, data, tmp_path):
    recovered = [
        (record, doc)
        for record in model.records(data, "metadata")
        if record.reason
        and (
            doc := model.read_payload(record.payload, "metadata", python_forms=True)[1]
        )
    ]
    fields = ("asin", "title", "description", "price", "brand")
    expected = [(r.partition, r.offset, *map(doc.get, fields)) for r, doc in recovered]
    assert_same_rows(
        documents.repair_literal_metadata(spark, data.dir, str(tmp_path)), expected
    )

    part_files = (tmp_path / "recovered_metadata").glob("part-*")
    lines = [
        line.decode() for path in part_files for line in path.read_bytes().splitlines()
    ]
    assert all(isinstance(json.loads(line), dict) for line in lines)
    parsed_docs = (model.read_payload(line, "metadata")[1] for line in lines)
    reloaded = [json.dumps(doc, sort_keys=True) for doc in parsed_docs]
    assert sorted(reloaded) == sorted(
        json.dumps(doc, sort_keys=True) for _, doc in recovered
    )


def test_drift_report_counts_each_field_and_type(spark, data):
    timestamps = defaultdict(list)
    for record in model.records(data):
        fields = parse_object(record.payload) or {}
        if record.topic == "metadata" and isinstance(fields.get("related"), dict):
            fields |= {
                f"related.{name}": value for name, value in fields["related"].items()
            }
        for name, value in fields.items():
            timestamps[record.topic, name, JSON_TYPES[type(value)]].append(record.time)
    declared = {
        (topic, name)
        for topic, schema in model.DOCUMENT_SCHEMAS.items()
        for name in schema
    }
    declared |= {
        ("metadata", f"related.{name}") for name in model.RELATED_LISTS.values()
    }
    expected = [
        (*key, len(t), min(t), max(t), key[:2] in declared)
        for key, t in timestamps.items()
    ]
    assert_same_rows(documents.schema_drift_report(spark, data.dir), expected)


def test_item_history_has_one_row_per_state_change(spark, data):
    histories = defaultdict(list)
    for record in model.valid_records(data, "metadata"):
        history = histories[f"Item:{record.doc['asin']}"]
        old_state = history[-1][0] if history else (None, None, None)
        updates = map(record.doc.get, ("title", "price", "brand"))
        new_state = tuple(
            old if new is None else new for new, old in zip(updates, old_state)
        )
        if not history or new_state != old_state:
            history.append((new_state, record.time))
    expected = [
        (item, version, *state, start, end)
        for item, history in histories.items()
        for version, ((state, start), (_, end)) in enumerate(
            pairwise([*history, (None, None)]), 1
        )
    ]
    assert_same_rows(documents.item_change_history(spark, data.dir), expected)


def test_hierarchy_links_adjacent_categories_in_path(spark, data):
    links = defaultdict(list)
    for record in model.valid_records(data, "metadata"):
        for path in record.doc["categories"] or []:
            for depth, link in enumerate(pairwise(path or []), 1):
                if all(map(model.filled, link)):
                    links[link].append((depth, record.doc["asin"]))
    expected = [
        (*link, len({a for _, a in rows}), min(rows)[0]) for link, rows in links.items()
    ]
    assert_same_rows(documents.category_hierarchy(spark, data.dir), expected)


def test_verify_load_reconciles_expected_and_stored_elements(spark, data):
    loaded = model.loaded_keys(data)
    stored = model.stored_keys(data)
    labels = [("vertex", label) for label in ("Item", "Category", "Customer")]
    labels += [("edge", label) for label in (*model.CORE_LABELS, "reviewed")]
    key_sets = loaded, loaded & stored, loaded - stored, stored - loaded
    expected = [
        (*label, *(sum(k[:2] == label for k in keys) for keys in key_sets))
        for label in labels
    ]
    assert_same_rows(maintenance.verify_load(spark, data.dir), expected)


def test_growth_counts_each_element_in_its_first_window(spark, data):
    windows = defaultdict(list)
    for record in model.records(data):
        windows[
            record.time // model.MICROS_PER_SECOND * model.MICROS_PER_SECOND
        ].append(record)
    keys_by_kind = {"vertex": set(), "edge": set()}
    expected = []
    for start, records in windows.items():
        before = [len(keys) for keys in keys_by_kind.values()]
        for record in records:
            for key in (
                model.element_keys(record.topic, record.doc) if record.doc else ()
            ):
                keys_by_kind[key[0]].add(key)
        after = [len(keys) for keys in keys_by_kind.values()]
        expected.append(
            (start, len(records), after[0] - before[0], after[1] - before[1], *after)
        )
    assert_same_rows(operations.batch_graph_growth(spark, data.dir), expected)
