"""Fuzz tests that check corrupted payloads against a character-by-character reference parser."""

from collections import Counter
from random import Random

import pytest

from shelfgraph.operators import documents
from shelfgraph.plans.documents import schema_drift_report
from shelfgraph.plans.inputs import records
from tests.support import model
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.dataset import Dataset
from tests.support.plain_json import parse_object

# Tokens injected into the synthetic payloads to corrupt them.
CORRUPTION_TOKENS = [
    *"{}[]:,'\"\\ -.e0u\t",
    "",
    "None",
    "null",
    "\\x41",
    "\\u0022",
    "\\u0027 ",
    "1e2",
]


def _corrupt_payload(rng: Random, payload: str) -> str:
    for _ in range(rng.randint(1, 2)):
        pos = rng.randrange(len(payload))
        payload = (
            payload[:pos]
            + rng.choice(CORRUPTION_TOKENS)
            + payload[pos + rng.randint(0, 1) :]
        )
    return payload


@pytest.fixture(scope="module")
def damaged(odd_data, tmp_path_factory) -> Dataset:
    rng, tables = Random(0), {}
    for table in model.TOPIC_TABLES.values():
        payloads = {row["payload"] or "" for row in odd_data.rows(table)}
        # Skip surrogate pairs: splitting one yields invalid Unicode with no defined parse result.
        candidates = sorted(
            text for text in payloads if 20 < len(text) < 999 and "\\ud8" not in text
        )
        tables[table] = [
            {
                "partition_id": 0,
                "record_offset": offset,
                "record_time": offset,
                "payload": _corrupt_payload(rng, rng.choice(candidates)),
            }
            for offset in range(10_000)
        ]
    return Dataset.write(tmp_path_factory.mktemp("damaged"), tables)


@pytest.mark.parametrize("topic", model.TOPIC_TABLES)
@pytest.mark.parametrize(
    "texts, repair_literals", [(None, False), ((), False), (None, True)]
)
def test_rejection_reasons_match_reference_parser(
    spark, damaged, topic, texts, repair_literals
):
    parsed_df = documents.parse(
        records(spark, damaged.dir, topic), topic, texts, repair_literals
    )
    mismatches = [
        (payload, reason)
        for payload, reason in to_sorted_tuples(parsed_df.select("payload", "reason"))
        if reason != model.read_payload(payload, topic, repair_literals)[0]
    ]
    assert mismatches == []


def test_schema_drift_is_counted_by_original_field_name(spark, damaged):
    expected = Counter()
    for record in model.records(damaged):
        fields = parse_object(record.payload) or {}
        if record.topic == "metadata" and isinstance(fields.get("related"), dict):
            fields |= {
                f"related.{name}": value for name, value in fields["related"].items()
            }
        expected.update((record.topic, name) for name in fields)
    report_df = schema_drift_report(spark, damaged.dir)
    counts_df = report_df.groupBy("topic", "field_name").sum("record_count")
    assert_same_rows(counts_df, [(*field, count) for field, count in expected.items()])
