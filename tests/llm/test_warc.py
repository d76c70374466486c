"""Test WARC archive round trips via full scan, lookup by record ID and a standard zstd decoder."""

import base64
import hashlib
import random

import pyarrow as pa
import pytest
import zstandard

from shelfgraph.llm.seekable import SeekableReader
from shelfgraph.llm.warc import Archive, ArchiveLayout
from shelfgraph.llm.warc_records import format_record, parse_records
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support.compare import assert_same_rows, to_dicts

PAGES_SCHEMA = "page_id bigint, url string, html string"
COMPARED_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "payload",
)


def make_synthetic_pages():
    rng = random.Random(0)
    rows = [
        (n, f"https://example.com/{n}", f"<p>{generate_text(rng, 200)}</p>")
        for n in range(60)
    ]
    rows += [(n, f"https://example.org/{n}", rows[5][2]) for n in range(-3, -40, -1)]
    rows += [(100, None, None), (101, "", ""), (102, "a b\r\n\r\nWARC-Type: x", "é")]
    rows.append((103, "é", "é"))
    rows += [
        (104, "x", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (105, "x", generate_text(rng, 50_000)),
    ]
    return [*rows, rows[1], (None, "x", rows[2][2]), (None, "x", "alone")]


def expected_records(rows, min_bytes):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other_html in rows
            if (other_html or "") == (html or "") and n is not None
        ]
        canonical_id = min(matching_ids, default=None)
        common_fields = (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        if page_id == canonical_id or len(payload) < min_bytes:
            yield *common_fields, "response", None, payload
        else:
            yield *common_fields, "revisit", canonical_id, None


@pytest.mark.parametrize("min_bytes", [0, 3])
def test_round_trip(spark, strained, tmp_path, min_bytes):
    rows = make_synthetic_pages()
    archive_dir = tmp_path / "an archive"
    pages_df = with_conflicting_columns(
        table(spark, rows, PAGES_SCHEMA), "payload", "record_id"
    )
    archive = Archive.write(
        pages_df,
        archive_dir,
        min_bytes,
        ArchiveLayout(frame_bytes=4000, bundle_bytes=3000),
    )
    records = archive.records().toArrow()
    assert_same_rows(
        records.select(COMPARED_COLUMNS), expected_records(rows, min_bytes)
    )
    assert "a%20b%0D%0A%0D%0AWARC-Type:%20x" in records["url"].to_pylist()

    index = to_dicts(archive.index())
    assert any(entry["frame"] and entry["offset"] for entry in index)
    decoded_records = []
    for bundle_name in {entry["bundle"] for entry in index}:
        with zstandard.open(archive_dir / "bundles" / bundle_name) as stream:
            decoded_records += parse_records(stream.read())
    assert_same_rows(decoded_records, records)

    expected = [
        record for record in decoded_records if record["page_id"] in (7, 8, -9, 105)
    ]
    lookup_ids = [(record["record_id"],) for record in expected] * 2 + [
        ("unknown",),
        (None,),
    ]
    assert_same_rows(
        archive.fetch(table(spark, lookup_ids, "record_id string")), expected
    )


def test_ignores_orphaned_bundle_from_failed_task(spark, tmp_path):
    archive = Archive.write(table(spark, [(1, "u", "h")], PAGES_SCHEMA), tmp_path)
    (tmp_path / "bundles" / "stray.warc.zst").write_bytes(b"half a frame")
    assert archive.records().count() == 1


def test_detects_corruption():
    page = {"record_id": "urn:x", "page_id": 1, "url": "u", "payload": b"abc"}
    record = format_record(page | {"refers_to_record": None}, "2020-01-01T00:00:00Z")
    # Both inputs are corrupted on purpose.
    with pytest.raises(ValueError, match="damaged"):
        list(parse_records(record.replace(b"abc", b"abd")))
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(zstandard.compress(record)))


def test_handles_empty_input(spark, tmp_path):
    assert Archive.write(table(spark, [], PAGES_SCHEMA), tmp_path).records().isEmpty()
