"""Test that streaming monitors match batch results regardless of record order and batching."""

import json
from collections import Counter, defaultdict

import pytest

from shelfgraph.plans import monitors
from shelfgraph.sinks import change_log
from shelfgraph.streaming.monitors import Monitor
from tests.support import model
from tests.support.compare import assert_same_rows
from tests.support.dataset import write_rows
from tests.support.faults import fails_after

FIVE_MINUTES = 300 * model.MICROS_PER_SECOND


def row_counts(data):
    windows = defaultdict(Counter)
    for record in model.records(data):
        counts = windows[
            record.topic,
            record.time // model.MICROS_PER_SECOND * model.MICROS_PER_SECOND,
        ]
        counts["record"] += 1
        if record.doc:
            counts["valid"] += 1
            counts.update(
                key[0] for key in model.element_keys(record.topic, record.doc)
            )
    return [
        (*w, n["record"], n["valid"], n["vertex"], n["edge"])
        for w, n in windows.items()
    ]


def new_vertices(data):
    stored_ids = {vertex["vertex_id"] for vertex in data.rows("graph_vertices")}
    vertex_keys = (key for key in model.loaded_keys(data) if key[0] == "vertex")
    return [
        (vertex_id, label)
        for _, label, vertex_id, _ in vertex_keys
        if vertex_id not in stored_ids
    ]


def early_reviews(data):
    stored_ids = {vertex["vertex_id"] for vertex in data.rows("graph_vertices")}
    first_metadata_times = {
        r.doc["asin"]: r.time for r in reversed(model.valid_records(data, "metadata"))
    }
    for review in model.valid_records(data, "reviews"):
        item = f"Item:{review.doc['asin']}"
        metadata_time = first_metadata_times.get(review.doc["asin"])
        if item not in stored_ids and (
            metadata_time is None or metadata_time > review.time
        ):
            yield review.partition, review.offset, item, metadata_time, metadata_time and metadata_time - review.time


def rating_totals(data):
    latest_ratings = model.apply_in_order(
        (model.review_ends(r.doc), {"rating": r.doc["overall"]})
        for r in model.reviews_by_review_time(data)
    )
    ratings_by_item = defaultdict(list)
    for (_, item), values in latest_ratings.items():
        ratings_by_item[item].append(values["rating"])
    return [
        (item, len(ratings), *model.rating_count_and_mean(ratings))
        for item, ratings in ratings_by_item.items()
    ]


def category_activity(data):
    categories_by_item = defaultdict(set)
    windowed_ratings = defaultdict(list)
    for edge in model.stored_edges(data, "belongs_in_category"):
        categories_by_item[edge["src"]].add(edge["dst"])
    for review in model.valid_records(data, "reviews"):
        window_start = review.time // FIVE_MINUTES * FIVE_MINUTES
        for category in categories_by_item[f"Item:{review.doc['asin']}"]:
            windowed_ratings[window_start, category].append(review.doc["overall"])
            windowed_ratings[window_start - FIVE_MINUTES, category].append(
                review.doc["overall"]
            )
    return [
        (
            *key,
            len(ratings),
            sum(1 <= (r or 0) <= 2 for r in ratings),
            model.rating_count_and_mean(ratings)[1],
        )
        for key, ratings in windowed_ratings.items()
    ]


parametrize_monitors = pytest.mark.parametrize(
    "job, expected",
    [
        (monitors.stream_batch_row_counts, row_counts),
        (monitors.stream_first_seen_vertices, new_vertices),
        (monitors.stream_reviews_before_item, early_reviews),
        (monitors.stream_item_rating_totals, rating_totals),
        (monitors.stream_category_activity, category_activity),
    ],
)


@parametrize_monitors
def test_monitor_processes_backlog(spark, data, job, expected):
    assert_same_rows(job(spark, data.dir), expected(data))


@parametrize_monitors
def test_monitor_survives_restarts_crashes_and_compaction(
    spark, odd_data, tmp_path, monkeypatch, job, expected
):
    """Deliver the shuffled rows in three batches so duplicates and updates span restarts."""
    monkeypatch.setattr(change_log, "PARTS_PER_COMPACTION", 2)
    source = tmp_path / "source"
    output = str(tmp_path / "output")
    for table in ("graph_vertices", "graph_edges"):
        write_rows(source / f"{table}.parquet", table, odd_data.rows(table))
    for batch_index in range(3):
        for table in model.TOPIC_TABLES.values():
            rows = odd_data.rows(table)[batch_index::3]
            write_rows(
                source / f"{table}.parquet" / f"{batch_index}.parquet", table, rows
            )
        if batch_index == 1:
            with fails_after("commit", 1):
                job(spark, str(source), output)
        result_df = job(spark, str(source), output)
    assert_same_rows(result_df, expected(odd_data))


@pytest.mark.parametrize("job", [job for job, _ in parametrize_monitors.args[1]])
def test_small_batch_does_not_scan_tables(spark, odd_data, tmp_path, monkeypatch, job):
    """Corrupt the graph and output tables before the second batch so any scan would fail."""
    monkeypatch.setattr(Monitor, "catch_up", lambda monitor: monitor.job.drain())
    source = tmp_path / "source"
    output = tmp_path / "output"
    for table in ("graph_vertices", "graph_edges", *model.TOPIC_TABLES.values()):
        write_rows(
            source / f"{table}.parquet" / "0.parquet", table, odd_data.rows(table)
        )
    job(spark, str(source), str(output))
    for file in [*source.glob("graph_*/*.parquet"), *output.rglob("part-*.parquet")]:
        file.write_bytes(b"unreadable")

    # Add a synthetic review of an existing product by a new customer.
    payload = json.dumps(
        {"reviewerID": "new", "asin": model.valid_records(odd_data)[0].doc["asin"]}
    )
    record = {
        "partition_id": 99,
        "record_offset": 0,
        "record_time": 0,
        "payload": payload,
    }
    write_rows(source / "review_topic.parquet" / "1.parquet", "review_topic", [record])
    job(spark, str(source), str(output))
    assert (output / "progress" / "commits" / "1").exists()
