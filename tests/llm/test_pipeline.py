"""Test the pipeline end to end on a corpus seeded with cases for each stage."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfgraph.llm.jobs import SCHEMAS
from shelfgraph.workspace import materialize
from tests.llm.corpus import (
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import to_dicts


@pytest.fixture
def planted(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 200) for _ in range(8)] + [
        generate_text(rng, 20_000)
    ]
    passage = generate_text(rng, 60)
    benchmark_text = generate_text(rng, 30)
    unique_text = generate_text(rng, 100)
    texts = dict(enumerate(clean_texts)) | {
        10: None,
        11: "",
        12: "1 2 3",
        20: clean_texts[0],
        21: apply_random_edits(rng, clean_texts[1], 2),
        30: f"{generate_text(rng, 100)}:{passage}",
        31: f"{unique_text}!{passage}",
        32: passage,
        40: f"{generate_text(rng, 100)} {benchmark_text}",
    }
    rows = [
        (n, text, "xx" if n % 3 else None, None, len(text or ""))
        for n, text in texts.items()
    ]
    tables = {"documents": [*rows, rows[2]], "benchmark": [(1, benchmark_text)]}
    for name, table_rows in tables.items():
        table(spark, table_rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    return str(tmp_path), texts | {31: f"{unique_text}!"}


def test_each_stage_removes_only_expected_documents(spark, planted):
    data_dir, texts = planted
    docs = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "score", "kept", "row"
    )
    columns, remaining_ids = docs.columns, set(texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{10, 11, 12}, {20, 21}, {32}, {40}]
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, data_dir)),
            remaining_ids - removed_ids,
        )
        assert (
            docs.columns == columns
            and {row["doc_id"] for row in to_dicts(docs)} == remaining_ids
        )
    actual = [(row["doc_id"], row["text"], row["n_chars"]) for row in to_dicts(docs)]
    assert sorted(actual) == [
        (n, texts[n], len(texts[n])) for n in sorted(remaining_ids)
    ]

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    packed_sizes = (
        pieces.groupBy("doc_id", "doc_tokens").agg(F.sum(F.length("ids"))).collect()
    )
    assert {
        doc_id for doc_id, n_tokens, n_bytes in packed_sizes if n_bytes == 4 * n_tokens
    } == remaining_ids


def test_empty_input(spark, tmp_path):
    for name in ("documents", "benchmark"):
        table(spark, [], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
