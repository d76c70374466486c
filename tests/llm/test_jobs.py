"""Test the built-in jobs on sample data against the other tests' reference implementations."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelfgraph.llm import jobs
from tests.llm.test_decontamination import reference_findings
from tests.llm.test_jaccard import reference_classes
from tests.llm.test_language_model import ReferenceModel
from tests.llm.test_packing import tokenizer_file
from tests.llm.test_quality import reference_counts
from tests.llm.test_repeats import reference_repeats
from tests.support.compare import assert_same_rows, to_dicts


@pytest.fixture
def sample(data_root):
    def load_sample(scale: str):
        documents = pq.read_table(data_root / scale / "documents.parquet").to_pylist()
        return str(data_root / scale), [
            (row["doc_id"], row["text"]) for row in documents
        ]

    return load_sample


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_contamination(spark, sample):
    data_dir, rows = sample("sf0.001")
    items = [
        (*row.values(),)
        for row in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    ]
    expected = []
    for doc_id, text in rows:
        n_words, n_hit, contaminated, matches = reference_findings(text, items)
        digest = sha256(",".join(match[0] for match in matches).encode())
        expected.append((doc_id, n_words, n_hit, len(matches), digest, contaminated))
    assert any(row[-1] for row in expected)
    assert_same_rows(
        jobs.benchmark_contamination(spark, data_dir).drop("longest_match"), expected
    )


def test_repeated_text(spark, sample):
    data_dir, rows = sample("sf0.01")
    reference_rows = reference_repeats(rows, 50)
    expected = [
        (*fields, len(spans), sha256(remaining_text))
        for *fields, spans, remaining_text in reference_rows
    ]
    assert_same_rows(jobs.repeated_text(spark, data_dir), expected)


def test_similar_documents(spark, sample):
    data_dir, rows = sample("sf0.01")
    assert_same_rows(
        jobs.similar_documents(spark, data_dir), reference_classes(rows, 3, 90)
    )


def test_packed_pieces(spark, sample):
    data_dir, rows = sample("sf0.01")
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    pieces = jobs.packed_pieces(spark, data_dir).toArrow()
    assert_same_rows(pieces.drop_columns(["sequence_id", "offset"]), expected)
    sequence_lengths = Counter()
    for piece in to_dicts(pieces.sort_by("offset")):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.985 * 2048 * len(sequence_lengths)


def test_language_model_scores(spark, sample):
    data_dir, rows = sample("sf0.01")
    held_out = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceModel(text for doc_id, text in rows if doc_id not in held_out)
    scores = jobs.language_model_scores(spark, data_dir).toArrow()
    n_train_tokens = reference.words.total()
    expected = {doc_id: reference.scores(text) for doc_id, text in rows}
    assert_same_rows(
        scores.drop_columns("score"),
        [
            (n, n in held_out, *doc_scores[:2], n_train_tokens, doc_scores[2])
            for n, doc_scores in expected.items()
        ],
    )
    for row in to_dicts(scores):
        # Weights span a range of about 7 in 255 steps, so quantisation error is at most 7 / 255 / 2 each.
        assert (
            abs(row["score"] - expected[row["doc_id"]][3])
            < 7 / 255 / 2 * row["n_tokens"]
        )
    gains = [
        row["score"] - row["base_score"] for row in to_dicts(scores) if row["held_out"]
    ]
    assert sum(gains) > 0


def test_quality_verdicts(spark, sample):
    data_dir, rows = sample("sf0.1")
    verdicts = jobs.quality_verdicts(spark, data_dir).toArrow()
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert_same_rows(verdicts.drop_columns(["kept", "failed_rule"]), expected)
    passed_by_label = defaultdict(list)
    for row in to_dicts(
        pq.read_table(f"{data_dir}/labels.parquet").join(verdicts, "doc_id")
    ):
        if not row["base_failed"]:
            passed_by_label[row["quality"]].append(row["kept"])
    assert np.mean(passed_by_label[1]) > 0.99 and np.mean(passed_by_label[0]) < 0.1
