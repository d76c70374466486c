"""Test language identification: held-out accuracy, naive Bayes scores and edge cases."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from shelfgraph.llm import jobs, language_id
from shelfgraph.llm.language_id import LanguageIdentifier
from tests.llm.corpus import table, with_conflicting_columns
from tests.support.compare import assert_same_rows

LABELLED_SCHEMA = "lang string, text string"


def extract_ngrams(text):
    padded = "  " + "".join(c.lower() if c.isalpha() else " " for c in text) + "  "
    return [
        padded[pos : pos + order] for order in (1, 2, 3) for pos in range(len(text) + 2)
    ]


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    documents = jobs.read_table(spark, data_dir, "documents")
    held_out = (
        jobs.document_languages(spark, data_dir)
        .filter("held_out")
        .join(documents, "doc_id")
    )
    count, accuracy = held_out.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 250 and accuracy > 0.97


def test_scores_match_reference_naive_bayes(spark, many_blocks):
    rows = [("x", "Abab, ba"), ("x", "aÄb"), ("x", "aÄb"), ("y", "bä bba")]
    invalid_rows = [(None, "abc"), ("z", None), ("z", "12 ?")]
    model = LanguageIdentifier.train(
        table(spark, rows + invalid_rows, LABELLED_SCHEMA), bucket_bits=20
    )
    joint_probs = {}
    for lang, prior in (("x", 0.75), ("y", 0.25)):
        counts = Counter(
            g for label, text in rows if label == lang for g in extract_ngrams(text)
        )
        total = counts.total() + 0.1 * 2**20
        joint_probs[lang] = prior * math.prod(
            (counts[g] + 0.1) / total for g in extract_ngrams("BÄ bb")
        )
    predictions = model.classify(pa.array(["ab", "BÄ bb", None]))
    assert model.languages == ("x", "y") and predictions["lang_pred"][1] == max(
        joint_probs, key=joint_probs.get
    )
    assert predictions["score"][1] == pytest.approx(
        max(joint_probs.values()) / sum(joint_probs.values())
    )


def test_edge_case_rows(spark, many_blocks):
    model = LanguageIdentifier.train(
        table(spark, [("y", "bb"), ("x", "aa")], LABELLED_SCHEMA)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (None, "b" * 500_000),
        (5, "語"),
        (5, "語"),
    ]
    documents = with_conflicting_columns(table(spark, rows), "score", "lang")
    expected = [
        *((n, "und", 0.0) for n in (1, 2, 3)),
        (None, "y", 1.0),
        *[(5, "x", 0.5)] * 2,
    ]
    assert_same_rows(
        model.predict(documents).select("doc_id", "lang_pred", "score"), expected
    )
    assert_same_rows(model.keep_identified(documents), [(*rows[3], *["clash"] * 3)])
    assert model.keep_identified(documents, languages=["x"]).isEmpty()
    assert model.predict(documents.limit(0)).isEmpty()


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = LanguageIdentifier.train(table(spark, [], LABELLED_SCHEMA))
    assert_same_rows(model.predict(table(spark, [(1, "a")])), [(1, "a", "und", 0.0)])


def test_rejects_oversized_weight_matrix(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_WEIGHTS", 1 << 16)
    with pytest.raises(ValueError, match="languages"):
        LanguageIdentifier.train(
            table(spark, [("x", "a"), ("y", "b")], LABELLED_SCHEMA)
        )
