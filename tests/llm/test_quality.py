"""Test quality metrics against pure Python, and the false rejection bound on unlabelled documents."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfgraph.llm.quality import (
    RiskBound,
    Thresholds,
    binomial_cdf,
    evaluate_quality,
    compute_quality_metrics,
)
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, to_dicts

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            pos + n
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def reference_binomial_cdf(k, n, p):
    log_coeffs = (
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
        for i in range(k + 1)
    )
    log_odds = math.log(p / (1 - p))
    log_prob_zero = n * math.log1p(-p)
    return sum(
        math.exp(log_coeff + i * log_odds + log_prob_zero)
        for i, log_coeff in enumerate(log_coeffs)
    )


def test_edge_case_counts_match_reference_without_labels(spark, strained):
    rng = random.Random(0)
    parts = ["a", "b", "#<", "\n", "\n", "\r\n", " ", " ", " ", " ", "\xa0"]
    rows = make_edge_case_documents() + [
        (n, "".join(rng.choices(parts, k=4 * n))) for n in range(80)
    ]
    rows += [(n, " ".join(rng.choices("ab", k=n))) for n in range(30)]
    documents = with_conflicting_columns(
        table(spark, rows), "lang", "words", "kept", "stratum"
    )
    evaluated = evaluate_quality(
        documents, table(spark, [(1, None), (None, 1)], LABELS_SCHEMA)
    )
    counts = [(doc_id, *reference_counts(text or "")) for doc_id, text in rows]
    assert_same_rows(
        evaluated.select("doc_id", *COUNT_COLUMNS, "kept"),
        [(*c, not c[-1]) for c in counts],
    )


def test_binomial_cdf_matches_reference(spark):
    cases = [(0, 1), (1, 1), (0, 90), (3, 200), (4900, 100_000)]
    tail_probs = table(spark, cases, "k long, n long").withColumn(
        "p", binomial_cdf(F.col("k"), F.col("n"), 0.05)
    )
    for k, n, p in tail_probs.collect():
        assert p == pytest.approx(reference_binomial_cdf(k, n, 0.05), rel=1e-6)


def test_false_rejection_rate_is_bounded_per_stratum(spark, strained):
    # Synthetic data: low-quality documents are symbol-heavy, but so are some good ones in the "code" stratum.
    rng, rows, ground_truth = random.Random(0), [], {}
    langs = ["prose"] * 3000 + [None] * 3000 + ["code"] * 400 + ["rare"] * 30
    for doc_id, lang in enumerate(langs):
        ground_truth[doc_id] = rng.random() < 0.7
        max_good_symbols = 25 if lang == "code" else 1
        n_symbols = (
            rng.randint(0, max_good_symbols)
            if ground_truth[doc_id]
            else rng.randint(8, 90)
        )
        rows.append((doc_id, lang, generate_text(rng, 30) + "#" * n_symbols))
    labels = [
        (doc_id, int(is_good)) for doc_id, is_good in ground_truth.items() if doc_id % 3
    ]
    metrics = compute_quality_metrics(
        table(spark, rows, "doc_id bigint, lang string, text string")
    )
    thresholds = Thresholds.calibrate(
        metrics, table(spark, labels * 2, LABELS_SCHEMA), RiskBound(0.05, 0.95)
    )

    strata = {row["stratum"]: row for row in to_dicts(thresholds.strata)}
    assert set(strata) == {"prose", None, "code"}
    assert strata["prose"]["slack"] == 0 < strata["code"]["slack"]
    assert all(
        reference_binomial_cdf(s["n_rejected"], s["n_good"], 0.05) <= 0.05 / 4
        for s in strata.values()
    )

    unlabelled = to_dicts(thresholds.apply(metrics).filter("doc_id % 3 = 0"))

    def rejection_rate(stratum, is_good):
        subset = [
            r
            for r in unlabelled
            if r["stratum"] == stratum and ground_truth[r["doc_id"]] == is_good
        ]
        return sum(not row["kept"] for row in subset) / len(subset)

    assert all(rejection_rate(stratum, True) <= 0.05 for stratum in strata)
    assert rejection_rate("prose", False) > 0.9 and rejection_rate(None, False) > 0.9
    assert rejection_rate("code", False) > 0.5 and rejection_rate("rare", False) == 0


def test_empty_input(spark):
    assert evaluate_quality(
        with_conflicting_columns(table(spark, []), "lang"),
        table(spark, [], LABELS_SCHEMA),
    ).isEmpty()
