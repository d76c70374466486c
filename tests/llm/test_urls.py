"""Test URL filter rules on handwritten cases and classifier accuracy on held-out URLs."""

import random

from shelfgraph.llm.jobs import URL_RULES
from shelfgraph.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlClassifier,
    classify_urls,
    label_by_rules,
)
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support.compare import assert_same_rows

LABELLED_SCHEMA = "url string, blocked boolean"
LONG_PATH = "/" + "é" * 200_000

# Synthetic URLs with their expected host, path, rule and verdict, given an untrained classifier.
CASES = [
    ("http://A.COM/x?q=/en/#f", "a.com", "/x", "com/", ALLOW),
    ("http://a.com", "a.com", "", None, ALLOW),
    ("http://a.com?x=/", "a.com", "", None, ALLOW),
    ("http://acom/", "acom", "/", None, ALLOW),
    ("x://example.com/en/1", "example.com", "/en/1", "example.com/en/", BLOCK),
    ("x://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", BLOCK),
    (
        "x://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("x://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("x://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
    ("://É.net/fr/a\nb://c", "É.net", "/fr/a\nb://c", "net/fr/", BLOCK),
    ("x://a.net:80/es/", "a.net:80", "/es/", None, ALLOW),
    (f"x://a.org{LONG_PATH}", "a.org", LONG_PATH, None, ALLOW),
    *[(url, "", "", None, ALLOW) for url in (None, None, "", "a.net/es/")],
]


def test_applies_rules_to_edge_case_urls(spark):
    pages_df = with_conflicting_columns(
        table(spark, CASES, "url string"), "host", "RULE", "verdict"
    )
    untrained_classifier = UrlClassifier.train(
        table(spark, [(None, True), ("x://a", None)], LABELLED_SCHEMA)
    )
    classified_df = classify_urls(pages_df, URL_RULES, untrained_classifier)
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), CASES
    )
    expected_labels = [(case[0], case[4] == BLOCK) for case in CASES if case[3]]
    assert_same_rows(label_by_rules(pages_df, URL_RULES), expected_labels)
    assert classify_urls(pages_df.limit(0), [], untrained_classifier).isEmpty()

    conflicting_rules = [UrlRule(ALLOW, "acom"), UrlRule(BLOCK, "acom")]
    assert (
        classify_urls(pages_df, conflicting_rules, untrained_classifier)
        .filter("verdict = 'block'")
        .count()
        == 1
    )


def test_unseen_urls_are_classified_by_host_and_by_path(spark):
    rng, rows = random.Random(0), []
    for n in range(900):
        # Synthetic labels: "casino" is blocked only in the host, and "pills" only in the path.
        host, path = rng.choices(["casino", "pills", "news", "shop"], k=2)
        url = f"https://{generate_text(rng, 1)}{host}.example/{generate_text(rng, 1)}-{path}/{n}"
        rows.append((url, host == "casino" or path == "pills"))
    classifier = UrlClassifier.train(
        table(spark, rows[:600], LABELLED_SCHEMA), max_examples=400
    )
    classified_df = classify_urls(
        table(spark, rows[600:], LABELLED_SCHEMA), [], classifier
    )
    assert (
        classified_df.selectExpr("avg(int(blocked = (verdict = 'block')))").first()[0]
        > 0.97
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()
