"""Test that the models beat simple baselines on held-out data without target leakage."""

import math
from statistics import fmean

import numpy as np
import pytest

from shelfgraph.plans import models
from shelfgraph.plans.sql_fragments import LATEST_REVIEWS_SQL
from tests.support import model
from tests.support.compare import assert_same_rows, to_dicts, to_sorted_tuples
from tests.support.dataset import Dataset

HOLDOUT_START = int(models.HOLDOUT_START.timestamp()) * model.MICROS_PER_SECOND


@pytest.fixture
def large(data_root) -> Dataset:
    """Return a dataset large enough for meaningful evaluation metrics."""
    return Dataset(data_root / "sf0.1")


def _split_ratings(data):
    training, holdout = [], []
    for edge in to_dicts(
        data.sql(f"FROM ({LATEST_REVIEWS_SQL}) WHERE rating BETWEEN 1 AND 5")
    ):
        is_recent = (edge["reviewed_at"] or 0) >= HOLDOUT_START
        (holdout if is_recent else training).append(
            (edge["src"], edge["dst"], edge["rating"])
        )
    return training, holdout


def _held_out_pairs(data):
    edges = reversed(model.stored_edges(data, "viewed_with"))
    first_edge_ids = {
        (e["src"], e["dst"]): e["edge_id"] for e in edges if e["src"] != e["dst"]
    }
    return {pair for pair, edge_id in first_edge_ids.items() if edge_id % 5 == 0}


def _split_products(data):
    latest_records = {
        r.doc["asin"]: r
        for r in model.valid_records(data, "metadata")
        if model.filled(r.doc["title"])
    }
    training, to_predict = {}, {}
    for asin, record in latest_records.items():
        name = [*((record.doc["categories"] or [None])[0] or []), None, None][1]
        department = name if model.filled(name) else None
        (training if department and record.offset % 5 else to_predict)[
            asin
        ] = department
    return training, to_predict


def _compute_auc(positive_scores, negative_scores) -> float:
    differences = np.subtract.outer(positive_scores, negative_scores)
    return (differences > 0).mean() + (differences == 0).mean() / 2


def test_predicts_every_holdout_rating(spark, data):
    rows = to_sorted_tuples(models.learn_customer_ratings(spark, data.dir))
    assert_same_rows([row[:3] for row in rows], _split_ratings(data)[1])
    assert all(1 <= row[3] <= 5 for row in rows)


def test_rating_rmse_beats_mean_baseline(spark, large):
    mean_rating = fmean(rating for _, _, rating in _split_ratings(large)[0])
    rows = to_sorted_tuples(models.learn_customer_ratings(spark, large.dir))
    model_mse = fmean((rating - predicted) ** 2 for _, _, rating, predicted in rows)
    baseline_mse = fmean((rating - mean_rating) ** 2 for _, _, rating, _ in rows)
    assert math.sqrt(model_mse / baseline_mse) <= 0.95


def test_scores_every_holdout_pair(spark, data):
    bought_pairs = {
        (e["src"], e["dst"]) for e in model.stored_edges(data, "also_bought")
    }
    rows = to_sorted_tuples(models.learn_also_bought_links(spark, data.dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*p, p in bought_pairs) for p in _held_out_pairs(data)],
    )
    assert all(0 <= row[3] <= 1 for row in rows)


def test_link_prediction_meets_auc_threshold(spark, large):
    rows = to_sorted_tuples(models.learn_also_bought_links(spark, large.dir))
    positive_scores, negative_scores = (
        [row[3] for row in rows if row[2] == label] for label in (True, False)
    )
    assert _compute_auc(positive_scores, negative_scores) >= 0.7


def test_holdout_purchases_do_not_leak_into_scores(spark, data_root, tmp_path):
    def predict_scores(data):
        return models.learn_also_bought_links(spark, data.dir).drop("is_bought")

    data = Dataset(data_root / "sf0.01")
    holdout_keys = {("also_bought", *pair) for pair in _held_out_pairs(data)}
    edges = data.rows("graph_edges")
    filtered_edges = [
        e for e in edges if (e["label"], e["src"], e["dst"]) not in holdout_keys
    ]
    assert len(filtered_edges) < len(edges)
    assert_same_rows(
        predict_scores(data.replacing(tmp_path, graph_edges=filtered_edges)),
        predict_scores(data),
    )


def test_predicts_known_department_for_every_non_training_product(spark, data):
    training, to_predict = _split_products(data)
    rows = to_sorted_tuples(models.learn_item_department(spark, data.dir))
    assert_same_rows([row[:2] for row in rows], to_predict.items())
    assert {row[2] for row in rows} <= (set(training.values()) or {None})


def test_department_classifier_meets_accuracy_threshold(spark, large):
    rows = to_sorted_tuples(models.learn_item_department(spark, large.dir))
    assert fmean(actual == predicted for _, actual, predicted in rows if actual) >= 0.7


def test_linked_item_embeddings_are_more_similar_than_random_pairs(spark, data):
    rows = to_sorted_tuples(models.learn_item_embeddings(spark, data.dir))
    items = [
        v["vertex_id"] for v in data.rows("graph_vertices") if v["label"] == "Item"
    ]
    assert sorted(row[0] for row in rows) == sorted(items)
    vectors = {item: np.array(vector) for item, _, vector in rows}
    assert all(
        math.isclose(vector @ vector, 1, rel_tol=1e-5) for vector in vectors.values()
    )

    endpoints = [(e["src"], e["dst"]) for e in model.stored_edges(data, "also_bought")]
    linked_pairs = [
        (vectors[a], vectors[b])
        for a, b in endpoints
        if a != b and {a, b} <= vectors.keys()
    ]
    if len(items) > 500:
        shuffled_vectors = np.random.default_rng(0).permutation(list(vectors.values()))
        random_similarities = [
            a @ b for a, b in zip(shuffled_vectors, shuffled_vectors[1:])
        ]
        assert (
            _compute_auc([a @ b for a, b in linked_pairs], random_similarities) >= 0.85
        )
