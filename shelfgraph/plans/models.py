"""Jobs that fit a model on a training set and return predictions for the holdout set."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.functions.values import valid_rating_or_null
from shelfgraph.learning import departments, embeddings, links
from shelfgraph.learning.ratings import RatingModel
from shelfgraph.operators.edges import get_latest_reviews
from shelfgraph.plans.inputs import read_valid_documents
from shelfgraph.sources.tables import read_edges, read_vertices
from shelfgraph.sources.topics import METADATA
from shelfgraph.workspace import materialize

# Ratings at or after this time are held out; earlier ones are used for training.
HOLDOUT_START = datetime(2023, 7, 1, tzinfo=timezone.utc)

# Hold out one in every N examples when no time-based split is available.
HOLDOUT_MODULUS = 5


def learn_customer_ratings(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train on earlier ratings, and return actual and predicted ratings for the holdout period."""
    reviews = get_latest_reviews(read_edges(spark, data_dir), "rating")
    ratings = materialize(reviews.filter(valid_rating_or_null("rating").isNotNull()))
    is_held_out = F.coalesce(F.col("reviewed_at") >= holdout_start, F.lit(False))
    model = RatingModel.fit(ratings.filter(~is_held_out))
    return model.predict(ratings.filter(is_held_out).select("src", "dst", "rating"))


def learn_also_bought_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the likelihood of an also-bought link for each held-out co-viewed pair."""
    vertices = read_vertices(spark, data_dir)
    edges = read_edges(spark, data_dir)
    return links.score_viewed_pairs(vertices, edges, HOLDOUT_MODULUS)


def learn_item_department(
    spark: SparkSession, data_dir: str, buckets: int = departments.DEFAULT_BUCKETS
) -> DataFrame:
    """Predict the department of each unlabeled or held-out product using only text features."""
    products = materialize(
        departments.extract_product_texts(
            read_valid_documents(spark, data_dir, METADATA)
        )
    )
    is_training = F.col("known_department").isNotNull() & (
        F.col("record_offset") % HOLDOUT_MODULUS != 0
    )
    training_set = products.filter(is_training)
    scoring_set = products.filter(~is_training)
    predictions = departments.predict_departments(training_set, scoring_set, buckets)
    return predictions.select("asin", "known_department", "predicted_department")


def learn_item_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a unit-length graph embedding of each product for similarity search."""
    return embeddings.compute_item_embeddings(
        read_vertices(spark, data_dir), read_edges(spark, data_dir)
    )
