"""Predict how a customer will rate a product."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.functions.values import null_to_zero
from shelfgraph.operators.skew import HotKeys, salted_join
from shelfgraph.workspace import materialize, materialize_with_metric

MIN_RATING, MAX_RATING = 1.0, 5.0


@dataclass(frozen=True)
class RatingModel:
    """Baseline rating predictor: global mean plus customer bias plus item bias.

    Most customers have too few ratings to fit a latent factor model. The biases are stored as
    DataFrames, so the model scales with the graph and does not need to fit on one machine.
    """

    mean: float
    customer_offsets: DataFrame
    item_offsets: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        customer_shrinkage: float = 4.0,
        item_shrinkage: float = 2.0,
        num_iterations: int = 2,
    ) -> RatingModel:
        """Fit (src, dst, rating) by ridge regression, alternating between items and customers.

        Each shrinkage value is equivalent to that many extra ratings at the mean.
        """
        ratings, (row_count, mean) = materialize_with_metric(
            ratings.select("src", "dst", "rating"),
            F.struct(F.count("*"), F.avg("rating")),
        )
        mean = (MIN_RATING + MAX_RATING) / 2 if mean is None else mean
        hot_keys = HotKeys.hubs(ratings, row_count)

        def fit_biases(
            key_col: str, shrinkage: float, join_key: str, fixed_biases: DataFrame
        ) -> DataFrame:
            residual = F.col("rating") - mean - null_to_zero(f"{join_key}_offset")
            bias = (F.sum(residual) / (F.count("*") + shrinkage)).alias(
                f"{key_col}_offset"
            )
            joined = salted_join(ratings, fixed_biases, join_key, "left", hot_keys)
            return joined.groupBy(key_col).agg(bias)

        customer_biases = ratings.select("src", F.lit(0.0).alias("src_offset")).limit(0)
        item_biases = ratings.select("dst", F.lit(0.0).alias("dst_offset")).limit(0)
        for _ in range(num_iterations):
            item_biases = materialize(
                fit_biases("dst", item_shrinkage, "src", customer_biases)
            )
            customer_biases = fit_biases("src", customer_shrinkage, "dst", item_biases)
        return cls(mean, customer_biases, item_biases)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` to (src, dst). Unseen customers and items have zero bias."""
        hot_keys = HotKeys.hubs(pairs)
        joined = salted_join(pairs, self.customer_offsets, "src", "left", hot_keys)
        joined = salted_join(joined, self.item_offsets, "dst", "left", hot_keys)
        prediction = self.mean + null_to_zero("src_offset") + null_to_zero("dst_offset")
        clipped = F.least(F.greatest(prediction, F.lit(MIN_RATING)), F.lit(MAX_RATING))
        return joined.select(*pairs.columns, clipped.alias("predicted_rating"))
