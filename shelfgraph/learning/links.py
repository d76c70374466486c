"""Predict which co-viewed products are also bought by the same customers."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph import labels as L
from shelfgraph.operators.edges import filter_by_label
from shelfgraph.operators.skew import HotKeys, salted_join
from shelfgraph.workspace import materialize_with_count, materialize_with_metric


def _build_pair_table(edges: DataFrame, holdout_modulus: int) -> DataFrame:
    """Return linked (src, dst) pairs with a flag per label, masking held-out ``also_bought``."""
    label = F.col("label")
    min_view_edge_id = F.min(F.when(label == L.VIEWED_WITH, F.col("edge_id")))
    return (
        filter_by_label(edges, *L.RELATED_LABELS)
        .filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(
            *(F.bool_or(label == name).alias(name) for name in L.RELATED_LABELS),
            F.coalesce(min_view_edge_id % holdout_modulus == 0, F.lit(False)).alias(
                "is_held_out"
            ),
        )
        .withColumn("is_bought", F.col(L.ALSO_BOUGHT))
        .withColumn(L.ALSO_BOUGHT, F.col(L.ALSO_BOUGHT) & ~F.col("is_held_out"))
    )


def _with_features(
    pairs: DataFrame, vertices: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the co-viewed pairs with a ``features`` column.

    To prevent target leakage, a pair's own ``also_bought`` edge is excluded from every count.
    This keeps training pairs consistent with held-out pairs, whose edge is masked.
    """
    viewed = F.col(L.VIEWED_WITH)
    bought = F.col(L.ALSO_BOUGHT)
    reverse_pairs = pairs.select("dst", "src", F.struct(*L.RELATED_LABELS)).toDF(
        "src", "dst", "reverse"
    )
    examples = pairs.filter(viewed).join(reverse_pairs, ["src", "dst"], "left")
    features: list[Column] = [
        F.col(L.PURCHASED_WITH),
        F.col(L.BOUGHT_AFTER_VIEWING),
        *(F.col("reverse")[name] for name in L.RELATED_LABELS),
        F.col("src_facts.brand") == F.col("dst_facts.brand"),
    ]
    for endpoint in ("src", "dst"):
        endpoint_stats = (
            pairs.groupBy(endpoint)
            .agg(
                F.count_if(viewed).alias("viewed"),
                F.count_if(bought).alias("bought"),
                F.count_if(viewed & bought).alias("both"),
            )
            .join(
                vertices.select(F.col("vertex_id").alias(endpoint), "brand"),
                endpoint,
                "left",
            )
            .select(
                endpoint,
                F.struct("viewed", "bought", "both", "brand").alias(
                    f"{endpoint}_facts"
                ),
            )
        )
        examples = salted_join(examples, endpoint_stats, endpoint, hot=hot_keys)
        stats = F.col(f"{endpoint}_facts")
        own_edge_count = bought.cast("int")
        features += [
            F.log1p(stats.viewed),
            F.log1p(stats.bought - own_edge_count),
            stats.bought == own_edge_count,
            (stats.both - own_edge_count) / (stats.viewed + 1),
        ]
    numeric_features = (
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
    )
    return examples.select(
        "src",
        "dst",
        "is_bought",
        "is_held_out",
        F.array(*numeric_features).alias("features"),
    )


def _fit_probability_expr(train_df: DataFrame) -> Column:
    """Fit logistic regression of ``label`` on ``features`` and return a probability expression."""
    vectors = train_df.select(array_to_vector("features").alias("features"), "label")
    model = LogisticRegression(regParam=1e-3, maxIter=20, tol=1e-4).fit(vectors)
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def score_viewed_pairs(
    vertices: DataFrame, edges: DataFrame, holdout_modulus: int
) -> DataFrame:
    """Score held-out ``viewed_with`` pairs using logistic regression on neighbourhood features.

    A pair is held out if its lowest ``viewed_with`` edge id is divisible by ``holdout_modulus``.
    Its ``also_bought`` edge is reported as ``is_bought`` but is not used for training or scoring.
    """
    pairs, pair_count = materialize_with_count(
        _build_pair_table(edges, holdout_modulus)
    )
    is_held_out = F.col("is_held_out")
    target = F.col("is_bought").cast("double")
    examples, positive_rate = materialize_with_metric(
        _with_features(pairs, vertices, HotKeys.hubs(pairs, pair_count)),
        F.avg(F.when(~is_held_out, target)),
    )
    if positive_rate is None or positive_rate in (0, 1):
        score = F.lit(0.5 if positive_rate is None else positive_rate)
    else:
        score = _fit_probability_expr(
            examples.filter(~is_held_out).withColumn("label", target)
        )
    return examples.filter(is_held_out).select(
        "src", "dst", "is_bought", score.alias("score")
    )
