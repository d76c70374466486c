"""Allow or block URLs by rule, falling back to logistic regression on character n-grams.

Everything uses the DataFrame API. The weights are a fixed-size literal in the query plan, so
classifying any number of URLs is a single projection with no shuffle.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.expressions import evaluate_once, null_to_empty
from shelfgraph.workspace import cached

ALLOW = "allow"
BLOCK = "block"

# The host follows the first "://", and the path follows the host.
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block rule for a lowercase host and its subdomains, matched by ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, with port and user info; empty if there is no ``://``."""
    host = F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path without the query or fragment; empty if there is no ``://``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null. Block wins ties."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    match_exprs = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted_rules
    )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Build (``url``, ``blocked``) training examples from the URLs that match a rule."""
    rule = match_longest_rule(extract_host("url"), extract_path("url"), rules)
    return pages.select("url", (rule["verdict"] == BLOCK).alias("blocked")).dropna()


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression on hashed n-grams of the given ``orders``; the last weight is the bias."""

    weights: tuple[float, ...]
    orders: tuple[int, ...] = (3, 4, 5)

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        max_examples: int = 2_000,
        n_buckets: int = 1 << 13,
        n_steps: int = 20,
        learning_rate: float = 0.5,
        l2: float = 1e-4,
    ) -> UrlClassifier:
        """Train on (``url``, ``blocked``) rows using gradient descent with AdaGrad updates.

        Rows with nulls are dropped, and up to ``max_examples`` distinct rows are sampled by hash.
        With no examples, every URL scores 0.5. Each gradient step runs one Spark aggregation.
        """
        model = cls((0.0,) * (n_buckets + 1))
        valid_df = (
            labelled_df.select("url", F.col("blocked").cast("double"))
            .dropna()
            .distinct()
        )
        sample_df = valid_df.orderBy(F.xxhash64("url"), "url", "blocked").limit(
            max_examples
        )
        features = model._features(extract_host("url"), extract_path("url")).alias(
            "features"
        )
        squared_grad_sums = [1e-6] * len(model.weights)
        with cached(sample_df.select("blocked", features)) as examples:
            n_examples = examples.count()
            for _ in range(n_steps if n_examples else 0):
                weights = list(model.weights)
                for bucket, grad_sum in model._gradient(examples).collect():
                    grad = grad_sum / n_examples + l2 * weights[bucket]
                    squared_grad_sums[bucket] += grad**2
                    weights[bucket] -= (
                        learning_rate * grad / math.sqrt(squared_grad_sums[bucket])
                    )
                model = replace(model, weights=tuple(weights))
        return model

    def block_probability(self, host: Column, path: Column) -> Column:
        """Predict the probability that a URL with this host and path should be blocked."""
        return evaluate_once(self._features(host, path), self._probability)

    def _features(self, host: Column, path: Column) -> Column:
        """Return distinct n-gram buckets. Host and path get their own boundaries and hash salts."""

        def hash_ngrams(part: Column, namespace: str, order: int) -> Column:
            padded = F.concat(F.lit(f"{namespace}^"), part, F.lit("$"))
            ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order}}}))"), 1)
            n_buckets = F.lit(len(self.weights) - 1)
            return F.transform(
                ngrams, lambda ngram: F.pmod(F.hash(F.lit(namespace), ngram), n_buckets)
            )

        parts = ((host, "h"), (path, "p"))
        return F.array_distinct(
            F.concat(*(hash_ngrams(*p, n) for p in parts for n in self.orders))
        )

    def _probability(self, features: Column) -> Column:
        """Apply the sigmoid to the weighted sum of the L2-normalized features plus the bias."""
        weights_json = json.dumps([round(weight, 4) for weight in self.weights])
        weights = F.from_json(F.lit(weights_json), "array<double>")
        weight_sum = F.aggregate(
            features, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return 1 / (
            1 + F.exp(-weight_sum / F.sqrt(F.size(features)) - self.weights[-1])
        )

    def _gradient(self, examples: DataFrame) -> DataFrame:
        features = F.col("features")
        bias_index = len(self.weights) - 1
        errors = examples.withColumn(
            "error", self._probability(features) - F.col("blocked")
        )
        terms = errors.select(
            "error",
            F.size(features).alias("size"),
            F.explode(F.array_append(features, bias_index)).alias("bucket"),
        )
        feature_value = F.when(F.col("bucket") == bias_index, 1).otherwise(
            1 / F.sqrt("size")
        )
        return terms.groupBy("bucket").agg(F.sum(F.col("error") * feature_value))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict``.

    A matching rule takes precedence. Otherwise, a URL is blocked only if its probability is strictly
    above ``threshold``. URLs that are null, empty or missing ``://`` get an empty host and path and
    fall back to the classifier. Long URLs are not truncated. Rows are classified independently and
    never dropped. Existing columns are preserved unless an added column has the same name.
    """
    host, path = F.col("host"), F.col("path")
    rule = match_longest_rule(host, path, rules)
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        pages.withColumns({"host": extract_host("url"), "path": extract_path("url")})
        .withColumn("rule", rule["name"])
        .withColumn("block_probability", classifier.block_probability(host, path))
        .withColumn("verdict", F.coalesce(rule["verdict"], model_verdict))
    )
