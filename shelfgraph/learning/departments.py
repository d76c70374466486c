"""Predict a product's department (the second level of its category path) from its text."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.functions.values import is_blank
from shelfgraph.functions.versions import record_version

DEFAULT_BUCKETS = 2**16


def extract_product_texts(products: DataFrame) -> DataFrame:
    """Return text, offset and ``known_department`` from each product's latest titled record."""
    known_department = F.when(~is_blank("department"), F.col("department")).alias(
        "known_department"
    )
    fields = F.struct(
        "title", "description", "brand", "record_offset", known_department
    )
    return (
        products.filter(~is_blank("title"))
        .withColumn("department", F.get(F.get("categories", 0), 1))
        .groupBy("asin")
        .agg(F.max_by(fields, record_version()).alias("last"))
        .select("asin", "last.*")
    )


def _words(col_name: str) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(col_name, F.lit(""))), F.lit(r"\p{L}+"), 0
    )


def _extract_terms() -> Column:
    """Tokenize the full title and description, then append prefixed title and brand terms."""
    title_terms = F.transform(
        _words("title"), lambda word: F.concat(F.lit("title:"), word)
    )
    brand_terms = F.array(F.concat_ws(":", F.lit("brand"), F.lower(F.trim("brand"))))
    return F.concat(_words("title"), _words("description"), title_terms, brand_terms)


def predict_departments(
    train_df: DataFrame, target_df: DataFrame, num_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Add ``predicted_department`` to ``target_df`` using naive Bayes on hashed terms.

    Both inputs come from `extract_product_texts`. Predictions are null only if ``train_df`` is
    empty. The model is sent to every executor and uses 8 bytes per department per hash bucket.
    """
    rows = train_df.select("known_department").distinct().collect()
    departments = sorted(row.known_department for row in rows)
    if len(departments) < 2:
        constant_prediction = F.lit(departments[0] if departments else None).cast(
            "string"
        )
        return target_df.withColumn("predicted_department", constant_prediction)

    indexer = StringIndexerModel.from_labels(departments, "known_department", "label")
    model = Pipeline(
        stages=[
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=num_buckets,
                binary=True,
            ),
            NaiveBayes(modelType="complement"),
            IndexToString(
                inputCol="prediction", outputCol="department", labels=departments
            ),
        ]
    ).fit(indexer.transform(train_df).withColumn("terms", _extract_terms()))
    predictions = model.transform(target_df.withColumn("terms", _extract_terms()))
    return predictions.select(
        *target_df.columns, F.col("department").alias("predicted_department")
    )
