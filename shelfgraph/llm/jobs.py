"""Predefined jobs that each apply one operator to full tables in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.llm.decontamination import find_contamination
from shelfgraph.llm.jaccard import cluster_near_duplicates
from shelfgraph.llm.language_id import LanguageIdentifier
from shelfgraph.llm.language_model import LanguageModel
from shelfgraph.llm.packing import Packing, pack
from shelfgraph.llm.quality import evaluate_quality
from shelfgraph.llm.repeats import find_repeats
from shelfgraph.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlClassifier,
    classify_urls,
    label_by_rules,
)
from shelfgraph.llm.warc import Archive
from shelfgraph.sources.tables import table_path
from shelfgraph.workspace import resolve_output_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table from the data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def is_held_out(n_folds: int) -> Column:
    """Flag documents in the holdout fold, one of ``n_folds``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def pack_with_tokenizer(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> Packing:
    """Pack documents with `TOKENIZER_FILE` from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pack(documents, folder / TOKENIZER_FILE, END_ID)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap, matched items and longest match."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("matches").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.sort_array("matches.item_id")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return the record metadata."""
    archive = Archive.write(
        read_table(spark, data_dir, "pages"), resolve_output_folder(spark, output_dir)
    )
    return archive.records().select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's checksum and placement."""
    packing = pack_with_tokenizer(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    pieces = packing.pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pieces.join(packing.places, "piece_id").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a trigram model on four fifths of the documents, then score every document."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_held_out(5)
    model = LanguageModel.train(
        documents.filter(~held_out), resolve_output_folder(spark, output_dir)
    )
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_repeats(documents).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a 0.9 Jaccard threshold."""
    documents = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(documents, shingle_words=3, threshold=0.9)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents, then classify every document."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_held_out(3)
    identifier = LanguageIdentifier.train(documents.filter(~held_out))
    predictions = identifier.predict(documents.select("doc_id", "text"))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify page URLs with `URL_RULES`, falling back to a model trained on the rules' labels."""
    pages = read_table(spark, data_dir, "pages")
    classifier = UrlClassifier.train(label_by_rules(pages, URL_RULES))
    return classify_urls(pages, URL_RULES, classifier).select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate documents against quality rules calibrated per language on the labelled subset."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(documents, labels).select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rule"
    )
