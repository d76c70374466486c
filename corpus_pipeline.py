"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. Its output
is written to Parquet and read back as the next stage's ``docs``. All stages but the last preserve
the input columns. See the operators' docstrings for edge case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph.llm.decontamination import remove_contaminated
from shelfgraph.llm.jaccard import drop_near_duplicates
from shelfgraph.llm.jobs import pack_with_tokenizer, read_table
from shelfgraph.llm.language_id import LanguageIdentifier
from shelfgraph.llm.repeats import remove_repeats
from shelfgraph.llm.scratch import ScratchTable


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on ``lang`` and keep the documents it identifies confidently.

    Drops documents whose text is null or has no letters. The result is empty if no row has a
    language label.
    """
    return LanguageIdentifier.train(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (5-word shingle Jaccard >= 0.8), keeping each cluster's smallest id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and drop any documents left empty."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids`` and position in a 2048-token sequence."""
    packing = pack_with_tokenizer(docs)
    return packing.pieces.join(packing.places, "piece_id").drop("piece_id")


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_text),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the ``documents`` table, writing each output to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = ScratchTable(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.release()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
