"""Language identification using multinomial naive Bayes over hashed character n-grams.

Letters are lowercased and all other characters are treated as spaces. Training pre-aggregates
n-gram counts within each task, then sums them in Spark. The log-probability matrix is broadcast;
its size grows only with the number of languages and is checked against a limit.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.arrays import lengths_to_offsets
from shelfgraph.llm.scratch import ScratchTable
from shelfgraph.llm.tasks import Batches, annotate, map_partition_blocks, map_blocks

UNDETERMINED = "und"

# Limit on languages * buckets. Training fails above this to avoid broadcasting more than 256 MB.
MAX_WEIGHTS = 1 << 25


@dataclass(frozen=True)
class LanguageIdentifier:
    """Naive Bayes language classifier.

    ``log_likelihoods[i, b]`` is the log probability of n-gram bucket b given language i.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    max_order: int
    bucket_bits: int

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        max_order: int = 3,
        bucket_bits: int = 16,
        smoothing: float = 0.1,
    ) -> LanguageIdentifier:
        """Train on character n-grams of length 1 to ``max_order`` from each row's full ``text``.

        Rows with a null ``lang`` or no letters are skipped. Duplicate rows are counted each time.
        """
        labelled = documents.filter(F.col("lang").isNotNull()).select("lang", "text")
        count_fn = partial(_count_ngrams, max_order, bucket_bits)
        partial_counts = map_partition_blocks(
            labelled, count_fn, "lang string, bucket bigint, count bigint"
        )
        totals = partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("n"))
        table = ScratchTable(totals)
        max_languages = MAX_WEIGHTS >> bucket_bits
        languages = sorted(
            row.lang
            for row in table.rows.select("lang").distinct().take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(
                f"over {max_languages} languages need fewer than {bucket_bits} bucket bits"
            )
        arrow_counts = table.rows.toArrow()
        table.release()
        counts = np.zeros((len(languages), (1 << bucket_bits) + 1))
        lang_indices = pc.index_in(
            arrow_counts["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[lang_indices, arrow_counts["bucket"].to_numpy()] = arrow_counts[
            "n"
        ].to_numpy()
        doc_counts = counts[:, -1]
        ngram_counts = counts[:, :-1] + smoothing
        likelihoods = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
        priors = doc_counts / doc_counts.sum()
        return cls(
            (*languages,), np.log(priors), np.log(likelihoods), max_order, bucket_bits
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability ``score``, using only the full ``text``.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model is
        empty. Ties are broken by language name. All rows and columns are preserved, except that
        existing columns with the same name as an output column are replaced.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        prediction_schema = "lang_pred string, score double"
        return annotate(
            documents,
            lambda texts: broadcast_model.value.classify(texts),
            prediction_schema,
        )

    def keep_identified(
        self,
        documents: DataFrame,
        min_score: float = 0.65,
        languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` with a score of at least ``min_score``.

        ``languages`` defaults to all languages in the model. Matching rows are returned unchanged.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        allowed_languages = list(self.languages if languages is None else languages)

        def filter_block(block: pa.RecordBatch) -> pa.RecordBatch:
            preds = broadcast_model.value.classify(block["text"])
            return block.filter(
                np.isin(preds["lang_pred"], allowed_languages)
                & (preds["score"] >= min_score)
            )

        return map_blocks(documents, filter_block, documents.schema)

    def classify(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Classify texts by multiplying their sparse n-gram counts by the log-likelihood matrix."""
        is_classifiable = _has_letter(texts) & bool(self.languages)
        lang_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if is_classifiable.any():
            log_joint = np.repeat(
                self.log_priors[:, None], is_classifiable.sum(), axis=1
            )
            valid_texts = texts.filter(is_classifiable)
            for buckets, starts in _hash_ngrams(
                valid_texts, self.max_order, self.bucket_bits
            ):
                for lang_log_joint, weights in zip(log_joint, self.log_likelihoods):
                    lang_log_joint += np.add.reduceat(weights.take(buckets), starts)
            lang_indices[is_classifiable] = log_joint.argmax(axis=0)
            scores[is_classifiable] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
        return {
            "lang_pred": np.array([*self.languages, UNDETERMINED])[lang_indices],
            "score": scores,
        }


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and non-letters to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    is_letter = np.strings.isalpha(characters)
    uppercase = np.flatnonzero(is_letter & np.strings.isupper(characters))
    folded = np.where(is_letter, code_points, ord(" "))
    folded[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return folded


def _hash_ngrams(
    texts: pa.Array, max_order: int, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hash buckets and per-text start offsets for each n-gram order."""
    padding = " " * (max_order - 1)
    joined = padding + padding.join(texts.to_numpy(zero_copy_only=False)) + padding
    code_points = _build_case_fold_table().take(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    )
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + len(padding))
    hashes = np.ones(offsets[-1], np.uint32)
    for shift in range(max_order):
        hashes += code_points[shift : shift + len(hashes)]
        hashes *= 0x9E3779B1
        yield (hashes >> (32 - bucket_bits)).astype(np.intp), offsets[:-1]


def _count_ngrams(max_order: int, bucket_bits: int, blocks: Batches) -> Batches:
    """Count a partition's n-grams by language and bucket. An extra final bucket counts texts."""
    n_buckets = (1 << bucket_bits) + 1
    totals = Counter()
    for block in blocks:
        block = block.filter(_has_letter(block["text"]))
        for language in pc.unique(block["lang"]).to_pylist():
            texts = block["text"].filter(pc.equal(block["lang"], language))
            for buckets, _ in _hash_ngrams(texts, max_order, bucket_bits):
                totals[language] += np.bincount(buckets, minlength=n_buckets)
            totals[language][-1] += len(texts)
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "count": counts[buckets],
            }
        )
