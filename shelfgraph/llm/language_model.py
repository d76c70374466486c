"""Training and scoring for a Kneser-Ney trigram model stored in sharded Elias-Fano tries.

The model is neither pruned nor broadcast: it grows with the corpus in fixed-size shards. Words are
partitioned by hash, and bigrams and trigrams by the hash of their last two words, so even the most
frequent word's n-grams are distributed across all shards.

A token can be scored from a single shard because each node stores its smoothed log probability
*relative to the back-off estimate*, plus its own back-off weight, pre-applied for the next token.
A text's score is then simply the sum of the weights of its n-grams that are in the model.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph import files
from shelfgraph.llm import ngram_trie, shared_files
from shelfgraph.llm.arrays import (
    Groups,
    count_by_key,
    hash_rows,
    lengths_to_offsets,
    sort_order,
    is_run_start,
)
from shelfgraph.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    shuffle_and_apply,
    filter_by_kind,
    map_messages,
    build_messages,
    write_blocks,
)
from shelfgraph.llm.scratch import ScratchTable, write_table
from shelfgraph.llm.tasks import Batches
from shelfgraph.llm.words import Words

# Target bytes of training text per shard, and of text scored against a shard per task.
SHARD_TEXT_BYTES = 5 << 20

# Hot shards beyond this limit get the default reader count. This affects parallelism, not scores.
_MAX_BUSY_SHARDS = 10_000

# The boundary token marks the start and end of every text; its id is also its hash.
# Out-of-vocabulary words share one id.
_BOUNDARY, _UNSEEN, _FIRST_ID = range(3)

# Fixed-point scale. Log probabilities are shuffled as integers so their sums are order-independent.
_UNITS = 1 << 14

_WORD_FACTS = ("ids", "counts", "back_offs")
_SCORES = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trigram model stored in ``folder``, with its total and distinct training token counts."""

    folder: str
    n_shards: int
    n_tokens: int = 0
    n_distinct: int = 0
    bigram_discount: float = 0.0
    trigram_discount: float = 0.0
    # (shard id, fraction of all tokens) for each heavily skewed shard, sorted by shard id.
    busy_shards: Sequence[Sequence[float]] = ()

    @classmethod
    def train(cls, documents: DataFrame, folder: str) -> LanguageModel:
        """Train on each row's full ``text`` and save the model to a new folder.

        Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Words
        are identified by 63-bit hashes. Null text is treated as empty, and duplicate rows are
        counted each time.
        """
        spark = documents.sparkSession
        texts = documents.select("text")
        n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        model = cls(str(folder).rstrip("/"), 1 + n_bytes // SHARD_TEXT_BYTES)
        blocks = write_blocks(texts, model._tokenize)
        words = ScratchTable(
            shuffle_and_apply([filter_by_kind(blocks.rows, "words")], model._number)
        )
        blocks.release_part("words")
        codes_and_ids = [
            filter_by_kind(blocks.rows, "codes"),
            filter_by_kind(words.rows, "answer to words"),
        ]
        counts = ScratchTable(
            shuffle_and_apply(
                [shuffle_and_apply(codes_and_ids, model._send_trigrams)], _merge
            )
        )
        blocks.release()
        model = model._with_totals(words.rows.union(counts.rows))
        context_requests = map_messages(
            filter_by_kind(counts.rows, "trigrams"), model._send_contexts
        )
        vocabulary = filter_by_kind(words.rows, "vocabulary")
        context_totals = ScratchTable(
            shuffle_and_apply([vocabulary, context_requests], model._sum_contexts)
        )
        words.release()
        write_shard = partial(
            model._store, shared_files.qualify_path(spark, f"{model.folder}/tries")
        )
        write_table(
            shuffle_and_apply([counts.rows, context_totals.rows], write_shard),
            f"{model.folder}/shards",
        )
        files.write_text(spark, f"{model.folder}/model.json", json.dumps(asdict(model)))
        counts.release()
        context_totals.release()
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model saved by `train`, even if its folder has since been moved."""
        metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
        return cls(**metadata | {"folder": str(folder).rstrip("/")})

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the full ``text``. ``base_score`` is the unigram
        equivalent, using (count + 0.5) / (total + 0.5 * (distinct + 1)) for each token.

        Null or empty text is scored as just the end token. Rows are scored independently,
        regardless of id. Empty input produces empty output, and a model trained on no rows scores
        everything as 0. Other columns are ignored.
        """
        spark = documents.sparkSession
        shards = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{self.folder}/shards")
        tries = shared_files.qualify_path(spark, f"{self.folder}/tries")
        texts = documents.select(F.col("doc_id").cast("bigint"), "text")
        blocks = write_blocks(texts, self._tokenize)
        word_requests = filter_by_kind(blocks.rows, "words")
        word_stats = ScratchTable(
            shuffle_and_apply([shards, word_requests], partial(_look_up_words, tries))
        )
        blocks.release_part("words")
        codes_and_ids = [filter_by_kind(blocks.rows, "rows", "codes"), word_stats.rows]
        encoded = ScratchTable(
            shuffle_and_apply(codes_and_ids, self._encode), "kind"
        ).rows
        blocks.release()
        word_stats.release()
        salter = _QuerySalter(
            self.n_shards, self.busy_shards, blocks.totals["bytes"] / SHARD_TEXT_BYTES
        )
        readers = map_messages(shards, salter.copy_to_readers)
        queries = map_messages(
            filter_by_kind(encoded, "tokens"), partial(self._send_queries, salter)
        )
        weights = shuffle_and_apply([readers, queries], partial(_look_up_ngrams, tries))
        return shuffle_and_apply(
            [filter_by_kind(encoded, "rows"), weights], _sum_scores, _SCORES
        )

    def _shard_of(self, previous: np.ndarray, last: np.ndarray) -> np.ndarray:
        hashes = hash_rows(previous, last)
        # In NumPy, floor division by a scalar is several times faster than modulo.
        return hashes - hashes // self.n_shards * self.n_shards

    def _shard_of_word(self, ids: np.ndarray) -> np.ndarray:
        return np.maximum(ids - _FIRST_ID, 0) % self.n_shards

    def _unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_distinct + 1))

    def _tokenize(self, block_id: int, texts: pa.Array) -> Batches:
        """Tokenize a block and send its distinct words to their shards.

        Words are sent in sorted order so that responses arrive in the same order. Tokens stay with
        the block as ``codes``: indices into the distinct words. The boundary token sorts first.
        """
        words = Words.of(texts)
        distinct = Groups(np.append(words.hashes(), _BOUNDARY))
        codes = distinct.spread(np.arange(len(distinct)))[words.terminated(-1)[0]]
        shard_ids = (distinct.keys[0] >> 32) * self.n_shards >> 31
        yield build_messages(
            "words", block_id, shard_ids, [*distinct.keys, np.bincount(codes)]
        )
        yield build_messages("codes", block_id, np.full(len(codes), block_id), [codes])

    def _number(self, inbox: Inbox) -> Batches:
        """Count a shard's words and assign ids. Frequent words get smaller ids to save bits."""
        hashes, partial_counts = inbox.records("words", 2)
        words = Groups(hashes)
        counts = words.reduce(np.add, partial_counts)
        ids = np.empty_like(counts)
        first_id = _FIRST_ID + inbox.address
        ids[sort_order(counts.max() - counts)] = first_id + self.n_shards * np.arange(
            len(ids)
        )
        ids[words.keys[0] == _BOUNDARY] = _BOUNDARY
        yield inbox.answer("words", words.spread(ids))
        yield inbox.keep("vocabulary", words.keys[0], ids, counts)
        yield _totals(inbox, counts.sum(), len(counts), 0, 0, 0, 0, 0)

    def _send_trigrams(self, inbox: Inbox) -> Batches:
        """Count a block's trigrams and send the counts to their shards.

        Counting uses block-local word ranks, which stay small regardless of corpus size.
        """
        (ids,), (codes,) = inbox.records("answer to words", 1), inbox.records(
            "codes", 1
        )
        words = Groups(ids)
        ranks, counts = count_by_key(
            *_build_trie_paths(words.spread(np.arange(len(words))).take(codes))
        )
        paths = [words.keys[0].take(rank) for rank in ranks]
        yield inbox.send("trigrams", self._shard_of(*paths[:2]), *paths, counts)

    def _with_totals(self, kept: DataFrame) -> LanguageModel:
        """Sum shard totals, find hot shards and estimate discounts from n-grams seen once or twice."""
        sum_exprs = (F.coalesce(F.sum(F.col("plain")[i]), F.lit(0)) for i in range(6))
        totals = filter_by_kind(kept, "totals")
        n_tokens, n_distinct, *count_of_counts = totals.agg(*sum_exprs).first()
        bigram, trigram = (
            (n1 + 1) / (n1 + 2 * n2 + 2)
            for n1, n2 in (count_of_counts[:2], count_of_counts[2:])
        )
        model = replace(self, n_tokens=n_tokens, n_distinct=n_distinct)
        share = (F.col("plain")[6] / max(n_tokens, 1)).alias("share")
        skewed = totals.select("target", share).filter(
            F.col("share") > 2 / self.n_shards
        )
        hot_shards = sorted(
            map(list, skewed.orderBy(F.desc("share")).take(_MAX_BUSY_SHARDS))
        )
        return replace(
            model,
            bigram_discount=bigram,
            trigram_discount=trigram,
            busy_shards=hot_shards,
        )

    def _send_contexts(self, inbox: Inbox) -> Batches:
        """Send each context's local total and distinct successor counts to its owning shard."""
        shard = _NgramCounts(*inbox.records("trigrams", 4))
        words = shard.words()
        pairs = shard.pair_contexts()
        counts = np.append(shard.bigram_counts, np.zeros_like(shard.bigram_counts))
        successor_stats = (
            words.reduce(np.add, stat) for stat in (counts, np.sign(counts))
        )
        yield inbox.send(
            "word uses",
            self._shard_of_word(words.keys[0]),
            *words.keys,
            *successor_stats,
        )
        successor_stats = pairs.reduce(np.add, shard.trigram_counts), pairs.sizes
        yield inbox.send(
            "pair uses", self._shard_of(*pairs.keys), *pairs.keys, *successor_stats
        )

    def _sum_contexts(self, inbox: Inbox) -> Batches:
        hashes, ids, counts = inbox.records("vocabulary", 3)
        requested_ids, *successor_stats = inbox.records("word uses", 3)
        id_order = sort_order(ids)
        indices = id_order[np.searchsorted(ids[id_order], requested_ids)]
        totals, n_successors = (
            np.bincount(indices, stat, len(ids)).astype(np.int64)
            for stat in successor_stats
        )
        yield inbox.answer(
            "word uses", counts[indices], totals[indices], n_successors[indices]
        )
        back_off = _to_fixed_point(
            np.log10(self.bigram_discount * n_successors / totals)
        )
        yield inbox.keep("vocabulary", hashes, ids, counts, back_off)

        first, second, *successor_stats = inbox.records("pair uses", 4)
        pairs = Groups(first, second)
        totals, n_successors = (pairs.reduce(np.add, stat) for stat in successor_stats)
        yield inbox.answer(
            "pair uses", pairs.spread(totals), pairs.spread(totals - n_successors)
        )
        yield inbox.keep("own pairs", totals, totals - n_successors)

    def _store(self, tries: str, inbox: Inbox) -> Batches:
        """Smooth a shard's counts using the context totals and write its trie."""
        shard = _NgramCounts(*inbox.records("trigrams", 4))
        bigram_probs, bigram_weights = self._smooth_bigrams(shard, inbox)
        pairs = shard.pair_contexts()
        responses = inbox.answers("pair uses", self._shard_of(*pairs.keys), 2)
        totals, n_repeats = map(pairs.spread, responses)
        back_off_probs = (
            self.trigram_discount * (totals - n_repeats) * bigram_probs[shard.bigram_of]
        )
        trigram_weights = np.log10(
            1 + (shard.trigram_counts - self.trigram_discount) / back_off_probs
        )
        is_context_start = is_run_start(shard.previous)
        contexts = shard.previous[is_context_start]
        arrays = ngram_trie.build_levels(
            (np.zeros_like(contexts), contexts, np.zeros(len(contexts))),
            (np.cumsum(is_context_start) - 1, shard.last, bigram_weights),
            (shard.bigram_of, shard.earliest, trigram_weights),
        )
        for name, column in zip(
            ("hashes", *_WORD_FACTS), inbox.records("vocabulary", 4)
        ):
            arrays[name] = column.astype(
                np.min_scalar_type(-1 - np.abs(column).max(initial=0))
            )
        name = shared_files.unique_file_name(".arrow")
        ngram_trie.write_arrays(f"{tries}/{name}", arrays)
        yield inbox.keep_rows(pa.record_batch({"file": [name]}))

    def _smooth_bigrams(
        self, shard: _NgramCounts, inbox: Inbox
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the smoothed probability and trie weight of each bigram."""
        words, n = shard.words(), len(shard.last)
        responses = inbox.answers("word uses", self._shard_of_word(words.keys[0]), 3)
        counts, totals, n_successors = map(words.spread, responses)
        back_off_probs = (
            self.bigram_discount
            * n_successors[:n]
            / totals[:n]
            * self._unigram(counts[n:])
        )
        probs = (shard.bigram_counts - self.bigram_discount) / totals[
            :n
        ] + back_off_probs
        weights = np.log10(probs / back_off_probs)
        # This shard's trigram contexts are exactly its bigrams that do not end a text.
        totals, n_repeats = inbox.records("own pairs", 2)
        weights[shard.last != _BOUNDARY] += np.log10(
            self.trigram_discount * (1 - n_repeats / totals)
        )
        return probs, weights

    def _encode(self, inbox: Inbox) -> Batches:
        """Encode a block as word ids and sum the unigram contributions to each text's scores."""
        (codes,) = inbox.records("codes", 1)
        ids, counts, back_offs = inbox.records("answer to words", 3)
        starts = np.flatnonzero(np.roll(codes, 1) == _BOUNDARY)

        def sum_by_text(word_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(word_values[codes], starts)

        base_score = sum_by_text(np.log10(self._unigram(counts)))
        scores = {
            "doc_id": inbox.rows()["doc_id"],
            "n_tokens": np.diff(starts, append=len(codes)),
            "n_known": sum_by_text(np.sign(counts)),
            "base_score": base_score,
            "score": base_score + sum_by_text(back_offs) / _UNITS,
        }
        yield inbox.keep_rows(pa.record_batch(scores))
        yield inbox.keep("tokens", ids[codes])

    def _send_queries(self, salter: _QuerySalter, inbox: Inbox) -> Batches:
        """Send each text's distinct trigrams and their counts to the owning shards."""
        previous, last, earliest = _build_trie_paths(*inbox.records("tokens", 1))
        text_indices = np.cumsum(previous == _BOUNDARY) - 1
        in_vocab = np.flatnonzero((previous != _UNSEEN) & (last != _UNSEEN))
        queries = Groups(
            text_indices[in_vocab],
            previous[in_vocab],
            last[in_vocab],
            earliest[in_vocab],
        )
        readers = salter.readers_for(inbox.address, self._shard_of(*queries.keys[1:3]))
        yield inbox.send("queries", readers, *queries.keys, queries.sizes)


@dataclass(frozen=True)
class _QuerySalter:
    """Salts a shard's queries across enough readers of its file to keep each task small.

    A shard needs multiple readers when a frequent word pair causes skew, or when the input is
    larger than the corpus the model was sized for.
    """

    n_shards: int
    busy_shards: Sequence[Sequence[float]]
    shards_of_text: float

    def copy_to_readers(self, inbox: Inbox) -> Batches:
        for salt in range(self._counts(np.array([inbox.address]))[0]):
            yield inbox.send_rows(inbox.address + salt * self.n_shards, inbox.rows())

    def readers_for(self, block_id: int, shard_ids: np.ndarray) -> np.ndarray:
        all_shard_ids = np.arange(self.n_shards)
        salts = hash_rows(np.array([block_id])) % self._counts(all_shard_ids)
        return (all_shard_ids + salts * self.n_shards).take(shard_ids)

    def _counts(self, shard_ids: np.ndarray) -> np.ndarray:
        hot_ids, hot_shares = np.array([*self.busy_shards, (self.n_shards, 0)]).T
        indices = np.searchsorted(hot_ids, shard_ids)
        share = np.where(
            hot_ids[indices] == shard_ids, hot_shares[indices], 1 / self.n_shards
        )
        return 1 + (share * self.shards_of_text / 2).astype(np.int64)


def _build_trie_paths(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the trie path (w[i-1], w[i], w[i-2]) for each token w[i]."""
    previous = np.roll(tokens, 1)
    return (
        previous,
        tokens,
        np.where(previous == _BOUNDARY, _BOUNDARY, np.roll(tokens, 2)),
    )


class _NgramCounts:
    """A shard's n-gram counts, built from sorted, distinct `_build_trie_paths` paths and counts.

    Bigrams are (``previous``, ``last``). They use continuation counts (distinct preceding words),
    or raw counts at the start of a text. A trigram is ``earliest`` followed by the bigram at index
    ``bigram_of``.
    """

    def __init__(
        self,
        previous: np.ndarray,
        last: np.ndarray,
        earliest: np.ndarray,
        counts: np.ndarray,
    ):
        is_bigram_start = is_run_start(previous, last)
        is_trigram = previous != _BOUNDARY
        starts = np.flatnonzero(is_bigram_start)
        self.previous = previous.take(starts)
        self.last = last.take(starts)
        cumulative_counts = lengths_to_offsets(np.where(is_trigram, 1, counts))
        self.bigram_counts = np.diff(
            cumulative_counts.take(starts), append=cumulative_counts[-1]
        )
        self.bigram_of = (np.cumsum(is_bigram_start) - 1)[is_trigram]
        self.earliest = earliest[is_trigram]
        self.trigram_counts = counts[is_trigram]

    def words(self) -> Groups:
        """Group the concatenation of all bigrams' first words and last words by word id."""
        return Groups(np.append(self.previous, self.last))

    def pair_contexts(self) -> Groups:
        """Group trigrams by context (their first two words)."""
        return Groups(self.earliest, self.previous[self.bigram_of])


def _to_fixed_point(log_probabilities: np.ndarray) -> np.ndarray:
    return np.rint(log_probabilities * _UNITS).astype(np.int64)


def _totals(inbox: Inbox, *values: int) -> pa.RecordBatch:
    """Build a shard's totals message.

    The values are the token count, the distinct word count, the numbers of bigrams and trigrams
    seen once and twice, and the total n-gram count. A single-record message is stored in the
    ``plain`` column, so Spark can sum it directly.
    """
    return inbox.keep("totals", *np.array(values)[:, None])


def _merge(inbox: Inbox) -> Batches:
    *paths, partial_counts = inbox.records("trigrams", 4)
    trigrams = Groups(*paths)
    counts = trigrams.reduce(np.add, partial_counts)
    yield inbox.keep("trigrams", *trigrams.keys, counts)
    shard = _NgramCounts(*trigrams.keys, counts)
    counts_by_order = shard.bigram_counts, shard.trigram_counts
    count_of_counts = (
        (ngram_counts == k).sum() for ngram_counts in counts_by_order for k in (1, 2)
    )
    yield _totals(inbox, 0, 0, *count_of_counts, counts.sum())


def _load_shard_arrays(tries: str, inbox: Inbox) -> dict[str, np.ndarray] | None:
    """Memory-map this inbox's shard file, or return None if training left the shard empty."""
    return (
        ngram_trie.mmap_arrays(f"{tries}/{inbox.rows()['file'][0]}")
        if inbox.has_rows()
        else None
    )


def _look_up_words(tries: str, inbox: Inbox) -> Batches:
    hashes, _ = inbox.records("words", 2)
    word_stats = np.repeat([[_UNSEEN], [0], [0]], len(hashes), axis=1)
    if shard := _load_shard_arrays(tries, inbox):
        indices = np.searchsorted(shard["hashes"], hashes)
        in_vocab = np.flatnonzero(np.append(shard["hashes"], -1)[indices] == hashes)
        word_stats[:, in_vocab] = [
            shard[name][indices[in_vocab]] for name in _WORD_FACTS
        ]
    yield inbox.answer("words", *word_stats)


def _look_up_ngrams(tries: str, inbox: Inbox) -> Batches:
    text_indices, *paths, counts = inbox.records("queries", 5)
    shard = _load_shard_arrays(tries, inbox)
    weights = counts * _to_fixed_point(
        ngram_trie.sum_path_weights(shard, paths) if shard else np.zeros(1)
    )
    block_ids = inbox.sources("queries")
    starts = np.flatnonzero(is_run_start(block_ids, text_indices))
    yield inbox.send(
        "weights",
        block_ids[starts],
        text_indices[starts],
        np.add.reduceat(weights, starts),
    )


def _sum_scores(inbox: Inbox) -> Batches:
    rows = inbox.rows()
    ngram_scores = np.bincount(*inbox.records("weights", 2), len(rows)) / _UNITS
    yield rows.drop_columns("score").append_column(
        "score", rows["score"].to_numpy() + ngram_scores
    )
