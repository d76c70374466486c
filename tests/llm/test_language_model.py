"""Test the sharded language model against a dictionary-based Kneser-Ney reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from shelfgraph.llm import elias_fano, ngram_trie
from shelfgraph.llm.language_model import LanguageModel
from tests.llm.corpus import make_edge_case_documents, table, with_conflicting_columns
from tests.support.compare import assert_same_rows, to_sorted_tuples

END_TOKEN = None


def extract_trigrams(text):
    tokens = [END_TOKEN, END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceNgramOrder:
    def __init__(self, counts):
        self.counts = counts
        self.mass = Counter()
        self.kinds = Counter()
        for ngram, count in counts.items():
            self.mass[ngram[:-1]] += count
            self.kinds[ngram[:-1]] += 1
        count_of_counts = Counter(counts.values())
        self.discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )

    def probability(self, ngram, lower_order_prob):
        if not (context_count := self.mass[ngram[:-1]]):
            return lower_order_prob
        discounted_count = max(self.counts[ngram] - self.discount, 0)
        return (
            discounted_count + self.discount * self.kinds[ngram[:-1]] * lower_order_prob
        ) / context_count


class ReferenceModel:
    def __init__(self, texts):
        trigram_counts = Counter(
            trigram for text in texts for trigram in extract_trigrams(text)
        )
        self.words, bigram_counts = Counter(), Counter()
        for (_, previous, word), count in trigram_counts.items():
            self.words[word] += count
            bigram_counts[previous, word] += count if previous is END_TOKEN else 1
        self.total = self.words.total() + 0.5 * (len(self.words) + 1)
        self.bigrams = ReferenceNgramOrder(bigram_counts)
        self.trigrams = ReferenceNgramOrder(
            Counter({g: n for g, n in trigram_counts.items() if g[1] is not END_TOKEN})
        )

    def unigram(self, word):
        return (self.words[word] + 0.5) / self.total

    def probability(self, trigram):
        bigram_prob = self.bigrams.probability(trigram[1:], self.unigram(trigram[2]))
        return self.trigrams.probability(trigram, bigram_prob)

    def scores(self, text):
        trigrams = extract_trigrams(text)
        return (
            len(trigrams),
            sum(trigram[2] in self.words for trigram in trigrams),
            sum(math.log10(self.unigram(trigram[2])) for trigram in trigrams),
            sum(math.log10(self.probability(trigram)) for trigram in trigrams),
        )


@pytest.mark.parametrize("top", [1, 50, 10**6, 2**60])
def test_elias_fano_indexing_and_search_match_sorted_array(top):
    rng = np.random.default_rng(0)
    values = np.sort(rng.integers(0, top, 500))
    encoded = elias_fano.encode(values)
    sequence = elias_fano.EliasFano(encoded)
    assert (sequence[np.arange(len(sequence))] == values).all()
    assert 8 * len(encoded) < 500 * (3 + max(math.log2(top / 500), 0))
    queries = np.concatenate([values, values + 1, rng.integers(0, 2 * top, 200)])
    start, end = np.sort(rng.integers(0, 501, (2, len(queries))), axis=0)
    expected = np.clip(np.searchsorted(values, queries), start, end)
    assert (sequence.successor(queries, start, end) == expected).all()


def test_memory_mapped_trie_sums_weights_of_matched_nodes(tmp_path):
    levels = [
        ([0, 0, 0], [0, 4, 9], [1.0, 2.0, 3.0]),
        ([0, 0, 2], [0, 7, 0], [10.0, 20.0, 30.0]),
    ]
    uri = (tmp_path / "trie.arrow").as_uri()
    ngram_trie.write_arrays(
        uri, ngram_trie.build_levels(*(map(np.array, level) for level in levels))
    )
    arrays = ngram_trie.mmap_arrays(uri)
    assert not any(array.flags.owndata for array in arrays.values())
    paths = np.array(
        [[0, 0], [0, 7], [0, 8], [4, 0], [9, 0], [9, 7], [5, 0], [99, 7]]
    ).T
    assert ngram_trie.sum_path_weights(arrays, paths).tolist() == [
        11,
        21,
        1,
        2,
        33,
        3,
        0,
        0,
    ]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel(["a b c a b d", "a b c", "", "b b"])
    for context in [
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, b"a"),
        (b"a", b"b"),
        (b"d", b"b"),
        (b"x", b"y"),
    ]:
        total = sum(
            model.probability((*context, word)) for word in [*model.words, b"unseen"]
        )
        assert total == pytest.approx(1)


def test_scores_match_reference_within_quantisation_error(spark, many_blocks, tmp_path):
    train_rows = [*make_edge_case_documents(), (77, "of " * 12_000)]
    rows = train_rows + make_edge_case_documents(1) + make_edge_case_documents(2)
    documents = with_conflicting_columns(table(spark, train_rows), "kind")
    trained = LanguageModel.train(documents, tmp_path / "a model")
    model = LanguageModel.load(spark, trained.folder)
    reference = ReferenceModel(t for _, t in train_rows)
    assert model == trained and model.n_shards > 5 and model.busy_shards
    assert (model.n_tokens, model.n_distinct) == (
        reference.words.total(),
        len(reference.words),
    )

    scores = to_sorted_tuples(
        model.score(with_conflicting_columns(table(spark, rows), "score", "target"))
    )
    expected = to_sorted_tuples(
        (doc_id, *reference.scores(text)) for doc_id, text in rows
    )
    assert_same_rows([row[:-1] for row in scores], [row[:-1] for row in expected])
    for row, expected_row in zip(scores, expected):
        assert row[-1] == pytest.approx(expected_row[-1], abs=0.02 + 0.002 * row[1])


def test_learned_word_order_generalises_to_held_out_text(spark, tmp_path):
    rng = random.Random(0)
    walks = [np.cumsum(rng.choices([1, 2], k=40)) % 30 for _ in range(220)]
    rows = [(n, " ".join(map(str, walk))) for n, walk in enumerate(walks)]
    model = LanguageModel.train(table(spark, rows[:200]), tmp_path / "model")
    held_out_scores = model.score(table(spark, rows[200:])).collect()
    assert all(row.score > row.base_score / 2 for row in held_out_scores)


def test_empty_input(spark, tmp_path):
    model = LanguageModel.train(table(spark, []), tmp_path / "model")
    assert_same_rows(model.score(table(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)])
    assert model.score(table(spark, [])).isEmpty()
