"""Encode text columns as token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from shelfgraph.llm.arrays import lengths_to_offsets, concat_ranges
from shelfgraph.llm.words import Words

# An encoder clears its word cache once it exceeds this many bytes.
_MEMO_BYTES = 48 << 20

_WORDS_PER_CALL = 512

# Treat a period or comma after a letter as a separate word, to reduce the number of distinct words.
_STOP_AFTER_LETTER = "([A-Za-z])([.,])", r"\1 \2"

# Probes to detect whether a tokenizer encodes words independently and only lowercases plain words.
_PROBE = " It's  a\ttest,\r\n\n42 of\x0bthem etc.,e.g. \x0c. "
_PLAIN_PROBE = "A the WORDS camelCase zqxjkvw"


class TokenEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    If the tokenizer drops whitespace and splits letters from punctuation, texts can be encoded word
    by word. Each distinct word is then encoded once and cached, which saves most of the work.
    *Plain* words (ASCII letters only) go directly to the model if preprocessing only lowercases them.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = Tokenizer(self._tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE, *added_tokens])
        words = re.sub(*_STOP_AFTER_LETTER, probe).split()
        per_word_ids = [
            id_ for word in words for id_ in _encode_text(self._tokenizer, word)
        ]
        self._goes_by_word = per_word_ids == _encode_text(self._tokenizer, probe)
        plain_probe = " ".join([_PLAIN_PROBE, *filter(str.isalpha, added_tokens)])
        self._only_lowers = _encode_text(
            self._model, plain_probe.lower()
        ) == _encode_text(self._tokenizer, plain_probe)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. Null texts are treated as empty."""
        if not self._goes_by_word:
            per_text_ids = [
                np.uint32(_encode_text(self._tokenizer, text or ""))
                for text in texts.to_pylist()
            ]
            return np.concatenate(per_text_ids), lengths_to_offsets(
                [len(ids) for ids in per_text_ids]
            )
        words = Words.of(
            pc.replace_substring_regex(texts, *_STOP_AFTER_LETTER), fold_case=False
        )
        cache_indices = self._entries(words.distinct)
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[words.codes]
        return (
            self._ids[concat_ranges(starts[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding any cache misses."""
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        texts = words.cast(pa.string())
        is_plain = (
            pc.ascii_is_alpha(texts).to_numpy(zero_copy_only=False) & self._only_lowers
        )
        for is_miss, inputs, tokenizer, separator in (
            ((cache_indices < 0) & is_plain, pc.ascii_lower(texts), self._model, "0"),
            ((cache_indices < 0) & ~is_plain, texts, self._tokenizer, "\a"),
        ):
            cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
            new_words = inputs.filter(is_miss).to_numpy(zero_copy_only=False).tolist()
            ids, lengths = zip(*_encode_words(tokenizer, separator, new_words))
            self._words = pa.concat_arrays([self._words, words.filter(is_miss)])
            self._ids = np.concatenate([self._ids, *ids])
            self._offsets = lengths_to_offsets(
                np.concatenate([np.diff(self._offsets), *lengths])
            )
        return cache_indices


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_words(
    tokenizer: Tokenizer, separator: str, words: list[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Encode batches of words joined by ``separator``, yielding token ids and per-word counts.

    Batches are halved recursively until they are small enough and no word has the separator's id.
    """
    if len(words) < 2:
        ids = np.array(_encode_text(tokenizer, "".join(words)), np.uint32)
        yield ids, np.full(len(words), len(ids))
        return
    if (
        len(words) <= _WORDS_PER_CALL
        and len(sep_ids := _encode_text(tokenizer, separator)) == 1
    ):
        ids = np.array(_encode_text(tokenizer, f" {separator} ".join(words)), np.uint32)
        sep_indices = np.flatnonzero(ids == sep_ids[0])
        if len(sep_indices) == len(words) - 1:
            yield np.delete(ids, sep_indices), np.diff(
                sep_indices, prepend=-1, append=len(ids)
            ) - 1
            return
    yield from _encode_words(tokenizer, separator, words[: len(words) // 2])
    yield from _encode_words(tokenizer, separator, words[len(words) // 2 :])
