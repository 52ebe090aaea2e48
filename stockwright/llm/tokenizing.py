"""Tokenize texts inside Spark tasks, encoding each distinct word only once where possible."""

from __future__ import annotations

from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from stockwright.llm import text_arrays as arrays

_IDS = pa.list_(pa.uint32())
_JOINED_WORDS = 512
_CACHE_SLOTS = 1 << 22
_PROBE_TEXT = " It's one,  two\tand\r\n\n3.5 naïve WORDS. "


class TextEncoder:
    """Tokenizer wrapper with a bounded per-word cache of token ids.

    Many tokenizers discard whitespace and encode each word independently, so a text's ids are the
    concatenation of its words' ids. A probe text checks whether this tokenizer does. If not, each
    text is encoded in full without the cache.

    Words are cached by 64-bit hash and evicted when another word maps to the same slot. The whole
    cache is cleared once it holds more than ``max_ids`` token ids.
    """

    def __init__(self, definition: str, max_ids: int = 16_000_000) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._max_ids = max_ids
        self._forget()
        ids_per_word = [self._encoding(word).ids for word in _PROBE_TEXT.split()]
        self._by_word = self._encoding(_PROBE_TEXT).ids == sum(ids_per_word, [])

    def _encoding(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _forget(self) -> None:
        self._hashes, self._numbers = np.zeros(_CACHE_SLOTS, np.uint64), np.zeros(
            _CACHE_SLOTS, np.int32
        )
        self._ids, self._offsets = array("I"), array("i", [0])

    def _learn(self, words: pa.Array) -> None:
        """Cache the token ids of each word. Encoding space-joined batches halves the run time."""
        for start in range(0, len(words), _JOINED_WORDS):
            batch = words[start : start + _JOINED_WORDS].to_pylist()
            encoding = self._encoding(" ".join(batch))
            word_ends = np.cumsum([len(word) + 1 for word in batch])
            ends = np.searchsorted(
                [token_start for token_start, _ in encoding.offsets], word_ends
            )
            self._offsets.fromlist((len(self._ids) + ends).tolist())
            self._ids.fromlist(encoding.ids)

    def _number(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache entry index of each word, encoding and caching any misses."""
        if len(self._ids) > self._max_ids:
            self._forget()
        hashes = arrays.word_hashes(distinct_words)
        slots = hashes % _CACHE_SLOTS
        entry_idx = self._numbers[slots]
        misses = np.flatnonzero(self._hashes[slots] != hashes)
        entry_idx[misses] = len(self._offsets) - 1 + np.arange(len(misses))
        self._learn(distinct_words.take(misses))
        self._hashes[slots[misses]], self._numbers[slots[misses]] = (
            hashes[misses],
            entry_idx[misses],
        )
        return entry_idx

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and offsets for non-null ``texts``, without special tokens."""
        if self._by_word:
            words, offsets = arrays.split_words(texts)
            words = words.dictionary_encode()
            entry_idx = self._number(words.dictionary)[words.indices.to_numpy()]
            cached_ids = pa.ListArray.from_arrays(
                np.asarray(self._offsets), np.asarray(self._ids)
            )
            ids = cached_ids.take(entry_idx)
        else:
            ids = pa.array(
                [self._encoding(text).ids for text in texts.to_pylist()], _IDS
            )
            offsets = np.arange(len(texts) + 1)
        pa.default_memory_pool().release_unused()
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[offsets]


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer file at ``path``. Its size is bounded by the vocabulary."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def get_worker_encoder(tokenizer: Broadcast) -> TextEncoder:
    """Return this worker process's encoder, cached on the broadcast for reuse across tasks."""
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = TextEncoder(tokenizer.value["definition"])
    return tokenizer.value["encoder"]
