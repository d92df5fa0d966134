"""Shared tokenization helpers: vocabulary loading, a word cache and token id columns."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa

from reviewlake.llm.arrays import from_binary, to_binary, to_lists

# Larger chunks contain more repeated words, and tokenization needs little memory per byte.
TOKENIZER_CHUNK_BYTES = 2 * 2**20


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file to ship with tasks; relative paths resolve under ``TOKENIZER_DIR``."""
    return (Path(os.environ.get("TOKENIZER_DIR", "")) / path).read_bytes()


class WordCache:
    """Memoizes a single expensive batch function, calling it only on uncached words.

    Above ``capacity`` words the newest half is evicted, as common words tend to appear early. Long
    words are not cached. Neither policy affects the results.
    """

    longest_kept = 64

    def __init__(self, kind: pa.DataType, capacity: int = 600_000):
        self._kind, self._capacity = kind, capacity
        self._known: dict[str, object] = {}

    def map(
        self, compute: Callable[[list[str]], Iterable], words: pa.Array
    ) -> pa.Array:
        cache = self._known
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        values = list(map(cache.get, unique_words))
        misses = [i for i, value in enumerate(values) if value is None]
        computed = compute([unique_words[i] for i in misses]) if misses else []
        for i, value in zip(misses, computed, strict=True):
            values[i] = value
            if len(unique_words[i]) <= self.longest_kept:
                cache[unique_words[i]] = value
        if len(cache) > self._capacity:
            while len(cache) > self._capacity // 2:
                cache.popitem()
        return pa.array(values, self._kind).take(encoded.indices)


def split_texts(
    texts: pa.Array, split_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts between bytes ``a`` and ``b`` wherever ``split_table[a, b]`` is true.

    Return the pieces and each text's offsets into them.
    """
    data, offsets = from_binary(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = split_table.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def concat_token_ids(
    packed_words: pa.Array, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate per-word 32-bit token ids, returning the flat ids and per-text offsets."""
    data, byte_offsets = from_binary(packed_words)
    return data.view(np.int32), byte_offsets[word_offsets] // 4


def ids_field(packed: bool) -> str:
    """Return the ``token_ids`` DDL: an array, or little-endian uint32 binary if ``packed``."""
    return "token_ids binary" if packed else "token_ids array<int>"


def ids_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Build the Arrow column of token ids that matches ``ids_field``."""
    return (
        to_binary(ids.astype("<u4"), offsets)
        if packed
        else to_lists(ids.astype("i4"), offsets)
    )
