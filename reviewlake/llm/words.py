"""Vectorized 64-bit hashing of the words and word n-grams in a batch of texts.

A word is a run of letters, digits and marks, compared case-insensitively. Each Chinese or
Japanese character is treated as a separate word, as those scripts do not use spaces.
"""

from __future__ import annotations

import unicodedata

import numpy as np

from reviewlake.llm.arrays import lengths_to_offsets, concat_ranges

_HASH_BASE = 0x9E3779B97F4A7C15
_OUTSIDE, _INSIDE, _ALONE = 0, 1, 2


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def hash_in_order(arrays) -> np.ndarray:
    """Combine equal-length arrays element-wise into order-sensitive hashes."""
    acc = 0
    for values in arrays:
        acc = acc * _HASH_BASE + values
    return mix64(acc)


def _kind(char: str) -> int:
    if unicodedata.category(char)[0] not in "LNM":
        return _OUTSIDE
    is_kana_or_ideograph = 0x3040 <= ord(char) <= 0x9FFF or ord(char) >= 0x20000
    return _ALONE if is_kana_or_ideograph else _INSIDE


class TokenizedTexts:
    """A batch of texts split into words. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: list[str]):
        joined = "\n".join(["", *texts, ""])
        codepoints = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        alphabet = np.flatnonzero(np.bincount(codepoints))
        chars = [chr(codepoint) for codepoint in alphabet.tolist()]
        char_classes, char_hashes = (
            np.zeros(alphabet[-1] + 1, dtype) for dtype in (np.uint8, np.uint64)
        )
        char_classes[alphabet] = [_kind(char) for char in chars]
        char_hashes[alphabet] = mix64(
            np.array([ord(char.casefold()[0]) for char in chars], np.uint64)
        )

        char_classes = char_classes.take(codepoints)
        is_boundary = char_classes[:-1] & char_classes[1:] != _INSIDE
        self._starts = np.flatnonzero(is_boundary & (char_classes[1:] != _OUTSIDE)) + 1
        self._ends = np.flatnonzero(is_boundary & (char_classes[:-1] != _OUTSIDE)) + 1
        self._origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = self._starts.searchsorted(self._origins)

        # A span's polynomial hash is the difference of two prefix sums, shifted to position 0.
        powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(codepoints)))
        self._sums = char_hashes.take(codepoints)
        self._sums *= powers
        np.cumsum(self._sums, out=self._sums)
        self._to_place_0 = powers[::-1][self._starts] * pow(
            _HASH_BASE, -len(codepoints), 2**64
        )

    def hashes(self, prefix_len: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_len`` characters."""
        ends = (
            self._ends
            if prefix_len is None
            else np.minimum(self._ends, self._starts + prefix_len)
        )
        return mix64(
            (self._sums[ends - 1] - self._sums[self._starts - 1]) * self._to_place_0
        )

    def spans(self, word_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of the given words within their texts."""
        text_starts = self._origins[self.bounds.searchsorted(word_idx, "right") - 1]
        return self._starts[word_idx] - text_starts, self._ends[word_idx] - text_starts


def ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``size``-word n-gram hashes and per-text offsets.

    A non-empty text with fewer than ``size`` words yields a single n-gram.
    """
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(lengths + size)
    padded = np.zeros(starts[-1] + size, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes
    hashes = hash_in_order(padded[shift : shift - size] for shift in range(size))
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    return hashes[concat_ranges(starts[:-1], counts)], lengths_to_offsets(counts)
