"""Simple-8b word-aligned integer encoding (Anh and Moffat, 2010), in independent blocks.

The top four bits of each 64-bit word select the count and bit width of the values in its 60-bit
payload. Values that do not fit, including negatives, are stored in a separate escape array and
replaced by an all-ones payload. Words never cross block boundaries, so each block can be decoded
from its word and escape offsets alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reviewlake.llm.arrays import lengths_to_offsets

BLOCK_SIZE = 512

# Values per word and bits per value for each of the 16 selectors.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_PAYLOAD_BITS = 60
_ESCAPE = np.uint64(2**_PAYLOAD_BITS - 1)


class EncodedBlocks(NamedTuple):
    """Encoded values. Both offset arrays have one entry per block plus a final end offset."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def _bit_shifts(selector: int) -> np.ndarray:
    return (np.arange(COUNTS[selector]) * WIDTHS[selector]).astype(np.uint64)[:, None]


def _value_indices(selector: int, starts: np.ndarray) -> np.ndarray:
    return np.arange(COUNTS[selector])[:, None] + starts


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values starting at each position."""
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    remaining_in_block = np.resize(
        np.arange(BLOCK_SIZE, 0, -1, dtype=np.int16), len(values)
    )
    rolling_max = np.minimum(values, 2**30).astype(np.int32)
    window = 1
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        rolling_max = np.maximum(
            rolling_max[: window - count], rolling_max[count - window :]
        )
        window = count
        fits = (rolling_max < 2**width) & (
            remaining_in_block[: len(rolling_max)] >= count
        )
        if not fits.any():
            break
        # Values that fit a selector also fit all sparser ones, so each fit moves one step denser.
        selectors[: len(fits)] -= fits
    return selectors


def encode(values: np.ndarray) -> EncodedBlocks:
    """Pack integers greedily, one word at a time, vectorized across blocks."""
    raw = values.astype(np.int64).view(np.uint64)
    escape_idx = np.flatnonzero(raw >= _ESCAPE)
    clipped = np.minimum(raw, _ESCAPE)
    best_selectors = _densest_selectors(clipped)

    block_offsets = np.append(np.arange(0, len(raw), BLOCK_SIZE), len(raw))
    is_word_start = np.zeros(len(raw), bool)
    cursors = block_offsets[:-1]
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[best_selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_SIZE > 0) & (cursors < len(raw))]

    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        bit_fields = clipped[_value_indices(selector, starts[word_idx])] << _bit_shifts(
            selector
        )
        words[word_idx] |= np.bitwise_or.reduce(bit_fields)
    return EncodedBlocks(
        words,
        raw[escape_idx],
        starts.searchsorted(block_offsets),
        escape_idx.searchsorted(block_offsets),
    )


def decode(
    encoded: EncodedBlocks, first_block: int = 0, end_block: int = -1
) -> np.ndarray:
    """Decode blocks in ``[first_block, end_block)`` (all by default), one selector at a time."""
    word_slice = slice(*encoded.word_offsets[[first_block, end_block]])
    escape_slice = slice(*encoded.escape_offsets[[first_block, end_block]])
    words = encoded.words[word_slice].view(np.uint64)
    selectors = (words >> _PAYLOAD_BITS).astype(np.intp)
    starts = lengths_to_offsets(COUNTS[selectors])
    values = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        mask = 2 ** int(WIDTHS[selector]) - 1
        values[_value_indices(selector, starts[word_idx])] = (
            words[word_idx] >> _bit_shifts(selector) & mask
        )
    values[values == _ESCAPE] = encoded.escapes[escape_slice].view(np.uint64)
    return values.view(np.int64)
