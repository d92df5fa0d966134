"""Local alignment (Smith and Waterman, 1981), vectorized across pairs of word sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reviewlake.llm.arrays import concat_ranges, offsets_to_row_indices

MATCH, MISMATCH, GAP = 2, -1, -1

# Number of low bits in each cell that store the alignment's start index. The rest store its score.
_START_BITS = 12


class Alignments(NamedTuple):
    """The best score for each pair and the corresponding word span ``first:end`` in the passage."""

    score: np.ndarray
    first: np.ndarray
    end: np.ndarray


def _pad_to_matrix(
    words: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    lengths = np.diff(offsets)
    matrix = np.full((lengths.max(), len(lengths)), fill_value, words.dtype)
    matrix[
        concat_ranges(np.zeros_like(lengths), lengths), offsets_to_row_indices(offsets)
    ] = words
    return matrix


def align(
    items: tuple[np.ndarray, np.ndarray], passages: tuple[np.ndarray, np.ndarray]
) -> Alignments:
    """Align item ``i`` with passage ``i``.

    Each input is a ``(words, offsets)`` tuple. Word ids -1 and -2 are reserved for padding.
    """
    item_words = _pad_to_matrix(*items, -1)
    passage_words = _pad_to_matrix(*passages, -2)
    if len(passage_words) >= 2**_START_BITS:
        raise ValueError(f"a passage must have fewer than {2**_START_BITS} words")
    match, mismatch, gap = (
        np.int32(score << _START_BITS) for score in (MATCH, MISMATCH, GAP)
    )
    initial_cells = np.arange(len(passage_words) + 1, dtype=np.int32)[:, None]
    row = np.tile(initial_cells, passage_words.shape[1])
    best = row.copy()
    gap_penalties = initial_cells * gap
    for word in item_words:
        diagonal = row[:-1] + np.where(passage_words == word, match, mismatch)
        np.maximum(diagonal, row[1:] + gap, out=row[1:])
        np.maximum(row, initial_cells, out=row)
        # A running maximum handles gaps of any length along the passage in one pass.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = (best >> _START_BITS).argmax(0)
    best_cells = best[end, np.arange(len(end))]
    return Alignments(best_cells >> _START_BITS, best_cells & 2**_START_BITS - 1, end)
