"""Order MinHash sketches (Marçais et al., 2019) and banded alignment to verify candidate pairs.

Each text is represented as a shingle sequence. Similarity is the fraction of matching columns in
the optimal alignment of two sequences: ``matches / (length_a + length_b - matches)``. This equals
Jaccard similarity when the shared shingles appear in the same order; reordering lowers it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reviewlake.llm.arrays import (
    lengths_to_offsets,
    positions_within_runs,
    offsets_to_row_indices,
)
from reviewlake.llm.words import TokenizedTexts, hash_in_order, mix64, ngrams

_LOW_HALF = np.uint64(2**32 - 1)
_ALL_BITS = np.uint64(2**64 - 1)
_CELLS_PER_BATCH = 2**20


def label_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Give each occurrence of a shingle within a text a distinct hash."""
    keys = shingles + offsets_to_row_indices(offsets).view(np.uint64)
    sorted_keys = np.sort(keys)
    # Repeats are rare, so only number the shingles whose hash slot contains a repeated key.
    is_repeated = np.zeros(2**18, bool)
    is_repeated[sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 46] = True
    positions = np.flatnonzero(is_repeated[(keys >> 46).view(np.int64)])
    positions = positions[np.argsort(keys[positions], kind="stable")]
    labelled = shingles.copy()
    labelled[positions] ^= mix64(
        positions_within_runs(keys[positions]).view(np.uint64) * shingles[positions]
    )
    return labelled


@dataclass(frozen=True)
class OrderMinHash:
    """Builds ``sketches`` sketches per text, each the ``picks`` lowest-hash shingles in text order.

    Two texts with similarity ``s`` collide on a sketch with probability about ``s ** picks``. With
    the defaults, the false negative rate at similarity 0.8 is below one in a million.
    """

    shingle_words: int = 5
    picks: int = 3
    sketches: int = 20

    def shingles(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened shingle hashes and per-text offsets."""
        words = TokenizedTexts(texts)
        return ngrams(words.hashes(), words.bounds, self.shingle_words)

    def buckets(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sketch hashes and per-text offsets. Texts without shingles have no sketches."""
        labelled = label_occurrences(shingles, offsets)
        lengths = np.diff(offsets)
        starts = offsets[:-1][lengths > 0]
        num_shingles = len(shingles)
        positions = np.arange(num_shingles, dtype=np.uint64)
        padded = np.append(shingles, np.uint64(0))
        buckets = np.empty((len(starts), self.sketches), np.uint64)
        hashes = np.full(num_shingles + 1, _ALL_BITS)
        for sketch_idx, multiplier in enumerate(
            mix64(np.arange(1, self.sketches + 1, dtype=np.uint64)) | 1
        ):
            # Pack the position into the low 32 bits so that the minimum also gives the argmin.
            np.multiply(labelled, multiplier, out=hashes[:-1])
            hashes[:-1] &= ~_LOW_HALF
            hashes[:-1] |= positions
            selected = np.empty((self.picks, len(starts)), np.int64)
            for min_positions in selected:
                min_positions[:] = np.minimum(
                    np.minimum.reduceat(hashes, starts) & _LOW_HALF, num_shingles
                )
                hashes[min_positions] = _ALL_BITS
            buckets[:, sketch_idx] = (
                hash_in_order(padded[np.sort(selected, axis=0)]) + multiplier
            )
        return buckets.ravel().view(np.int64), lengths_to_offsets(
            (lengths > 0) * self.sketches
        )


def build_parity_bitmaps(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit words and offsets of per-text bitmaps in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of unmatched shingles
    (Sandes et al., 2020). Sizes are powers of two, with at least two bits per shingle.
    """
    widths = 2 ** np.ceil(np.log2(np.maximum(np.diff(offsets) / 32, 4))).astype(
        np.int64
    )
    word_offsets = lengths_to_offsets(widths)
    text_ids = offsets_to_row_indices(offsets)
    bit_positions = (
        label_occurrences(shingles, offsets).view(np.int64) & 64 * widths[text_ids] - 1
    )
    flip_counts = np.bincount(
        64 * word_offsets[text_ids] + bit_positions, minlength=64 * word_offsets[-1]
    )
    return np.packbits(flip_counts & 1).view(np.int64), word_offsets


def similarity_upper_bounds(
    lengths: np.ndarray,
    bitmaps: np.ndarray,
    offsets: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the similarity of each pair of texts indexed by ``a`` and ``b``."""
    widths = np.diff(offsets)
    min_widths = np.minimum(widths[a], widths[b])
    unmatched = np.abs(lengths[a] - lengths[b])
    for width in np.flatnonzero(np.bincount(min_widths)).tolist():
        # XOR-folding a wider bitmap gives the same result as building it at this width.
        is_wide = widths >= width
        segments = (
            bitmaps[np.repeat(is_wide, widths)].view(np.uint64).reshape(-1, width)
        )
        folded = np.bitwise_xor.reduceat(
            segments, lengths_to_offsets(widths[is_wide] // width)[:-1]
        )
        row_idx = np.cumsum(is_wide) - 1
        pair_idx = np.flatnonzero(min_widths == width)
        for batch in np.array_split(
            pair_idx, 1 + len(pair_idx) * width // _CELLS_PER_BATCH
        ):
            differing_bits = np.bitwise_count(
                folded[row_idx[a[batch]]] ^ folded[row_idx[b[batch]]]
            )
            unmatched[batch] = np.maximum(
                unmatched[batch], differing_bits.sum(1, np.int64)
            )
    total = lengths[a] + lengths[b]
    return (total - unmatched) / (total + unmatched)


def count_banded_matches(shorter: np.ndarray, longer: np.ndarray, radius: int) -> int:
    """Return the maximum match count of an alignment within ``radius`` of the main diagonals.

    Bit-parallel: each row of the band is one integer, computed with one addition (Hyyrö, 2004).
    """
    width = len(longer) - len(shorter) + 2 * radius + 1
    # Shingles are non-negative here, so the padding never matches.
    band = sliding_window_view(np.pad(longer, radius, constant_values=-1), width)
    state = 2**width - 1
    high_bit = 2 ** (width - 1)
    matches = 0
    batch_size = max(1, _CELLS_PER_BATCH // width)
    row_bytes = -(-width // 8)
    for batch_start in range(0, len(shorter), batch_size):
        rows = slice(batch_start, batch_start + batch_size)
        match_masks = np.packbits(
            band[rows] == shorter[rows, None], axis=1, bitorder="little"
        ).tobytes()
        for start in range(0, len(match_masks), row_bytes):
            match_bits = state & int.from_bytes(
                match_masks[start : start + row_bytes], "little"
            )
            sum_with_carry = state + match_bits
            matches += sum_with_carry >> width
            state = (sum_with_carry | state - match_bits) >> 1 | high_bit
    return matches


def are_similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Check exactly whether two non-empty, non-negative sequences meet the similarity threshold.

    Most duplicates align within a narrow band, so start small and widen the band until it covers
    every alignment with enough matches.
    """
    shorter, longer = sorted((a, b), key=len)
    min_matches = math.ceil((len(a) + len(b)) * threshold / (1 + threshold) - 1e-9)
    max_radius = len(shorter) - min_matches
    radius = 12
    while radius < max_radius:
        if count_banded_matches(shorter, longer, radius) >= min_matches:
            return True
        radius *= 8
    return (
        max_radius >= 0
        and count_banded_matches(shorter, longer, max_radius) >= min_matches
    )
