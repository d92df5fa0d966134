"""Count tokens for a SentencePiece BPE vocabulary without materializing token ids."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reviewlake.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    offsets_to_row_indices,
)
from reviewlake.llm.documents import map_texts, cache_per_worker
from reviewlake.llm.tokens import (
    TOKENIZER_CHUNK_BYTES,
    WordCache,
    split_texts,
    read_vocabulary,
)
from reviewlake.runtime import repartition_if_small

_ESCAPED_SPACE = "\u2581"


def count_merges(word: str, ranks: Mapping[str, int]) -> int:
    """Count the BPE merges in a word, merging the lowest-ranked pair first and the leftmost on ties.

    Symbols form a linked list of their start positions. The heap holds pairs as (rank, start,
    end); a pair is stale once its span is no longer exactly two symbols.
    """
    length, get_rank = len(word), ranks.get
    heap = [
        (rank, start, start + 2)
        for start in range(length - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapify(heap)
    next_pos = list(range(1, length + 2))
    prev_pos = list(range(-1, length))
    num_merges = 0
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if next_pos[middle] != end:
            continue
        next_pos[start], prev_pos[end], next_pos[middle] = end, start, length
        num_merges += 1
        if start and (rank := get_rank(word[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
        if end < length and (rank := get_rank(word[start : next_pos[end]])) is not None:
            heappush(heap, (rank, start, next_pos[end]))
    return num_merges


class TokenCounter:
    """Counts tokens for one model, using SentencePiece only for its vocabulary and normalization."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(piece_id).replace(
                _ESCAPED_SPACE, " "
            ): processor.get_score(piece_id)
            for piece_id in range(processor.get_piece_size())
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        score_to_rank = {
            score: rank for rank, score in enumerate(sorted({*scores.values()})[::-1])
        }
        self._ranks = {piece: score_to_rank[score] for piece, score in scores.items()}
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._memo = WordCache(pa.int64())

        # Split between characters that are never adjacent in a piece, since no merge can span them.
        piece_bytes, offsets = from_binary(pa.array(list(scores)))
        bigram_starts = np.flatnonzero(np.diff(offsets_to_row_indices(offsets)) == 0)
        self._cuts = np.ones((256, 256), bool)
        self._cuts[piece_bytes[bigram_starts], piece_bytes[bigram_starts + 1]] = False
        self._cuts[:, 0x80:0xC0] = False

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalized = [
            self._library.normalize(text).replace(_ESCAPED_SPACE, " ") for text in texts
        ]
        words, offsets = split_texts(pa.array(normalized, pa.string()), self._cuts)
        counts = self._memo.map(partial(map, self._count_word), words)
        return np.diff(lengths_to_offsets(counts.to_numpy())[offsets])

    def check(self) -> None:
        """Raise ``ValueError`` if the model uses features beyond BPE merges and byte fallback."""
        sample_pieces = list(self._ranks)[:1000]
        sample_texts = [*sample_pieces, "".join(sample_pieces), "\U0010fffd\U0010fffc"]
        if self.count(sample_texts).tolist() != [
            len(self._library.encode(text)) for text in sample_texts
        ]:
            raise ValueError(
                "not a BPE model with byte fallback and without user-defined pieces"
            )

    def _count_word(self, word: str) -> int:
        num_symbols = len(word)
        if not self._alphabet.issuperset(word):
            num_symbols = sum(
                1 if char in self._alphabet else len(char.encode()) for char in word
            )
        return num_symbols - count_merges(word, self._ranks)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row.

    Counting needs no shuffle. The token count is the number of initial symbols minus the number of
    merges. Out-of-vocabulary characters count as one symbol per byte, no BOS or EOS token is added,
    and strings such as ``<s>`` are treated as plain text. Null and empty texts have 0 tokens.
    """
    model_proto = read_vocabulary(model_file)
    TokenCounter(model_proto).check()
    get_counter = cache_per_worker(docs.sparkSession, lambda: TokenCounter(model_proto))

    def count_bytes_and_tokens(texts: pa.Array) -> list:
        return [
            pc.binary_length(texts).cast(pa.int64()),
            get_counter().count(texts.to_pylist()),
        ]

    texts = repartition_if_small(docs.select("doc_id", "text"))
    schema = "n_bytes long, n_tokens long"
    counts = map_texts(
        texts, count_bytes_and_tokens, schema, chunk_bytes=TOKENIZER_CHUNK_BYTES
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
