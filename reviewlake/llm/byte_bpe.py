"""Byte-level BPE using a SentencePiece model built directly from a rank file.

SentencePiece merges characters, so each byte is mapped to a unique character. It merges the
highest-scoring pair first, so scores are negated ranks. There is no training or normalization.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reviewlake.llm import arrays
from reviewlake.llm.documents import map_texts, cache_per_worker
from reviewlake.llm.tokens import (
    WordCache,
    ids_column,
    ids_field,
    concat_token_ids,
    read_vocabulary,
)
from reviewlake.runtime import repartition_if_small

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to the character U+0100 + b.
_BYTE_TO_CHAR = [chr(0x100 + byte) for byte in range(256)]


def bytes_to_piece(raw: bytes) -> str:
    """Convert bytes to a piece string with one character per byte."""
    return raw.decode("latin-1").translate(_BYTE_TO_CHAR)


def to_bytes(piece: str) -> bytes:
    """Invert ``bytes_to_piece`` by taking the low byte of each character."""
    return piece.encode("utf-16-le")[::2]


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file, which has one Base64 token and its rank per line."""
    lines = map(bytes.split, rank_file.strip().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 0x80)
    return (
        bytes([low_bits | 0x80]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialized SentencePiece BPE model whose token ids equal the ranks."""
    tokens = sorted(ranks, key=ranks.get)
    if any(ranks[token] != index for index, token in enumerate(tokens)):
        raise ValueError("ranks must count from 0 without gaps")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must have all 256 single bytes")

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return _encode_protobuf_field(
            1,
            _encode_protobuf_field(1, text.encode())
            + _encode_protobuf_field(2, score)
            + _encode_protobuf_field(3, piece_type),
        )

    # Field numbers and enum values from SentencePiece's ModelProto.
    normal, unknown, model_type, bpe = 1, 2, 3, 2
    dummy_prefix = 3
    remove_extra_spaces = 4
    escape_spaces = 5
    pieces = [
        encode_piece(bytes_to_piece(token), float(-rank), normal)
        for rank, token in enumerate(tokens)
    ]
    disabled_flags = (
        _encode_protobuf_field(flag, 0)
        for flag in (dummy_prefix, remove_extra_spaces, escape_spaces)
    )
    trainer_spec = _encode_protobuf_field(2, _encode_protobuf_field(model_type, bpe))
    normalizer_spec = _encode_protobuf_field(
        3, _encode_protobuf_field(1, b"identity") + b"".join(disabled_flags)
    )
    # SentencePiece requires an unknown piece, although no input can produce it.
    return b"".join(
        [*pieces, encode_piece("<unk>", 0.0, unknown), trainer_spec, normalizer_spec]
    )


class _Codec:
    """Executor-side codec for one model. Token ids are passed as flat arrays with row offsets."""

    def __init__(self, model: bytes, pattern: str):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._pattern = regex.compile(pattern)
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        self._tokens = pa.array(map(to_bytes, pieces), pa.binary())
        # A pre-token in the vocabulary maps to a single id, even if no merges produce it.
        self._whole = {piece: (rank,) for rank, piece in enumerate(pieces)}
        self._memo = WordCache(pa.binary(), capacity=300_000)

    def _merge(self, pre_tokens: list[str]) -> list[bytes]:
        pieces = [bytes_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        merged_ids = self._processor.encode(pieces, num_threads=1)
        return [
            array("i", ids).tobytes()
            for ids in map(self._whole.get, pieces, merged_ids)
        ]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        matches = [self._pattern.findall(text, concurrent=False) for text in texts]
        pre_tokens = pa.array(list(chain.from_iterable(matches)), pa.string())
        ids = self._memo.map(self._merge, pre_tokens)
        return concat_token_ids(ids, arrays.lengths_to_offsets(list(map(len, matches))))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        data, byte_offsets = arrays.from_binary(self._tokens.take(ids))
        return arrays.to_binary(data, byte_offsets[offsets])


class ByteBpe:
    """Byte-level BPE tokenizer for a rank file. Neither encoding nor decoding needs a shuffle."""

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        self.model = build_sentencepiece_model(parse_ranks(read_vocabulary(rank_file)))
        self._new_codec = partial(_Codec, self.model, pattern)

    def encode(
        self, docs: DataFrame, packed: bool = False, decode: bool = False
    ) -> DataFrame:
        """Return ``doc_id`` and ``token_ids`` for each row; null or empty text yields no ids.

        Each pattern match is encoded independently, and special token strings are treated as
        ordinary text. ``packed`` returns the ids as little-endian 32-bit integers instead of an
        array. ``decode`` adds the decoded bytes as a ``decoded`` column, without needing a second
        Python worker.
        """
        get_codec = cache_per_worker(docs.sparkSession, self._new_codec)

        def encode_batch(texts: pa.Array) -> Iterator[pa.Array]:
            encoded = get_codec().encode(texts.to_pylist())
            yield ids_column(*encoded, packed)
            if decode:
                yield get_codec().decode(*encoded)

        fields = ids_field(packed) + (", decoded binary" if decode else "")
        return map_texts(
            repartition_if_small(docs.select("doc_id", "text")), encode_batch, fields
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of ids to bytes. Null gives empty bytes; unknown ids fail the job."""

        @F.arrow_udf("binary")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = self._new_codec()
            for batch in batches:
                yield codec.decode(*arrays.from_lists(batch))

        return decode_batches(token_ids)
