"""Check token IDs, shards and counts against reference tokenizers run on the full texts."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reviewlake.llm import queries, simple8b
from reviewlake.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    parse_ranks,
    build_sentencepiece_model,
)
from reviewlake.llm.token_counts import TokenCounter, count_merges, count_tokens
from reviewlake.llm.token_shards import Frame, read_shards, write_shards
from reviewlake.llm.tokens import WordCache, read_vocabulary
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples


def load_tiktoken_encoding(rank_file: str) -> tiktoken.Encoding:
    ranks = parse_ranks(read_vocabulary(rank_file))
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_reference_tokenizer(
    tokenizer_file: str, rows: list[tuple]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_buffer(read_vocabulary(tokenizer_file))
    texts = [text or "" for _, text in rows]
    return [
        encoding.ids + [1]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def token_ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def piece_library():
    return SentencePieceProcessor(model_proto=read_vocabulary(queries.PIECE_BPE_MODEL))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(read_vocabulary(queries.PIECE_BPE_MODEL))


def test_full_cache_recomputes_uncached_words_correctly():
    compute_counts = Counter()

    def compute_lengths(words):
        compute_counts.update(words)
        return map(len, words)

    cache = WordCache(pa.int64(), capacity=4)
    words = ["a" * n for n in (1, 2, 1, 3, 4, 5, 99)]
    for _ in range(2):
        assert cache.map(compute_lengths, pa.array(words)).to_pylist() == [
            len(word) for word in words
        ]
    assert (compute_counts["a"], compute_counts["aaaaa"], compute_counts["a" * 99]) == (
        1,
        2,
        2,
    )


@pytest.mark.parametrize(
    "rank_file", [queries.BYTE_BPE_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def test_byte_bpe_matches_tiktoken_and_round_trips(spark, rank_file):
    bpe = ByteBpe(rank_file)
    reference = load_tiktoken_encoding(rank_file)
    encoded = bpe.encode(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert_same_rows(
        encoded.withColumn("decoded", bpe.decode("token_ids")),
        [
            (i, reference.encode_ordinary(text or ""), (text or "").encode())
            for i, text in make_edge_case_rows()
        ],
    )


def test_whole_word_matches_token_unreachable_by_merges(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"xyz"]
    rank_file = tmp_path / "tiny.tiktoken"
    rank_file.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(t), i) for i, t in enumerate(tokens))
    )
    encoded = ByteBpe(str(rank_file)).encode(documents(spark, [(1, "xyz.xyzx")]))
    assert collect_tuples(encoded) == [
        (1, load_tiktoken_encoding(str(rank_file)).encode_ordinary("xyz.xyzx"))
    ]


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, {bytes([byte]): byte + 1 for byte in range(256)}]
)
def test_rejects_vocabulary_with_missing_bytes_or_ranks(ranks):
    with pytest.raises(ValueError):
        build_sentencepiece_model(ranks)


def test_round_trip_query_matches_tiktoken_digests(spark, sample_dir):
    reference = load_tiktoken_encoding(queries.BYTE_BPE_RANKS)
    expected = []
    for doc_id, text in read_sample_rows(sample_dir):
        ids = reference.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (token_ids_to_bytes(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.byte_bpe_round_trip(spark, sample_dir), expected)


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 2}) == 1
    assert count_merges("abcd", {"ab": 0, "bc": 1, "cd": 2, "abcd": 3}) == 3
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert count_merges("", {}) == 0


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text() | st.text("ab ▁e\n.\r-=the"), max_size=4))
def test_token_counts_match_sentencepiece_on_arbitrary_text(
    counter, piece_library, texts
):
    assert counter.count(texts).tolist() == [
        len(piece_library.encode(text)) for text in texts
    ]


def test_token_counts_on_edge_cases_and_sample_data(spark, sample_dir, piece_library):
    def compute_expected(rows, limit):
        rows_with_counts = [
            (i, text or "", len(piece_library.encode(text or ""))) for i, text in rows
        ]
        return [
            (i, len(text.encode()), count, count > limit)
            for i, text, count in rows_with_counts
        ]

    edge_case_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert_same_rows(
        count_tokens(edge_case_df, queries.PIECE_BPE_MODEL, limit=1),
        compute_expected(make_edge_case_rows(), 1),
    )
    counts_df = queries.token_counts(spark, sample_dir)
    assert_same_rows(counts_df, compute_expected(read_sample_rows(sample_dir), 4096))


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        TokenCounter(
            build_sentencepiece_model({bytes([byte]): byte for byte in range(256)})
        ).check()


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_fills_exactly_one_word(selector):
    max_value = 2 ** int(simple8b.WIDTHS[selector]) - 1 - (selector == 15)
    values = np.full(simple8b.COUNTS[selector], max_value)
    encoded = simple8b.encode(values)
    assert (encoded.words >> 60).tolist() == [selector] and not len(encoded.escapes)
    assert simple8b.decode(encoded).tolist() == values.tolist()


RUNS = st.tuples(st.integers(0, 64), st.integers(0, 400), st.integers(0, 2**32))


@settings(deadline=None, max_examples=100)
@given(st.lists(RUNS, max_size=8))
def test_simple8b_round_trips_full_array_and_individual_blocks(runs):
    chunks = [
        np.random.default_rng(seed).integers(0, 2**bits, n, "u8")
        for bits, n, seed in runs
    ]
    values = np.concatenate([np.empty(0, "u8"), *chunks]).view(np.int64)
    encoded = simple8b.encode(values)
    block_size = simple8b.BLOCK_SIZE
    assert np.array_equal(simple8b.decode(encoded), values)
    for block in range(len(encoded.word_offsets) - 1):
        expected = values[block * block_size : (block + 1) * block_size]
        assert np.array_equal(simple8b.decode(encoded, block, block + 1), expected)


def test_values_beyond_sixty_bits_are_escaped():
    values = np.array([2**60 - 2, 2**60 - 1, 5, -100, 2**63 - 1])
    encoded = simple8b.encode(values)
    assert (
        len(encoded.escapes) == 3
        and simple8b.decode(encoded).tolist() == values.tolist()
    )


def test_rejects_truncated_frame():
    data = Frame(pa.array([None, 3]), np.arange(9), np.array([0, 4, 9])).to_bytes()
    assert Frame.from_bytes(data).doc_ids.to_pylist() == [None, 3]
    with pytest.raises(ValueError, match="whole frame"):
        Frame.from_bytes(data[:-3])


@pytest.mark.parametrize(
    "file, by_word", [(queries.WORD_BPE_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_shards_store_edge_case_rows_contiguously_in_id_order(
    spark, as_if_large, tmp_path, file, by_word
):
    shard_dir = tmp_path / "token shards"
    write_shards(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        str(shard_dir),
        file,
        1,
        by_word,
    )
    # Simulate the partial file a task leaves behind when its executor is lost.
    (shard_dir / "shard-000000-lost.s8b").write_bytes(b"half a frame")
    rows = sorted(
        collect_tuples(read_shards(spark, str(shard_dir))), key=lambda row: row[1]
    )

    expected = zip(
        [doc_id for doc_id, _ in make_edge_case_rows()],
        encode_with_reference_tokenizer(file, make_edge_case_rows()),
    )
    assert_same_rows([(doc_id, ids) for doc_id, _, ids in rows], expected)
    doc_ids, offsets, ids = zip(*rows)
    assert doc_ids[0] is None and list(doc_ids[1:]) == sorted(doc_ids[1:])
    assert list(offsets) == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, []), str(shard_dir), file, 1)


def test_shard_query_matches_reference_tokenizer(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir))
    expected = []
    offset = 0
    for (doc_id, _), ids in zip(
        rows, encode_with_reference_tokenizer(queries.WORD_BPE_TOKENIZER, rows)
    ):
        expected.append((doc_id, offset, len(ids), zlib.crc32(token_ids_to_bytes(ids))))
        offset += len(ids)
    assert_same_rows(queries.token_shard_round_trip(spark, sample_dir), expected)
