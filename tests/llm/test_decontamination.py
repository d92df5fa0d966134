"""Tests that contamination detection matches brute-force alignment of all item-document pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlake.llm import queries
from reviewlake.llm.arrays import lengths_to_offsets
from reviewlake.llm.decontamination import (
    drop_contaminated_docs,
    find_contamination,
    flag_contaminated_docs,
)
from reviewlake.llm.smith_waterman import align
from tests.llm.support import (
    documents,
    apply_random_edits,
    generate_words,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples

SEQUENCES = st.lists(st.integers(0, 4), min_size=1, max_size=20)


def local_alignment_score(a, b) -> int:
    best_score, row = 0, [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            diagonal = prev_row[j] + (2 if x == y else -1)
            row.append(max(0, diagonal, prev_row[j + 1] - 1, row[-1] - 1))
        best_score = max(best_score, *row)
    return best_score


def benchmark(spark, rows):
    return documents(spark, rows).toDF("item_id", "text")


@settings(deadline=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=5))
def test_batched_alignment_matches_reference_implementation(pairs):
    packed_inputs = (
        (np.concatenate(seqs), lengths_to_offsets(list(map(len, seqs))))
        for seqs in zip(*pairs)
    )
    for (item, passage), score, start, end in zip(pairs, *align(*packed_inputs)):
        assert score == local_alignment_score(item, passage)
        assert score == local_alignment_score(item, passage[start:end])


def test_near_duplicate_scores_match_brute_force(spark):
    rng = random.Random(9)
    items = [generate_words(rng, count) for count in (6, 12, 20, 35, 60)]
    texts = []
    for _ in range(80):
        item = rng.choice(items)
        excerpt = item[: rng.randint(3, len(item))]
        prefix, suffix = (generate_words(rng, rng.randint(0, 150)) for _ in range(2))
        texts.append(
            prefix
            + apply_random_edits(rng, excerpt, rng.randint(0, len(excerpt) // 5))
            + suffix
        )

    expected = [
        (doc_id, item_id, raw_score / (2 * len(item)))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for raw_score in [local_alignment_score(item, text)]
        if raw_score >= min(26, max(len(item), min(2 * len(item), 16)))
    ]
    doc_rows, item_rows = (
        enumerate(map(" ".join, word_lists)) for word_lists in (texts, items)
    )
    matches_df = find_contamination(
        documents(spark, doc_rows), benchmark(spark, item_rows)
    )
    assert 20 < len(expected) < 70
    assert_same_rows(matches_df.select("doc_id", "item_id", "score"), expected)


def test_handles_edge_case_rows_long_items_duplicates_and_shared_instructions(spark):
    rng = random.Random(3)
    item, preamble = (" ".join(generate_words(rng, 15)) for _ in range(2))
    long_item = generate_words(rng, 500)
    items = [
        (2, item),
        (1, item),
        (1, item),
        (None, " ".join(long_item)),
        (3, None),
        (4, "twice"),
    ]
    items += [
        (10 + i, f"{preamble} {' '.join(generate_words(rng, 9))}") for i in range(30)
    ]
    clean_rows = [*make_edge_case_rows(), (50, preamble), (51, "same id as a leak")]
    contaminated_rows = [
        (51, f"🙂 É: {item.upper()}!"),
        (None, " ".join(long_item[300:320])),
    ]
    contaminated_rows += [(52, "filler " * 30_000 + item), *[(53, item)] * 300]
    docs_df = with_conflicting_columns(documents(spark, clean_rows + contaminated_rows))
    items = with_conflicting_columns(benchmark(spark, items))

    flagged = {
        row["doc_id"]: row
        for row in collect_dicts(flag_contaminated_docs(docs_df, items))
        if row["contaminated"]
    }
    actual = {
        doc_id: (row["item_id"], row["start"], row["end"])
        for doc_id, row in flagged.items()
    }
    assert actual == {
        51: (1, 5, 109),
        None: (None, 0, 139),
        52: (1, 210_000, 210_104),
        53: (1, 0, 104),
    }
    assert_same_rows(
        drop_contaminated_docs(docs_df, items),
        with_conflicting_columns(documents(spark, clean_rows)),
    )


@pytest.mark.parametrize("item_words, enough", [(16, 8), (22, 11), (100, 13)])
def test_detects_every_minimum_length_excerpt_of_frequent_words(
    spark, item_words, enough
):
    rng = random.Random(4)
    item = generate_words(rng, item_words)
    # Repeat each word often enough in the filler that no combination of three counts as rare.
    filler = " ".join(f"{word} " * (3000 + i) for i, word in enumerate(item))
    starts = range(item_words - enough + 1)
    excerpts = [(start, " ".join(item[start : start + enough])) for start in starts]
    docs_df = documents(
        spark, [(-1, filler), (-2, " ".join(item[: enough - 1])), *excerpts]
    )
    matches_df = find_contamination(docs_df, benchmark(spark, [(1, " ".join(item))]))
    assert sorted(collect_tuples(matches_df, "doc_id")) == [
        (start,) for start in starts
    ]


@pytest.mark.parametrize("sharers, question_words", [(20, 10), (21, 10), (60, 24)])
def test_detects_passage_shared_by_many_items(spark, sharers, question_words):
    rng = random.Random(5)
    passage = generate_words(rng, 40)
    items = [
        " ".join(passage + generate_words(rng, question_words)) for _ in range(sharers)
    ]
    docs_df = documents(
        spark, [(count, " ".join(passage[:count])) for count in (12, 13, 40)]
    )
    matches_df = find_contamination(docs_df, benchmark(spark, enumerate(items)))
    expected = [
        (count, item_id, count / (40 + question_words), 0, 7 * count - 1)
        for count in (13, 40)
        for item_id in range(sharers)
    ]
    assert_same_rows(matches_df.drop("digest"), expected)


def test_near_duplicate_scores_match_brute_force_for_templated_items(spark):
    rng = random.Random(6)
    prefix = generate_words(rng, 11)
    suffix = generate_words(rng, 11)
    items = [prefix + generate_words(rng, 4) + suffix for _ in range(25)]
    texts = [prefix + generate_words(rng, 4) + suffix, items[3], prefix]
    # The shared prefix reaches the threshold only with these item-specific words, which form no seed.
    texts += [[*prefix, "x", *items[7][11:13], "x", *items[7][13:15]]]
    texts += [
        apply_random_edits(rng, rng.choice(items)[: rng.randint(12, 26)], 3)
        for _ in range(30)
    ]

    expected = [
        (doc_id, item_id, raw_score / 52)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (raw_score := local_alignment_score(item, text)) >= 26
    ]
    doc_rows, item_rows = (
        enumerate(map(" ".join, word_lists)) for word_lists in (texts, items)
    )
    matches_df = find_contamination(
        documents(spark, doc_rows), benchmark(spark, item_rows)
    )
    assert [item_id for doc_id, item_id, _ in expected if doc_id == 3] == [7]
    assert_same_rows(matches_df.select("doc_id", "item_id", "score"), expected)


def test_shared_instruction_matches_only_with_item_specific_words(spark):
    rng = random.Random(7)
    instruction = generate_words(rng, 15)
    items = [instruction + generate_words(rng, 9) for _ in range(30)]
    texts = [instruction, [*instruction, "x", *items[4][16:18], "x", *items[4][19:21]]]
    doc_rows, item_rows = (
        enumerate(map(" ".join, word_lists)) for word_lists in (texts, items)
    )
    matches_df = find_contamination(
        documents(spark, doc_rows), benchmark(spark, item_rows)
    )
    assert_same_rows(matches_df.select("doc_id", "item_id", "score"), [(1, 4, 36 / 48)])


def test_empty_benchmark_flags_no_documents(spark):
    flags_df = flag_contaminated_docs(
        documents(spark, make_edge_case_rows()), benchmark(spark, [])
    )
    assert_same_rows(
        flags_df,
        [(doc_id, False, 0.0, None, None, None) for doc_id, _ in make_edge_case_rows()],
    )


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = list(
        map(
            normalize,
            pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist(),
        )
    )
    texts = [(doc_id, normalize(text)) for doc_id, text in read_sample_rows(sample_dir)]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    flags_df = queries.benchmark_leaks(spark, sample_dir)
    assert_same_rows(collect_tuples(flags_df, "doc_id", "contaminated"), expected)
