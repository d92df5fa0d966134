"""Tests for summaries, sentiment and embeddings against pure Python reference implementations."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest

from reviewlake.models import gist
from reviewlake.plans import enrichment
from reviewlake.queries import notes
from reviewlake.schemas import BRONZE
from reviewlake.sources.dataset import read_table
from tests import awkward, by_hand
from tests.faults import write_fails
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    frame,
    stored,
    collect_tuples,
)


def expected_embedding(lexicon, note):
    token_vectors = lexicon.known(note)
    return len(token_vectors), (
        np.mean(token_vectors, axis=0).tolist() if token_vectors else None
    )


def test_enrichment_adds_columns_and_preserves_bronze_data(spark, data_dir):
    lexicon = by_hand.Lexicon(stored(data_dir, "lexicon"))
    expected = [
        (
            *row.values(),
            by_hand.key_sentence(row["description"]),
            lexicon.sentiment(row["description"]),
        )
        for row in stored(data_dir, "bronze_reviews")
    ]
    assert_same_rows(notes.bronze_enrich(spark, data_dir), expected)


def test_embeddings_average_in_vocabulary_token_vectors(spark, data_dir):
    lexicon = by_hand.Lexicon(stored(data_dir, "lexicon"))
    expected = [
        (row["id"], row["load_id"], *expected_embedding(lexicon, row["description"]))
        for row in stored(data_dir, "bronze_reviews")
        if row["description"] is not None
    ]
    assert_same_rows(notes.note_embeddings(spark, data_dir), expected)


def test_custom_model_scores_each_distinct_note_once_without_truncation(spark, lake):
    texts = ["Short.", "Short.", "long " * 5_000, " \n", None]
    lake.bronze.append(
        frame(spark, BRONZE, ({"description": text} for text in texts)), "first"
    )
    scored_count = spark.sparkContext.accumulator(0)

    def score_by_length(batch):
        scored_count.add(len(batch))
        return [float(len(text)) for text in batch]

    enricher = enrichment.Enricher(
        sentiment=enrichment.model_scorer(lambda: score_by_length, "double"),
        summary=enrichment.model_scorer(
            lambda: lambda batch: [t[0] for t in batch], "string"
        ),
    )
    expected = [("S", 6.0), ("S", 6.0), ("l", 25_000.0), (None, None), (None, None)]
    enrichment.enrich_bronze(lake, enricher)
    assert scored_count.value == 2
    with write_fails("bronze/reviews"):
        enrichment.enrich_bronze(lake, enricher)
    enrichment.enrich_bronze(lake, enricher)
    assert_same_rows(lake.bronze.read().drop(*BRONZE.names), expected)


def test_default_summarizer_paraphrases_every_non_blank_note(spark, sample_dir):
    summaries = [
        s
        for (s,) in collect_tuples(
            notes.note_abstractive_summaries(spark, sample_dir), "description_summary"
        )
    ]
    texts = [row["description"] or "" for row in stored(sample_dir, "bronze_reviews")]
    assert len(summaries) == len(texts)
    assert summaries.count(None) == sum(not text.strip() for text in texts)
    assert not set(summaries) & {
        sentence for text in texts for sentence in by_hand.sentences(text)
    }
    assert len(set(summaries)) > len(texts) / 2


def test_summaries_use_non_negated_keywords_or_custom_model(spark, tmp_path):
    expected = {
        "Oak, smoke, cedar, clove and cherry on cherry.": "Notable for cherry, smoke and cedar.",
        "Hardly harsh, never sweet; a silky plum.": "Notable for plum and silky.",
        "Plum!": "Notable for plum.",
        "It is not good.": "Nothing stands out.",
        " ": None,
        None: None,
    }
    reviews = [
        {"id": review_id, "description": note}
        for review_id, note in enumerate(expected)
    ]
    input_dir = awkward.write(tmp_path, {"bronze_reviews": reviews})

    def collect_summaries(df):
        return [summary for _, _, summary in sorted(collect_tuples(df))]

    default_df = notes.note_abstractive_summaries(spark, input_dir)
    assert collect_summaries(default_df) == list(
        expected.values()
    ) and "Python" not in get_executed_plan(default_df)

    def extract_prefixes(texts):
        return [text[:2] for text in texts]

    custom_df = notes.note_abstractive_summaries(
        spark, input_dir, lambda: extract_prefixes
    )
    assert collect_summaries(custom_df) == ["Oa", "Ha", "Pl", "It", None, None]


def test_summaries_are_unchanged_when_only_frequent_words_are_broadcast(
    spark, monkeypatch
):
    rare_words = ["".join(letters) for letters in itertools.product("abc", repeat=4)]
    texts = [
        f"Plum, {a}, cedar and {b} on plum." for a, b in itertools.pairwise(rare_words)
    ]
    notes_df = frame(
        spark, BRONZE, ({"description": text} for text in [*texts, texts[0], "cccc"])
    )
    full_broadcast_df = gist.gist(notes_df, "description", "summary")
    assert not re.search(
        r"Exchange hashpartitioning\(.*\bword#", get_executed_plan(full_broadcast_df)
    )
    monkeypatch.setattr(gist, "MAX_BROADCAST_WORDS", 10)
    assert_same_rows(gist.gist(notes_df, "description", "summary"), full_broadcast_df)


def test_summaries_do_not_materialize_exploded_tokens(spark, monkeypatch):
    texts = map(" ".join, itertools.permutations(["plum", "cedar", "smoke", "clove"]))
    row_counts, original_pin = [], gist.pin
    monkeypatch.setattr(
        gist, "pin", lambda df: row_counts.append(df.count()) or original_pin(df)
    )
    gist.gist(
        frame(spark, BRONZE, ({"description": t} for t in texts)),
        "description",
        "summary",
    )
    assert max(row_counts) == 24
