"""Edge case tests for column expressions."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlake.functions import keys, text
from reviewlake.functions.bands import NAMED_BANDS, NUMERIC_BANDS
from reviewlake.schemas import DOUBLE, LONG, TEXT, build_schema
from tests import by_hand
from tests.support import frame, collect_tuples


def evaluate(spark, schema, rows, expression):
    df = frame(spark, schema, (dict(zip(schema.names, row)) for row in rows))
    return [value for (value,) in collect_tuples(df.select(expression))]


@pytest.mark.parametrize(
    "bands, prices",
    [
        (
            NAMED_BANDS,
            {
                "Unknown": [None],
                "Budget (<15)": [-1, 0, 14.99],
                "Mid (15-30)": [15, 29],
                "Premium (30-75)": [30, 74],
                "Luxury (>75)": [75, 1e9],
            },
        ),
        (
            NUMERIC_BANDS,
            {
                "0-10": [-1, 10],
                "11-20": [10.5, 20],
                "21-50": [21, 50],
                "50+": [51, None],
            },
        ),
    ],
)
def test_price_band_boundaries(spark, bands, prices):
    rows = [(price, label) for label in prices for price in prices[label]]
    labels = evaluate(spark, build_schema(price=DOUBLE), rows, bands.label())
    assert labels == [label for _, label in rows]


def test_member_keys_distinguish_column_boundaries_and_null_positions(spark):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        ("x", None),
        (None, "x"),
        (None, None),
        ("X", None),
        ("x", ""),
    ]
    unsalted, salted = (
        evaluate(
            spark, build_schema(a=TEXT, b=TEXT), rows, keys.member_key(["a", "b"], salt)
        )
        for salt in ("", "made-up salt")
    )
    assert len(set(unsalted[:-1])) == 6 and unsalted[-1] == unsalted[2]
    assert not set(unsalted) & set(salted)


def test_id_keys_are_distinct_and_large_in_magnitude(spark):
    ids = [(None,), (0,), (42,), (-(2**63),), (2**63 - 1,)]
    id_keys = evaluate(spark, build_schema(id=LONG), ids, keys.id_key("id"))
    assert len(set(id_keys)) == len(ids) and min(map(abs, id_keys)) > 2**40


def test_digests_distinguish_null_from_empty_string(spark):
    rows = [(None, ""), ("", None), (None, None), ("", ""), ('","b":"', None)]
    assert (
        len(
            set(
                evaluate(
                    spark, build_schema(a=TEXT, b=TEXT), rows, keys.digest(["a", "b"])
                )
            )
        )
        == 5
    )


NOTE_FRAGMENTS = [
    "plum",
    "Plum",
    "oaky",
    "é",
    "é",
    "13.5",
    "果香果香",
    "𝒜𝒜",
    *".!? \n\r\t\xa0\x0b_🍷",
]
NOTES = st.none() | st.lists(st.sampled_from(NOTE_FRAGMENTS), max_size=25).map("".join)


@settings(max_examples=12, deadline=None, database=None)
@given(st.lists(NOTES, min_size=25, max_size=60))
def test_text_functions_match_python_reference(spark, notes):
    df = frame(spark, build_schema(note=TEXT), ({"note": note} for note in notes))
    term_counts_col = text.term_counts(text.tokens("note"))
    results = df.select(
        term_counts_col, text.split_sentences("note"), text.extract_key_sentence("note")
    ).collect()
    for note, (counts, sentences, summary) in zip(notes, results):
        assert (counts or {}) == Counter(by_hand.tokens(note))
        assert (sentences, summary) == (
            by_hand.sentences(note),
            by_hand.key_sentence(note),
        )


def test_long_notes_are_not_truncated(spark):
    note = "So it is. " * 20_000 + "Finally silky."
    schema = build_schema(note=TEXT)
    assert evaluate(spark, schema, [(note,)], text.extract_key_sentence("note")) == [
        "Finally silky."
    ]
    assert evaluate(
        spark, schema, [(note,)], text.sentiment("note", ["silky"], [], [])
    ) == [1.0]
