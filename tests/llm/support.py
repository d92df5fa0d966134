"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts that tend to break tokenizers and splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  two  spaces   and\ttabs\r\nend  ",
    "It's we'll THEY'RE 'tis 12345 3.14",
    "<|endoftext|> <s> </s> <unk> <0x41> a<|startoftext|>b",
    "naïve cafe\u0301 \u0301 İstanbul ΟΔΟΣ ǅ ß ﬁ",
    "日本語のテキスト、中文。한국어 🙂👩‍👩‍👧 \U0010fffd",
    "\x00nul\x1c\x1f\x85\xa0\u2028\u3000\ufeff \u2581 \u2581\u2581x",
    "=" * 300 + " " * 50 + "a" * 700,
    "long text, many words. " * 5000,
]

# Column names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "digest docs found score start end count line line_no bucket component class_id keep label "
    "token_ids n_tokens lang_pred words seed host path rule verdict token vector partition rank"
).split()


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs."""
    rows = list(rows)
    ids = pa.array([i for i, _ in rows], "int64")
    texts = pa.array([t for _, t in rows], "str")
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))


def make_edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate id, a null id and a duplicate row."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "id again"),
        (None, "no id"),
        (-7, "twice"),
        (-7, "twice"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_sample_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=3)) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for new_word in generate_words(rng, num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[new_word], [new_word, words[index]], []]
        )
    return words
