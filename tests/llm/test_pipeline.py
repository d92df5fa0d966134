"""Test that each stage consumes the previous stage's output and queries handle empty tables."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reviewlake.llm import documents, queries
from tests.llm.support import CONFLICTING_COLUMNS, generate_words
from tests.support import assert_same_rows, collect_tuples

# Transliterate to Cyrillic to simulate a second language.
LATIN_TO_CYRILLIC = str.maketrans("bdfgklmnprstvaeiou", "бдфгклмнпрствяеиоу")


@pytest.fixture(scope="module")
def no_rows_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_rows")
    for name in ("documents", "labels", "benchmark", "embeddings", "pages"):
        empty_table = pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_applies_every_stage_with_broadcast_disabled(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(documents, "MAX_LOOKUP_BYTES", -1)
    rng = random.Random(1)
    benchmark_text, long_text, *bodies = (
        " ".join(generate_words(rng, n)) for n in [30, 30_000, *[120] * 12]
    )
    bodies[6:] = [body.translate(LATIN_TO_CYRILLIC) for body in bodies[6:]]
    rows_with_footer = [
        (i, f"{body}\nPage {i} of the archive") for i, body in enumerate(bodies)
    ]
    edge_case_rows = [(None, long_text), (3, " ".join(generate_words(rng, 50)))]
    rejected_rows = [
        (20, None),
        (21, ""),
        (22, "404 !!!"),
        rows_with_footer[1],
        (23, bodies[2] + " bobo"),
    ]
    rejected_rows += [(24, f"{' '.join(generate_words(rng, 80))} {benchmark_text}")]

    rows = [
        {"doc_id": i, "text": text, "lang": None, "source": None, "n_chars": None}
        | (
            {"lang": "ab"[i // 6], "source": "made up", "n_chars": 0}
            if i in range(12)
            else {}
        )
        | dict.fromkeys(CONFLICTING_COLUMNS, "mine")
        for i, text in rows_with_footer + edge_case_rows + rejected_rows
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    def with_schema_check(stage):
        def run(spark, docs, data_dir):
            assert docs.dtypes == queries.read(spark, data_dir, "documents").dtypes
            return stage(spark, docs, data_dir)

        return run

    stages = [
        (name, with_schema_check(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    expected = [rows_with_footer[0], *list(enumerate(bodies))[1:], *edge_case_rows]
    assert_same_rows(
        collect_tuples(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "decoded_sha256"
        ),
        [
            (doc_id, hashlib.sha256(text.encode()).hexdigest())
            for doc_id, text in expected
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.byte_bpe_round_trip,
        queries.toxicity_scores,
        queries.nearest_neighbours,
        queries.url_verdicts,
        queries.token_shard_round_trip,
        queries.near_duplicate_classes,
        queries.language_predictions,
        queries.token_counts,
        queries.benchmark_leaks,
        queries.deduplicated_lines,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []
