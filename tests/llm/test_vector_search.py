"""Test that learned partitions are balanced, and check search recall against brute force."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from reviewlake.llm import queries, vector_search
from reviewlake.llm.learned_partitions import Router, balanced_partition
from reviewlake.llm.vector_search import PartitionIndex
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, stored, collect_tuples


def embeddings(spark, rows):
    ids, vectors = zip(*rows)
    embedding_array = pa.array(vectors, pa.list_(pa.float64()))
    columns = {"vec_id": pa.array(ids, "int64"), "embedding": embedding_array}
    return spark.createDataFrame(pa.table(columns))


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(40, 16))[rng.integers(0, 40, count)]
    vectors += 0.4 * rng.normal(size=vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_search(vectors: dict[int, list], query_ids) -> dict[tuple, float]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    top_scores = {}
    for query_id in query_ids:
        query_vector = np.array(vectors[query_id])
        scores = (
            (matrix * query_vector).sum(1)
            / np.linalg.norm(matrix, axis=1)
            / np.linalg.norm(query_vector)
        )
        ranked_indices = [
            i for i in np.lexsort([ids, -scores])[:6] if ids[i] != query_id
        ]
        top_scores |= {(query_id, ids[i].item()): scores[i] for i in ranked_indices[:5]}
    return top_scores


def assert_recall(hits: list[tuple], ground_truth: dict[tuple, float]) -> None:
    retrieved = {(query_id, vec_id): score for query_id, _, vec_id, score in hits}
    true_positives = retrieved.keys() & ground_truth.keys()
    assert len(retrieved) == len(ground_truth) and len(true_positives) >= 0.9 * len(
        ground_truth
    )
    assert all(
        retrieved[pair] == pytest.approx(ground_truth[pair], abs=1e-12)
        for pair in true_positives
    )


def test_graph_partitions_are_balanced_and_learned_by_router():
    vectors = generate_clustered_vectors(1500)
    neighbours = np.argsort(-vectors @ vectors.T)[:, 1:11]
    initial, refined = (
        balanced_partition(vectors, neighbours, 12, rounds=n) for n in (0, 20)
    )
    edge_cut_ratios = [
        (labels[:, None] != labels[neighbours]).mean() for labels in (initial, refined)
    ]
    assert edge_cut_ratios[1] < 0.8 * edge_cut_ratios[0]
    assert 112 <= np.bincount(refined).min() and np.bincount(refined).max() <= 138
    predicted = Router.fit(vectors, neighbours, 12).likeliest(vectors, 1)
    assert (predicted[:, 0] == refined).mean() > 0.85


def test_search_needs_few_probes_and_fully_scans_skewed_partition(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 100)
    vectors = generate_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = PartitionIndex.build(df, sample_rows=1500)
    assert index.probes <= index.partitions // 3 and index.recall >= 0.98
    assert index.rows.count() == 3000

    hits = collect_tuples(index.search(df.filter("vec_id % 5 = 0")))
    assert_recall(
        hits, brute_force_search(dict(enumerate(vectors.tolist())), range(0, 3000, 5))
    )
    duplicate_neighbour_ids = [hit[2] for hit in sorted(hits) if hit[0] in (0, 30)]
    assert duplicate_neighbour_ids == [3, 6, 9, 12, 15, 0, 3, 6, 9, 12]


def test_emits_top_k_once_per_bundle_regardless_of_probe_count(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    vectors = np.random.default_rng(5).normal(size=(250 * cores, 24)).tolist()
    df = embeddings(spark, enumerate(vectors))
    index = PartitionIndex.build(df, partition_rows=25)
    candidate_counts = []
    original_top_per_group = vector_search.top_per_group

    def spy_top_per_group(hits, *args):
        candidate_counts.append(hits.count())
        return original_top_per_group(hits, *args)

    monkeypatch.setattr(vector_search, "top_per_group", spy_top_per_group)
    hits = replace(index, probes=index.partitions).search(df.filter("vec_id < 20"))
    ground_truth = brute_force_search(dict(enumerate(vectors)), range(20))
    assert_same_rows(hits.select("query_id", "vec_id"), ground_truth.keys())
    assert index.partitions > 4 * cores and candidate_counts[0] <= 20 * 5 * cores


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1.0, 0]),
        (2, [0, 1e200]),
        (3, [0, 1e-200]),
        (3, [0, 1e-200]),
        (3, [5.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, 2, 3],
    ]
    df = with_conflicting_columns(
        embeddings(
            spark, [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 10)]
        )
    )
    expected = [(1, 1, 2, 0.0), (1, 2, 3, 0.0), (2, 1, 3, 1.0), (2, 2, 1, 0.0)]
    expected += [(3, 1, 2, 1.0), (3, 2, 1, 0.0)]
    assert_same_rows(PartitionIndex.build(df).search(df), expected)


def test_query_recall_is_at_least_90_percent(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in stored(sample_dir, "embeddings")
    }
    ground_truth = brute_force_search(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    assert_recall(
        collect_tuples(queries.nearest_neighbours(spark, sample_dir)), ground_truth
    )
