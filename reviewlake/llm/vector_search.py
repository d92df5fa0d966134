"""Approximate nearest neighbour search by cosine similarity over learned partitions.

Every vector is stored in the partition that the router ranks highest for it. A query probes its
top-ranked partitions and searches them exhaustively. The number of probes is tuned by measuring
recall against brute force. Neighbouring partitions are searched together, as a bundle, so a query
is shuffled and evaluated once per bundle rather than once per partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.arrays import from_lists, positions_within_runs, to_binary, to_lists
from reviewlake.llm.learned_partitions import Router
from reviewlake.llm.training import bounded_sample
from reviewlake.operators.ranking import top_per_group
from reviewlake.runtime import log, pin

# Approximate number of vectors, and of queries, that a task compares at a time.
BLOCK_ROWS = 2048

_BLOCKS_PER_TASK = 32
_GRAPH_DEGREE = 10
_SAMPLES_PER_PARTITION = 20
_HIT_SCHEMA = "query_id long, vec_id long, score double, partition int"


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for the rows that are valid for search.

    Rows are dropped if the id is null or the ``embedding`` is null, is all zeros, or has a null or
    non-finite component. Ids are deduplicated by keeping the smallest vector.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    valid = vectors.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as rows scaled by powers of two, preserving cosines and preventing overflow."""
    rows = from_lists(vectors)[0].reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(1, keepdims=True))[1])


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix_to_lists(rows: np.ndarray) -> pa.Array:
    return to_lists(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])


def _build_knn_graph(spark: SparkSession, sample: np.ndarray) -> np.ndarray:
    """Build the k-NN graph of a bounded sample of unit vectors in parallel, without self-loops."""
    sample_bc = spark.sparkContext.broadcast(sample.astype(np.float32))
    degree = min(_GRAPH_DEGREE, len(sample) - 1)

    def find_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 128):
                nodes = batch["id"].to_numpy()[start : start + 128]
                distances = -sample_bc.value[nodes] @ sample_bc.value.T
                distances[np.arange(len(nodes)), nodes] = np.inf
                neighbours = np.sort(distances.argpartition(degree)[:, :degree])
                yield pa.record_batch(
                    {"id": nodes, "near": _matrix_to_lists(neighbours)}
                )

    graph = (
        spark.range(len(sample))
        .mapInArrow(find_neighbours, "id long, near array<long>")
        .toArrow()
    )
    return from_lists(graph.sort_by("id")["near"])[0].reshape(len(sample), degree)


def _route_vectors(vectors: DataFrame, router: Router, top_n: int) -> DataFrame:
    """Return each vector with its ``top_n`` highest-ranked ``partitions``."""

    @F.arrow_udf("array<int>")
    def predict_partitions(batch: pa.Array) -> pa.Array:
        return _matrix_to_lists(
            router.likeliest(_l2_normalize(_to_scaled_matrix(batch)), top_n)
        )

    return pin(
        vectors.select(
            "vec_id", "vector", predict_partitions("vector").alias("partitions")
        )
    )


def _assign_partitions(vectors: DataFrame, router: Router) -> DataFrame:
    return _route_vectors(vectors, router, 1).selectExpr(
        "vec_id", "vector", "partitions[0] AS partition"
    )


def _counts(rows: DataFrame, column: str, length: int) -> np.ndarray:
    """Count the rows for each value of ``column``, whose values must be in ``range(length)``."""
    counts = np.zeros(length, np.int64)
    for value, count in rows.groupBy(column).count().collect():
        counts[value] = count
    return counts


def _knn_in_block(k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    """Return the exact ``k`` nearest neighbours of each query among ``rows``."""
    query_ids = queries["vec_id"].to_numpy()
    rows = rows.sort_by("vec_id")
    query_idx = row_idx = np.empty(0, np.intp)
    scores = np.empty(0)
    if len(queries) and len(rows):
        query_vecs = _to_scaled_matrix(queries["vector"])
        row_vecs = _to_scaled_matrix(rows["vector"])
        # Only the first k duplicates of a vector can rank; keep one more in case one is the query.
        packed = to_binary(
            row_vecs.ravel(), np.arange(len(row_vecs) + 1) * row_vecs.shape[1]
        )
        vector_codes = packed.dictionary_encode().indices.to_numpy()
        order = np.argsort(vector_codes, kind="stable")
        candidates = order[positions_within_runs(vector_codes[order]) <= k]

        # Matmul rounding depends on position, so use it only to select pairs, then rescore each.
        approx_scores = (
            _l2_normalize(query_vecs) @ _l2_normalize(row_vecs[candidates]).T
        )
        approx_scores[query_ids[:, None] == rows["vec_id"].to_numpy()[candidates]] = -3
        kth = max(len(candidates) - k, 0)
        threshold = np.maximum(
            np.partition(approx_scores, kth)[:, kth, None] - 1e-12, -2
        )
        query_idx, row_idx = np.nonzero(approx_scores >= threshold)
        row_idx = candidates[row_idx]
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), BLOCK_ROWS):
            block = slice(start, start + BLOCK_ROWS)
            a = query_vecs[query_idx[block]]
            b = row_vecs[row_idx[block]]
            scores[block] = (a * b).sum(1) / (
                np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1))
            )

    order = np.lexsort([row_idx, -scores, query_idx])
    top_k = order[positions_within_runs(query_idx[order]) < k]
    hits = rows.select(["vec_id", "partition"]).take(row_idx[top_k])
    return hits.append_column("query_id", [query_ids[query_idx[top_k]]]).append_column(
        "score", [scores[top_k]]
    )


def _top_k_hits(k: int, hit_tables: list[pa.Table]) -> pa.Table:
    order = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    hits = pa.concat_tables(hit_tables).sort_by(order)
    return hits.filter(positions_within_runs(hits["query_id"].to_numpy()) < k)


def _knn_across_partitions(k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    """Return the exact ``k`` nearest neighbours of each query across its probed ``partitions``."""
    hit_tables = [_knn_in_block(k, queries.slice(0, 0), rows.slice(0, 0))]
    num_buffered = 0
    if not (len(queries) and len(rows)):
        return hit_tables[0]
    probe_lists = queries["partitions"].combine_chunks()
    rows = rows.sort_by("partition")
    query_idx = pc.list_parent_indices(probe_lists).to_numpy()
    probed = probe_lists.flatten().to_numpy()
    queries = queries.select(["vec_id", "vector"]).combine_chunks()
    runs = np.unique(
        rows["partition"].to_numpy(), return_index=True, return_counts=True
    )
    for partition, start, size in zip(*runs):
        part_queries = queries.take(query_idx[probed == partition])
        part_rows = rows.slice(start, size)
        for i, j in product(
            range(0, len(part_queries), BLOCK_ROWS), range(0, size, BLOCK_ROWS)
        ):
            hits = _knn_in_block(
                k, part_queries.slice(i, BLOCK_ROWS), part_rows.slice(j, BLOCK_ROWS)
            )
            hit_tables.append(hits)
            if (num_buffered := num_buffered + len(hits)) > 8 * k * len(queries):
                hit_tables = [_top_k_hits(k, hit_tables)]
                num_buffered = 0
    return _top_k_hits(k, hit_tables)


@dataclass(frozen=True)
class PartitionIndex:
    """A partitioned vector index, with the ``recall`` measured at ``probes`` probes per query."""

    rows: DataFrame
    router: Router
    probes: int
    recall: float = 1.0

    @property
    def partitions(self) -> int:
        return len(self.router.bias)

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        k: int = 5,
        target_recall: float = 0.98,
        partition_rows: int = 256,
        sample_rows: int = 20_000,
        test_rows: int = 200,
    ) -> PartitionIndex:
        """Index every valid row of ``vec_id`` and ``embedding`` that has the most common dimension.

        Partitions are learned on at most ``sample_rows`` vectors, sampled by a hash of their id.
        They hold about ``partition_rows`` vectors each, or more if the sample is too small to learn
        that many partitions. Up to ``test_rows`` of the sample are held out and searched by brute
        force to find the number of probes at which recall@k reaches ``target_recall``.
        """
        vectors = pin(filter_valid_vectors(embeddings))
        dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
        dim, count = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
        vectors = vectors.filter(F.size("vector") == dim)

        sample = bounded_sample(
            vectors, F.xxhash64("vec_id") / 2.0**64 + 0.5, sample_rows
        )
        held_out = sample[: min(test_rows, len(sample) // 4)]
        train = sample[len(held_out) :]
        num_partitions = min(
            max(count // partition_rows, 16), len(train) // _SAMPLES_PER_PARTITION
        )
        if num_partitions <= 1:
            router = Router(np.zeros((dim, 1)), np.zeros(1))
            return cls(_assign_partitions(vectors, router), router, probes=1)
        unit_vecs = _l2_normalize(_to_scaled_matrix(train["vector"]))
        router = Router.fit(
            unit_vecs, _build_knn_graph(vectors.sparkSession, unit_vecs), num_partitions
        )
        exhaustive_index = cls(
            _assign_partitions(vectors, router), router, probes=num_partitions
        )
        return exhaustive_index._with_fewest_probes(held_out, k, target_recall)

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and cosine ``score`` of each query's top ``k``.

        ``queries`` has the same columns as the indexed table. A query never matches its own id,
        ties go to the smaller id, and an invalid query or one of another dimension returns no rows.
        """
        valid_queries = pin(filter_valid_vectors(queries)).filter(
            F.size("vector") == len(self.router.weights)
        )
        hits = self._nearest(valid_queries, k)
        return hits.select("query_id", F.col("rank").cast("int"), "vec_id", "score")

    def _nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """Find each query's top ``k``, salting both sides to spread skewed bundles across tasks."""
        sizes = _counts(self.rows, "partition", self.partitions)
        bundle = F.col("bundle")
        max_task_rows = _BLOCKS_PER_TASK * BLOCK_ROWS
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        task_rows = min(sizes.sum() // parallelism + 1, max_task_rows)
        # Partitions come from recursive bisection, so nearby ids are also close in vector space.
        bundle_ids = (sizes.cumsum() - sizes) // task_rows
        rows = self.rows.withColumn("bundle", F.lit(bundle_ids)[F.col("partition")])

        def get_bundle(partition: Column) -> Column:
            return F.lit(bundle_ids)[partition]

        routed_queries = (
            _route_vectors(queries, self.router, self.probes)
            .withColumn(
                "bundle",
                F.explode(F.array_distinct(F.transform("partitions", get_bundle))),
            )
            .withColumn(
                "partitions", F.filter("partitions", lambda p: get_bundle(p) == bundle)
            )
        )
        row_blocks = np.maximum(
            np.bincount(bundle_ids, sizes).astype(np.int64) // task_rows, 1
        )
        query_blocks = (
            _counts(routed_queries, "bundle", len(row_blocks)) // max_task_rows + 1
        )
        num_blocks = {
            "row_block": F.lit(row_blocks)[bundle],
            "query_block": F.lit(query_blocks)[bundle],
        }

        def salt_and_group(df: DataFrame, salt_col: str, replica_col: str):
            salted = df.withColumn(
                salt_col, F.pmod(F.xxhash64("vec_id"), num_blocks[salt_col])
            )
            replicated = salted.withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), num_blocks[replica_col] - 1)),
            )
            return replicated.groupBy("bundle", *num_blocks)

        cogrouped = salt_and_group(routed_queries, "query_block", "row_block").cogroup(
            salt_and_group(rows, *num_blocks)
        )
        hits = cogrouped.applyInArrow(partial(_knn_across_partitions, k), _HIT_SCHEMA)
        return top_per_group(
            hits, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank"
        )

    def _with_fewest_probes(
        self, held_out: pa.Table, k: int, target_recall: float
    ) -> PartitionIndex:
        ground_truth = self._nearest(
            self.rows.sparkSession.createDataFrame(held_out), k
        ).collect()
        probe_order = self.router.likeliest(
            _l2_normalize(_to_scaled_matrix(held_out["vector"])), self.partitions
        )
        probe_ranks = dict(
            zip(held_out["vec_id"].to_pylist(), probe_order.argsort(1) + 1)
        )
        probes_needed = np.array(
            [probe_ranks[hit.query_id][hit.partition] for hit in ground_truth]
        )
        probes = max(2, int(np.quantile(probes_needed, target_recall, method="higher")))
        recall = float((probes_needed <= probes).mean())
        log.info(
            "recall is %.3f with %d of %d partitions", recall, probes, self.partitions
        )
        return replace(self, probes=probes, recall=recall)
