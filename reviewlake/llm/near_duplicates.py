"""Cluster exact and near duplicates using Order MinHash and banded alignment.

Two texts are connected by an edge if they share a bucket and their similarity meets the threshold.
Clusters are the connected components of that graph. A skewed bucket may hold a third of the
corpus, so its pairs are never fully materialized. Clusters are built iteratively instead:

1. A bucket is open while its members span multiple clusters. Pivots are sampled from the members
   outside its largest cluster (``outsiders``) and compared with all members in bounded-size tiles.
2. Each tile prunes pairs with a bitmap filter that has no false negatives. The top candidate pairs
   per cluster are verified by alignment, and the resulting edges merge clusters.
3. A member is removed from a bucket once all its pairs there are resolved. The pivot and candidate
   limits grow each iteration until nothing is truncated, so the result is the same as aligning
   every pair in every bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import arrays
from reviewlake.llm.documents import (
    join_doc_results,
    as_lookup_table,
    map_texts,
    with_digest,
)
from reviewlake.llm.order_minhash import (
    OrderMinHash,
    are_similar,
    build_parity_bitmaps,
    similarity_upper_bounds,
)
from reviewlake.operators.components import connected_components
from reviewlake.operators.joins import null_safe_join
from reviewlake.operators.ranking import top_per_group
from reviewlake.runtime import pin, repartition_if_small

_EPSILON = 1e-9
_TEXTS_PER_TASK = 20_000
_PAIR_SCHEMA = "a binary, b binary, class_a binary, class_b binary, ceiling double"


@dataclass(frozen=True)
class ExecutionConfig:
    """Tuning parameters for iteration and task sizes. They do not affect the resulting clusters."""

    first_pivots: int = 32
    first_proposals: int = 2
    growth: int = 64
    tile_side: int = 512
    last_links: int = 100_000


def _select_top_pairs(tiles: pa.Array, threshold: float, limit: int) -> pa.RecordBatch:
    """Return the top ``limit`` pivot-member pairs per cluster, ranked by similarity upper bound."""
    rows = tiles.flatten()
    offsets = arrays.lengths_to_offsets(tiles.value_lengths())
    lengths, is_pivot, is_member, is_outsider = (
        rows.field(name).to_numpy(zero_copy_only=False)
        for name in ("length", "is_pivot", "is_member", "is_outsider")
    )
    key_arrays = [rows.field("digest"), rows.field("component")]
    text_ids, cluster_ids = (
        keys.dictionary_encode().indices.to_numpy() for keys in key_arrays
    )

    pivots = np.flatnonzero(is_pivot)
    members = np.flatnonzero(is_member)
    member_offsets = members.searchsorted(offsets)
    tile_ids = arrays.offsets_to_row_indices(offsets)[pivots]
    pair_counts = np.diff(member_offsets)[tile_ids]
    a, b = members[
        arrays.concat_ranges(member_offsets[tile_ids], pair_counts)
    ], np.repeat(pivots, pair_counts)
    shorter = np.minimum(lengths[a], lengths[b])
    longer = np.maximum(lengths[a], lengths[b])
    is_candidate = (cluster_ids[a] != cluster_ids[b]) & (
        shorter >= (threshold - _EPSILON) * longer
    )
    a, b = a[is_candidate], b[is_candidate]

    upper_bounds = similarity_upper_bounds(
        lengths, *arrays.from_lists(rows.field("bitmap")), a, b
    )
    a, b, upper_bounds = (
        arr[upper_bounds >= threshold - _EPSILON] for arr in (a, b, upper_bounds)
    )
    # Count each pair against the smaller cluster; the largest would hit its limit after only a few.
    a, b = np.where(is_outsider[a], [a, b], [b, a])
    _, unique_idx = np.unique(
        text_ids[a].astype(np.int64) << 32 | text_ids[b], return_index=True
    )
    order = unique_idx[
        np.lexsort([-upper_bounds[unique_idx], cluster_ids[a[unique_idx]]])
    ]
    top_idx = order[arrays.positions_within_runs(cluster_ids[a[order]]) < limit]
    pair_keys = [keys.take(side[top_idx]) for keys in key_arrays for side in (a, b)]
    return pa.record_batch(
        [*pair_keys, upper_bounds[top_idx]], ["a", "b", "class_a", "class_b", "ceiling"]
    )


def _generate_candidate_pairs(
    threshold: float, limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in arrays.slice_by_weight(
            batch["pairs"].to_numpy() + 64, 2**19
        ):
            yield _select_top_pairs(batch["tile"][batch_slice], threshold, limit)


def _verify_candidate_pairs(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = (
            arrays.from_lists(batch[name]) for name in ("shingles_a", "shingles_b")
        )
        a, b = (np.split(values, offsets[1:-1]) for values, offsets in sides)
        is_similar = [are_similar(*pair, threshold) for pair in zip(a, b)]
        yield pc.filter(batch.select(["class_a", "class_b"]), is_similar)


class _ClusterBuilder:
    """Iteratively clusters the texts that share a bucket with another text."""

    def __init__(
        self,
        texts: DataFrame,
        num_texts: int,
        minhash: OrderMinHash,
        threshold: float,
        config: ExecutionConfig,
    ):
        def compute_profiles(chunk: pa.Array) -> list:
            shingles, offsets = minhash.shingles(chunk.to_pylist())
            bitmaps = arrays.to_lists(*build_parity_bitmaps(shingles, offsets))
            return [bitmaps, arrays.to_lists(shingles.view(np.int64), offsets)]

        self.threshold, self.pace = threshold, config
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        self.tasks = max(parallelism, num_texts // _TEXTS_PER_TASK)
        schema = "bitmap array<long>, shingles array<long>"
        self.profiles = pin(
            map_texts(texts.coalesce(self.tasks), compute_profiles, schema, ["digest"])
        )

    def _pin(self, df: DataFrame) -> DataFrame:
        """Coalesce and pin ``df``. It scales with the candidates, which may be few in a large corpus."""
        return pin(df.coalesce(self.tasks))

    def merges(self, members: DataFrame) -> Iterator[DataFrame]:
        """Yield each iteration's mapping from newly connected ``component`` to ``merged`` cluster."""
        pivot_limit = self.pace.first_pivots
        pair_limit = self.pace.first_proposals
        while True:
            buckets, max_outsiders = self._open_buckets(members)
            if not max_outsiders:
                return
            active_members = self._pin(null_safe_join(members, buckets, ["bucket"]))
            if (
                pivot_limit > self.pace.first_pivots
                and max_outsiders > self.pace.tile_side
            ):
                active_members = self._without_loners(active_members)
            pairs = self._proposed_pairs(
                self._tiles(active_members, pivot_limit), pair_limit
            )
            max_rank = pairs.agg(F.max("place")).first()[0] or 0
            pairs_at_limit = pairs.filter(F.col("place") == pair_limit)
            members = _filter_pending_members(
                active_members, pivot_limit, pairs_at_limit
            ).select(members.columns)
            if max_rank:
                components = connected_components(
                    self._links(pairs), self.pace.last_links
                )
                yield (
                    mapping := as_lookup_table(
                        self._pin(components.toDF("component", "merged"))
                    )
                )
                members = _relabel_components(members, mapping)
            if max_outsiders <= pivot_limit and max_rank < pair_limit:
                return
            members = self._pin(members)
            pivot_limit = pivot_limit * self.pace.growth
            pair_limit = pair_limit * self.pace.growth

    def _open_buckets(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Return open buckets with their largest (``main``) cluster, and the maximum outsider count.

        Buckets with identical members are deduplicated to avoid redundant comparisons.
        """
        agg_exprs = [
            F.bit_xor("roll").alias("roll"),
            F.min("shortest").alias("shortest"),
        ]
        largest_cluster = F.max(F.struct("members", "component")).alias("largest")
        buckets = self._pin(
            members.withColumns(
                {"roll": F.xxhash64("digest"), "shortest": F.col("length")}
            )
            .groupBy("bucket", "component")
            .agg(F.count("*").alias("members"), *agg_exprs)
            .groupBy("bucket")
            .agg(F.sum("members").alias("members"), largest_cluster, *agg_exprs)
            .withColumn("outsiders", F.col("members") - F.col("largest.members"))
            .filter("outsiders > 0")
            .withColumn("main", F.col("largest.component"))
            .groupBy("roll", "members", "outsiders", "shortest", "main")
            .agg(F.min("bucket").alias("bucket"))
            .drop("roll")
        )
        return as_lookup_table(buckets), buckets.agg(F.max("outsiders")).first()[0] or 0

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune texts with too many unshared shingles to meet the threshold from oversized buckets.

        This removes the many texts that only share a passage, at the cost of one shingle count.
        """
        is_oversized = F.col("outsiders") > self.pace.tile_side
        digests_to_check = as_lookup_table(
            self._pin(members.filter(is_oversized).select("digest").distinct())
        )
        unshared_counts = self._pin(
            self.profiles.join(digests_to_check, "digest", "left_semi")
            .select(F.xxhash64("digest").alias("owner"), "shingles")
            .select("owner", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(
                *map(
                    F.expr,
                    ["min(owner) AS owner", "max(owner) AS last", "count(*) AS n"],
                )
            )
            .filter("owner = last")
            .groupBy("owner")
            .agg(F.sum("n").alias("own"))
        )
        shared_count = F.col("length") - F.col("own")
        upper_bound = shared_count / (
            F.col("own") + F.greatest(shared_count, "shortest")
        )
        should_keep = (
            ~is_oversized | F.isnull("own") | (upper_bound >= self.threshold - _EPSILON)
        )
        keyed_members = members.withColumn("owner", F.xxhash64("digest"))
        joined = null_safe_join(
            keyed_members, as_lookup_table(unshared_counts), ["owner"], "left"
        )
        return self._pin(joined.filter(should_keep).select(members.columns))

    def _tiles(self, members: DataFrame, pivot_limit: int) -> DataFrame:
        """Hash-partition each bucket into a grid of tiles: pivots by row, all members by column."""
        num_rows = F.ceil(
            F.least("outsiders", F.lit(pivot_limit)) / self.pace.tile_side
        )
        num_cols = F.ceil(F.col("members") / self.pace.tile_side)
        sample_key, row_idx, col_idx = (
            F.pmod(F.xxhash64(F.lit(salt), "bucket", "digest"), modulus)
            for salt, modulus in enumerate([F.col("outsiders"), num_rows, num_cols])
        )
        is_outsider = F.col("component") != F.col("main")
        is_pivot = is_outsider & (sample_key < pivot_limit)
        col_cells = F.sequence(col_idx, num_rows * num_cols - 1, num_cols)
        row_cells = F.sequence(row_idx * num_cols, (row_idx + 1) * num_cols - 1)
        cells = F.when(is_pivot, F.array_union(col_cells, row_cells)).otherwise(
            col_cells
        )
        cell = F.col("cell")
        entry = F.struct(
            *("digest", "component", "length", "bitmap"),
            is_outsider.alias("is_outsider"),
            (is_pivot & (cell - cell % num_cols == row_idx * num_cols)).alias(
                "is_pivot"
            ),
            (cell % num_cols == col_idx).alias("is_member"),
        )
        pair_count = F.count_if("entry.is_pivot") * F.count_if("entry.is_member")
        return (
            members.join(self.profiles.select("digest", "bitmap"), "digest")
            .withColumn("cell", F.explode(cells))
            .select("bucket", "cell", entry.alias("entry"))
            .coalesce(self.tasks)
            .groupBy("bucket", "cell")
            .agg(F.collect_list("entry").alias("tile"), pair_count.alias("pairs"))
        )

    def _proposed_pairs(self, tiles: DataFrame, limit: int) -> DataFrame:
        generate_pairs = partial(_generate_candidate_pairs, self.threshold, limit)
        candidates = (
            tiles.coalesce(self.tasks)
            .mapInArrow(generate_pairs, _PAIR_SCHEMA)
            .distinct()
        )
        order_by = [F.desc("ceiling"), F.col("a"), F.col("b")]
        return self._pin(
            top_per_group(candidates, ["class_a"], order_by, limit, "place")
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Return an edge between clusters ``a`` and ``b`` for each pair verified by alignment."""
        endpoints = F.sort_array(
            F.array(*(F.expr(f"({e} AS text, class_{e} AS class)") for e in "ab"))
        )
        key_cols = [
            endpoints[side][field] for field in ("text", "class") for side in (0, 1)
        ]
        pairs = as_lookup_table(
            self._pin(pairs.select(*key_cols).toDF(*pairs.columns[:4]).distinct())
        )
        # 31 bits are enough to distinguish shingles within a pair, which halves the shuffle size.
        shingles = F.transform(
            "shingles", lambda x: F.shiftrightunsigned(x, 33).cast("int")
        )
        a, b = (
            self.profiles.withColumnRenamed("digest", side)
            .join(pairs, side)
            .select(*pairs.columns, shingles.alias(f"shingles_{side}"))
            for side in "ab"
        )
        # Use the pair as the join key to avoid skew when one text appears in many pairs.
        joined = a.join(b, pairs.columns).coalesce(self.tasks)
        verify_pairs = partial(_verify_candidate_pairs, self.threshold)
        return joined.mapInArrow(verify_pairs, "class_a binary, class_b binary").toDF(
            "a", "b"
        )


def _filter_pending_members(
    members: DataFrame, pivot_limit: int, pairs_at_limit: DataFrame
) -> DataFrame:
    """Drop outsiders that have been compared with their whole bucket and have no pending pairs."""
    pending_clusters = as_lookup_table(
        pairs_at_limit.selectExpr("class_a AS component", "true AS waits")
    )
    is_fully_compared = (F.col("component") != F.col("main")) & (
        F.col("outsiders") <= pivot_limit
    )
    return null_safe_join(members, pending_clusters, ["component"], "left").filter(
        ~is_fully_compared | F.col("waits")
    )


def _relabel_components(df: DataFrame, mapping: DataFrame) -> DataFrame:
    joined = null_safe_join(df, mapping, ["component"], "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple distinct texts, deduplicated by digest."""
    members = sketches.select("digest", "length", F.explode("buckets").alias("bucket"))
    text_hash = F.xxhash64("digest")
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min(text_hash) < F.max(text_hash)).alias("mixed"))
        .filter("mixed")
    )
    candidates = members.join(
        as_lookup_table(pin(mixed_buckets.select("bucket"))), "bucket", "left_semi"
    )
    return pin(candidates.distinct().withColumn("component", F.col("digest")))


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    minhash: OrderMinHash = OrderMinHash(),
    config: ExecutionConfig = ExecutionConfig(),
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, text ``digest``, ``class_id`` and ``keep`` per row.

    ``class_id`` is the smallest id in the cluster, and ``keep`` marks that row. Null ids sort last,
    and ties are broken by the smaller digest. A text shorter than a shingle counts as one shingle.
    Texts with no words, including null and empty texts, are duplicates only on an exact match.
    """

    def compute_sketches(chunk: pa.Array) -> list:
        shingles, offsets = minhash.shingles(chunk.to_pylist())
        return [np.diff(offsets), arrays.to_lists(*minhash.buckets(shingles, offsets))]

    texts = with_digest(repartition_if_small(docs.select("doc_id", "text")))
    schema = "length long, buckets array<long>"
    sketches = pin(map_texts(texts, compute_sketches, schema, ["doc_id", "digest"]))
    members = _find_candidate_buckets(sketches)
    candidates = pin(members.select("digest").distinct())

    assignments = sketches.select(
        "doc_id", "digest", F.col("digest").alias("component")
    )
    if num_candidates := candidates.count():
        candidate_texts = texts.join(
            as_lookup_table(candidates), "digest", "left_semi"
        ).dropDuplicates(["digest"])
        for mapping in _ClusterBuilder(
            candidate_texts, num_candidates, minhash, threshold, config
        ).merges(members):
            assignments = _relabel_components(assignments, mapping)

    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first")
    clusters = (
        assignments.groupBy("component")
        .agg(first_doc, F.count("*").alias("size"))
        .filter("size > 1")
    )
    canonical_docs = clusters.selectExpr(
        "component", "first.doc_id first_id", "first.digest first_text"
    )
    return null_safe_join(
        assignments, as_lookup_table(pin(canonical_docs)), ["component"], "left"
    ).selectExpr(
        "doc_id",
        "digest",
        "coalesce(first_id, doc_id) AS class_id",
        "first_text IS NULL OR (first_id <=> doc_id AND first_text = digest) AS keep",
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep one row per cluster, with all its columns. Ties on id and text are broken arbitrarily."""
    clusters = cluster_near_duplicates(docs, threshold)
    row_counts = clusters.groupBy("doc_id", "digest", "keep").count()
    duplicates = pin(row_counts.filter("NOT keep OR count > 1"))
    deduplicated = join_doc_results(docs, duplicates, "left_anti")
    tied_keys = duplicates.filter("keep")
    if tied_keys.isEmpty():
        return deduplicated
    tied_groups = join_doc_results(docs, tied_keys, "inner").groupBy(
        "found.doc_id", "found.digest"
    )
    return deduplicated.union(
        tied_groups.agg(F.first(F.struct("docs.*")).alias("row")).select("row.*")
    )
