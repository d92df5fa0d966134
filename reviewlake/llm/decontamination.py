"""Detect exact and edited benchmark items in training text by seeding and local alignment.

The first corpus pass counts the benchmark's words to estimate the probability of each item n-gram.
Counting n-grams directly would not work, because a frequently leaked item would appear common. The
second pass extracts the passages around rare n-grams (seeds). Passages and items are then joined on
the seed, and each candidate pair is scored with Smith-Waterman alignment.

Words shared by many items are aligned once per group. An item in the group is aligned individually
only where its unshared words could change the result, so scores match those of aligning every item.

Only passages containing a seed are shuffled, never the full corpus. The benchmark can be any size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    concat_ranges,
    offsets_to_row_indices,
    to_lists,
)
from reviewlake.llm.documents import (
    flat_map_texts,
    join_doc_results,
    as_lookup_table,
    build_output_schema,
    with_digest,
)
from reviewlake.llm.smith_waterman import MATCH, MISMATCH, align
from reviewlake.llm.words import TokenizedTexts, ngrams
from reviewlake.operators.joins import null_safe_join, union_by_name
from reviewlake.runtime import pin, repartition_if_small

# Longer items are aligned in segments of this many words, with 50% overlap.
SEGMENT_WORDS = 64

# A passage is a fixed-size block of words in which seeds start, plus a margin on each side.
_STRETCH_WORDS, _MARGIN_WORDS = 64, 80
# Added to the corpus word count, since a small corpus cannot establish that a word is common.
_SMOOTHING_WORD_COUNT = 100_000
_PAIRS_PER_BATCH = 256
# Placeholder for a segment's unshared word between shared words. Matches nothing.
_MASKED_WORD = 0


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for selecting seeds and classifying an alignment as a leak.

    A seed is an n-gram of ``seed_words`` words with an estimated probability of at most
    ``max_chance``, regardless of how many items contain it. A segment's ``min_seeds`` rarest
    n-grams are always seeds. So is the rarest in every window long enough to count as a leak, which
    ensures that leaks made of common words are not missed.

    A leak must score at least as high as an exact match of ``min_share`` of the item, with a lower
    bound of ``min_words`` words (or the whole item, if shorter) and a cap of ``sure_words`` words.
    Items with fewer than ``shortest_item`` words are ignored because they would match by chance.

    A segment's words are shared if they belong to an n-gram found in more than ``max_sharers``
    segments. They are treated as an instruction if they total at most ``instruction_words`` words
    and at most ``instruction_share`` of the segment. An instruction-only match is not a leak: the
    passage must contain an unshared seed of the segment, or unshared words must improve the score.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    max_sharers: int = 20
    min_seeds: int = 3
    min_share: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    shortest_item: int = 5
    instruction_words: int = 25
    instruction_share: float = 2 / 3

    def needed_score(self, item_words: Column) -> Column:
        lower_bound = F.least(item_words, F.lit(self.min_words))
        required_words = F.greatest(item_words * self.min_share, lower_bound)
        return MATCH * F.least(required_words, F.lit(self.sure_words))

    def is_instruction(self, shared_words: Column, item_words: Column) -> Column:
        max_words = F.least(
            item_words * self.instruction_share, F.lit(self.instruction_words)
        )
        return shared_words <= max_words


def _lists(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return to_lists(
        values[concat_ranges(starts, lengths)].view(np.int64),
        lengths_to_offsets(lengths),
    )


def _build_bloom_filter(hashes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter over a single-column DataFrame and return its probe function.

    The function runs in tasks and returns the indices of matching hashes, including a few false
    positives. The filter sets two bits in one 64-bit word per hash and uses at most 16 MiB.
    """
    num_slots = 2 ** min(21, max(14, hashes.count().bit_length() + 1))
    key = F.col(hashes.columns[0])
    one = F.lit(1).cast("long")
    bit_positions = (F.shiftrightunsigned(key, shift).cast("int") for shift in (52, 58))
    mask_a, mask_b = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    slots = hashes.groupBy(key.bitwiseAND(num_slots - 1)).agg(
        F.bit_or(mask_a.bitwiseOR(mask_b))
    )
    slot_indices, masks = (column.to_numpy() for column in slots.toArrow().columns)
    bitset = np.zeros(num_slots, np.int64)
    bitset[slot_indices] = masks
    broadcast_bitset = hashes.sparkSession.sparkContext.broadcast(
        bitset.view(np.uint64)
    )

    def probe(keys: np.ndarray) -> np.ndarray:
        bits = broadcast_bitset.value[keys.view(np.int64) & num_slots - 1]
        return np.flatnonzero(bits >> (keys >> 52 & 63) & bits >> (keys >> 58) & 1)

    return probe


def _segment_benchmark(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Split items into segments with ``words``, ``ngrams`` and a content hash (``piece``)."""

    def split_items(chunk: pa.RecordBatch) -> list:
        words = TokenizedTexts(chunk["text"].to_pylist())
        stride = SEGMENT_WORDS // 2
        hashes = words.hashes()
        lengths = np.diff(words.bounds)
        ngram_hashes, ngram_offsets = ngrams(hashes, words.bounds, rule.seed_words)
        is_long_enough = lengths >= max(rule.shortest_item, rule.seed_words)
        counts = np.maximum((lengths - 1) // stride, 1) * is_long_enough
        item_indices = offsets_to_row_indices(lengths_to_offsets(counts))
        sizes = np.minimum(lengths[item_indices], SEGMENT_WORDS)
        starts = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * stride,
            lengths[item_indices] - sizes,
        )
        return [
            chunk["item_id"].take(item_indices),
            _lists(hashes, words.bounds[item_indices] + starts, sizes),
            _lists(
                ngram_hashes,
                ngram_offsets[item_indices] + starts,
                sizes - rule.seed_words + 1,
            ),
        ]

    schema = build_output_schema(
        benchmark, ["item_id"], "words array<long>, ngrams array<long>"
    )
    segments = flat_map_texts(benchmark, split_items, schema, ["item_id"])
    return segments.withColumn("piece", F.xxhash64("words"))


def _compute_word_log_probs(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each vocabulary ``word`` with its smoothed corpus log probability as ``chance``."""
    probe = _build_bloom_filter(vocabulary)

    def count_words(chunk: pa.RecordBatch) -> list:
        hashes = TokenizedTexts(chunk["text"].to_pylist()).hashes()
        matches, counts = np.unique(
            hashes[probe(hashes)].view(np.int64), return_counts=True
        )
        # Store the total word count under the null key.
        return [
            pa.array([None, *matches.tolist()], pa.int64()),
            np.append(len(hashes), counts),
        ]

    partial_counts = flat_map_texts(docs, count_words, "word long, count long")
    counts = pin(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    total = (counts.agg(F.max("count")).first()[0] or 0) + _SMOOTHING_WORD_COUNT
    log_prob = F.log(F.coalesce("count", F.lit(1)) / total).alias("chance")
    return vocabulary.join(counts, "word", "left").select("word", log_prob)


def _select_seeds(candidates: Column, rule: ContaminationRule) -> Column:
    """Select seeds from a segment's n-gram structs (``chance``, ``seed``, ``is_shared``)."""
    leak_words = F.ceil(
        rule.needed_score(F.size(candidates) + rule.seed_words - 1) / MATCH
    ).cast("int")
    window_size = F.greatest(leak_words - rule.seed_words + 1, F.lit(1))
    starts = F.sequence(F.lit(1), F.size(candidates) - window_size + 1)
    window_minima = F.transform(
        starts, lambda i: F.array_min(F.slice(candidates, i, window_size))
    )
    rare = F.filter(candidates, lambda ngram: ngram.chance <= math.log(rule.max_chance))
    rarest = F.slice(F.sort_array(F.array_distinct(candidates)), 1, rule.min_seeds)
    return F.array_distinct(F.concat(rare, window_minima, rarest))


def _score_segment_ngrams(
    docs: DataFrame, segments: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each distinct segment (``piece``) with its ``words`` and scored ``grams`` in order."""
    unique_segments = segments.dropDuplicates(["piece"])
    tokens = unique_segments.select(
        "piece", F.posexplode(F.arrays_zip("words", "ngrams")).alias("place", "at")
    )
    tokens = tokens.selectExpr(
        "piece", "place", "at.words AS word", "at.ngrams AS seed"
    )
    vocabulary = pin(segments.select(F.explode("words").alias("word")).distinct())
    ngram_window = (
        Window.partitionBy("piece").orderBy("place").rowsBetween(0, rule.seed_words - 1)
    )
    scored_ngrams = pin(
        null_safe_join(tokens, _compute_word_log_probs(docs, vocabulary), ["word"])
        .select(
            "piece", "place", "seed", F.sum("chance").over(ngram_window).alias("chance")
        )
        .dropna()
    )
    is_shared = (F.count_distinct("piece") > rule.max_sharers).alias("is_shared")
    ngram = F.struct("place", F.struct("chance", "seed", "is_shared").alias("gram"))
    return (
        null_safe_join(
            scored_ngrams, scored_ngrams.groupBy("seed").agg(is_shared), ["seed"]
        )
        .groupBy("piece")
        .agg(F.sort_array(F.collect_list(ngram))["gram"].alias("grams"))
        .join(unique_segments.select("piece", "words"), "piece")
    )


def _build_segment_profiles(
    scored_segments: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Compute each segment's ``seeds``, unshared words (``own``) and ``shared`` word sequence.

    Unshared words within ``shared`` are masked. Segments with the same sequence form a ``family``.
    """
    n, size = rule.seed_words, F.size("words")

    def is_shared(position: Column) -> Column:
        first = F.greatest(position - n + 2, F.lit(1))
        count = F.least(position + 1, F.lit(n))
        return F.array_contains(F.slice("grams.is_shared", first, count), True)

    shared_positions = F.filter(F.sequence(F.lit(0), size - 1), is_shared)
    first = F.array_min(shared_positions)
    last = F.array_max(shared_positions)
    masked = F.transform(
        "words", lambda word, i: F.when(is_shared(i), word).otherwise(_MASKED_WORD)
    )
    profiles = scored_segments.select(
        "piece",
        "words",
        size.alias("size"),
        _select_seeds(F.col("grams"), rule).alias("seeds"),
        F.filter("words", lambda _, i: ~is_shared(i)).alias("own"),
        F.slice(masked, first + 1, last - first + 1).alias("shared"),
    )
    is_instruction = rule.is_instruction(size - F.size("own"), size)
    return profiles.withColumns(
        {"family": F.xxhash64("shared"), "is_instruction": is_instruction}
    )


def _build_seed_index(profiles: DataFrame) -> DataFrame:
    """Map each ``seed`` to its segment (``piece``), or to its ``family`` if the seed is shared."""
    segment = F.expr("if(is_shared, NULL, piece)")
    family = F.expr("if(is_shared, family, NULL)")
    seeds = profiles.select("piece", "family", F.inline("seeds"))
    return seeds.select(
        "seed", segment.alias("piece"), family.alias("family")
    ).distinct()


def _extract_candidate_passages(
    texts: DataFrame, seeds: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Extract passages around Bloom filter hits, with character offsets and candidate ``seeds``."""
    probe = _build_bloom_filter(seeds.select("seed"))

    def extract_passages(chunk: pa.RecordBatch) -> list:
        words = TokenizedTexts(chunk["text"].to_pylist())
        hashes = words.hashes()
        ngram_hashes, ngram_offsets = ngrams(hashes, words.bounds, rule.seed_words)
        hits = probe(ngram_hashes)
        rows = ngram_offsets.searchsorted(hits, "right") - 1
        block_starts = (hits - ngram_offsets[rows]) // _STRETCH_WORDS * _STRETCH_WORDS
        block_starts, hit_offsets = np.unique(
            words.bounds[rows] + block_starts, return_index=True
        )
        rows = rows[hit_offsets]
        starts = np.maximum(block_starts - _MARGIN_WORDS, words.bounds[rows])
        ends = np.minimum(
            block_starts + _STRETCH_WORDS + _MARGIN_WORDS, words.bounds[rows + 1]
        )
        sizes = ends - starts
        spans = words.spans(concat_ranges(starts, sizes))
        return [
            *chunk.select(passthrough_cols).take(rows).columns,
            _lists(hashes, starts, sizes),
            *(
                to_lists(offsets.astype(np.int32), lengths_to_offsets(sizes))
                for offsets in spans
            ),
            to_lists(
                ngram_hashes[hits].view(np.int64), np.append(hit_offsets, len(hits))
            ),
        ]

    passthrough_cols = ["doc_id", "digest"]
    fields = (
        "passage array<long>, starts array<int>, ends array<int>, seeds array<long>"
    )
    return flat_map_texts(
        texts,
        extract_passages,
        build_output_schema(texts, passthrough_cols, fields),
        passthrough_cols,
    )


def _align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_start in range(0, len(batch), _PAIRS_PER_BATCH):
            pairs = batch[batch_start : batch_start + _PAIRS_PER_BATCH]
            alignments = align(from_lists(pairs["words"]), from_lists(pairs["passage"]))
            (starts, offsets), (ends, _) = from_lists(pairs["starts"]), from_lists(
                pairs["ends"]
            )
            span = (
                starts[offsets[:-1] + alignments.first],
                ends[offsets[:-1] + alignments.end - 1],
            )
            passthrough = pairs.drop_columns(["words", "passage", "starts", "ends"])
            names = [*passthrough.schema.names, "points", "start", "end"]
            yield pa.record_batch(
                [*passthrough.columns, alignments.score, *span], names
            )


def _find_candidate_pairs(
    passages: DataFrame, seeds: DataFrame, target_col: str
) -> DataFrame:
    """Pair each passage ``key`` with every segment or family that has a seed in common with it."""
    seed_lookup = as_lookup_table(seeds.select("seed", target_col).dropna())
    matches = passages.select("key", F.explode("seeds").alias("seed")).join(
        seed_lookup, "seed"
    )
    return matches.select("key", target_col).distinct()


def _align_candidates(candidates: DataFrame, passages: DataFrame) -> DataFrame:
    """Align each candidate's ``words`` against the passage identified by ``key``.

    The result includes the document identifiers, ``points``, ``start`` and ``end``.
    """
    pairs = candidates.join(passages.drop("seeds"), "key")
    passthrough_cols = pairs.drop("words", "passage", "starts", "ends").columns
    return pairs.mapInArrow(
        _align_batches,
        build_output_schema(pairs, passthrough_cols, "points int, start int, end int"),
    )


def _find_realignment_candidates(
    family_hits: DataFrame,
    passages: DataFrame,
    members: DataFrame,
    rule: ContaminationRule,
) -> DataFrame:
    """Find the (``key``, ``piece``) pairs that need an individual alignment.

    For these pairs, unshared words could turn a family hit into a leak or raise a leak's score.
    ``exempt`` is the score attributable to an instruction.
    """
    segment_cols = ["piece", "size", "is_instruction"]
    unshared_words = as_lookup_table(
        members.select("family", *segment_cols, F.explode("own").alias("word"))
    )
    passage_words = family_hits.join(passages.select("key", "passage"), "key").select(
        "key", "family", "points", F.explode(F.array_distinct("passage")).alias("word")
    )
    # Upper bound: each unshared word found in the passage turns a mismatch into a match.
    max_score = F.col("points") + (MATCH - MISMATCH) * F.col("count")
    return (
        null_safe_join(passage_words, unshared_words, ["family", "word"])
        .groupBy("key", "points", *segment_cols)
        .count()
        .filter(max_score >= rule.needed_score(F.col("size")))
        .selectExpr("key", "piece", "if(is_instruction, points, 0) AS exempt")
    )


def _find_leaked_segments(
    passages: DataFrame, profiles: DataFrame, seeds: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return alignments that count as leaks, with the segment's ``piece`` and ``size``.

    A segment may have several rows, which include its best alignment.
    """
    meets_threshold = F.col("points") >= rule.needed_score(F.col("size"))
    segments = as_lookup_table(profiles.select("piece", "words", "size"))
    candidates = _find_candidate_pairs(passages, seeds, "piece")
    if seeds.filter("family IS NOT NULL").isEmpty():
        return _align_candidates(
            null_safe_join(candidates, segments, ["piece"]), passages
        ).filter(meets_threshold)

    members = profiles.filter("shared IS NOT NULL")
    words = F.first("shared").alias("words")
    min_size = F.min("size").alias("size")
    families = as_lookup_table(pin(members.groupBy("family").agg(words, min_size)))
    family_pairs = null_safe_join(
        _find_candidate_pairs(passages, seeds, "family"), families, ["family"]
    )
    family_hits = pin(_align_candidates(family_pairs, passages))
    eligible_members = as_lookup_table(
        members.filter("NOT is_instruction").select("family", "piece", "size")
    )
    member_hits = null_safe_join(
        family_hits.filter(meets_threshold).drop("size"), eligible_members, ["family"]
    )

    segment_pairs = union_by_name(
        candidates.withColumn("exempt", F.lit(0)),
        _find_realignment_candidates(family_hits, passages, members, rule),
    )
    segment_pairs = segment_pairs.groupBy("key", "piece").agg(
        F.min("exempt").alias("exempt")
    )
    aligned = _align_candidates(
        null_safe_join(segment_pairs, segments, ["piece"]), passages
    )
    return union_by_name(aligned.filter("points > exempt"), member_hits).filter(
        meets_threshold
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per document (``doc_id``, ``digest``) and leaked ``item_id``.

    ``start`` and ``end`` are the character offsets of the best alignment; ties go to the earliest.
    ``score`` is normalized by the score of an exact copy of the item, or of one segment for a long
    item. Matching ignores case and punctuation. ``benchmark`` must have ``item_id`` and ``text``.
    IDs may be null or duplicated, and items with too few words are ignored.
    """
    texts = with_digest(repartition_if_small(docs.select("doc_id", "text")))
    segments = pin(_segment_benchmark(benchmark, rule))
    profiles = pin(
        _build_segment_profiles(_score_segment_ngrams(texts, segments, rule), rule)
    )
    seeds = pin(_build_seed_index(profiles))
    passages = pin(
        _extract_candidate_passages(texts, seeds, rule).withColumn(
            "key", F.monotonically_increasing_id()
        )
    )

    leaks = _find_leaked_segments(passages, profiles, seeds, rule)
    score = (F.col("points") / (MATCH * F.col("size"))).alias("score")
    return (
        null_safe_join(
            leaks, as_lookup_table(segments.select("piece", "item_id")), ["piece"]
        )
        .groupBy("doc_id", "digest", "item_id")
        .agg(F.min(F.struct(-score, "start", "end", score)).alias("best"))
        .select("doc_id", "digest", "item_id", "best.score", "best.start", "best.end")
    )


def flag_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and top leak's ``score``, item and span.

    Score ties go to the smallest item ID. Clean rows have a score of 0 and a null item and span.
    """
    leaks = find_contamination(docs, benchmark, rule)
    top_leak = F.min_by(
        F.struct(leaks.columns), F.struct(-F.col("score"), "item_id")
    ).alias("worst")
    results = pin(leaks.groupBy("doc_id", "digest").agg(top_leak).select("worst.*"))
    return join_doc_results(docs, results, "left").select(
        "docs.doc_id",
        F.isnotnull("found.score").alias("contaminated"),
        F.coalesce("found.score", F.lit(0.0)).alias("score"),
        *("found.item_id", "found.start", "found.end"),
    )


def drop_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop rows that contain a leaked benchmark item, preserving all columns."""
    contaminated = (
        find_contamination(docs, benchmark, rule).select("doc_id", "digest").distinct()
    )
    return join_doc_results(docs, pin(contaminated), "left_anti")
