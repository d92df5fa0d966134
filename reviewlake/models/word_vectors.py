"""Word vectors learned from the notes: positive PMI, then SVD (Levy and Goldberg, 2014).

Only counts are needed, which allows map-side aggregation and gives the same vectors however the
data is partitioned. Contexts are hashed into a fixed number of signed buckets (Weinberger et al.,
2009), so the decomposition has the same small size for any vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.text import tokens
from reviewlake.functions.vectors import as_lists, as_matrix, dense, unit_rows
from reviewlake.operators.gram import gram_matrix
from reviewlake.operators.joins import null_safe_join, union_by_name
from reviewlake.operators.neighbors import nearest_others
from reviewlake.runtime import pin

_NUM_SLOTS = 512
_CONTEXT_SMOOTHING = 0.75


def _compute_ppmi(
    notes: DataFrame, vocabulary: DataFrame, window_size: int
) -> DataFrame:
    """Compute the positive PMI of each term with each ``context``, a word at a given offset."""
    offsets = range(1, window_size + 1)
    shifted_tokens = ", ".join(
        f"slice(tokens, {offset + 1}, size(tokens))" for offset in offsets
    )
    right_contexts = ", ".join(f"{offset}, `{offset}`" for offset in offsets)
    symmetric_pairs = "first, gap || ' ' || second, second, -gap || ' ' || first"
    cooccurrences = pin(
        notes.selectExpr(f"inline(arrays_zip(tokens, {shifted_tokens}))")
        .selectExpr(
            "tokens AS first",
            f"stack({window_size}, {right_contexts}) AS (gap, second)",
        )
        .dropna()
        .groupBy("first", "gap", "second")
        .count()
        .selectExpr(f"stack(2, {symmetric_pairs}) AS (term, context)", "count")
        .join(vocabulary, "term", "left_semi")
    )
    term_counts = cooccurrences.groupBy("term").agg(F.sum("count").alias("term_count"))
    context_weights = cooccurrences.groupBy("context").agg(
        F.pow(F.sum("count"), _CONTEXT_SMOOTHING).alias("mass")
    )
    return (
        null_safe_join(
            null_safe_join(cooccurrences, context_weights, ["context"]),
            term_counts,
            ["term"],
        )
        .withColumn("all_mass", context_weights.agg(F.sum("mass")).scalar())
        .selectExpr(
            "term", "context", "ln(count / term_count / (mass / all_mass)) AS weight"
        )
        .filter("weight > 0")
    )


def learn_word_vectors(
    reviews: DataFrame,
    min_doc_freq: int = 20,
    dimensions: int = 32,
    window_size: int = 2,
) -> DataFrame:
    """Learn a unit-length ``embedding`` for each ``term`` in at least ``min_doc_freq`` notes.

    The result can be used in place of a lexicon to embed notes or queries.
    """
    notes = reviews.filter("description IS NOT NULL").select(
        tokens("description").alias("tokens")
    )
    doc_freqs = (
        notes.selectExpr("explode(array_distinct(tokens)) AS term")
        .groupBy("term")
        .count()
    )
    vocabulary = pin(doc_freqs.filter(F.col("count") >= min_doc_freq).select("term"))
    # Add a low-weight self-context so that terms with no co-occurrences get a nonzero vector.
    self_contexts = vocabulary.selectExpr("term", "term AS context", "1e-3 AS weight")
    sparse_vectors = pin(
        union_by_name(_compute_ppmi(notes, vocabulary, window_size), self_contexts)
        .groupBy("term", F.expr(f"pmod(xxhash64(context), {_NUM_SLOTS}) AS slot"))
        .agg(F.expr("sum(if(hash(context) < 0, -weight, weight)) AS weight"))
        .groupBy("term")
        .agg(
            F.expr("collect_list((slot, weight)) AS slots"),
            F.expr("sqrt(sum(weight * weight)) AS length"),
        )
    )
    normalized = F.expr("transform(slots, s -> (s.slot, s.weight / length))")
    dense_vectors = sparse_vectors.select(
        "term", dense(normalized, _NUM_SLOTS).alias("profile")
    )
    components = np.linalg.eigh(gram_matrix(dense_vectors, "profile", _NUM_SLOTS))[1][
        :, ::-1
    ][:, :dimensions]

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return as_lists(unit_rows(as_matrix(vectors, _NUM_SLOTS) @ components))

    return dense_vectors.select("term", project("profile").alias("embedding"))


def find_nearest_words(word_vectors: DataFrame, k: int = 5) -> DataFrame:
    """Find each term's exact ``k`` nearest neighbors by cosine similarity, excluding itself."""
    vectors = word_vectors.selectExpr("term", "embedding AS vector")
    return nearest_others(vectors, "term", k, reach=1.0)


def opinion_word_share(neighbors: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the fraction of opinion words' neighbors that are also opinion words."""
    opinion_words = lexicon.filter("polarity != 0").select("term")
    return (
        neighbors.join(opinion_words, "term", "left_semi")
        .join(
            opinion_words.selectExpr("term AS neighbor", "true AS alike"),
            "neighbor",
            "left",
        )
        .selectExpr(
            "count(*) AS judged_rows",
            "try_divide(count(alike), count(*)) AS opinion_share",
        )
    )
