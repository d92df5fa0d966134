"""Keyword-based fallback summarizer for lakes without a language model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.keys import digest
from reviewlake.functions.text import NEGATORS, tokenize_with_negation
from reviewlake.operators.joins import null_safe_join, union_by_name
from reviewlake.runtime import pin

MAX_BROADCAST_WORDS = 500_000
NOTES_PER_TASK = 50_000

_NUM_KEYWORDS = 3
_SUMMARY_EXPR = """CASE WHEN words IS NULL THEN 'Nothing stands out.' ELSE 'Notable for ' || concat_ws(
    ' and ', nullif(array_join(slice(words, 1, size(words) - 1), ', '), ''), element_at(words, -1)
) || '.' END"""


def _rank_keywords(term_freqs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each note's top keywords from ``vocabulary`` as ``best``, with their sort keys."""
    entry = F.struct(F.expr("-uses * interest AS dullness"), "place", "word")
    top_keywords = F.slice(F.sort_array(F.collect_list(entry)), 1, _NUM_KEYWORDS).alias(
        "best"
    )
    return (
        term_freqs.join(vocabulary.select("word", "interest"), "word")
        .groupBy("_text")
        .agg(top_keywords)
    )


def _extract_keywords(term_freqs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Run ``_rank_keywords``, shuffling only the rare words that do not fit in the broadcast."""
    vocab_size, total_count = vocabulary.selectExpr("count(*)", "sum(count)").first()
    if vocab_size <= MAX_BROADCAST_WORDS:
        return _rank_keywords(term_freqs, F.broadcast(vocabulary))
    is_common = F.col("count") > total_count / MAX_BROADCAST_WORDS
    common_vocab = F.broadcast(vocabulary.filter(is_common))
    rare_keywords = _rank_keywords(
        term_freqs.join(common_vocab, "word", "left_anti"),
        vocabulary.filter(~is_common),
    )
    top_keywords = F.slice(
        F.sort_array(F.flatten(F.collect_list("best"))), 1, _NUM_KEYWORDS
    ).alias("best")
    return (
        union_by_name(_rank_keywords(term_freqs, common_vocab), rare_keywords)
        .groupBy("_text")
        .agg(top_keywords)
    )


def gist(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Scorer that adds a one-sentence summary built from each note's top keywords.

    Words are ranked by term frequency, downweighting both common words and very rare ones such as
    names and typos. Negators and negated words are excluded.
    The summary is null for a null or blank note.
    """
    has_text = F.col(text).rlike(r"\S")
    words = F.filter(
        tokenize_with_negation(text, NEGATORS),
        lambda word: word.rlike(r"^\p{L}{4,}$") & ~word.isin(*NEGATORS),
    )
    distinct_texts = rows.filter(has_text).select(text).distinct()
    notes = pin(
        distinct_texts.select(digest([text]).alias("_text"), words.alias("words"))
    )
    num_notes = notes.count()
    by_word = notes.select(F.explode(F.array_distinct("words")).alias("word")).groupBy(
        "word"
    )
    word_weight = F.log1p("count") * F.log1p(num_notes / F.col("count"))
    vocabulary = pin(by_word.count().withColumn("interest", word_weight))
    # Partition by note so that words are counted and ranked without another shuffle.
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism, num_notes // NOTES_PER_TASK
    )
    term_freqs = (
        notes.repartition(num_partitions, "_text")
        .select("_text", F.posexplode("words").alias("place", "word"))
        .groupBy("_text", "word")
        .agg(F.count("*").alias("uses"), F.min("place").alias("place"))
    )
    keywords = _extract_keywords(term_freqs, vocabulary).selectExpr(
        "_text", "best.word AS words"
    )
    joined = null_safe_join(
        rows.withColumn("_text", digest([text])), keywords, ["_text"], "left"
    )
    return joined.withColumn(name, F.when(has_text, F.expr(_SUMMARY_EXPR))).drop(
        "_text", "words"
    )
