"""Tokenization, sentence splitting, summarization and sentiment as built-in Spark expressions."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_NON_TOKEN_PATTERN = r"[^\p{L}\p{N}]+"
_WHITESPACE = " \t\r\n"
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])[ \t\r\n]+"

# English words that negate the following word.
NEGATORS = ("not", "no", "nor", "never", "hardly", "scarcely", "barely", "without")

# Shorter tokens are mostly stop words and say little about a review's topic.
_SIGNIFICANT_TOKEN_PATTERN = r"[\p{L}\p{N}]{4,}"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row; inside a lambda Spark would recompute it per element."""
    return F.get(F.transform(F.array(value), body), 0)


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def tokens(text: Column | str) -> Column:
    """Tokenize lowercased text into maximal runs of Unicode letters and digits; null stays null."""
    return _extract_matches(text, _TOKEN_PATTERN)


def tokenize_with_negation(text: Column | str, negators: Collection[str]) -> Column:
    """Tokenize like ``tokens``, but join a negator to the next word, as in ``not harsh``."""
    return _extract_matches(
        text, f"(?:(?:{'|'.join(map(re.escape, negators))}) )?{_TOKEN_PATTERN}"
    )


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and remove everything except letters and digits."""
    return F.regexp_replace(F.lower(text), _NON_TOKEN_PATTERN, "")


def term_counts(words: Column | str) -> Column:
    """Return a map from each distinct word in an array to its count.

    Sorts the words and computes run lengths, which stays efficient for very long reviews.
    """

    def count_runs(sorted_words: Column) -> Column:
        end_markers = F.transform(
            sorted_words,
            lambda w, i: F.when(~w.eqNullSafe(F.get(sorted_words, i + 1)), i),
        )
        return _let(
            F.array_compact(end_markers),
            lambda run_ends: F.map_from_arrays(
                F.transform(run_ends, lambda end: F.get(sorted_words, end)),
                F.transform(
                    run_ends,
                    lambda end, i: end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1)),
                ),
            ),
        )

    return _let(F.sort_array(words), count_runs)


def split_sentences(text: Column | str) -> Column:
    """Split on whitespace after ``.``, ``!`` or ``?``; null or blank text gives an empty array."""
    stripped = F.btrim(F.coalesce(text, F.lit("")), F.lit(_WHITESPACE))
    return F.array_remove(F.split(stripped, _SENTENCE_BREAK_PATTERN), "")


def extract_key_sentence(text: Column | str) -> Column:
    """Return the sentence whose significant words are most frequent in the text (Luhn, 1958).

    Ties go to the earliest sentence. Returns null for null or blank text.
    """

    def find_best_position(words_by_sentence: Column) -> Column:
        def score_sentences(counts: Column) -> Column:
            def score_sentence(words: Column) -> Column:
                return F.aggregate(
                    F.array_distinct(words), F.lit(0), lambda acc, w: acc + counts[w]
                )

            return F.transform(words_by_sentence, score_sentence)

        sentence_scores = _let(
            term_counts(F.flatten(words_by_sentence)), score_sentences
        )
        return _let(
            sentence_scores,
            lambda scores: F.array_position(scores, F.array_max(scores)).cast("int"),
        )

    def select_sentence(sentences: Column) -> Column:
        words = F.transform(
            sentences,
            lambda sentence: _extract_matches(sentence, _SIGNIFICANT_TOKEN_PATTERN),
        )
        return F.try_element_at(sentences, _let(words, find_best_position))

    return _let(split_sentences(text), select_sentence)


def sentiment(
    text: Column | str,
    positive_words: Collection[str],
    negative_words: Collection[str],
    negators: Collection[str],
) -> Column:
    """Compute ``(positive - negative) / (positive + negative)`` over the text's sentiment words.

    A negator flips the next word's polarity. Returns 0 if no word matches, and null for null text.
    """

    def score_words(words: Column) -> Column:
        def score_word(word: Column, position: Column) -> Column:
            negation_sign = F.when(
                F.get(words, position - 1).isin(list(negators)), -1
            ).otherwise(1)
            return (
                F.when(word.isin(list(positive_words)), negation_sign)
                .when(word.isin(list(negative_words)), -negation_sign)
                .otherwise(0)
            )

        return F.array_remove(F.transform(words, score_word), 0)

    def mean(polarities: Column) -> Column:
        net_polarity = F.aggregate(
            polarities, F.lit(0), lambda acc, polarity: acc + polarity
        )
        return net_polarity / F.greatest(F.array_size(polarities), F.lit(1))

    return _let(_let(tokens(text), score_words), mean)
