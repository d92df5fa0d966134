"""A toxicity classifier regularized for counterfactual fairness across identity groups.

Abuse often names a group, so a naive classifier learns that the identity term itself is toxic and
then flags harmless mentions. Counterfactual logit pairing (Garg et al., 2019) mitigates this: each
labelled sentence that names a group is paired with the same sentence about another group, and
training penalizes any difference between their scores.

The classifier is a sparse logistic regression on words and word stems. Feature hashing bounds the
model size without pruning the vocabulary.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.arrays import (
    lengths_to_offsets,
    from_lists,
    concat_ranges,
    offsets_to_row_indices,
    to_lists,
)
from reviewlake.llm.documents import flat_map_texts, map_texts
from reviewlake.llm.training import Adam, bounded_sample
from reviewlake.llm.words import TokenizedTexts
from reviewlake.runtime import pin, repartition_if_small

# Identity terms. Terms in the same family are interchangeable in a sentence.
IDENTITY_FAMILIES = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender"),
    (
        "christian",
        "catholic",
        "protestant",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "atheist",
    ),
    (
        "christians",
        "catholics",
        "muslims",
        "jews",
        "hindus",
        "sikhs",
        "buddhists",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "american",
        "hispanic",
        "arab",
        "indian",
    ),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)

FEATURE_BITS = 22

_STEM_LENGTH = 5
# Length normalization: above roughly this many words, the same score takes more feature hits.
_LONG_TEXT_WORDS = 500
# Longer texts are also scored in sliding windows of this many words, with 50% overlap.
_PASSAGE_WORDS = 250
_NUM_SLOTS = 2**18
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


def _extract_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and feature hash of each word, and of the stem of each longer word."""
    word_hashes = words.hashes()
    stem_hashes = words.hashes(_STEM_LENGTH)
    stem_positions = np.flatnonzero(word_hashes != stem_hashes)
    hashes = (
        np.concatenate([word_hashes, stem_hashes[stem_positions]]) >> 64 - FEATURE_BITS
    )
    return np.concatenate([np.arange(len(word_hashes)), stem_positions]), hashes.view(
        np.int64
    )


def _split_passages(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and starting word position of each passage."""
    lengths = np.diff(offsets)
    stride = _PASSAGE_WORDS // 2
    counts = (lengths - 1) // stride * (lengths > _PASSAGE_WORDS)
    text_idx = offsets_to_row_indices(lengths_to_offsets(counts))
    starts = offsets[text_idx] + concat_ranges(np.zeros_like(counts), counts) * stride
    return text_idx, np.minimum(starts, offsets[text_idx + 1] - _PASSAGE_WORDS)


def _lookup_hashes(
    known: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each match in ``hashes`` and in the sorted ``known`` array."""
    is_occupied = np.zeros(_NUM_SLOTS, bool)
    is_occupied[known & _NUM_SLOTS - 1] = True
    candidates = np.flatnonzero(is_occupied[hashes & _NUM_SLOTS - 1])
    positions = known.searchsorted(hashes[candidates], "right") - 1
    is_known = known[positions] == hashes[candidates]
    return candidates[is_known], positions[is_known]


class _SparseMatrix(NamedTuple):
    """A CSR matrix with one row per text and one column per feature."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, features: np.ndarray) -> _SparseMatrix:
        return cls.of_spans(words, features, words.bounds[:-1], words.bounds[1:])

    @classmethod
    def of_spans(
        cls,
        words: TokenizedTexts,
        features: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> _SparseMatrix:
        """Build a matrix with one row per span of words; spans may overlap."""
        positions, hashes = _extract_features(words)
        matches, columns = _lookup_hashes(features, hashes)
        order = np.argsort(positions[matches], kind="stable")
        lo, hi = positions[matches][order].searchsorted([starts, ends])
        span_idx = offsets_to_row_indices(lengths_to_offsets(hi - lo))
        match_idx = order[concat_ranges(lo, hi - lo)]
        cell_keys, counts = np.unique(
            span_idx << 32 | columns[match_idx], return_counts=True
        )
        rows = cell_keys >> 32
        length_norm = np.sqrt(1 + (ends - starts) / _LONG_TEXT_WORDS)
        offsets = rows.searchsorted(np.arange(len(starts) + 1))
        return cls(offsets, cell_keys & 2**32 - 1, np.log1p(counts) / length_norm[rows])

    def times(self, weights: np.ndarray) -> np.ndarray:
        terms = self.values * weights[self.columns]
        return np.bincount(
            offsets_to_row_indices(self.bounds), terms, len(self.bounds) - 1
        )

    def gradient(self, errors: np.ndarray, num_features: int) -> np.ndarray:
        terms = self.values * np.repeat(errors, np.diff(self.bounds))
        return np.bincount(self.columns, terms, num_features)

    def to_arrow(self) -> pa.Array:
        arrays = [
            to_lists(self.columns, self.bounds),
            to_lists(self.values, self.bounds),
        ]
        return pa.StructArray.from_arrays(arrays, ["columns", "values"])

    @classmethod
    def from_arrow(cls, rows: pa.ChunkedArray) -> _SparseMatrix:
        (columns, offsets), (values, _) = map(
            from_lists, rows.combine_chunks().flatten()
        )
        return cls(offsets, columns, values)


_SPARSE_ROW_TYPE = "struct<columns array<long>, values array<double>>"


class CounterfactualGenerator:
    """Generates counterfactual sentences by swapping identity terms within their family."""

    def __init__(self, families: Sequence[Sequence[str]] = IDENTITY_FAMILIES):
        self._others = {
            term: [other for other in family if other != term]
            for family in families
            for term in family
        }
        self._hashes = np.unique(
            TokenizedTexts(list(self._others)).hashes().view(np.int64)
        )

    def mentioning(self, words: TokenizedTexts) -> list[int]:
        """Return the indices of texts that contain an identity term."""
        matches, _ = _lookup_hashes(self._hashes, words.hashes().view(np.int64))
        return np.unique(words.bounds.searchsorted(matches, "right") - 1).tolist()

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield ``(sentence, counterfactual)`` for each sentence with identity terms.

        Replacement terms are chosen deterministically from the sentence's hash.
        """
        for sentence in _SENTENCE_PATTERN.findall(text):
            if (swapped := self._swap(sentence)) != sentence:
                yield sentence, swapped

    def _swap(self, sentence: str) -> str:
        sentence_hash = zlib.crc32(sentence.encode())

        def replace_term(match: re.Match) -> str:
            choices = self._others.get(match[0].lower(), [match[0]])
            return choices[sentence_hash % len(choices)]

        return _WORD_PATTERN.sub(replace_term, sentence)


def _select_toxic_features(labelled: DataFrame) -> np.ndarray:
    """Select features at least twice as frequent in toxic texts, counted over all labelled rows."""

    def count_features(chunk: pa.RecordBatch) -> list:
        is_toxic = chunk["label"].to_numpy()
        words = TokenizedTexts(chunk["text"].to_pylist())
        positions, hashes = _extract_features(words)
        encoded = pa.array(hashes).dictionary_encode()
        cell_keys = np.sort(
            offsets_to_row_indices(words.bounds)[positions] << 32
            | encoded.indices.to_numpy()
        )
        cell_keys = cell_keys[np.diff(cell_keys, prepend=-1) > 0]
        counts = np.bincount(
            2 * (cell_keys & 2**32 - 1) + is_toxic[cell_keys >> 32],
            minlength=2 * len(encoded.dictionary),
        )
        return [encoded.dictionary, counts[0::2], counts[1::2]]

    label_counts = dict(labelled.groupBy("label").count().collect())
    base_rate = (label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2)
    feature_counts = (
        flat_map_texts(
            labelled, count_features, "feature long, clean long, toxic long", ["label"]
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    is_predictive = (toxic >= 2) & (toxic / base_rate >= 2 * clean / (1 - base_rate))
    return np.sort(
        feature_counts.filter(is_predictive)
        .select("feature")
        .toArrow()["feature"]
        .to_numpy()
    )


def _build_training_examples(
    labelled: DataFrame, features: np.ndarray, generator: CounterfactualGenerator
) -> DataFrame:
    """Build a row per text with its ``label``, and per sentence with its ``counterfactual``."""

    def featurize(chunk: pa.RecordBatch) -> list:
        texts = chunk["text"].to_pylist()
        words = TokenizedTexts(texts)
        pairs = [
            pair
            for i in generator.mentioning(words)
            for pair in generator.pairs(texts[i])
        ]
        pair_words = [TokenizedTexts([pair[side] for pair in pairs]) for side in (0, 1)]
        text_rows, sentence_rows, swapped_rows = (
            _SparseMatrix.of(tokens, features).to_arrow()
            for tokens in (words, *pair_words)
        )
        sample_hashes = [
            zlib.crc32(text.encode()) for text in [*texts, *(pair[0] for pair in pairs)]
        ]
        return [
            np.divide(sample_hashes, 2**32),
            pa.concat_arrays([chunk["label"], pa.nulls(len(pairs), pa.int32())]),
            pa.concat_arrays([text_rows, sentence_rows]),
            pa.concat_arrays([pa.nulls(len(texts), text_rows.type), swapped_rows]),
        ]

    schema = f"draw double, label int, row {_SPARSE_ROW_TYPE}, counterfactual {_SPARSE_ROW_TYPE}"
    return flat_map_texts(labelled, featurize, schema, ["label"]).distinct()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over sorted feature hashes, with non-negative weights.

    The constraint prevents any word from offsetting abuse elsewhere in a text.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        pairing: float = 1.0,
        l1_penalty: float = 0.3,
        max_rows: int = 100_000,
        families: Sequence[Sequence[str]] = IDENTITY_FAMILIES,
        steps: int = 300,
    ) -> ToxicityModel:
        """Fit the model on ``text`` and ``label`` (1: toxic), ignoring rows with a null label.

        The loss is the log loss of the texts, plus ``l1_penalty`` times the sum of weights, plus,
        per text, ``pairing`` times the mean squared logit difference of the counterfactual pairs.
        Training uses a deduplicated, hash-based sample of up to ``max_rows`` texts and ``max_rows``
        sentence pairs. With no labelled rows, every text gets the same score below 0.5.
        """
        label = (F.col("label").cast("int") > 0).cast("int").alias("label")
        labelled = labelled.select("text", label).dropna(subset="label")
        features = _select_toxic_features(labelled)
        examples = pin(
            _build_training_examples(
                labelled, features, CounterfactualGenerator(families)
            )
        )
        texts, pairs = (
            bounded_sample(
                examples.dropna(subset=required_col), F.col("draw"), max_rows
            )
            for required_col in ("label", "counterfactual")
        )
        text_matrix = _SparseMatrix.from_arrow(texts["row"])
        labels = texts["label"].to_numpy()
        sentences, swapped = map(
            _SparseMatrix.from_arrow, (pairs["row"], pairs["counterfactual"])
        )
        pair_weight = 2 * pairing * len(texts) / max(len(pairs), 1)

        num_features = len(features)
        weights = np.zeros(num_features)
        bias = np.full(1, -2.0)
        optimiser = Adam([weights, bias], 0.5, steps)
        for _ in range(steps):
            errors = _sigmoid(text_matrix.times(weights) + bias) - labels
            pair_errors = pair_weight * (
                sentences.times(weights) - swapped.times(weights)
            )
            pair_grad = sentences.gradient(
                pair_errors, num_features
            ) - swapped.gradient(pair_errors, num_features)
            optimiser.step(
                [
                    text_matrix.gradient(errors, num_features) + pair_grad + l1_penalty,
                    errors.sum(),
                ]
            )
            weights.clip(0, out=weights)
        return cls(features[weights > 0], weights[weights > 0], bias.item())

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return each text's toxicity probability: the maximum over the text and its passages.

        This keeps abuse from being diluted in a long, otherwise harmless text.
        """
        words = TokenizedTexts(texts)
        text_idx, passage_starts = _split_passages(words.bounds)
        starts = np.append(words.bounds[:-1], passage_starts)
        ends = np.append(words.bounds[1:], passage_starts + _PASSAGE_WORDS)
        span_matrix = _SparseMatrix.of_spans(words, self.features, starts, ends)
        logits, passage_logits = np.split(span_matrix.times(self.weights), [len(texts)])
        np.maximum.at(logits, text_idx, passage_logits)
        return _sigmoid(logits + self.bias)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5) per row.

        A null or empty text gets the same score as any text with no matching features.
        """
        texts = repartition_if_small(docs.select("doc_id", "text"))
        scored = map_texts(
            texts, lambda chunk: [self.scores(chunk.to_pylist())], "score double"
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
