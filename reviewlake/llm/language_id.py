"""Identify a text's language by averaging the per-byte predictions of a recurrent network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    offsets_to_row_indices,
)
from reviewlake.llm.byte_gru import PAD, ByteGru
from reviewlake.llm.documents import (
    join_doc_results,
    as_lookup_table,
    map_texts,
    sanitize_text,
    with_digest,
)
from reviewlake.llm.training import Adam
from reviewlake.runtime import pin, repartition_if_small

UNDETERMINED = "und"

# Texts are split into consecutive windows of this many bytes, which are processed in batches.
WINDOW_BYTES = 64
_WINDOWS_PER_BATCH = 2048
_WINDOWS_PER_TRAINING_STEP = 48


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes as a padded (window, position) array, and each window's text index."""
    data, offsets = from_binary(texts)
    window_offsets = lengths_to_offsets(-(-np.diff(offsets) // WINDOW_BYTES))
    padded = np.full(window_offsets[-1] * WINDOW_BYTES, PAD, np.int32)
    padded[concat_ranges(window_offsets[:-1] * WINDOW_BYTES, np.diff(offsets))] = data
    return padded.reshape(-1, WINDOW_BYTES), offsets_to_row_indices(window_offsets)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: a trained network and its language labels in alphabetical order."""

    languages: tuple[str, ...]
    network: ByteGru

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        rows_per_language: int = 1000,
        max_rows: int = 50_000,
        excerpt_chars: int = 256,
        hidden: int = 8,
        steps_per_language: int = 40,
    ) -> LanguageModel:
        """Fit a model on ``text`` and ``lang``, ignoring rows with no language or no letters.

        Training uses a bounded, hash-based sample of about ``rows_per_language`` distinct texts per
        language and at most ``max_rows`` in total. Each text contributes up to ``excerpt_chars``
        characters from a pseudorandom offset.
        """
        texts = labelled_docs.dropna(subset="lang").select(
            "lang", sanitize_text().alias("text")
        )
        text_hash = F.xxhash64("text")
        counts = pin(
            texts.groupBy("lang").agg(F.approx_count_distinct(text_hash).alias("size"))
        )
        # Approximate a hash-ordered rank within each language without sorting.
        rank = F.pmod(text_hash, "size").alias("turn")
        start = F.pmod(
            F.hash(text_hash),
            F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1)),
        )
        excerpt = F.substring("text", start + 1, F.lit(excerpt_chars)).alias("text")
        sampled = texts.join(as_lookup_table(counts), "lang").filter(
            rank < rows_per_language
        )
        excerpts = sampled.select(rank, "lang", excerpt).filter(
            F.col("text").rlike(r"\p{L}")
        )
        sample = (
            excerpts.distinct().orderBy(*excerpts.columns).limit(max_rows).collect()
        )
        return cls.train(
            [(row.text, row.lang) for row in sample], hidden, steps_per_language
        )

    @classmethod
    def train(
        cls, sample: list[tuple[str, str]], hidden: int, steps_per_language: int
    ) -> LanguageModel:
        """Train on (text, language) pairs using class-balanced sampling."""
        languages, labels = np.unique([lang for _, lang in sample], return_inverse=True)
        windows, text_indices = _split_into_windows(
            pa.array([text for text, _ in sample], pa.string())
        )
        labels = labels[text_indices]
        rng = np.random.default_rng(0)
        network = ByteGru(len(languages), hidden, rng)
        steps = steps_per_language * len(languages)
        optimiser = Adam(network.parameters, 0.04, steps)
        sampling_probs = 1 / (np.bincount(labels)[labels] * len(languages))
        for _ in range(steps):
            batch_indices = rng.choice(
                len(labels), _WINDOWS_PER_TRAINING_STEP, p=sampling_probs
            )
            optimiser.step(
                network.gradients(windows[batch_indices].T, labels[batch_indices])
            )
        return cls(tuple(languages.tolist()), network)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return mean per-byte probabilities as a (text, language) array; zeros for empty texts."""
        windows, text_indices = _split_into_windows(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            byte_probs = self.network.probabilities(
                np.ascontiguousarray(windows[batch].T, np.intp)
            )
            np.add.at(sums, text_indices[batch], byte_probs.sum(0).T)
        return sums / np.maximum(sums.sum(1, keepdims=True), 1e-9)

    def predict(
        self, docs: DataFrame, passthrough_cols: tuple[str, ...] = ("doc_id",)
    ) -> DataFrame:
        """Return ``passthrough_cols``, the top language ``lang_pred`` and its probability ``score``.

        Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the
        model has no languages. Ties are broken alphabetically.
        """

        def predict_batch(texts: pa.Array) -> list:
            probs = np.zeros((len(texts), 1 + len(self.languages)))
            if self.languages:
                probs[:, 1:] = self.probabilities(texts)
                probs[
                    [not any(map(str.isalpha, text)) for text in texts.to_pylist()]
                ] = 0
            return [
                pa.array([UNDETERMINED, *self.languages]).take(probs.argmax(1)),
                probs.max(1),
            ]

        texts = repartition_if_small(docs.select(*passthrough_cols, "text"))
        return map_texts(
            texts, predict_batch, "lang_pred string, score double", passthrough_cols
        )

    def keep_identified(
        self,
        docs: DataFrame,
        allowlist: list[str] | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Keep rows predicted to be in an allowed language with a score of at least ``min_score``.

        ``allowlist`` defaults to all of the model's languages. A model with no languages cannot
        classify text, so it keeps every row that contains a letter.
        """
        if not self.languages:
            return docs.filter(F.col("text").rlike(r"\p{L}"))
        is_allowed = F.col("lang_pred").isin(
            list(self.languages) if allowlist is None else allowlist
        )
        predictions = self.predict(with_digest(docs), ("doc_id", "digest"))
        rejected = predictions.filter(~is_allowed | (F.col("score") < min_score))
        return join_doc_results(
            docs, pin(rejected.select("doc_id", "digest")), "left_anti"
        )
