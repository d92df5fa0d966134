"""Enrich each tasting note with a summary and a sentiment score.

A scorer takes ``(rows, text column, result column)`` and returns the rows with the result added.
Built-in scorers use native Spark expressions; ``model_scorer`` wraps a custom model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.keys import digest
from reviewlake.functions.text import extract_key_sentence
from reviewlake.operators.joins import null_safe_join
from reviewlake.operators.lexicon import with_sentiment
from reviewlake.runtime import pin, repartition_if_small
from reviewlake.schemas import ENRICHMENT_SCHEMA
from reviewlake.sources.lake import Lake

Scorer = Callable[[DataFrame, str, str], DataFrame]
TextModel = Callable[[list[str]], Sequence]


def extractive_summary(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name`` with the most representative sentence from the ``text`` column."""
    return rows.withColumn(name, extract_key_sentence(text))


def lexicon_sentiment(lexicon: DataFrame) -> Scorer:
    """Return a sentiment scorer based on the positive and negative words in ``lexicon``."""
    return lambda rows, text, name: with_sentiment(rows, text, lexicon, name)


def model_scorer(load_model: Callable[[], TextModel], result_type: str) -> Scorer:
    """Return a scorer for a custom model that maps a list of texts to a list of results.

    ``load_model`` is called once per task. Each distinct, non-blank text is scored once, without
    truncation. Predictions are materialized before use, so identical texts get the same result
    even from a non-deterministic model, and executor loss does not rerun inference.
    """

    @F.pandas_udf(result_type)
    def infer(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for texts in batches:
            yield pd.Series(model(texts.tolist()))

    def score(rows: DataFrame, text: str, name: str) -> DataFrame:
        num_partitions = rows.sparkSession.sparkContext.defaultParallelism
        texts = (
            rows.select(text)
            .where(F.col(text).rlike(r"\S"))
            .distinct()
            .repartition(num_partitions)
        )
        predictions = pin(
            texts.select(digest([text]).alias("_text"), infer(text).alias(name))
        )
        hashed = rows.drop(name).withColumn("_text", digest([text]))
        return null_safe_join(hashed, predictions, ["_text"], "left").drop("_text")

    return score


@dataclass(frozen=True)
class Enricher:
    """Derives the summary and sentiment columns from ``description``."""

    sentiment: Scorer
    summary: Scorer = extractive_summary

    def __call__(self, reviews: DataFrame) -> DataFrame:
        summarized = self.summary(reviews, "description", "description_summary")
        return self.sentiment(summarized, "description", "description_sentiment")


def enrich_bronze(lake: Lake, enricher: Enricher) -> None:
    """Add the two enrichment columns to the Bronze schema and backfill all rows."""
    lake.bronze.add_columns(ENRICHMENT_SCHEMA)
    lake.bronze.rewrite(enricher(repartition_if_small(lake.bronze.read())))
