"""Summarization, sentiment and embedding queries for tasting notes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.text import extract_key_sentence, split_sentences
from reviewlake.models.gist import gist
from reviewlake.plans import enrichment, sentiment
from reviewlake.queries import sql
from reviewlake.runtime import repartition_if_small
from reviewlake.search.meaning import note_vectors
from reviewlake.sources.dataset import create_lake_from_tables, read_star, read_table
from reviewlake.sources.lake import Lake


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "bronze_reviews"))


def _build_sentiment_scorer(spark: SparkSession, data_dir: str) -> enrichment.Scorer:
    return enrichment.lexicon_sentiment(read_table(spark, data_dir, "lexicon"))


def bronze_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add summary and sentiment columns to Bronze and return the enriched reviews."""
    lake = create_lake_from_tables(spark, data_dir, "bronze_reviews")
    enrichment.enrich_bronze(
        lake, enrichment.Enricher(_build_sentiment_scorer(spark, data_dir))
    )
    return lake.bronze.read().drop("file_name")


def note_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each note's most representative sentence, scored by word frequency."""
    return _reviews(spark, data_dir).select(
        "id",
        "load_id",
        F.array_size(split_sentences("description"))
        .cast("long")
        .alias("sentence_count"),
        extract_key_sentence("description").alias("description_summary"),
    )


NOTE_SUMMARIES_SQL = rf"""
WITH notes AS (
    SELECT description, list_filter({sql.TOKENS}, lambda t: length(t) >= 4) AS words,
        list_filter(list_transform(
            regexp_extract_all(description, '(?s).*?(?:[.!?][ \t\r\n]|$)'),
            lambda piece: trim(piece, E' \t\r\n')), lambda piece: piece != '') AS sentences
    FROM (SELECT DISTINCT description FROM bronze_reviews)
), sentences AS (
    SELECT *, regexp_extract_all(lower(sentence), '[\p{{L}}\p{{N}}]+') AS own
    FROM (
        SELECT description, words, unnest(sentences) AS sentence,
            generate_subscripts(sentences, 1) AS place
        FROM notes
    )
), summaries AS (
    SELECT description, count(*) AS sentence_count, first(sentence ORDER BY
        len(list_filter(words, lambda w: list_contains(own, w))) DESC, place) AS summary
    FROM sentences GROUP BY description
)
SELECT id, load_id, coalesce(sentence_count, 0) AS sentence_count, summary AS description_summary
FROM bronze_reviews LEFT JOIN summaries USING (description)
"""


def note_abstractive_summaries(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], enrichment.TextModel] | None = None,
) -> DataFrame:
    """Generate an abstractive summary of each note with the caller's language model.

    If ``load_model`` is omitted, fall back to a keyword summarizer fitted on the notes.
    """
    reviews_df = read_table(spark, data_dir, "bronze_reviews")
    summarize = enrichment.model_scorer(load_model, "string") if load_model else gist
    summarized_df = summarize(reviews_df, "description", "description_summary")
    return summarized_df.select("id", "load_id", "description_summary")


def note_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store each note's embedding as the mean of its in-vocabulary word vectors."""
    vectors_df = note_vectors(
        _reviews(spark, data_dir), read_table(spark, data_dir, "lexicon")
    )
    stored_df = Lake.new(spark).table("search", "note_vectors").replace(vectors_df)
    return stored_df.select("id", "load_id", "known_tokens", "embedding")


def sentiment_by_winery_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish average sentiment and points per winery and price band to Gold."""
    metrics_df = sentiment.aggregate_sentiment_by_winery_band(
        read_star(spark, data_dir), _build_sentiment_scorer(spark, data_dir)
    )
    return Lake.new(spark).gold("winery_sentiment").replace(metrics_df)


SENTIMENT_BY_WINERY_BAND_SQL = f"""
WITH {sql.FACTS_CTE}, {sql.sentiments_cte("fact_wine_review")}
SELECT winery, named_band AS price_band, count(*) AS review_count,
    count(*) FILTER (sentiment < 0) AS negative_notes,
    if(abs(avg(sentiment)) <= 1e-12, 0, avg(sentiment)) AS avg_sentiment, avg(points) AS avg_points
FROM facts LEFT JOIN sentiments USING (description)
WHERE has_wine GROUP BY ALL
"""


def sentiment_points_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and mismatch counts between sentiment and points per country."""
    return sentiment.compute_agreement_by_country(
        _reviews(spark, data_dir), _build_sentiment_scorer(spark, data_dir)
    )


SENTIMENT_POINTS_AGREEMENT_SQL = f"""
WITH {sql.sentiments_cte("bronze_reviews")}
SELECT country, count(*) AS review_count,
    if(count(DISTINCT sentiment) > 1 AND count(DISTINCT points) > 1, corr(sentiment, points), NULL)
        AS correlation,
    count(*) FILTER (sentiment > 0 AND points < 90) AS praised_low,
    count(*) FILTER (sentiment < 0 AND points >= 90) AS blamed_high
FROM bronze_reviews JOIN sentiments USING (description)
WHERE points BETWEEN 80 AND 100 GROUP BY country
"""
