"""Machine learning queries. Predictive models are trained on reviews loaded before ``cutoff`` and
evaluated on later loads; evaluation metrics are written to the lake's monitoring layer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.clock import time_literal
from reviewlake.models import assessors, character, predictions, word_vectors
from reviewlake.runtime import pin, repartition_if_small
from reviewlake.sources.dataset import read_star, read_table
from reviewlake.sources.lake import Lake

CUTOFF = datetime(2025, 3, 1)


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "bronze_reviews"))


def _loaded_before(cutoff: datetime) -> Column:
    return F.col("loaded_at") < time_literal(cutoff)


def points_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return predicted and actual points for reviews loaded at or after ``cutoff``."""
    lake = Lake.new(spark)
    reviews_df = _reviews(spark, data_dir)
    train_df = reviews_df.filter(_loaded_before(cutoff))
    predictions.train_points(lake, train_df)
    predicted_df = predictions.with_predicted_points(
        lake, reviews_df.filter(~_loaded_before(cutoff))
    )
    columns = ("id", "load_id", "points", "predicted_points")
    gold_df = lake.gold("predicted_points").replace(predicted_df.select(*columns))
    lake.monitoring("points_error").replace(predictions.points_error(train_df, gold_df))
    return gold_df


def price_imputation_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Estimate a price for every review and use the estimates to impute missing prices."""
    lake = Lake.new(spark)
    reviews_df = _reviews(spark, data_dir)
    train_df = reviews_df.filter(_loaded_before(cutoff))
    predictions.train_prices(lake, train_df)
    estimated_df = predictions.with_estimated_price(lake, reviews_df)
    columns = (
        "id",
        "loaded_at",
        "price",
        "is_imputed",
        "estimated_price",
        "filled_price",
    )
    gold_df = lake.gold("estimated_prices").replace(estimated_df.select(*columns))
    metrics_df = predictions.price_error(
        train_df, gold_df.filter(~_loaded_before(cutoff))
    )
    lake.monitoring("price_error").replace(metrics_df)
    return gold_df


def sentiment_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each note's sentiment with a model trained on earlier notes and their points."""
    lake = Lake.new(spark)
    reviews_df = _reviews(spark, data_dir)
    predictions.train_sentiment(lake, reviews_df.filter(_loaded_before(cutoff)))
    scored_df = predictions.with_learned_sentiment(lake, reviews_df)
    columns = ("id", "loaded_at", "points", "sentiment")
    gold_df = lake.gold("learned_sentiment").replace(scored_df.select(*columns))
    metrics_df = predictions.sentiment_quality(gold_df.filter(~_loaded_before(cutoff)))
    lake.monitoring("sentiment_quality").replace(metrics_df)
    return gold_df


def assessor_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return winery scores adjusted for taster bias."""
    scores = assessors.adjust_for_assessors(read_star(spark, data_dir))
    Lake.new(spark).gold("taster_effects").replace(scores.tasters)
    return scores.wineries


def term_vectors_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store word vectors from the notes and return each word's five nearest neighbors."""
    lake = Lake.new(spark)
    vectors_df = word_vectors.learn_word_vectors(_reviews(spark, data_dir))
    neighbors_df = pin(
        word_vectors.find_nearest_words(
            lake.table("models", "word_vectors").replace(vectors_df)
        )
    )
    metrics_df = word_vectors.opinion_word_share(
        neighbors_df, read_table(spark, data_dir, "lexicon")
    )
    lake.monitoring("word_vector_quality").replace(metrics_df)
    return neighbors_df


def note_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each note to one of eight style clusters by semantic similarity."""
    notes_df = _reviews(spark, data_dir).select("id", "description")
    return character.cluster_by_style(
        Lake.new(spark), notes_df, read_table(spark, data_dir, "lexicon")
    )


def similar_wines_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five sourcing alternatives for each wine by tasting note similarity."""
    facts_df = repartition_if_small(read_table(spark, data_dir, "fact_wine_review"))
    return character.find_similar_wines(
        facts_df, read_table(spark, data_dir, "lexicon")
    )
