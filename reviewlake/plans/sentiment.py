"""Compare the sentiment of tasting notes with review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.bands import NAMED_BANDS, PriceBands
from reviewlake.functions.measures import (
    measures_from_totals,
    measure_aggs,
    merge_total_aggs,
    sum_aggs,
    totals,
)
from reviewlake.plans.enrichment import Scorer
from reviewlake.runtime import repartition_if_small
from reviewlake.schemas import FAVOURABLE_POINTS, POINTS_IN_RANGE
from reviewlake.sources.star import Star


def aggregate_sentiment_by_winery_band(
    star: Star, scorer: Scorer, bands: PriceBands = NAMED_BANDS
) -> DataFrame:
    """Compute average sentiment and average score per winery and price band."""
    wine_totals_df = (
        scorer(repartition_if_small(star.fact), "description", "sentiment")
        .groupBy("wine_key", bands.label())
        .agg(
            *totals(),
            F.expr("count_if(sentiment < 0) AS negative_notes"),
            F.expr("sum(sentiment) AS sentiment_sum"),
            F.expr("count(sentiment) AS notes"),
        )
    )
    mean = F.try_divide("sentiment_sum", "notes")
    # Scores that cancel out can leave a floating-point error whose sign depends on row order.
    avg_sentiment = (
        F.when(F.abs(mean) <= 1e-12, 0.0).otherwise(mean).alias("avg_sentiment")
    )
    count_columns = ("review_count", "negative_notes")
    return (
        wine_totals_df.join(star.wine, "wine_key")
        .groupBy("winery", "price_band")
        .agg(*merge_total_aggs(), *sum_aggs("negative_notes", "sentiment_sum", "notes"))
        .select(
            "winery",
            "price_band",
            *count_columns,
            avg_sentiment,
            *measures_from_totals("avg_points"),
        )
    )


def compute_agreement_by_country(reviews_df: DataFrame, scorer: Scorer) -> DataFrame:
    """Correlate sentiment with points per country, and count the reviews where they disagree."""
    valid_df = reviews_df.filter(f"description IS NOT NULL AND {POINTS_IN_RANGE}")
    has_variance = "min(sentiment) < max(sentiment) AND min(points) < max(points)"
    pearson = "try_divide(covar_pop(sentiment, points), stddev_pop(sentiment) * stddev_pop(points))"
    return (
        scorer(valid_df, "description", "sentiment")
        .groupBy("country")
        .agg(
            *measure_aggs("review_count"),
            F.expr(f"if({has_variance}, {pearson}, NULL) AS correlation"),
            F.expr(
                f"count_if(sentiment > 0 AND points < {FAVOURABLE_POINTS}) AS praised_low"
            ),
            F.expr(
                f"count_if(sentiment < 0 AND points >= {FAVOURABLE_POINTS}) AS blamed_high"
            ),
        )
    )
