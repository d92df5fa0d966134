"""Price-versus-quality analysis: tiers, substitutes, overpriced suppliers and missing prices."""

from __future__ import annotations

from typing import Literal, get_args

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.bands import BUDGET, MID, NAMED_BANDS, PREMIUM
from reviewlake.functions.measures import measures_from_totals, measure_aggs, totals
from reviewlake.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from reviewlake.operators.ranking import (
    ascending,
    lower_median,
    with_preceding_aggregate,
)
from reviewlake.plans.gold import SUPPLIER_GRAIN, supplier_measures
from reviewlake.runtime import pin
from reviewlake.schemas import FACT_TABLE, LOWEST_POINTS, POINTS_IN_RANGE
from reviewlake.sources.star import Star

PricePolicy = Literal["separate", "exclude", "impute"]


def _facts_with_price_band(star: Star) -> DataFrame:
    return star.located_facts().withColumn("price_band", NAMED_BANDS.label())


def _band_average(star: Star, band: str, output_column: str) -> DataFrame:
    """Return the average points per country for one price band."""
    band_facts_df = _facts_with_price_band(star).filter(F.col("price_band") == band)
    return broadcast_if_small(
        pin(band_facts_df.groupBy("country").agg(F.avg("points").alias(output_column)))
    )


def tier_representation(star: Star) -> DataFrame:
    """Compute each price tier's review share, spend share and relative score within its country.

    ``representation`` above 1 means that the tier is more common in that country than globally.
    """
    priced_df = _facts_with_price_band(star).filter("price IS NOT NULL")
    totals_df = pin(priced_df.groupBy("country", "price_band").agg(*totals()))
    country_window = Window.partitionBy("country")
    band_window = Window.partitionBy("price_band")
    review_share = F.col("review_count") / F.sum("review_count").over(country_window)
    global_share = F.sum("review_count").over(band_window) / F.col("all_reviews")
    country_avg_points = F.try_divide(
        F.sum("points_sum").over(country_window),
        F.sum("points_count").over(country_window),
    )
    return totals_df.withColumn(
        "all_reviews", totals_df.agg(F.sum("review_count")).scalar()
    ).select(
        "country",
        "price_band",
        "review_count",
        review_share.alias("review_share"),
        F.try_divide("price_sum", F.sum("price_sum").over(country_window)).alias(
            "spend_share"
        ),
        (review_share / global_share).alias("representation"),
        F.try_divide(*measures_from_totals("avg_points"), country_avg_points).alias(
            "points_ratio"
        ),
    )


def cheap_high_scorers(star: Star) -> DataFrame:
    """Return Budget and Mid reviews that score at least their country's Premium average."""
    budget_mid_df = _facts_with_price_band(star).filter(
        F.col("price_band").isin(BUDGET, MID)
    )
    return (
        null_safe_join(
            budget_mid_df,
            _band_average(star, PREMIUM, "premium_avg_points"),
            ["country"],
        )
        .filter("points >= premium_avg_points")
        .join(star.wine, "wine_key", "left")
        .select(
            "review_key",
            "country",
            "winery",
            "variety",
            "designation",
            "price_band",
            "price",
            "points",
            "premium_avg_points",
        )
    )


def premium_substitutes(star: Star) -> DataFrame:
    """Find the cheapest Budget or Mid substitute for each Premium review.

    A substitute has the same country and variety and an equal or higher score. With only 21
    possible scores, a lookup table per country, variety and score avoids pairwise comparisons.
    """
    match_columns = ("country", "variety")
    reviews_df = (
        _facts_with_price_band(star)
        .filter(f"{POINTS_IN_RANGE} AND price > 0")
        .join(star.wine, "wine_key")
        .dropna(subset=match_columns)
    )
    substitutes_df = (
        reviews_df.filter(F.col("price_band").isin(BUDGET, MID))
        .groupBy(*match_columns, "points")
        .agg(F.expr("min((price, -points AS shortfall, review_key)) AS offer"))
        .withColumn("points", F.expr(f"explode(sequence({LOWEST_POINTS}, points))"))
        .groupBy(*match_columns, "points")
        .agg(F.min("offer").alias("offer"))
    )
    premium_df = reviews_df.filter(F.col("price_band") == PREMIUM)
    lookup_df = broadcast_if_small(pin(substitutes_df))
    return null_safe_join(
        premium_df, lookup_df, [*match_columns, "points"], "left"
    ).selectExpr(
        "review_key",
        *match_columns,
        "price",
        "points",
        "offer.review_key AS substitute_key",
        "offer.price AS substitute_price",
        "-offer.shortfall AS substitute_points",
        "price - offer.price AS saving",
    )


def overpriced_suppliers(star: Star) -> DataFrame:
    """Return Premium-priced suppliers whose mean score is at most their country's Mid average."""
    premium_df = supplier_measures(star).filter(
        NAMED_BANDS.label("avg_price") == PREMIUM
    )
    return (
        null_safe_join(
            premium_df, _band_average(star, MID, "mid_avg_points"), ["country"]
        )
        .filter("avg_points <= mid_avg_points")
        .select(
            *SUPPLIER_GRAIN, "review_count", "avg_price", "avg_points", "mid_avg_points"
        )
    )


def value_frontier(star: Star, min_reviews: int = 10) -> DataFrame:
    """Return the suppliers on each country's price-quality Pareto frontier.

    A supplier is on the frontier if it has the best score at its price and outscores all cheaper
    suppliers, so a running maximum ordered by price avoids pairwise comparisons.
    """
    suppliers_df = pin(
        supplier_measures(star)
        .filter(F.col("review_count") >= min_reviews)
        .dropna(subset=["avg_points", "avg_price"])
        .select(
            "country", "winery", "province", "review_count", "avg_points", "avg_price"
        )
    )
    best_per_price_df = suppliers_df.groupBy("country", "avg_price").agg(
        F.max("avg_points").alias("avg_points")
    )
    frontier_df = with_preceding_aggregate(
        best_per_price_df,
        ["country"],
        ascending("avg_price"),
        F.max,
        F.col("avg_points"),
        "best_cheaper",
    ).filter("best_cheaper IS NULL OR avg_points > best_cheaper")
    return null_safe_join(
        suppliers_df, frontier_df, ["country", "avg_price", "avg_points"], "left_semi"
    )


def impute_prices(facts_df: DataFrame) -> DataFrame:
    """Fill null prices with the wine's median, or else the global median; add ``is_imputed``."""
    price_counts_df = pin(facts_df.groupBy("wine_key", "price").count())
    priced_df = price_counts_df.filter("price IS NOT NULL")
    wine_counts_df = priced_df.join(
        price_counts_df.filter("price IS NULL"), "wine_key", "left_semi"
    )
    # The global price distribution becomes an extra group with a null wine_key.
    global_counts_df = priced_df.groupBy("price").agg(F.sum("count").alias("count"))
    medians_df = pin(
        lower_median(
            union_by_name(wine_counts_df, global_counts_df),
            ["wine_key"],
            "price",
            "count",
        )
    )
    global_median = medians_df.filter("wine_key IS NULL").select("median").scalar()
    return (
        facts_df.join(broadcast_if_small(medians_df), "wine_key", "left")
        .withColumn("filled", F.coalesce("price", "median", global_median))
        .withColumn("is_imputed", F.expr("price IS NULL AND filled IS NOT NULL"))
        .withColumn("price", F.col("filled"))
        .select(*facts_df.columns, "is_imputed")
    )


def apply_price_policy(star: Star, policy: PricePolicy) -> Star:
    """Return the star with a missing-price policy applied, for use by any report or Gold table."""
    if policy not in get_args(PricePolicy):
        raise ValueError(f"unknown price policy {policy!r}")
    if policy == "impute":
        facts_df = impute_prices(star.fact)
    else:
        facts_df = (
            star.fact.filter("price IS NOT NULL") if policy == "exclude" else star.fact
        )
        facts_df = facts_df.withColumn("is_imputed", F.lit(False))
    return Star(lambda name: facts_df if name == FACT_TABLE else star.table(name))


def compare_price_policies(star: Star) -> DataFrame:
    """Compute price-band metrics under each missing-price policy."""
    policy_dfs = (
        apply_price_policy(star, policy).fact.withColumn("policy", F.lit(policy))
        for policy in get_args(PricePolicy)
    )
    return (
        union_by_name(*policy_dfs)
        .groupBy("policy", NAMED_BANDS.label())
        .agg(
            *measure_aggs("review_count"),
            F.count_if("is_imputed").alias("imputed_count"),
            *measure_aggs("avg_points", "avg_price"),
        )
    )
