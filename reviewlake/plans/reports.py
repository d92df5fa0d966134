"""Dashboard queries and exports over Gold tables, and profiling of the Gold definitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.bands import NAMED_BANDS, NUMERIC_BANDS, PriceBands
from reviewlake.functions.measures import measure_aggs
from reviewlake.operators.ranking import ascending, with_rank, with_row_number
from reviewlake.plans.gold import (
    BUCKET_RANK_COLUMN,
    SUPPLIER_GRAIN,
    SUPPLIER_ORDER_COLUMNS,
    SUPPLIER_RANK_COLUMN,
    supplier_measures,
)
from reviewlake.runtime import pin
from reviewlake.sources.star import Star
from reviewlake.sources.tables import Table

_SCOPE_EXPR = "if(grouping(country) = 1, 'overall', 'country') AS scope"


def filter_gold_table(
    df: DataFrame,
    countries: Collection[str | None] | None = None,
    bands: Collection[str] | None = None,
    varieties: Collection[str | None] | None = None,
    min_reviews: int | None = None,
) -> DataFrame:
    """Apply the given filters to any Gold table; ``None`` in a list matches nulls.

    Omitted filters are skipped. Filtering on a missing column raises ``ValueError``.
    """
    filter_values = {"country": countries, "price_band": bands, "variety": varieties}
    conditions = {
        column: F.col(column).isin(list(values))
        | (F.isnull(column) & F.lit(None in values))
        for column, values in filter_values.items()
        if values is not None
    }
    if min_reviews is not None:
        conditions["review_count"] = F.col("review_count") >= min_reviews
    for column, condition in conditions.items():
        if column not in df.columns:
            raise ValueError(f"this table has no column {column!r} to filter on")
        df = df.filter(condition)
    return df


def get_winery_leaderboard(
    winery_metrics_df: DataFrame, country: str, min_reviews: int = 1
) -> DataFrame:
    """Return a country's suppliers with at least ``min_reviews`` reviews, sorted by stored rank."""
    filtered_df = filter_gold_table(
        winery_metrics_df, countries=[country], min_reviews=min_reviews
    )
    return filtered_df.orderBy(*ascending(SUPPLIER_RANK_COLUMN, "winery", "province"))


def find_top_wines(
    top_wines_df: DataFrame, country: str, variety_pattern: str
) -> DataFrame:
    """Return a country's top lists for varieties matching a case-insensitive ``LIKE`` pattern."""
    filtered_df = filter_gold_table(top_wines_df, countries=[country])
    return filtered_df.filter(F.col("variety").ilike(variety_pattern)).orderBy(
        "price_band", BUCKET_RANK_COLUMN
    )


def export_winery_report(winery_metrics_df: DataFrame, target: Table) -> DataFrame:
    """Write all suppliers sorted by country and rank; file name order matches ``row_no`` order."""
    sort_columns = ("country", SUPPLIER_RANK_COLUMN, "winery", "province")
    report_df = winery_metrics_df.select(
        *sort_columns, "review_count", "avg_points", "avg_price"
    )
    numbered_df = with_row_number(report_df, [], ascending(*sort_columns), "row_no")
    return target.replace(
        numbered_df.select("row_no", *report_df.columns).orderBy("row_no")
    )


def band_profile(star: Star, bands: PriceBands = NAMED_BANDS) -> DataFrame:
    """Compute review count, average price and score statistics per band, by country and overall."""
    measure_names = (
        "review_count",
        "avg_price",
        "avg_points",
        "min_points",
        "max_points",
    )
    return (
        star.located_facts()
        .withColumn("price_band", bands.label())
        .groupingSets(
            [["price_band", "country"], ["price_band"]], "price_band", "country"
        )
        .agg(F.expr(_SCOPE_EXPR), *measure_aggs(*measure_names))
        .select("scope", "price_band", "country", *measure_names)
    )


def compute_rank_sensitivity(
    star: Star, thresholds: Sequence[int] = (1, 10, 30)
) -> DataFrame:
    """Recompute country and global supplier ranks for each minimum review count."""
    threshold = F.explode(F.lit(sorted(set(thresholds))).cast("array<bigint>")).alias(
        "min_reviews"
    )
    eligible_df = (
        supplier_measures(star)
        .select(threshold, *SUPPLIER_GRAIN, "review_count", "avg_points", "avg_price")
        .filter("review_count >= min_reviews")
    )
    country_ranked_df = with_rank(
        pin(eligible_df),
        ["min_reviews", "country"],
        SUPPLIER_ORDER_COLUMNS,
        "country_rank",
    )
    return with_rank(
        pin(country_ranked_df), ["min_reviews"], SUPPLIER_ORDER_COLUMNS, "global_rank"
    )


def compute_definition_drift(star: Star) -> DataFrame:
    """Cross-tabulate facts by named and numeric price band, and count those a refresh drops."""
    matched_regions_df = star.regions("inner").selectExpr("region_key", "true AS kept")
    return (
        star.fact.join(matched_regions_df, "region_key", "left")
        .groupBy(
            NAMED_BANDS.label().alias("named_band"),
            NUMERIC_BANDS.label().alias("numeric_band"),
        )
        .agg(
            F.expr("count(*) AS initial_count"),
            F.expr("count(kept) AS refresh_count"),
            F.expr("count(*) - count(kept) AS dropped_count"),
            F.expr("avg(points) AS initial_avg_points"),
            F.expr("avg(points) FILTER (WHERE kept) AS refresh_avg_points"),
        )
    )


def wine_sketches(
    star: Star, bands: PriceBands = NAMED_BANDS, precision: int = 14
) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of distinct wines per price band and country.

    At the default precision, a sketch takes at most 16 KB and has a relative error of about 0.8%.
    """
    grouped_facts = star.located_facts().groupBy(bands.label(), "country")
    return grouped_facts.agg(
        *measure_aggs("review_count"),
        F.hll_sketch_agg("wine_key", precision).alias("wines"),
    )


def roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct wines at each level of the band/country cube without rescanning facts."""
    return (
        sketches_df.cube("price_band", "country")
        .agg(
            F.expr(
                "decode(grouping_id(), 0, 'cell', 1, 'band', 2, 'country', 'all') AS scope"
            ),
            F.expr("sum(review_count) AS review_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(wines)) AS approx_wines"),
        )
        .select("scope", "price_band", "country", "review_count", "approx_wines")
    )


def compute_price_quantiles(star: Star, accuracy: int = 2_000) -> DataFrame:
    """Estimate price quartiles and p90 per country and overall, with rank error 1/``accuracy``."""
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
    return (
        star.located_facts()
        .filter("price IS NOT NULL")
        .rollup("country")
        .agg(
            F.expr(_SCOPE_EXPR),
            F.count("*").alias("priced_count"),
            F.percentile_approx("price", list(quantiles.values()), accuracy).alias(
                "cuts"
            ),
        )
        .selectExpr(
            "scope",
            "country",
            "priced_count",
            *(f"cuts[{index}] AS {name}" for index, name in enumerate(quantiles)),
        )
    )
