"""Queries that build the Gold tables and related reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.functions.bands import MID, PREMIUM
from reviewlake.plans import gold, history, reports
from reviewlake.plans.procurement import apply_price_policy
from reviewlake.queries import sql
from reviewlake.sources.dataset import read_star, read_table
from reviewlake.sources.lake import Lake


def _publish_gold_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    rules: gold.GoldRules = gold.INITIAL_RULES,
) -> DataFrame:
    return gold.publish(Lake.new(spark), name, rules, read_star(spark, data_dir))


def _winery_metrics_sql(condition: str) -> str:
    return f"""
    WITH {sql.FACTS_CTE}
    SELECT winery, country, province, review_count, distinct_wines, avg_points, avg_price,
        min_points, max_points,
        rank() OVER (PARTITION BY country {sql.SUPPLIER_ORDER}) AS rank_in_country_by_points
    FROM (
        SELECT winery, country, province, count(DISTINCT wine_key) AS distinct_wines,
            {sql.BASE_AGGREGATES}, {sql.MIN_MAX_POINTS}
        FROM facts WHERE {condition} GROUP BY ALL
    )"""


def _price_band_metrics_sql(band_column: str, condition: str) -> str:
    return f"""
    WITH {sql.FACTS_CTE}
    SELECT price_band, country, review_count, distinct_wines, avg_points, avg_price
    FROM (
        SELECT {band_column} AS price_band, country, count(DISTINCT wine_key) AS distinct_wines,
            {sql.BASE_AGGREGATES}
        FROM facts WHERE {condition} GROUP BY ALL
    )"""


def _top_wines_sql(band_column: str, condition: str) -> str:
    columns = ", ".join(gold.TOP_WINE_COLUMNS)
    return f"""
    WITH {sql.FACTS_CTE}
    SELECT {columns}, row_number() OVER bucket AS rank_within_bucket
    FROM (SELECT *, {band_column} AS price_band FROM facts)
    WHERE {condition} AND points >= 90 AND price IS NOT NULL
    WINDOW bucket AS (PARTITION BY country, variety, price_band ORDER BY -points, price, {columns})
    QUALIFY rank_within_bucket <= 10"""


def gold_winery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish review count, score and price metrics per supplier, ranked within each country."""
    return _publish_gold_table(spark, data_dir, "winery_metrics")


GOLD_WINERY_METRICS_SQL = _winery_metrics_sql("has_wine")


def gold_price_band_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish review count, score and price metrics per named price band and country."""
    return _publish_gold_table(spark, data_dir, "price_band_metrics")


GOLD_PRICE_BAND_METRICS_SQL = _price_band_metrics_sql("named_band", "true")


def gold_top_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top 10 reviews with a price and 90+ points per country, variety and named band."""
    return _publish_gold_table(spark, data_dir, "top_wines")


GOLD_TOP_WINES_SQL = _top_wines_sql("named_band", "has_wine")


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all Gold tables and return the price band metrics.

    The refresh rules use numeric bands and exclude facts with no matching country.
    """
    tables = gold.publish_all(
        Lake.new(spark), gold.REFRESH_RULES, read_star(spark, data_dir)
    )
    return tables["price_band_metrics"]


GOLD_REFRESH_SQL = _price_band_metrics_sql("numeric_band", "has_country")


def gold_refresh_winery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the winery metrics, excluding facts with no matching country."""
    return _publish_gold_table(spark, data_dir, "winery_metrics", gold.REFRESH_RULES)


GOLD_REFRESH_WINERY_METRICS_SQL = _winery_metrics_sql("has_wine AND has_country")


def gold_refresh_top_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the top wines using numeric bands, excluding facts with no matching country."""
    return _publish_gold_table(spark, data_dir, "top_wines", gold.REFRESH_RULES)


GOLD_REFRESH_TOP_WINES_SQL = _top_wines_sql("numeric_band", "has_wine AND has_country")


def gold_with_imputed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices, publish all Gold tables and return the price band metrics."""
    star = apply_price_policy(read_star(spark, data_dir), "impute")
    return gold.publish_all(Lake.new(spark), gold.INITIAL_RULES, star)[
        "price_band_metrics"
    ]


GOLD_WITH_IMPUTED_PRICES_SQL = f"""
WITH imputed AS (SELECT * REPLACE ({sql.IMPUTED_PRICE} AS price) FROM fact_wine_review f)
FROM (WITH fact_wine_review AS (FROM imputed) FROM ({GOLD_PRICE_BAND_METRICS_SQL}))
"""


def winery_report_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full winery report, sorted by country and rank."""
    target = Lake.new(spark).table("exports", "winery_report")
    return reports.export_winery_report(gold_winery_metrics(spark, data_dir), target)


WINERY_REPORT_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY country, rank_in_country_by_points, winery, province) AS row_no,
    country, rank_in_country_by_points, winery, province, review_count, avg_points, avg_price
FROM ({GOLD_WINERY_METRICS_SQL})
"""


def winery_leaderboard(
    spark: SparkSession, data_dir: str, country: str = "France", min_reviews: int = 10
) -> DataFrame:
    """Filter suppliers by country and minimum review count, preserving their Gold ranks."""
    return reports.get_winery_leaderboard(
        gold_winery_metrics(spark, data_dir), country, min_reviews
    )


WINERY_LEADERBOARD_SQL = f"""
SELECT * FROM ({GOLD_WINERY_METRICS_SQL}) WHERE country = 'France' AND review_count >= 10
"""


def top_wines_lookup(
    spark: SparkSession,
    data_dir: str,
    country: str = "France",
    pattern: str = "%Pinot Noir%",
) -> DataFrame:
    """Return a country's top wines per price band for varieties matching ``pattern``."""
    return reports.find_top_wines(gold_top_wines(spark, data_dir), country, pattern)


TOP_WINES_LOOKUP_SQL = f"""
SELECT * FROM ({GOLD_TOP_WINES_SQL})
WHERE country = 'France' AND contains(lower(variety), 'pinot noir')
"""


def dashboard_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the price band metrics to Mid and Premium rows with at least 10 reviews."""
    metrics_df = gold_price_band_metrics(spark, data_dir)
    return reports.filter_gold_table(metrics_df, bands=[MID, PREMIUM], min_reviews=10)


DASHBOARD_SLICE_SQL = f"""
SELECT * FROM ({GOLD_PRICE_BAND_METRICS_SQL})
WHERE price_band IN ('{MID}', '{PREMIUM}') AND review_count >= 10
"""


def price_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review count, price and score statistics per price band, by country and overall."""
    return reports.band_profile(read_star(spark, data_dir))


PRICE_BAND_PROFILE_SQL = f"""
WITH {sql.FACTS_CTE}, scoped AS (
    SELECT 'country' AS scope, named_band, country, price, points FROM facts
    UNION ALL SELECT 'overall', named_band, NULL, price, points FROM facts
)
SELECT scope, named_band AS price_band, country, count(*) AS review_count, avg(price) AS avg_price,
    avg(points) AS avg_points, {sql.MIN_MAX_POINTS}
FROM scoped GROUP BY ALL
"""


def winery_rank_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by country and globally at minimum review counts of 1, 10 and 30."""
    return reports.compute_rank_sensitivity(read_star(spark, data_dir))


WINERY_RANK_SENSITIVITY_SQL = f"""
WITH {sql.FACTS_CTE}, {sql.SUPPLIERS_CTE}
SELECT *, rank() OVER (PARTITION BY min_reviews, country {sql.SUPPLIER_ORDER}) AS country_rank,
    rank() OVER (PARTITION BY min_reviews {sql.SUPPLIER_ORDER}) AS global_rank
FROM (SELECT unnest([1, 10, 30])::BIGINT AS min_reviews, * FROM suppliers)
WHERE review_count >= min_reviews
"""


def gold_definition_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the initial and refresh rules, counting facts that change band or are dropped."""
    return reports.compute_definition_drift(read_star(spark, data_dir))


GOLD_DEFINITION_DRIFT_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT named_band, numeric_band, count(*) AS initial_count,
    count(*) FILTER (has_country) AS refresh_count,
    count(*) FILTER (NOT has_country) AS dropped_count,
    avg(points) AS initial_avg_points, avg(points) FILTER (has_country) AS refresh_avg_points
FROM facts GROUP BY ALL
"""


def approx_distinct_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct wine counts per price band and country by merging stored sketches."""
    sketches_df = reports.wine_sketches(read_star(spark, data_dir))
    return reports.roll_up_sketches(
        Lake.new(spark).gold("wine_sketches").replace(sketches_df)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per country for comparison with the fixed band boundaries."""
    return reports.compute_price_quantiles(read_star(spark, data_dir))


def top_wines_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record when each review entered and left its top 10, with its entry rank and load ID."""
    history_df = history.build_top_list_history(
        read_table(spark, data_dir, "bronze_reviews")
    )
    return Lake.new(spark).gold("top_wines_history").replace(history_df)


TOP_WINES_HISTORY_SQL = f"""
WITH candidates AS MATERIALIZED (
    SELECT *, row_number() OVER (
        ORDER BY -points, price, id, title, winery, designation, loaded_at, load_id) AS standing
    FROM (
        SELECT {sql.empty_as_null("country", "variety", "winery", "designation")},
            {sql.named_band()} AS price_band, id, title, price, points, loaded_at, load_id
        FROM bronze_reviews WHERE points >= 90 AND price IS NOT NULL AND loaded_at IS NOT NULL
    )
), stays AS (
    SELECT own.standing, 1 + count(*) FILTER (better.loaded_at <= own.loaded_at) AS entry_rank,
        list_sort(list(better.loaded_at))[10] AS listed_until
    FROM candidates own
    LEFT JOIN candidates better ON better.standing < own.standing
        AND better.price_band = own.price_band AND better.country IS NOT DISTINCT FROM own.country
        AND better.variety IS NOT DISTINCT FROM own.variety
    GROUP BY own.standing
)
SELECT country, variety, price_band, loaded_at AS listed_from, entry_rank, listed_until, load_id,
    id, title, winery, designation, price, points
FROM candidates JOIN stays USING (standing)
WHERE entry_rank <= 10
"""
