"""Procurement analytics queries over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.plans import procurement
from reviewlake.queries import sql
from reviewlake.sources.dataset import read_star


def premium_representation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each price band's share of reviews and spend with its relative score, by country."""
    return procurement.tier_representation(read_star(spark, data_dir))


PREMIUM_REPRESENTATION_SQL = f"""
WITH {sql.FACTS_CTE}, priced AS (
    SELECT *, count(*) OVER home AS home_reviews, sum(price) OVER home AS home_spend,
        avg(points) OVER home AS home_points,
        count(*) OVER (PARTITION BY named_band) / count(*) OVER () AS world_share
    FROM facts WHERE price IS NOT NULL
    WINDOW home AS (PARTITION BY country)
)
SELECT country, named_band AS price_band, count(*) AS review_count,
    count(*) / min(home_reviews) AS review_share,
    sum(price) / nullif(min(home_spend), 0) AS spend_share,
    count(*) / min(home_reviews) / min(world_share) AS representation,
    avg(points) / nullif(min(home_points), 0) AS points_ratio
FROM priced GROUP BY country, named_band
"""


def substitution_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Budget and Mid products that score at or above their country's Premium average."""
    return procurement.cheap_high_scorers(read_star(spark, data_dir))


SUBSTITUTION_CANDIDATES_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT review_key, country, winery, variety, designation, named_band AS price_band, price, points,
    avg(points) FILTER (price >= 30 AND price < 75) OVER (PARTITION BY country)
        AS premium_avg_points
FROM facts QUALIFY price < 30 AND points >= premium_avg_points
"""


def substitution_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest Budget or Mid substitute for each Premium product.

    A substitute must have the same country and variety and an equal or higher score.
    """
    return procurement.premium_substitutes(read_star(spark, data_dir))


SUBSTITUTION_PROPOSALS_SQL = f"""
WITH {sql.FACTS_CTE}, usable AS (
    SELECT review_key, country, variety, price, points FROM facts
    WHERE points BETWEEN 80 AND 100 AND price > 0 AND variety IS NOT NULL AND country IS NOT NULL
)
SELECT p.*, s.review_key AS substitute_key, s.price AS substitute_price,
    s.points AS substitute_points, p.price - s.price AS saving
FROM usable p LEFT JOIN LATERAL (
    SELECT * FROM usable c
    WHERE c.country = p.country AND c.variety = p.variety AND c.price < 30 AND c.points >= p.points
    ORDER BY c.price, c.points DESC, c.review_key LIMIT 1
) s ON true
WHERE p.price >= 30 AND p.price < 75
"""


def retier_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Premium-priced suppliers that score at or below their country's Mid-band average."""
    return procurement.overpriced_suppliers(read_star(spark, data_dir))


RETIER_CANDIDATES_SQL = f"""
WITH {sql.FACTS_CTE}, {sql.SUPPLIERS_CTE}
SELECT winery, country, province, review_count, avg_price, avg_points, (
    SELECT avg(points::DOUBLE) FROM facts f
    WHERE f.country IS NOT DISTINCT FROM s.country AND price >= 15 AND price < 30
) AS mid_avg_points
FROM suppliers s WHERE avg_price >= 30 AND avg_price < 75 AND avg_points <= mid_avg_points
"""


def value_sourcing_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's price/quality Pareto frontier of suppliers with at least 10 reviews."""
    return procurement.value_frontier(read_star(spark, data_dir))


VALUE_SOURCING_FRONTIER_SQL = f"""
WITH {sql.FACTS_CTE}, {sql.SUPPLIERS_CTE}, eligible AS (
    SELECT * FROM suppliers WHERE review_count >= 10 AND avg_points + avg_price IS NOT NULL
)
SELECT country, winery, province, review_count, avg_points, avg_price
FROM eligible s WHERE NOT EXISTS (
    FROM eligible o WHERE o.country IS NOT DISTINCT FROM s.country
        AND o.avg_points >= s.avg_points AND o.avg_price <= s.avg_price
        AND (o.avg_points > s.avg_points OR o.avg_price < s.avg_price)
)
"""


def missing_price_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price band metrics with missing prices reported separately, excluded or imputed."""
    return procurement.compare_price_policies(read_star(spark, data_dir))


MISSING_PRICE_POLICIES_SQL = f"""
WITH variants AS (
    SELECT 'separate' AS policy, points, price AS given, price FROM fact_wine_review
    UNION ALL
    SELECT 'exclude', points, price, price FROM fact_wine_review WHERE price IS NOT NULL
    UNION ALL
    SELECT 'impute', points, price, {sql.IMPUTED_PRICE} FROM fact_wine_review f
)
SELECT policy, {sql.named_band()} AS price_band, count(*) AS review_count,
    count(price) - count(given) AS imputed_count, avg(points) AS avg_points, avg(price) AS avg_price
FROM variants GROUP BY ALL
"""
