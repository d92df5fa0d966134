"""DuckDB SQL fragments shared by the ``*_SQL`` constants."""


def named_band(price: str = "price") -> str:
    return f"""CASE WHEN {price} IS NULL THEN 'Unknown' WHEN {price} < 15 THEN 'Budget (<15)'
        WHEN {price} < 30 THEN 'Mid (15-30)' WHEN {price} < 75 THEN 'Premium (30-75)'
        ELSE 'Luxury (>75)' END"""


NUMERIC_BAND = """CASE WHEN price <= 10 THEN '0-10' WHEN price <= 20 THEN '11-20'
    WHEN price <= 50 THEN '21-50' ELSE '50+' END"""

REVIEW_CONTENT_COLUMNS = """country, description, designation, points, price, province, region_1, region_2,
    taster_name, taster_twitter_handle, title, variety, winery"""
REVIEW = f"id, {REVIEW_CONTENT_COLUMNS}"

# Facts left-joined to the wine, region and country dimensions, with match flags.
FACTS_CTE = f"""facts AS (
    SELECT f.*, w.variety, w.winery, w.designation, c.country_name AS country, r.province,
        r.region_1, r.region_2, w.wine_key IS NOT NULL AS has_wine,
        c.country_key IS NOT NULL AS has_country,
        {named_band()} AS named_band, {NUMERIC_BAND} AS numeric_band
    FROM fact_wine_review f
    LEFT JOIN dim_wine w ON w.wine_key = f.wine_key
    LEFT JOIN dim_region r ON r.region_key = f.region_key
    LEFT JOIN dim_country c ON c.country_key = r.country_key
)"""

BASE_AGGREGATES = "count(*) AS review_count, avg(points::DOUBLE) AS avg_points, avg(price) AS avg_price"
MIN_MAX_POINTS = "min(points) AS min_points, max(points) AS max_points"
SUPPLIER_ORDER = "ORDER BY avg_points DESC NULLS LAST, review_count DESC"

SUPPLIERS_CTE = f"""suppliers AS (
    SELECT winery, country, province, {BASE_AGGREGATES} FROM facts WHERE has_wine GROUP BY ALL
)"""

IMPUTED_PRICE = """coalesce(
    f.price,
    (SELECT quantile_disc(o.price, 0.5) FROM fact_wine_review o WHERE o.wine_key = f.wine_key),
    (SELECT quantile_disc(o.price, 0.5) FROM fact_wine_review o)
)"""

TOKENS = r"regexp_extract_all(lower(description), '[\p{L}\p{N}]+')"


def empty_as_null(*columns: str) -> str:
    return ", ".join(f"nullif({column}, '') AS {column}" for column in columns)


def remaining(columns: str) -> str:
    """Build a CTE of distinct Bronze rows and their counts after applying pending changes."""
    return f"""remaining AS (
        SELECT {columns}, sum(sign)::BIGINT AS copies
        FROM (
            SELECT {columns}, 1 AS sign FROM bronze_reviews
            UNION ALL
            SELECT {columns}, if(change_action = 'INSERT', 1, -1) FROM bronze_changes
        )
        GROUP BY ALL HAVING sum(sign) > 0
    )"""


def sentiments_cte(table: str) -> str:
    """Build CTEs that score the sentiment of each distinct description in ``table``."""
    return f"""note_words AS (
        SELECT description, unnest(words) AS word, unnest(list_prepend('', words)) AS previous
        FROM (SELECT DISTINCT description, {TOKENS} AS words FROM {table})
        WHERE description IS NOT NULL
    ), sentiments AS (
        SELECT description,
            coalesce(avg(nullif(w.polarity, 0) * if(p.is_negator, -1, 1)), 0) AS sentiment
        FROM note_words
        LEFT JOIN lexicon w ON w.term = word
        LEFT JOIN lexicon p ON p.term = previous
        GROUP BY description
    )"""
