"""Queries against the semantic model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.plans.catalog import Catalog, grain_name
from reviewlake.queries import sql
from reviewlake.schemas import STAR_SCHEMAS
from reviewlake.semantic import questions, requests
from reviewlake.semantic.model import REVIEW_MODEL
from reviewlake.sources.dataset import create_lake_from_tables, read_star, read_table
from reviewlake.sources.lake import Lake

_METRIC_COLUMNS = ("review_count", "avg_points", "avg_price")
_GEOGRAPHY_COLUMNS = ("country_name", "province", "region_1", "region_2")
_PRODUCT_COLUMNS = ("variety", "winery", "designation")

_DIMENSION_MAP_SQL = """MAP {'variety': variety, 'winery': winery, 'designation': designation,
    'country_name': country, 'province': province, 'region_1': region_1, 'region_2': region_2}"""


def semantic_view_publish(
    spark: SparkSession, data_dir: str, prefix: str = "semantic"
) -> DataFrame:
    """Publish the model with its business definitions and return the view, one row per fact."""
    catalog = Catalog(
        create_lake_from_tables(spark, data_dir, *STAR_SCHEMAS), prefix
    ).publish_tables(["silver"])
    return catalog.publish_view().read("silver", REVIEW_MODEL.name)


SEMANTIC_VIEW_PUBLISH_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT review_key, price, points, variety, winery, designation, country AS country_name, province,
    region_1, region_2
FROM facts
"""


def semantic_metrics_publish(
    spark: SparkSession, data_dir: str, prefix: str = "metrics"
) -> DataFrame:
    """Publish the metrics and query their rollups from a separate Spark session.

    The result covers every combination of geography and product hierarchy levels, including
    subtotals and the grand total.
    """
    catalog = Catalog(
        create_lake_from_tables(spark, data_dir, *STAR_SCHEMAS), prefix
    ).publish()
    depths_by_grain = {
        repr(
            grain_name(_GEOGRAPHY_COLUMNS[:geo_depth] + _PRODUCT_COLUMNS[:wine_depth])
        ): f"array({geo_depth}L, {wine_depth}L)"
        for geo_depth in range(len(_GEOGRAPHY_COLUMNS) + 1)
        for wine_depth in range(len(_PRODUCT_COLUMNS) + 1)
    }
    depth_expr = f"map({', '.join(f'{grain}, {pair}' for grain, pair in depths_by_grain.items())})[grain]"
    return spark.newSession().sql(
        f"SELECT {depth_expr}[0] AS geo_depth, {depth_expr}[1] AS wine_depth,"
        f" {', '.join(_GEOGRAPHY_COLUMNS + _PRODUCT_COLUMNS + _METRIC_COLUMNS)}"
        f" FROM {catalog.name_of('silver', f'{REVIEW_MODEL.name}_metrics')}"
        f" WHERE grain IN ({', '.join(depths_by_grain)})"
    )


SEMANTIC_METRICS_PUBLISH_SQL = f"""
SELECT (4 - bit_count(grouping({", ".join(_GEOGRAPHY_COLUMNS)})))::BIGINT AS geo_depth,
    (3 - bit_count(grouping({", ".join(_PRODUCT_COLUMNS)})))::BIGINT AS wine_depth,
    {", ".join(_GEOGRAPHY_COLUMNS + _PRODUCT_COLUMNS)}, {sql.BASE_AGGREGATES}
FROM ({SEMANTIC_VIEW_PUBLISH_SQL})
GROUP BY ROLLUP ({", ".join(_GEOGRAPHY_COLUMNS)}), ROLLUP ({", ".join(_PRODUCT_COLUMNS)})
HAVING count(*) > 0
"""


def semantic_metrics_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review count, average points and average price by each of the seven dimensions."""
    return REVIEW_MODEL.breakdowns(read_star(spark, data_dir), metrics=_METRIC_COLUMNS)


SEMANTIC_METRICS_BY_DIMENSION_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT entry.key AS dimension_name, entry.value AS dimension_value, {sql.BASE_AGGREGATES}
FROM (SELECT *, unnest(map_entries({_DIMENSION_MAP_SQL})) AS entry FROM facts)
GROUP BY ALL
"""


def semantic_ranked_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank French wineries with at least 30 reviews by average points, highest first."""
    request = requests.Request(
        ("winery",), "avg_points", {"country_name": "France"}, min_reviews=30
    )
    ranked_df = requests.execute_request(
        REVIEW_MODEL, read_star(spark, data_dir), request
    )
    return ranked_df.select("row_no", "winery", *_METRIC_COLUMNS)


SEMANTIC_RANKED_QUERY_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT row_number() OVER (ORDER BY avg_points DESC NULLS LAST, winery) AS row_no, *
FROM (SELECT winery, {sql.BASE_AGGREGATES} FROM facts WHERE country = 'France' GROUP BY winery)
WHERE review_count >= 30
"""


def semantic_saved_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute the saved analyst requests, writing invalid ones to the monitoring layer."""
    requests_df = read_table(spark, data_dir, "analyst_requests")
    invalid_df = requests.validate_requests(REVIEW_MODEL, requests_df).filter(
        "problem IS NOT NULL"
    )
    Lake.new(spark).monitoring("refused_analyst_requests").replace(invalid_df)
    results_df = requests.execute_requests(
        REVIEW_MODEL, read_star(spark, data_dir), requests_df
    )
    return results_df.select(
        "request_id", "row_no", "dimension_values", *_METRIC_COLUMNS
    )


def analyst_english_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each question from its English text and return the answer with its interpretation."""
    requests_df = read_table(spark, data_dir, "analyst_requests")
    questions_df = requests_df.select("request_id", "question")
    return questions.answer_questions(
        REVIEW_MODEL, read_star(spark, data_dir), questions_df, requests_df
    )
