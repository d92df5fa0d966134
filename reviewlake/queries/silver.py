"""Queries that build, incrementally load and clean the Silver star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.keys import empty_as_null
from reviewlake.operators.changes import filter_inserts
from reviewlake.operators.joins import union_by_name
from reviewlake.plans import cleanup, key_migration, retractions, silver
from reviewlake.plans.dimensions import COUNTRY, REGION, TASTER, WINE, Dimension
from reviewlake.queries import sql
from reviewlake.schemas import FACT_TABLE, LONG, STAR_SCHEMAS, build_schema
from reviewlake.sources.dataset import create_lake_from_tables, read_star, read_table
from reviewlake.sources.lake import Lake
from reviewlake.sources.replay import replay_rows
from reviewlake.sources.tables import BASE, BatchedTable
from reviewlake.streaming.loads import start_silver_sync

_KEY_COLUMNS = ("review_key", "wine_key", "taster_key", "region_key")
_NATURAL_KEY_COLUMNS = (*WINE.names, *TASTER.names, *REGION.names)
_DENORMALIZED_FACT_COLUMNS = (
    *_KEY_COLUMNS,
    *_NATURAL_KEY_COLUMNS,
    "price",
    "points",
    "description",
    "review_title",
)
_REGION_COLUMNS = ("region_key", "country_key", *REGION.names)


def _build_lake_with_dimensions(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> Lake:
    lake = Lake.new(spark)
    silver.rebuild_dimensions(
        lake, read_table(spark, data_dir, "bronze_reviews"), dimensions
    )
    return lake


def _build_lake_with_merged_dimensions(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> Lake:
    lake = create_lake_from_tables(
        spark, data_dir, *(dimension.table for dimension in dimensions)
    )
    inserts = filter_inserts(read_table(spark, data_dir, "bronze_changes"))
    silver.merge_dimensions(lake, inserts, "changes", dimensions)
    return lake


def _flag_appended_rows(table: BatchedTable, flag_column: str = "is_new") -> DataFrame:
    """Return all rows of a table, flagging those appended after the base batch."""
    return union_by_name(
        table.read_batches([BASE]).withColumn(flag_column, F.lit(False)),
        table.read(excluding=BASE).withColumn(flag_column, F.lit(True)),
    )


def silver_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema from Bronze and return the denormalized facts."""
    lake = create_lake_from_tables(spark, data_dir, "bronze_reviews")
    silver.rebuild_star(lake)
    star = lake.star()
    return star.describe(star.fact).select(*_DENORMALIZED_FACT_COLUMNS)


def dim_geography_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and join the region and country dimensions from Bronze, with keys starting at 1."""
    return (
        _build_lake_with_dimensions(spark, data_dir, COUNTRY, REGION)
        .star()
        .regions()
        .select(*_REGION_COLUMNS)
    )


DIM_GEOGRAPHY_BUILD_SQL = f"""
WITH regions AS (
    SELECT DISTINCT {sql.empty_as_null("country", "province", "region_1", "region_2")}
    FROM bronze_reviews
)
SELECT row_number() OVER (ORDER BY country, province, region_1, region_2) AS region_key,
    if(country IS NULL, NULL, dense_rank() OVER (ORDER BY country)) AS country_key,
    country AS country_name, province, region_1, region_2
FROM regions
"""


def dim_taster_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the taster dimension from Bronze: one row per name and handle, keyed from 1."""
    return _build_lake_with_dimensions(spark, data_dir, TASTER).star().taster


DIM_TASTER_BUILD_SQL = """
SELECT row_number() OVER (ORDER BY taster_name, taster_twitter) AS taster_key, *
FROM (
    SELECT DISTINCT nullif(taster_name, '') AS taster_name,
        nullif(taster_twitter_handle, '') AS taster_twitter
    FROM bronze_reviews
)
WHERE coalesce(taster_name, taster_twitter) IS NOT NULL
"""


def dim_wine_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wine dimension from Bronze, with surrogate keys starting at 1.

    The natural key is variety, winery and designation.
    """
    return _build_lake_with_dimensions(spark, data_dir, WINE).star().wine


DIM_WINE_BUILD_SQL = f"""
SELECT row_number() OVER (ORDER BY variety, winery, designation) AS wine_key, *
FROM (SELECT DISTINCT {sql.empty_as_null(*WINE.names)} FROM bronze_reviews)
"""


def merge_dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending inserts and return all regions, flagging new regions and countries."""
    tables = _build_lake_with_merged_dimensions(spark, data_dir, COUNTRY, REGION).silver
    return (
        _flag_appended_rows(tables[REGION.table], "new_region")
        .join(_flag_appended_rows(tables[COUNTRY.table]), "country_key", "left")
        .selectExpr(
            *_REGION_COLUMNS,
            "new_region",
            "new_region AND is_new IS TRUE AS new_country",
        )
    )


def merge_dim_taster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending inserts into the taster dimension and return it with new rows flagged."""
    return _flag_appended_rows(
        _build_lake_with_merged_dimensions(spark, data_dir, TASTER).silver[TASTER.table]
    )


def merge_dim_wine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending inserts into the wine dimension and return it with new rows flagged."""
    return _flag_appended_rows(
        _build_lake_with_merged_dimensions(spark, data_dir, WINE).silver[WINE.table]
    )


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending inserts into the star schema and return the new facts, denormalized."""
    lake = create_lake_from_tables(spark, data_dir, *STAR_SCHEMAS)
    silver.load_changes(lake, read_table(spark, data_dir, "bronze_changes"))
    new_wines = (
        lake.silver[WINE.table]
        .read(excluding=BASE)
        .selectExpr("wine_key", "true AS is_new")
    )
    return (
        lake.star()
        .describe(lake.facts.read(excluding=BASE))
        .withColumns({name: empty_as_null(name) for name in _NATURAL_KEY_COLUMNS})
        .join(new_wines, "wine_key", "left")
        .selectExpr(*_DENORMALIZED_FACT_COLUMNS, "is_new IS TRUE AS new_wine")
    )


def fact_append_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending inserts as facts with hash keys, which need no dimension lookup."""
    facts = Lake.new(spark).facts
    facts.add_columns(build_schema(id=LONG))
    inserts = filter_inserts(read_table(spark, data_dir, "bronze_changes"))
    facts.append(silver.build_facts_with_hash_keys(inserts), "changes")
    return facts.read().select(
        *_KEY_COLUMNS, "id", "points", "price", "description", "review_title"
    )


def stream_silver_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync Silver from the change stream and return each table's row counts before and after."""
    lake = create_lake_from_tables(spark, data_dir, *STAR_SCHEMAS)
    changes = read_table(spark, data_dir, "bronze_changes")
    replay_rows(changes, "change_id", partial(start_silver_sync, lake))
    return union_by_name(
        *(
            _flag_appended_rows(table).selectExpr(
                f"'{name}' AS table_name",
                "count_if(NOT is_new) AS rows_before",
                "count_if(is_new) AS rows_inserted",
                "count(*) AS rows_after",
            )
            for name, table in lake.silver.items()
        )
    )


STREAM_SILVER_SYNC_SQL = f"""
WITH batch AS (
    SELECT *, country AS country_name, taster_twitter_handle AS taster_twitter
    FROM bronze_changes WHERE change_action = 'INSERT'
), sizes(table_name, rows_before, rows_inserted) AS (
    SELECT 'dim_country', (SELECT count(*) FROM dim_country), count(*) FROM (
        SELECT country FROM batch WHERE country != '' EXCEPT SELECT country_name FROM dim_country)
    UNION ALL
    SELECT 'dim_region', (SELECT count(*) FROM dim_region), count(*) FROM (
        SELECT {sql.empty_as_null(*REGION.names)} FROM batch
        EXCEPT SELECT {sql.empty_as_null(*REGION.names)}
        FROM dim_region LEFT JOIN dim_country USING (country_key))
    UNION ALL
    SELECT 'dim_taster', (SELECT count(*) FROM dim_taster), count(*) FROM (
        SELECT {sql.empty_as_null(*TASTER.names)} FROM batch
        WHERE taster_name != '' OR taster_twitter != ''
        EXCEPT SELECT {sql.empty_as_null(*TASTER.names)} FROM dim_taster)
    UNION ALL
    SELECT 'dim_wine', (SELECT count(*) FROM dim_wine), count(*) FROM (
        SELECT {sql.empty_as_null(*WINE.names)} FROM batch
        EXCEPT SELECT {sql.empty_as_null(*WINE.names)} FROM dim_wine)
    UNION ALL
    SELECT 'fact_wine_review', (SELECT count(*) FROM fact_wine_review), count(*) FROM batch
)
SELECT *, rows_before + rows_inserted AS rows_after FROM sizes
"""


def silver_dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Bronze reviews into a Silver table, keeping the latest version of each."""
    reviews = cleanup.deduplicate_reviews(read_table(spark, data_dir, "bronze_reviews"))
    return Lake.new(spark).table("silver", "latest_reviews").replace(reviews)


SILVER_DEDUP_REVIEWS_SQL = f"""
SELECT *, if(id IS NULL, 1, count(*) OVER (PARTITION BY id)) AS received_count
FROM bronze_reviews
QUALIFY id IS NULL OR 1 = row_number() OVER (
    PARTITION BY id ORDER BY loaded_at DESC, load_id DESC, {sql.REVIEW_CONTENT_COLUMNS})
"""


def fact_clear_invalid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set zero and negative prices to null and return the updated fact table."""
    lake = create_lake_from_tables(spark, data_dir, FACT_TABLE)
    cleanup.clear_invalid_prices(lake)
    return lake.facts.read()


FACT_CLEAR_INVALID_PRICES_SQL = """
SELECT * REPLACE (CASE WHEN price > 0 THEN price END AS price) FROM fact_wine_review
"""


def fact_delete_off_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows with out-of-range points and return the updated fact table."""
    lake = create_lake_from_tables(spark, data_dir, FACT_TABLE)
    cleanup.delete_out_of_range_facts(lake)
    return lake.facts.read()


FACT_DELETE_OFF_SCALE_SQL = """
SELECT * FROM fact_wine_review WHERE points IS NULL OR points BETWEEN 80 AND 100
"""


def dim_wine_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the wine dimension and return the facts with their old and new wine keys."""
    lake = create_lake_from_tables(spark, data_dir, FACT_TABLE, WINE.table)
    cleanup.deduplicate_wines(lake)
    return lake.facts.read().select(
        "review_key", "old_wine_key", "wine_key", "points", "price"
    )


DIM_WINE_CONSOLIDATE_SQL = """
WITH survivors AS (
    SELECT wine_key, min(wine_key) OVER (
        PARTITION BY nullif(variety, ''), nullif(winery, ''), nullif(designation, '')) AS survivor
    FROM dim_wine
)
SELECT review_key, f.wine_key AS old_wine_key, coalesce(survivor, f.wine_key) AS wine_key,
    points, price
FROM fact_wine_review f LEFT JOIN survivors USING (wine_key)
"""


def winery_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each winery name variant to its canonical (most frequent) spelling."""
    mapping = cleanup.map_canonical_spellings(
        read_table(spark, data_dir, "bronze_reviews")
    )
    return Lake.new(spark).table("silver", "winery_spellings").replace(mapping)


def silver_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized facts after applying Bronze's inserts, updates and deletes."""
    lake = create_lake_from_tables(spark, data_dir, "bronze_reviews")
    lake.facts.add_columns(build_schema(id=LONG))
    silver.initialize_star(lake)
    retractions.apply_pending_changes(
        lake, read_table(spark, data_dir, "bronze_changes")
    )
    star = lake.star()
    return star.describe(star.fact).select(
        *_KEY_COLUMNS, "id", *_DENORMALIZED_FACT_COLUMNS[len(_KEY_COLUMNS) :]
    )


def star_key_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate sequential keys to hash keys and return facts with old, new and natural keys."""
    lake = Lake.new(spark)
    key_migration.migrate_keys(read_star(spark, data_dir), lake)
    star = lake.star()
    old_keys = [f"old_{key}" for key in _KEY_COLUMNS[1:]]
    columns = (
        _KEY_COLUMNS[0],
        *old_keys,
        *_KEY_COLUMNS[1:],
        *_NATURAL_KEY_COLUMNS,
        "price",
        "points",
    )
    return star.describe(star.fact).select(*columns)
