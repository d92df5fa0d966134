"""Data quality checks and diagnostic reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reviewlake.plans import checks, diagnostics
from reviewlake.queries import sql
from reviewlake.schemas import REVIEW_COLUMNS
from reviewlake.sources.dataset import read_star, read_table
from reviewlake.sources.lake import Lake
from reviewlake.sources.star import RELATIONSHIPS


def dq_run_checks(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2025, 4, 1, 12)
) -> DataFrame:
    """Run the six checks, overwrite the run date's results and return the log, newest first."""
    lake = Lake.new(spark)
    check_log = checks.CheckLog(lake)
    check_log.record(read_table(spark, data_dir, "dq_log"))
    bronze_df = read_table(spark, data_dir, "bronze_reviews")
    checks.run_checks(lake, now, bronze=bronze_df, star=read_star(spark, data_dir))
    return check_log.newest_first()


DQ_RUN_CHECKS_SQL = f"""
WITH {sql.FACTS_CTE}, clock AS (SELECT TIMESTAMP '2025-04-01 12:00:00' AS now),
results(check_name, layer, metric, threshold) AS (VALUES
    ('bronze_to_silver_reconciliation', 'SILVER',
        abs((SELECT count(*) FROM bronze_reviews) - (SELECT count(*) FROM facts)), 0),
    ('fact_price_null_rate', 'SILVER', (SELECT avg((price IS NULL)::DOUBLE) FROM facts), 0.1),
    ('fact_review_key_uniqueness', 'SILVER',
        (SELECT count(*) - count(DISTINCT review_key) FROM facts), 0),
    ('fact_orphan_wine_keys', 'SILVER', (SELECT count(wine_key) FROM facts WHERE NOT has_wine), 0),
    ('fact_points_out_of_range', 'SILVER',
        (SELECT count(*) FROM facts WHERE points NOT BETWEEN 80 AND 100), 0),
    ('bronze_freshness_hours', 'BRONZE',
        date_diff('hour', (SELECT max(loaded_at) FROM bronze_reviews), (FROM clock)), 24)
)
SELECT * FROM dq_log WHERE run_ts::DATE != (FROM clock)::DATE
UNION ALL
SELECT (FROM clock), check_name, layer, metric, threshold, if(metric <= threshold, 'PASS', 'FAIL')
FROM results
"""


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphan foreign keys for each of the star schema's four relationships."""
    return diagnostics.orphan_keys(read_star(spark, data_dir))


DQ_ORPHAN_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{rel.name}' AS relationship, count(*) AS child_rows,
        count(*) - count({rel.key}) AS null_keys, count(orphan) AS orphan_rows,
        count(DISTINCT orphan) AS orphan_keys, if(count(orphan) = 0, 'PASS', 'FAIL') AS status
    FROM (
        SELECT *, if({rel.key} IN (SELECT {rel.key} FROM {rel.parent}), NULL, {rel.key}) orphan
        FROM {rel.child}
    )""" for rel in RELATIONSHIPS)


def dq_failing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts that fail row-level checks to the monitoring layer for remediation."""
    failing_df = diagnostics.failing_facts(read_star(spark, data_dir))
    return Lake.new(spark).monitoring("failing_facts").replace(failing_df)


DQ_FAILING_FACTS_SQL = f"""
WITH {sql.FACTS_CTE}, counted AS (
    SELECT *, count(*) OVER (PARTITION BY review_key) AS key_rows FROM facts
)
SELECT * FROM (
    SELECT unnest([
        if(price IS NULL, 'fact_price_null_rate', NULL),
        if(key_rows > 1, 'fact_review_key_uniqueness', NULL),
        if(wine_key IS NOT NULL AND NOT has_wine, 'fact_orphan_wine_keys', NULL),
        if(points NOT BETWEEN 80 AND 100, 'fact_points_out_of_range', NULL)
    ]) AS check_name, review_key, wine_key, price, points, key_rows
    FROM counted
) WHERE check_name IS NOT NULL
"""


def dq_bronze_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw column's daily null rate to detect when a source stops populating it."""
    return diagnostics.daily_completeness(read_table(spark, data_dir, "bronze_reviews"))


DQ_BRONZE_COMPLETENESS_SQL = " UNION ALL ".join(f"""
    SELECT loaded_at::DATE AS load_date, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({column} IS NULL) AS null_count,
        count(*) FILTER ({column}::VARCHAR = '') AS empty_count,
        null_count / row_count AS null_rate,
        if('{column}' = 'price', if(null_rate <= 0.1, 'PASS', 'FAIL'), NULL) AS status
    FROM bronze_reviews GROUP BY load_date""" for column in REVIEW_COLUMNS)


def dq_reconciliation_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze and fact rows by content, counting matched and unmatched rows per country."""
    bronze_df = read_table(spark, data_dir, "bronze_reviews")
    return diagnostics.reconcile_by_country(bronze_df, read_star(spark, data_dir))


DQ_RECONCILIATION_BY_COUNTRY_SQL = f"""
WITH {sql.FACTS_CTE},
raw AS (SELECT nullif(country, '') country, title, description, points, price::DOUBLE price
    FROM bronze_reviews),
stored AS (SELECT nullif(country, '') country, review_title, description, points, price FROM facts),
sides AS (
    SELECT country, 'raw' AS side FROM raw
    UNION ALL SELECT country, 'stored' FROM stored
    UNION ALL SELECT country, 'both' FROM (FROM raw INTERSECT ALL FROM stored)
)
SELECT country, count(*) FILTER (side = 'raw') AS bronze_rows,
    count(*) FILTER (side = 'stored') AS fact_rows, count(*) FILTER (side = 'both') AS matched_rows,
    bronze_rows - matched_rows AS bronze_only, fact_rows - matched_rows AS fact_only
FROM sides GROUP BY country
"""


def dq_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one alert for each streak of consecutive failures of a check."""
    streaks_df = diagnostics.failure_spells(read_table(spark, data_dir, "dq_log"))
    return Lake.new(spark).monitoring("failure_spells").replace(streaks_df)


DQ_FAILURE_ALERTS_SQL = """
WITH days AS (
    SELECT check_name, run_ts::DATE AS day, bool_or(status = 'FAIL') AS failed,
        max(metric_value) FILTER (status = 'FAIL' AND NOT isnan(metric_value)) AS worst
    FROM dq_log GROUP BY ALL
), failures AS (
    SELECT *, (
        SELECT min(p.day) FROM days p
        WHERE p.check_name = f.check_name AND p.day > f.day AND NOT p.failed
    ) AS recovered
    FROM days f WHERE failed
)
SELECT check_name, min(day) AS first_date, max(day) AS last_date, count(*) AS failed_days,
    max(worst) AS worst_value, recovered IS NULL AS still_open
FROM failures GROUP BY check_name, recovered
"""


def dq_threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null-rate and freshness quantiles and how often past loads breached the thresholds."""
    return diagnostics.calibrate_thresholds(
        read_table(spark, data_dir, "bronze_reviews")
    )


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension keys that would collide if built by plain string concatenation."""
    return diagnostics.find_concatenated_key_collisions(
        read_table(spark, data_dir, "bronze_reviews")
    )


KEY_COLLISION_AUDIT_SQL = """
WITH keyed(dimension_name, key_text, member) AS (
    SELECT 'wine', winery || variety || concat(designation), [winery, variety, designation]
    FROM bronze_reviews
    UNION ALL
    SELECT 'region', province || concat(region_1, region_2), [country, province, region_1, region_2]
    FROM bronze_reviews
    UNION ALL
    SELECT 'taster', taster_name, [taster_name, taster_twitter_handle]
    FROM bronze_reviews WHERE taster_name IS NOT NULL
)
SELECT dimension_name, key_text, count(DISTINCT member) AS member_count, count(*) AS review_count
FROM keyed GROUP BY ALL HAVING member_count > 1
"""
