"""Streaming queries. Each replays a stored table in batches, with stream restarts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reviewlake.queries import sql
from reviewlake.sources.dataset import read_table
from reviewlake.sources.lake import Lake
from reviewlake.sources.replay import replay_rows
from reviewlake.streaming.current_reviews import CurrentReviews
from reviewlake.streaming.gold import (
    StreamingPriceBands,
    StreamingTopWines,
    StreamingWineryMetrics,
)
from reviewlake.streaming.monitoring import IngestStallMonitor, LoadChecks

_NORMALIZED_NAMES_SQL = sql.empty_as_null("country", "variety", "winery", "designation")


def _replay_bronze(spark: SparkSession, data_dir: str, start_stream: Callable) -> None:
    """Replay Bronze in load order, dropping ``description``, which these jobs do not read."""
    replay_rows(
        read_table(spark, data_dir, "bronze_reviews").drop("description"),
        "load_id",
        start_stream,
    )


def _replay_changes(spark: SparkSession, data_dir: str, start_stream: Callable) -> None:
    """Replay pending changes into a job that uses Bronze as its initial snapshot."""
    start_from_bronze = partial(
        start_stream, read_table(spark, data_dir, "bronze_reviews")
    )
    replay_rows(
        read_table(spark, data_dir, "bronze_changes"), "change_id", start_from_bronze
    )


def stream_winery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked winery metrics, updated incrementally from new reviews only."""
    job = StreamingWineryMetrics(Lake.new(spark))
    _replay_bronze(spark, data_dir, job.start)
    return job.table.read()


STREAM_WINERY_METRICS_SQL = f"""
WITH reviews AS (
    SELECT {_NORMALIZED_NAMES_SQL}, if(country != '', nullif(province, ''), NULL) AS province, points, price
    FROM bronze_reviews
)
SELECT winery, country, province, review_count, distinct_wines, avg_points, avg_price, min_points,
    max_points, rank() OVER (PARTITION BY country {sql.SUPPLIER_ORDER}) AS rank_in_country_by_points
FROM (
    SELECT winery, country, province, count(DISTINCT [variety, designation]) AS distinct_wines,
        {sql.BASE_AGGREGATES}, {sql.MIN_MAX_POINTS}
    FROM reviews GROUP BY ALL
)
"""


def stream_top_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten wines per country, variety and price band, updated as reviews arrive."""
    job = StreamingTopWines(Lake.new(spark))
    _replay_bronze(spark, data_dir, job.start)
    return job.table.read()


STREAM_TOP_WINES_SQL = f"""
SELECT country, variety, price_band, row_number() OVER (
        PARTITION BY country, variety, price_band
        ORDER BY -points, price, id, title, winery, designation) AS rank_within_bucket,
    id, title, winery, designation, price, points
FROM (
    SELECT {_NORMALIZED_NAMES_SQL}, {sql.named_band()} AS price_band, id, title, price, points
    FROM bronze_reviews WHERE points >= 90 AND price IS NOT NULL
)
QUALIFY rank_within_bucket <= 10
"""


def stream_price_bands_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price band metrics, maintained incrementally from inserts, updates and deletes."""
    job = StreamingPriceBands(Lake.new(spark))
    _replay_changes(spark, data_dir, job.start)
    return job.table.read()


STREAM_PRICE_BANDS_WITH_DELETES_SQL = f"""
WITH {sql.remaining(sql.REVIEW)}
SELECT {sql.named_band()} AS price_band, country, count(*) AS review_count,
    count(DISTINCT [variety, winery, designation]) AS distinct_wines,
    avg(points) AS avg_points, avg(price) AS avg_price
FROM (SELECT {_NORMALIZED_NAMES_SQL}, points, price, unnest(range(copies)) FROM remaining)
GROUP BY ALL
"""


def stream_review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each review after inserts, updates and deletes in any order."""
    job = CurrentReviews(Lake.new(spark))
    _replay_changes(spark, data_dir, job.start)
    return job.read()


STREAM_REVIEW_UPSERT_SQL = f"""
SELECT {sql.REVIEW}, change_id AS last_change_id
FROM (FROM bronze_reviews UNION ALL BY NAME FROM bronze_changes)
WHERE id IS NOT NULL
QUALIFY change_action IS DISTINCT FROM 'DELETE' AND 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY changed_at DESC NULLS LAST, change_id DESC, loaded_at DESC, load_id DESC,
        {sql.REVIEW_CONTENT_COLUMNS})
"""


def stream_checks_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of three row-level quality checks per load, updated as rows arrive."""
    job = LoadChecks(Lake.new(spark))
    _replay_bronze(spark, data_dir, job.start)
    return job.results.read()


STREAM_CHECKS_AFTER_LOAD_SQL = """
WITH flagged AS (
    SELECT *, id IS NOT NULL
        AND row_number() OVER (PARTITION BY id ORDER BY loaded_at, load_id) > 1 AS resent
    FROM bronze_reviews
), results AS (
    SELECT load_id, unnest(['price_null_rate', 'points_out_of_range', 'resent_ids']) AS check_name,
        min(loaded_at) AS loaded_at, count(*) AS row_count,
        unnest([
            count(*) FILTER (price IS NULL) / count(*),
            count(*) FILTER (points NOT BETWEEN 80 AND 100),
            count(*) FILTER (resent)
        ]) AS metric_value,
        unnest([0.1, 0, 0])::DOUBLE AS threshold
    FROM flagged GROUP BY load_id
)
SELECT *, if(metric_value <= threshold, 'PASS', 'FAIL') AS status FROM results
"""


def stream_ingest_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all gaps of more than 24 hours between Bronze loads."""
    job = IngestStallMonitor(Lake.new(spark))
    _replay_bronze(spark, data_dir, job.start)
    return job.table.read()


STREAM_INGEST_STALLS_SQL = """
SELECT lag(loaded_at) OVER (ORDER BY loaded_at) AS stalled_since, loaded_at AS resumed_at,
    date_diff('hour', stalled_since, loaded_at) AS gap_hours, count(*) AS resumed_rows
FROM bronze_reviews GROUP BY loaded_at QUALIFY gap_hours > 24
"""
