"""From landed files to Bronze and beyond. The files come out of the archive ``landing_files``."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.clock import time_literal
from reviewlake.operators.joins import union_by_name
from reviewlake.operators.ranking import ascending, descending
from reviewlake.plans import bronze, checks, gold
from reviewlake.plans.catalog import Catalog
from reviewlake.plans.enrichment import Enricher, lexicon_sentiment
from reviewlake.plans.first_load import build_lake
from reviewlake.queries import sql
from reviewlake.runtime import new_folder_path, pin
from reviewlake.schemas import ENRICHMENT_SCHEMA, REVIEW_COLUMNS, STAR_SCHEMAS
from reviewlake.sources import landing
from reviewlake.sources.change_feed import Consumer
from reviewlake.sources.dataset import create_lake_from_tables, read_table
from reviewlake.sources.lake import Lake
from reviewlake.sources.replay import replay_files, restore_files
from reviewlake.streaming.loads import LoadChain, start_ingest


def _read_landing_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def _run_pipeline(pipeline: LoadChain, archive_df: DataFrame) -> None:
    replay_files(archive_df, pipeline.start)
    if not pipeline.lake.loaded_files.batches():
        pipeline.catch_up("no-files")


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landing file with its size and its valid and invalid record counts."""
    return landing.build_inventory(
        spark, restore_files(_read_landing_archive(spark, data_dir))
    )


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and return them with their source file and rejection reason."""
    records_df = landing.read_records(
        spark, restore_files(_read_landing_archive(spark, data_dir))
    )
    quarantine = Lake.new(spark).quarantine
    quarantine.reload(landing.bad_records(records_df))
    return quarantine.read()


def bronze_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load all landing files, skipping invalid records, and return the Bronze reviews."""
    lake = Lake.new(spark)
    bronze.bulk_load(lake, restore_files(_read_landing_archive(spark, data_dir)))
    return lake.bronze.read().select("file_name", *REVIEW_COLUMNS)


def bronze_auto_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files in batches, restarting in between, and return the Bronze table."""
    lake = Lake.new(spark)
    replay_files(_read_landing_archive(spark, data_dir), partial(start_ingest, lake))
    return lake.bronze.read()


def stream_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files into Bronze, enriching each note with a summary and a sentiment score."""
    lake = Lake.new(spark)
    lake.bronze.add_columns(ENRICHMENT_SCHEMA)
    enricher = Enricher(lexicon_sentiment(read_table(spark, data_dir, "lexicon")))
    start_stream = partial(
        start_ingest, lake, options=bronze.LoadOptions(enrich=enricher)
    )
    replay_files(_read_landing_archive(spark, data_dir), start_stream)
    return lake.bronze.read().select(
        "file_name", "id", "description", *ENRICHMENT_SCHEMA.names
    )


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new lake from the landing files and return the Gold winery metrics."""
    lake = build_lake(
        spark,
        restore_files(_read_landing_archive(spark, data_dir)),
        new_folder_path(spark, "lake"),
    )
    return lake.gold("winery_metrics").read()


def incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files into the existing star schema and return the Gold price band metrics."""
    lake = create_lake_from_tables(spark, data_dir, *STAR_SCHEMAS)
    _run_pipeline(LoadChain(lake), _read_landing_archive(spark, data_dir))
    return lake.gold("price_band_metrics").read()


def incremental_run_with_checks(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2025, 4, 22, 12)
) -> DataFrame:
    """Stream files into an existing lake, check each load and return the latest check results."""
    lake = create_lake_from_tables(spark, data_dir, "bronze_reviews", *STAR_SCHEMAS)
    archive_df = _read_landing_archive(spark, data_dir)
    options = bronze.LoadOptions(arrivals=archive_df)
    _run_pipeline(
        LoadChain(lake, options, suite=checks.CHECKS, clock=lambda: now), archive_df
    )
    return (
        checks.CheckLog(lake)
        .read()
        .select("check_name", "metric_value", "threshold", "status")
    )


def _read_catalog_overview(
    spark: SparkSession, catalog: Catalog, checked_at: datetime
) -> DataFrame:
    """Query the catalog for row counts, check results at ``checked_at`` and overall metrics."""
    tables = {
        "bronze_reviews": catalog.name_of("bronze", "reviews"),
        **{name: catalog.name_of("silver", name) for name in STAR_SCHEMAS},
        **{name: catalog.name_of("gold", name) for name in gold.GOLD_TABLES},
        "dq_log": catalog.name_of("monitoring", "check_log"),
    }
    metrics_sql = (
        f"SELECT * FROM {catalog.name_of('silver', 'review_analytics_metrics')}"
    )
    queries = [
        f"SELECT 'table', '{name}', double(count(*)) FROM {tables[name]}"
        for name in tables
    ]
    queries += [
        f"SELECT 'check', check_name, metric_value FROM {tables['dq_log']}"
        f" WHERE run_ts = TIMESTAMP_NTZ '{checked_at}'",
        "SELECT 'metric', stack(3, 'review_count', double(nvl(max(review_count), 0)),"
        " 'avg_points', max(avg_points), 'avg_price', max(avg_price))"
        f" FROM ({metrics_sql} WHERE grain = '')",
    ]
    return spark.sql(" UNION ALL ".join(queries)).toDF("kind", "item", "value")


def catalog_follows_loads(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "followed",
    run_times: tuple[datetime, datetime] = (
        datetime(2025, 4, 15, 12),
        datetime(2025, 4, 22, 12),
    ),
) -> DataFrame:
    """Run the pipeline twice, reading a catalog overview from another session after each run.

    The first run loads files that landed before its run date; the second loads the rest.
    """
    lake = Lake.new(spark)
    archive_df = _read_landing_archive(spark, data_dir)
    reader_session = spark.newSession()
    checks.CheckLog(lake).record(read_table(spark, data_dir, "dq_log"))
    catalog = Catalog(lake, prefix).publish()
    landing_dir = new_folder_path(spark, "landing")
    in_first_run = F.col("landed_at") < time_literal(run_times[0].replace(hour=0))
    options = bronze.LoadOptions(arrivals=archive_df)
    snapshots = []
    for run_no, (now, file_filter) in enumerate(
        zip(run_times, (in_first_run, ~in_first_run)), 1
    ):
        pipeline = LoadChain(
            lake, options, suite=checks.CHECKS, clock=lambda now=now: now
        )
        pipeline.run(restore_files(archive_df.filter(file_filter), landing_dir))
        snapshots.append(
            pin(
                _read_catalog_overview(reader_session, catalog, now).selectExpr(
                    f"{run_no}L AS run_no", "*"
                )
            )
        )
    return lake.monitoring("overviews").replace(union_by_name(*snapshots))


def bronze_change_feed(
    spark: SparkSession, data_dir: str, consumed_until: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Return the next Bronze change feed batch: rows loaded after ``consumed_until``."""
    consumer = Consumer(
        Lake.new(spark), "feed", "loaded_at", start_after=consumed_until
    )
    with consumer.take(read_table(spark, data_dir, "bronze_reviews")) as batch:
        return batch.rows


BRONZE_CHANGE_FEED_SQL = """
SELECT 'INSERT' AS change_action, * FROM bronze_reviews WHERE loaded_at > TIMESTAMP '2025-03-01'
"""


def bronze_preview(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the most recently loaded rows for spot-checking a load."""
    sort_order = [*descending("loaded_at", "load_id"), *ascending(*REVIEW_COLUMNS)]
    return (
        read_table(spark, data_dir, "bronze_reviews").orderBy(*sort_order).limit(limit)
    )


BRONZE_PREVIEW_SQL = f"""
SELECT * FROM bronze_reviews ORDER BY loaded_at DESC, load_id DESC, {sql.REVIEW} LIMIT 10
"""
