"""Tests that streaming jobs match the reference SQL despite shuffled input and mid-batch failures."""

from __future__ import annotations

from functools import partial
from random import Random

import pytest

from reviewlake.queries import streams
from reviewlake.schemas import INPUT_SCHEMAS, REVIEW_SCHEMA
from reviewlake.sources import landing
from reviewlake.sources.dataset import read_table
from reviewlake.streaming.current_reviews import CurrentReviews
from reviewlake.streaming.gold import (
    StreamingPriceBands,
    StreamingTopWines,
    StreamingWineryMetrics,
)
from reviewlake.streaming.monitoring import IngestStallMonitor, LoadChecks
from tests.faults import write_fails
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    frame,
    stored,
    collect_tuples,
)


@pytest.fixture
def feed(spark, tmp_path, awkward_dir, merge_at_every_batch):
    """Stream a table in shuffled batches. Each batch after the first fails once at a given write."""

    def stream_table(table_name, start_query, *failing_writes):
        rows = list(stored(awkward_dir, table_name))
        Random(5).shuffle(rows)
        source_dir = str(tmp_path / "feed")
        schema = INPUT_SCHEMAS[table_name]
        for batch_index, failing_write in enumerate([None, *failing_writes]):
            batch_rows = rows[batch_index :: len(failing_writes) + 1]
            frame(spark, schema, batch_rows).write.parquet(source_dir, mode="append")
            stream_df = spark.readStream.schema(schema).parquet(source_dir)
            if failing_write:
                with write_fails(failing_write):
                    start_query(stream_df).awaitTermination()
            start_query(stream_df).awaitTermination()

    return stream_table


@pytest.fixture
def expected(awkward_dir):
    connection = connect_duckdb(awkward_dir)
    return lambda sql: connection.sql(sql).fetchall()


@pytest.fixture
def bronze(spark, awkward_dir):
    return read_table(spark, awkward_dir, "bronze_reviews")


def test_winery_metrics_match_sql(lake, feed, expected):
    job = StreamingWineryMetrics(lake)
    feed("bronze_reviews", job.start, "/wines/", "/totals/", "/gold/")
    assert_same_rows(job.table.read(), expected(streams.STREAM_WINERY_METRICS_SQL))


def test_top_wines_match_sql(lake, feed, expected):
    job = StreamingTopWines(lake)
    feed("bronze_reviews", job.start, "/lists/", "/gold/")
    assert_same_rows(job.table.read(), expected(streams.STREAM_TOP_WINES_SQL))


def test_price_bands_with_deletes_match_sql(lake, feed, expected, bronze):
    job = StreamingPriceBands(lake)
    feed(
        "bronze_changes", partial(job.start, bronze), "/reviews/", "/wines/", "/totals/"
    )
    assert_same_rows(
        job.table.read(), expected(streams.STREAM_PRICE_BANDS_WITH_DELETES_SQL)
    )


def test_current_reviews_match_sql(lake, feed, expected, bronze):
    job = CurrentReviews(lake)
    feed("bronze_changes", partial(job.start, bronze), "/versions/", "/without_id/")
    assert_same_rows(job.read(), expected(streams.STREAM_REVIEW_UPSERT_SQL))
    quarantined_df = job.without_id.read().select("change_id").dropna()
    assert_same_rows(
        quarantined_df,
        expected("SELECT change_id FROM bronze_changes WHERE id IS NULL"),
    )


def test_load_checks_alert_once_per_failure(lake, feed, expected):
    job = LoadChecks(lake)
    feed("bronze_reviews", job.start, "/first_rows/", "/loads/", "/load_alerts/")
    assert_same_rows(job.results.read(), expected(streams.STREAM_CHECKS_AFTER_LOAD_SQL))
    alerts = collect_tuples(job.alerts.read(), "load_id", "check_name")
    failures = collect_tuples(
        job.results.read().filter("status = 'FAIL'"), "load_id", "check_name"
    )
    assert len(alerts) == len(set(alerts)) and set(alerts) >= set(failures)


def test_ingest_stalls_match_sql(lake, feed, expected):
    job = IngestStallMonitor(lake)
    feed("bronze_reviews", job.start, "/state/stalls/", "/ingest_stalls")
    assert_same_rows(job.table.read(), expected(streams.STREAM_INGEST_STALLS_SQL))


def test_batch_rewrites_only_affected_country_partitions(spark, lake):
    job = StreamingWineryMetrics(lake)
    files_by_batch = []
    for batch_index, countries in enumerate([["France", "Chile", None], ["Chile"]]):
        job.apply(
            frame(spark, REVIEW_SCHEMA, [{"country": name} for name in countries]),
            f"b{batch_index}",
        )
        files_by_batch.append(set(job.table.read().inputFiles()))
    assert (
        len(files_by_batch[0] & files_by_batch[1]) == 2 and len(files_by_batch[1]) == 3
    )
    counts_df = job.table.read().select("country", "review_count", "distinct_wines")
    assert_same_rows(counts_df, [("France", 1, 1), ("Chile", 2, 1), (None, 1, 1)])
