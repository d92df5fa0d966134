"""Tests for scans and shuffles in the physical plans of the main jobs."""

from __future__ import annotations

from datetime import datetime

import pytest

from reviewlake.plans import checks, enrichment, gold, reports, silver
from reviewlake.search.scan import FullScanSearcher
from reviewlake.semantic.model import REVIEW_MODEL
from reviewlake.sources.dataset import read_star, read_table
from tests.support import get_executed_plan


@pytest.fixture
def star(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return read_star(spark, sample_dir)


@pytest.mark.parametrize(
    "job",
    [
        gold.supplier_measures,
        gold.price_band_metrics,
        reports.band_profile,
        REVIEW_MODEL.breakdowns,
    ],
)
def test_aggregates_scan_fact_table_once_and_prune_text_columns(star, job):
    plan = get_executed_plan(job(star))
    assert plan.count("fact_wine_review.parquet") == 1
    assert "description" not in plan and "review_title" not in plan


def test_checks_prune_string_columns_and_avoid_cross_joins(spark, sample_dir, star):
    bronze_df = read_table(spark, sample_dir, "bronze_reviews")
    plan = get_executed_plan(
        checks.compute_check_metrics(bronze_df, star, datetime(2025, 4, 1))
    )
    assert (
        ":string" not in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    )


def test_top_wines_pushes_down_points_filter(star):
    plan = get_executed_plan(gold.top_wines(star))
    assert "GreaterThanOrEqual(points,90)" in plan and "10, Partial" in plan


def test_row_level_transforms_avoid_shuffles_and_python_udfs(spark, sample_dir):
    reviews_df = read_table(spark, sample_dir, "bronze_reviews")
    sentiment = enrichment.lexicon_sentiment(read_table(spark, sample_dir, "lexicon"))
    for result_df in (
        enrichment.Enricher(sentiment)(reviews_df),
        silver.build_facts_with_hash_keys(reviews_df),
        FullScanSearcher(reviews_df, "plum").search("plum"),
    ):
        plan = get_executed_plan(result_df)
        assert "Exchange" not in plan and "Python" not in plan
