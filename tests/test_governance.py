"""Tests for PII masking and the catalog. All taster data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlake.plans import gold, governance
from reviewlake.plans.catalog import LAYER_COMMENTS, TABLE_COMMENTS, Catalog
from reviewlake.schemas import BRONZE, ENRICHMENT_SCHEMA, FACT_TABLE, STAR_SCHEMAS
from reviewlake.sources.dataset import read_table
from tests.faults import write_fails
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    frame,
    make_star,
    collect_tuples,
)

MASKED = ("***RESTRICTED***",) * 2


@pytest.fixture
def star(spark):
    tasters = [{"taster_key": 1, "taster_name": "Ana"}]
    return make_star(
        spark,
        dim_taster=tasters,
        fact_wine_review=[{"taster_key": 1}, {"taster_key": 2}],
    )


@pytest.mark.parametrize("role", ["owner", "Owner", "owner ", "analyst", "", None])
def test_unmasks_pii_only_for_exact_owner_role(star, role):
    expected = [("Ana", None), (None, None)] if role == "owner" else [MASKED, MASKED]
    metrics = governance.assessor_metrics(star, role)
    assert_same_rows(metrics.select(*governance.TASTER_PII_COLUMNS), expected)


def test_masking_policy_rejects_missing_columns(star):
    with pytest.raises(ValueError, match="taster_twitter_handle"):
        governance.governed_bronze(star.taster)


def test_masked_columns_are_pruned_from_scan(spark, awkward_dir):
    masked_df = governance.governed_bronze(
        read_table(spark, awkward_dir, "bronze_reviews")
    ).read()
    assert "taster" not in get_executed_plan(masked_df).split("FileScan")[1]


def test_catalog_sets_comments_masks_pii_and_reflects_table_updates(spark, lake, star):
    def run_query(query):
        return collect_tuples(reader_session.sql(query))

    for name, table in lake.silver.items():
        table.reload(star.table(name))
    lake.bronze.append(frame(spark, BRONZE, [{"taster_name": "Ana"}]), "first")
    catalog = Catalog(lake, "cellar").publish()
    reader_session = spark.newSession()
    assert (
        reader_session.catalog.getDatabase("cellar_gold").description
        == LAYER_COMMENTS["gold"]
    )
    assert collect_tuples(
        catalog.read("bronze", "reviews"), *governance.BRONZE_PII_COLUMNS
    ) == [MASKED]
    assert collect_tuples(
        catalog.read("bronze", "reviews", "owner"), "taster_name"
    ) == [("Ana",)]
    assert run_query("SELECT * FROM cellar_silver.dim_taster") == [(1, *MASKED)]

    lake.silver["dim_taster"].reload(
        frame(spark, STAR_SCHEMAS["dim_taster"], [{"taster_key": 7}])
    )
    lake.bronze.add_columns(ENRICHMENT_SCHEMA)
    lake.bronze.append(
        frame(spark, ENRICHMENT_SCHEMA, [{"description_summary": "Short."}]), "second"
    )
    gold.publish(lake, "price_band_metrics", gold.INITIAL_RULES)
    assert run_query("SELECT * FROM cellar_silver.dim_taster") == [(7, *MASKED)]
    summaries = run_query("SELECT description_summary FROM cellar_bronze.reviews")
    assert_same_rows(summaries, [(None,), ("Short.",)])
    assert run_query("SELECT review_count FROM cellar_gold.price_band_metrics") == [
        (2,)
    ]
    for name in (FACT_TABLE, "dim_taster"):
        assert (
            reader_session.catalog.getTable(f"cellar_silver.{name}").description
            == TABLE_COMMENTS[name]
        )


def test_other_session_sees_all_commits_and_no_uncommitted_writes(spark, lake, star):
    def get_review_counts():
        query = "SELECT review_count FROM seen_silver.review_analytics_metrics WHERE grain = ''"
        return collect_tuples(reader_session.sql(query))

    Catalog(lake, "seen").publish()
    reader_session = spark.newSession()
    assert get_review_counts() == []
    lake.facts.append(star.fact, "first")
    with write_fails("second"):
        lake.facts.append(star.fact, "second")
    assert get_review_counts() == [(2,)]
    lake.facts.append(star.fact, "second")
    assert get_review_counts() == [(4,)]
    lake.facts.delete(F.col("taster_key") == 1)
    assert get_review_counts() == [(2,)]
