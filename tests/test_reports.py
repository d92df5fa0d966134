"""Tests for gold tables, downstream reports and approximate aggregates."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reviewlake.plans import gold, history, procurement, reports
from reviewlake.queries import gold as queries
from reviewlake.queries import sql
from reviewlake.queries.streams import STREAM_TOP_WINES_SQL
from reviewlake.sources.dataset import read_star
from tests.faults import write_fails
from tests.support import (
    assert_near_quantiles,
    assert_same_rows,
    connect_duckdb,
    get_executed_plan,
    make_star,
    stored,
    collect_tuples,
)

WINES = [{"wine_key": key, "winery": name} for key, name in enumerate("ABCD")]


def test_tied_suppliers_share_rank_and_null_scores_rank_last(spark):
    facts = [
        {"wine_key": key, "points": points}
        for key, points in enumerate([90, 90, 85, None])
    ]
    ranked_df = gold.winery_metrics(
        make_star(spark, fact_wine_review=facts, dim_wine=WINES)
    )
    assert dict(collect_tuples(ranked_df, "winery", gold.SUPPLIER_RANK_COLUMN)) == {
        "A": 1,
        "B": 1,
        "C": 3,
        "D": 4,
    }


def test_large_scores_do_not_overflow(spark):
    star = make_star(
        spark, fact_wine_review=[{"wine_key": 0, "points": 2**62}] * 4, dim_wine=WINES
    )
    assert collect_tuples(gold.supplier_measures(star), "avg_points") == [(2.0**62,)]


def test_top_wines_respects_min_points_and_list_length(spark):
    scores = {1: 84, 5: 85, 4: 85, 3: 85, 9: 86}
    facts = [
        {"review_key": k, "wine_key": 0, "price": 9, "points": p}
        for k, p in scores.items()
    ]
    rules = gold.GoldRules(min_points=85, list_length=3)
    top_df = gold.top_wines(
        make_star(spark, fact_wine_review=facts, dim_wine=WINES), rules
    )
    assert dict(collect_tuples(top_df, gold.BUCKET_RANK_COLUMN, "review_key")) == {
        1: 9,
        2: 3,
        3: 4,
    }


def test_top_wines_semi_join_on_large_fact_table_matches_reference(
    spark, awkward_dir, configure
):
    configure(
        {
            "spark.sql.files.minPartitionNum": "200",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    top_df = gold.top_wines(read_star(spark, awkward_dir))
    connection = connect_duckdb(awkward_dir)
    assert "LeftSemi" in get_executed_plan(top_df)
    assert_same_rows(top_df, connection.sql(queries.GOLD_TOP_WINES_SQL).fetchall())


def test_refresh_overwrites_tables_and_reports_failed_table(spark, lake, awkward_dir):
    star = read_star(spark, awkward_dir)
    with write_fails("winery_metrics") as exc_info:
        gold.publish_all(lake, gold.INITIAL_RULES, star)
    assert exc_info.value.step == "winery_metrics"
    for name, table_df in gold.publish_all(lake, star=star).items():
        assert_same_rows(table_df, gold.GOLD_TABLES[name](star, gold.REFRESH_RULES))


def test_dashboard_filters_combine_and_reject_missing_columns(spark, awkward_dir):
    top_df = queries.gold_top_wines(spark, awkward_dir)
    assert_same_rows(reports.filter_gold_table(top_df), top_df)
    assert reports.filter_gold_table(top_df, countries=[]).isEmpty()
    assert_same_rows(
        reports.filter_gold_table(
            top_df, countries=["Ünland", None], varieties=["Pinot Noir"]
        ),
        top_df.filter(
            "(country = 'Ünland' OR country IS NULL) AND variety = 'Pinot Noir'"
        ),
    )
    with pytest.raises(ValueError, match="review_count"):
        reports.filter_gold_table(top_df, min_reviews=2)


def test_report_files_sorted_by_name_preserve_row_order(spark, sample_dir, as_if_large):
    report_df = queries.winery_report_sorted(spark, sample_dir)
    files = sorted(Path(uri.removeprefix("file://")) for uri in report_df.inputFiles())
    row_numbers = [
        n for file in files for n in pq.read_table(file)["row_no"].to_pylist()
    ]
    assert len(files) > 1 and row_numbers == list(range(1, len(row_numbers) + 1))


@pytest.mark.parametrize(
    "query, order",
    [
        (queries.winery_leaderboard, [gold.SUPPLIER_RANK_COLUMN]),
        (queries.top_wines_lookup, ["price_band", gold.BUCKET_RANK_COLUMN]),
    ],
)
def test_lookups_are_sorted_in_display_order(spark, sample_dir, query, order):
    rows = collect_tuples(query(spark, sample_dir), *order)
    assert len(rows) > 5 and rows == sorted(rows)


@pytest.mark.parametrize(
    "policy, unknown", [("separate", True), ("exclude", False), ("impute", False)]
)
def test_price_policy_propagates_to_gold(spark, awkward_dir, policy, unknown):
    star = procurement.apply_price_policy(read_star(spark, awkward_dir), policy)
    assert (
        ("Unknown",) in collect_tuples(gold.price_band_metrics(star), "price_band")
    ) == unknown


def test_imputation_leaves_nulls_when_all_prices_are_null(spark):
    facts_df = make_star(spark, fact_wine_review=[{"wine_key": 1}, {}]).fact
    assert (
        collect_tuples(procurement.impute_prices(facts_df), "price", "is_imputed")
        == [(None, False)] * 2
    )


def test_approx_distinct_wines_is_within_tolerance_at_every_cube_level(spark, data_dir):
    connection = connect_duckdb(data_dir)
    exact = connection.sql(f"""WITH {sql.FACTS_CTE}
        SELECT ['cell', 'band', 'country', 'all'][1 + grouping(named_band, country)], named_band,
            country, count(*), count(DISTINCT wine_key)
        FROM facts GROUP BY CUBE (named_band, country)""").fetchall()
    estimates = {
        row[:4]: row[4]
        for row in collect_tuples(queries.approx_distinct_wines(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    assert all(
        abs(estimates[row[:4]] - row[4]) <= max(2, 0.05 * row[4]) for row in exact
    )


def test_approx_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    connection = connect_duckdb(data_dir)
    exact = connection.sql(f"""WITH {sql.FACTS_CTE}
        SELECT if(grouping(country) = 1, 'overall', 'country'), country, list(price)
        FROM facts WHERE price IS NOT NULL GROUP BY ROLLUP (country)""").fetchall()
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_price_quantiles(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    for scope, country, prices in exact:
        count, *quantiles = estimates[scope, country]
        assert count == len(prices)
        assert_near_quantiles(
            prices, dict(zip((0.25, 0.5, 0.75, 0.9), quantiles)), 0.01
        )


def test_history_returns_point_in_time_top_lists(spark, sample_dir):
    history_df = queries.top_wines_history(spark, sample_dir)
    for as_of in (datetime(2025, 2, 1), datetime(2026, 1, 1)):
        loaded_rows = [
            row
            for row in stored(sample_dir, "bronze_reviews")
            if row["loaded_at"] <= as_of
        ]
        expected = connect_duckdb(sample_dir, bronze_reviews=loaded_rows).execute(
            STREAM_TOP_WINES_SQL
        )
        assert_same_rows(
            history.get_top_lists_as_of(history_df, as_of), expected.fetchall()
        )
