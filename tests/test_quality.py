"""Tests that each data quality check passes on clean tables and fails on the defect it targets."""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta

import pytest

from reviewlake.plans import checks
from reviewlake.queries.quality import dq_threshold_calibration
from reviewlake.schemas import BRONZE, CHECK_RESULT_SCHEMA
from tests.faults import write_fails
from tests.support import (
    assert_near_quantiles,
    assert_same_rows,
    frame,
    group_rows,
    make_star,
    stored,
    collect_tuples,
)

LOADED_AT = datetime(2025, 5, 1, 10, 59)
A_DAY_LATER = LOADED_AT + timedelta(hours=24)


def run(lake, first_fact=None, now=A_DAY_LATER, bronze_rows=10, fact_rows=10):
    """Run the checks and return the metric values of those that fail, keyed by check name.

    The ten default fact rows pass exactly at the thresholds; `first_fact` overrides fields
    of the first row.
    """
    facts = [
        {"review_key": n, "wine_key": 1, "price": 9, "points": 80}
        for n in range(fact_rows)
    ]
    for fact, overrides in zip(
        facts, [first_fact or {}, dict.fromkeys(["wine_key", "price", "points"])]
    ):
        fact.update(overrides)
    star = make_star(lake.spark, fact_wine_review=facts, dim_wine=[{"wine_key": 1}])
    bronze_df = frame(lake.spark, BRONZE, [{"loaded_at": LOADED_AT}] * bronze_rows)
    results_df = checks.run_checks(lake, now, bronze=bronze_df, star=star)
    return dict(
        collect_tuples(
            results_df.filter("status = 'FAIL'"), "check_name", "metric_value"
        )
    )


@pytest.mark.parametrize(
    "defect, failures",
    [
        ({"first_fact": {"points": 100}}, {}),
        ({"bronze_rows": 9}, {checks.RECONCILIATION: 1}),
        ({"first_fact": {"price": None}}, {checks.PRICE_NULL_RATE: 0.2}),
        ({"first_fact": {"review_key": 5}}, {checks.KEY_UNIQUENESS: 1}),
        ({"first_fact": {"wine_key": 2}}, {checks.ORPHAN_WINES: 1}),
        ({"first_fact": {"points": 79}}, {checks.POINTS_RANGE: 1}),
        ({"first_fact": {"points": 101}}, {checks.POINTS_RANGE: 1}),
        ({"now": A_DAY_LATER + timedelta(minutes=1)}, {checks.FRESHNESS: 25}),
        (
            {"bronze_rows": 0, "fact_rows": 0},
            {checks.PRICE_NULL_RATE: None, checks.FRESHNESS: None},
        ),
    ],
)
def test_each_defect_fails_only_expected_checks(lake, defect, failures):
    assert run(lake, **defect) == {
        check.name: value for check, value in failures.items()
    }


def test_rerun_overwrites_only_its_run_date(lake):
    log = checks.CheckLog(lake)
    assert log.read().isEmpty()
    run_times = [
        datetime(2025, 5, 1),
        datetime(2025, 5, 1, 23, 59),
        datetime(2025, 5, 2),
    ]
    for now in run_times:
        run(lake, now=now)
    assert (
        collect_tuples(log.newest_first(), "run_ts")
        == [(run_times[2],)] * 6 + [(run_times[1],)] * 6
    )


def test_failed_write_leaves_check_log_unchanged(lake):
    def make_results(*run_times):
        return frame(
            lake.spark, CHECK_RESULT_SCHEMA, [{"run_ts": ts} for ts in run_times]
        )

    log = checks.CheckLog(lake)
    april_ts = datetime(2025, 4, 30)
    rerun_ts = datetime(2025, 5, 1, 12)
    initial_times = [None, april_ts, april_ts, LOADED_AT, A_DAY_LATER]
    log.record(make_results(*initial_times))
    snapshot_df = log.read()
    with write_fails("check_log"):
        log.record(make_results(rerun_ts))
    log.record(make_results())
    assert_same_rows(log.read(), make_results(*initial_times))

    log.record(make_results(rerun_ts))
    assert_same_rows(
        log.read(), make_results(None, april_ts, april_ts, rerun_ts, A_DAY_LATER)
    )
    assert_same_rows(snapshot_df, make_results(*initial_times))
    assert len(set(log.read().inputFiles()) - set(snapshot_df.inputFiles())) == 1


def test_calibration_returns_exact_counts_and_approximate_quantiles(spark, data_dir):
    reviews = stored(data_dir, "bronze_reviews")
    loads = group_rows(reviews, lambda row: row["load_id"]).values()
    hours = [
        (ts - datetime.min) // timedelta(hours=1)
        for ts in {r["loaded_at"] for r in reviews}
    ]
    observed = {
        ("price_null_rate", 0.1): [
            sum(r["price"] is None for r in rows) / len(rows) for rows in loads
        ],
        ("load_gap_hours", 24): [b - a for a, b in itertools.pairwise(sorted(hours))],
    }
    for name, threshold, count, breaches, *quantiles in collect_tuples(
        dq_threshold_calibration(spark, data_dir)
    ):
        values = observed.pop((name, threshold))
        assert (count, breaches) == (
            len(values),
            sum(value > threshold for value in values),
        )
        assert_near_quantiles(values, dict(zip((0.5, 0.95, 0.99), quantiles)), 0.002)
    assert not observed
