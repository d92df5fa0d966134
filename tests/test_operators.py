"""Tests for generic operators against brute-force results on skewed, multi-partition input."""

from __future__ import annotations

import itertools
import statistics
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reviewlake.operators import changes, joins, ranking
from reviewlake.operators.components import connected_components
from reviewlake.operators.gram import gram_matrix
from reviewlake.schemas import DOUBLE, LONG, TEXT, build_schema
from reviewlake.sources.dataset import read_star
from tests import awkward
from tests.by_hand import nulls_last_key
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    frame,
    group_rows,
    collect_tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

VECTOR_SCHEMA = build_schema(key=LONG, vector=ArrayType(DOUBLE))


@pytest.fixture
def skewed(spark):
    """Return rows and their DataFrame, with most rows in one group and a third tied on value."""
    rng = Random(3)
    rows = [
        {
            "n": n,
            "g": rng.choice(["hot"] * 8 + ["", None]),
            "v": rng.choice([None, 7, 7, 7, *rng.sample(range(60), 5)]),
        }
        for n in range(600)
    ]
    return rows, frame(spark, build_schema(n=LONG, g=TEXT, v=LONG), rows)


def test_ties_share_rank_and_leave_gaps(skewed):
    rows, df = skewed

    def outranks(a, b):
        return (
            a["g"] == b["g"]
            and a["v"] is not None
            and (b["v"] is None or a["v"] > b["v"])
        )

    expected = [
        (*row.values(), 1 + sum(outranks(other, row) for other in rows)) for row in rows
    ]
    assert_same_rows(ranking.with_rank(df, ["g"], ["v"], "rank"), expected)


@pytest.mark.parametrize("groups", [[], ["g"]])
@pytest.mark.parametrize("limit", [None, 3, 5_000])
def test_row_numbers_match_sort_order(skewed, groups, limit):
    rows, df = skewed
    order = ranking.ascending("v", "n")
    if limit is None:
        numbered_df = ranking.with_row_number(df, groups, order, "place")
    else:
        numbered_df = ranking.top_per_group(df, groups, order, limit, "place")
    expected = [
        (*row.values(), row_number)
        for group in group_rows(
            rows, lambda row: tuple(row[g] for g in groups)
        ).values()
        for row_number, row in enumerate(
            sorted(group, key=lambda r: nulls_last_key(r["v"], r["n"]))[:limit], 1
        )
    ]
    assert_same_rows(numbered_df, expected)


def test_row_numbering_splits_skewed_group_across_partitions(spark):
    numbered_df = ranking.with_row_number(
        spark.range(20_000).withColumn("g", F.lit("hot")),
        ["g"],
        ranking.ascending("id"),
        "place",
    )
    assert numbered_df.filter("place != id + 1").isEmpty()
    partition_sizes = Counter(
        collect_tuples(numbered_df.select(F.spark_partition_id(), F.col("place") > 0))
    )
    assert max(partition_sizes.values()) < 10_000


def test_small_top_n_limit_is_applied_before_shuffle(skewed):
    top_df = ranking.top_per_group(
        skewed[1], ["g"], ranking.ascending("v"), 10, "place"
    )
    assert "10, Partial" in get_executed_plan(top_df)


def test_lower_median_of_weighted_values(skewed):
    rows, df = skewed
    histogram_df = df.dropna(subset="v").groupBy("g", "v").count()
    non_null_by_group = group_rows(
        (row for row in rows if row["v"] is not None), lambda row: row["g"]
    )
    expected = [
        (g, statistics.median_low(row["v"] for row in group))
        for g, group in non_null_by_group.items()
    ]
    assert_same_rows(ranking.lower_median(histogram_df, ["g"], "v", "count"), expected)


def test_null_safe_join_matches_null_to_null_but_not_to_empty_string(skewed):
    rows, df = skewed
    group_sizes = Counter(row["g"] for row in rows)
    joined_df = joins.null_safe_join(df, df.groupBy("g").count(), ["g"])
    assert_same_rows(
        joined_df, [(*row.values(), group_sizes[row["g"]]) for row in rows]
    )


def test_join_to_aggregates_uses_skew_join(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 40_000, 1, 8).selectExpr(
        "id", "if(id % 10 < 8, NULL, id) AS key"
    )
    assert "skew=true" in get_executed_plan(
        joins.null_safe_join(df, df.groupBy("key").count(), ["key"])
    )


def test_hot_wine_key_uses_skew_join_without_preconfigured_session(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    star = read_star(session, awkward.write(tmp_path, {"dim_wine": [{"wine_key": 0}]}))
    facts_df = session.range(0, 40_000, 1, 8).selectExpr(
        "id", "if(id % 10 < 8, 0, id) AS wine_key"
    )
    per_wine_df = (
        facts_df.join(star.wine, "wine_key", "left")
        .groupBy("wine_key")
        .agg(F.sum("id"))
    )
    assert "skew=true" in get_executed_plan(per_wine_df)


@pytest.mark.parametrize("text_length, broadcast", [(1, True), (100, False)])
def test_table_is_broadcast_only_within_size_limit(spark, text_length, broadcast):
    lookup_df = spark.range(10).withColumn(
        "text", F.repeat(F.col("id").cast("string"), text_length)
    )
    joined_df = spark.range(100).join(
        joins.broadcast_if_small(lookup_df, max_bytes=1_000), "id"
    )
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == broadcast
    assert joined_df.count() == 10


@pytest.mark.parametrize("max_listed, listed", [(3, True), (2, False)])
def test_filter_by_keys_falls_back_to_join_above_key_limit(spark, max_listed, listed):
    filtered_df = joins.filter_by_keys(
        spark.range(100), spark.range(98, 101), max_listed
    )
    assert ("Join" not in get_executed_plan(filtered_df)) == listed
    assert_same_rows(filtered_df, [(98,), (99,)])


@pytest.mark.parametrize("last_links", [0, 100])
def test_connected_components_handles_long_chains_and_large_stars(spark, last_links):
    chain = [(n, n + 1) for n in range(120)]
    star = [(500, n) for n in range(501, 700)]
    edges = [
        {"a": a, "b": b} for a, b in [*chain, *star, (900, 901), (901, 900), (950, 950)]
    ]
    edges_df = frame(spark, build_schema(a=LONG, b=LONG), edges)
    labels = collect_tuples(connected_components(edges_df, last_links))
    components = sorted(
        sorted(n for n, _ in group)
        for group in group_rows(labels, lambda r: r[1]).values()
    )
    assert components == [list(range(121)), list(range(500, 700)), [900, 901]]


def test_applying_diff_to_old_snapshot_yields_new_snapshot(skewed):
    old_df, new_df = (
        skewed[1].filter(predicate).drop("n") for predicate in ("n < 400", "n > 250")
    )
    diff_df = changes.repeat_rows(
        changes.diff_snapshots(old_df, new_df, ["g", "v"]), copies_per_task=4
    )
    assert_same_rows(changes.apply_changes(old_df, diff_df, ["g", "v"]), new_df)


def _make_vectors_df(spark, matrix):
    return frame(
        spark,
        VECTOR_SCHEMA,
        ({"key": i, "vector": list(v)} for i, v in enumerate(matrix)),
    )


def test_gram_matrix(spark):
    matrix = np.random.default_rng(0).normal(size=(50, 4))
    np.testing.assert_allclose(
        gram_matrix(_make_vectors_df(spark, matrix), "vector", 4), matrix.T @ matrix
    )


def _cosine_similarities(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T
