"""Top-list history: each listed review's entry time, entry rank and exit time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.clock import time_literal
from reviewlake.functions.keys import empty_as_null
from reviewlake.operators.ranking import ascending, descending, top_per_group
from reviewlake.plans.gold import (
    BUCKET_GRAIN,
    BUCKET_RANK_COLUMN,
    INITIAL_RULES,
    GoldRules,
)

_NAME_COLUMNS = ("country", "variety", "winery", "designation")
_REVIEW_COLUMNS = ("id", "title", "winery", "designation", "price", "points")


def _ranking_order() -> list[Column]:
    tiebreakers = ("id", "title", "winery", "designation", "listed_from", "load_id")
    return [*descending("points"), *ascending("price", *tiebreakers)]


def _find_top_list_entries(
    candidates_df: DataFrame, partition_columns: list[str], top_n: int
) -> DataFrame:
    """Return rows in their group's top N on arrival, with ``entry_rank`` and ``listed_until``.

    Only the ``top_n`` earliest arrivals among higher-ranked rows matter: those arriving no later
    than a row determine its entry rank, and the Nth determines its exit time. Each iteration finds
    the next arrival as a running minimum over the timestamps carried over from the previous one.
    All of these windows share one sort.
    """
    rank_window = Window.partitionBy(*partition_columns).orderBy(*_ranking_order())
    earliest_arrival = F.min("passed").over(
        rank_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    column_updates = {
        "entry_rank": F.expr("entry_rank + if(listed_until <= listed_from, 1, 0)"),
        "passed": F.expr(
            "nvl2(passed = listed_until, greatest(passed, listed_until), NULL)"
        ),
    }
    ranked_df = candidates_df.withColumns(
        {"passed": F.col("listed_from"), "entry_rank": F.expr("1L")}
    )
    for _ in range(top_n):
        ranked_df = ranked_df.withColumn("listed_until", earliest_arrival).withColumns(
            column_updates
        )
    return ranked_df.filter(F.col("entry_rank") <= top_n).drop("passed")


def build_top_list_history(
    bronze_df: DataFrame, rules: GoldRules = INITIAL_RULES
) -> DataFrame:
    """Return one row per review that was ever on the top list for its country, variety and band.

    A review outside the top N of any subset of its bucket is also outside the bucket's top N. Each
    bucket is therefore pruned in hash partitions first, and only the remaining rows are ranked in
    a single task.
    """
    candidates_df = (
        bronze_df.filter(F.col("points") >= rules.min_points)
        .dropna(subset=["price", "loaded_at"])
        .withColumns({name: empty_as_null(name) for name in _NAME_COLUMNS})
        .withColumns(
            {"price_band": rules.bands.label(), "listed_from": F.col("loaded_at")}
        )
        .select(*BUCKET_GRAIN, "listed_from", "load_id", *_REVIEW_COLUMNS)
    )
    top_n = rules.list_length
    num_partitions = 4 * bronze_df.sparkSession.sparkContext.defaultParallelism
    top_per_load_df = top_per_group(
        candidates_df, [*BUCKET_GRAIN, "listed_from"], _ranking_order(), top_n, "part"
    )
    partitioned_df = top_per_load_df.withColumn(
        "part", F.xxhash64("listed_from") % num_partitions
    )
    entries_df = _find_top_list_entries(
        _find_top_list_entries(partitioned_df, [*BUCKET_GRAIN, "part"], top_n),
        list(BUCKET_GRAIN),
        top_n,
    )
    return entries_df.select(
        *BUCKET_GRAIN,
        "listed_from",
        "entry_rank",
        "listed_until",
        "load_id",
        *_REVIEW_COLUMNS,
    )


def get_top_lists_as_of(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct the top lists at ``as_of`` using only the history table."""
    as_of_literal = time_literal(as_of)
    is_expired = F.coalesce(F.col("listed_until") <= as_of_literal, F.lit(False))
    rank = (
        F.row_number()
        .over(Window.partitionBy(*BUCKET_GRAIN).orderBy(*_ranking_order()))
        .cast("long")
    )
    active_df = history_df.filter((F.col("listed_from") <= as_of_literal) & ~is_expired)
    return active_df.select(
        *BUCKET_GRAIN, rank.alias(BUCKET_RANK_COLUMN), *_REVIEW_COLUMNS
    )
