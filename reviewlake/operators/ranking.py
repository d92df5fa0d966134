"""Skew-resistant ranks, row numbers and running totals.

A window function processes each of its partitions in a single task, which stalls when one country
holds a third of the suppliers or when the window is unpartitioned. These operators range-partition
the rows, compute within each partition, and carry one total per partition forward as an offset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.operators.joins import null_safe_join, union_by_name
from reviewlake.runtime import pin

_SLICE = "_slice"
_VALUE = "_value"
_CARRIED = "_carried"


def ascending(*columns: Column | str) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def descending(*columns: Column | str) -> list[Column]:
    """Return descending sort keys with nulls last."""
    return [F.desc_nulls_last(column) for column in columns]


def with_preceding_aggregate(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    agg_func: Callable[[str], Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``agg_func`` of ``value`` over the preceding rows in each group; null for the first row.

    ``agg_func`` must be able to merge its own partial results, like ``sum``, ``min`` and ``max``.
    Rows that tie on ``order`` share a partition, so the sort keys should be mostly unique.
    """

    def aggregate_preceding(
        partition_keys: Sequence[str], sort_keys: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy(*sort_keys)
        return agg_func(_VALUE).over(window.rowsBetween(Window.unboundedPreceding, -1))

    # Range bounds are sampled, so materialize to give both uses below the same partitioning.
    range_partitioned = df.repartitionByRange(*groups, *order)
    materialized = pin(
        range_partitioned.withColumns({_SLICE: F.spark_partition_id(), _VALUE: value})
    )
    num_partitions = materialized.rdd.getNumPartitions()
    if num_partitions <= 1:
        # AQE coalesced the rows into a single partition, so no offsets are needed.
        return materialized.withColumn(
            name, aggregate_preceding([_SLICE, *groups], order)
        ).drop(_SLICE, _VALUE)
    offsets = (
        materialized.groupBy(_SLICE, *groups)
        .agg(agg_func(_VALUE).alias(_VALUE))
        .withColumns(
            {_VALUE: aggregate_preceding(groups, [_SLICE]), _CARRIED: F.lit(True)}
        )
    )
    # Prepend the aggregate of all earlier partitions to each partition as an extra row.
    return (
        union_by_name(materialized, offsets)
        .repartitionById(num_partitions, _SLICE)
        .withColumn(
            name, aggregate_preceding([_SLICE, *groups], [*ascending(_CARRIED), *order])
        )
        .filter(F.isnull(_CARRIED))
        .drop(_SLICE, _VALUE, _CARRIED)
    )


def with_row_number(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Add consecutive row numbers from 1 within each group, or globally if ``groups`` is empty."""
    counted = with_preceding_aggregate(df, groups, order, F.sum, F.lit(1), name)
    return counted.withColumn(name, F.expr(f"coalesce({name}, 0) + 1"))


def with_rank(
    df: DataFrame, groups: Sequence[str], desc_cols: Sequence[str], name: str
) -> DataFrame:
    """Rank the rows of each group by ``desc_cols`` descending; ties share a rank and leave gaps.

    Only distinct values are ranked, so even a tie among most rows reduces to one row. ``df`` is
    read twice and should be materialized if it is expensive to compute.
    """
    keys = [*groups, *desc_cols]
    value_counts = df.groupBy(*keys).agg(F.count("*").alias("_tied"))
    cumulative = with_preceding_aggregate(
        value_counts, groups, descending(*desc_cols), F.sum, F.col("_tied"), name
    )
    return null_safe_join(
        df, cumulative.selectExpr(*keys, f"coalesce({name}, 0) + 1 AS {name}"), keys
    )


def _can_push_down_limit(df: DataFrame, limit: int) -> bool:
    return limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def top_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], limit: int, name: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Up to a threshold, Spark applies the per-group limit before the shuffle, which makes a plain
    window safe. Larger limits fall back to range-partitioned row numbering.
    """
    if not _can_push_down_limit(df, limit):
        with_tiebreaker = df.withColumn("_row", F.monotonically_increasing_id())
        numbered = with_row_number(
            pin(with_tiebreaker), groups, [*order, F.col("_row")], name
        )
        return numbered.filter(F.col(name) <= limit).drop("_row")
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    top_k = df.withColumn(name, row_number).filter(F.col(name) <= limit)
    return top_k.withColumn(name, F.col(name).cast("long"))


def top_per_request(
    df: DataFrame, key: str, order: Sequence[Column], requests: DataFrame, name: str
) -> DataFrame:
    """Apply ``top_per_group`` with a per-request ``limit`` column, required in both DataFrames."""
    max_limit = requests.agg(F.max("limit")).first()[0] or 1
    return top_per_group(df, [key], order, max_limit, name).filter(
        F.col(name) <= F.col("limit")
    )


def top_per_request_with_ties(
    df: DataFrame, key: str, score: Column, requests: DataFrame
) -> DataFrame:
    """Return each request's top ``limit`` rows by score, including ties at the cutoff."""
    max_limit = requests.agg(F.max("limit")).first()[0] or 1
    scored = df.withColumn("_score", score)
    if _can_push_down_limit(df, max_limit):
        rank = F.rank().over(Window.partitionBy(key).orderBy(*descending("_score")))
        ranked = scored.withColumn("_rank", rank).filter(F.col("_rank") <= max_limit)
    else:
        ranked = with_rank(pin(scored), [key], ["_score"], "_rank")
    return ranked.filter(F.col("_rank") <= F.col("limit")).drop("_score", "_rank")


def top_rows(
    df: DataFrame, order: Sequence[Column], limit: int, name: str
) -> DataFrame:
    """Return the first ``limit`` rows of the whole table, numbered from 1.

    Spark plans a small limit as a per-partition top-k, so the window sees only ``limit`` rows.
    """
    return top_per_group(df, [], order, limit, name)


def lower_median(
    histogram: DataFrame, groups: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute each group's exact lower ``median`` from one weighted row per value."""
    cumulative = with_preceding_aggregate(
        histogram, groups, ascending(value_col), F.sum, F.col(weight_col), "_below"
    )
    group_sizes = histogram.groupBy(*groups).agg(F.sum(weight_col).alias("_size"))
    return (
        null_safe_join(cumulative, group_sizes, groups)
        .filter("2 * coalesce(_below, 0) < _size")
        .groupBy(*groups)
        .agg(F.max(value_col).alias("median"))
    )
