"""Null-safe joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_IN_LIST_KEYS = 500


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Spark plans a separate exchange for each side of a null-safe join, even if one was just grouped
    by the same keys. Adaptive query execution (AQE) needs that plan shape to split a skewed key, so
    also use this to join per-key aggregates back to their rows.
    """
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    condition = F.expr(" AND ".join(f"`{key}` <=> `_right_{key}`" for key in keys))
    return left.join(renamed, condition, how).drop(*(f"_right_{key}" for key in keys))


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Estimate the size of a materialized DataFrame and add a broadcast hint if it fits.

    Spark learns the size of a computed table only after it has shuffled both sides of a join, so
    the hint avoids shuffling the large side. Above ``max_bytes`` the join is planned as usual.
    Supports scalar columns and numeric arrays.
    """
    var_width_cols = (
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    )
    size_exprs = [
        f"{16 * len(df.columns)}L",
        *(f"coalesce(octet_length(`{n}`), 0)" for n in var_width_cols),
    ]
    array_cols = (name for name, dtype in df.dtypes if dtype.startswith("array"))
    size_exprs += [f"8L * coalesce(array_size(`{name}`), 0)" for name in array_cols]
    size_bytes = df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    return F.broadcast(df) if size_bytes <= max_bytes else df


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect ``df`` for use as literals in a plan, or return None if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def filter_by_keys(
    table: DataFrame, keys: DataFrame, max_in_list_keys: int = MAX_IN_LIST_KEYS
) -> DataFrame:
    """Filter a stored table to the rows whose key is in ``keys``.

    ``keys`` must be materialized and have a single column, named after the table's key column.
    Small key sets become an IN predicate, which lets Parquet skip non-matching files and pages.
    """
    (key,) = keys.columns
    key_rows = collect_if_small(keys, max_in_list_keys)
    if key_rows is None:
        return table.join(broadcast_if_small(keys), key, "left_semi")
    return table.filter(F.col(key).isin([row[key] for row in key_rows]))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row."""
    combined = union_by_name(*aggregates)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
