"""Apply change feeds and diff snapshots, treating tables as multisets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.operators.joins import union_by_name

INSERT, DELETE = "INSERT", "DELETE"

_COPIES_PER_TASK = 100_000


def filter_inserts(changes: DataFrame) -> DataFrame:
    """Return the inserted rows of a change feed, including update post-images."""
    return changes.filter(F.col("change_action") == INSERT)


def row_count_delta() -> Column:
    """Return each change's row count delta as ``copies``: 1 for an insert, -1 for a delete."""
    return F.expr(
        f"decode(change_action, '{INSERT}', 1L, '{DELETE}', -1L, 0L) AS copies"
    )


def _sum_net_counts(
    columns: Sequence[str], *weighted_dfs: tuple[DataFrame, Column]
) -> DataFrame:
    combined = union_by_name(
        *(df.select(*columns, weight.alias("copies")) for df, weight in weighted_dfs)
    )
    return (
        combined.groupBy(*columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies != 0")
    )


def count_row_occurrences(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct combination of ``columns`` with its row count as ``copies``."""
    return _sum_net_counts(columns, (table, F.lit(1)))


def compute_net_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the net change in ``copies`` for each row, dropping changes that cancel out."""
    return _sum_net_counts(columns, (changes, row_count_delta()))


def repeat_rows(
    row_counts: DataFrame, copies_per_task: int = _COPIES_PER_TASK
) -> DataFrame:
    """Repeat each row ``copies`` times, splitting large counts across several tasks."""
    chunk_sizes = F.expr(
        f"explode(transform(sequence(0L, copies - 1, {copies_per_task}L),"
        f" done -> least(copies - done, {copies_per_task})))"
    )
    small_counts = row_counts.filter(F.col("copies").between(1, copies_per_task))
    chunked_counts = row_counts.filter(F.col("copies") > copies_per_task).withColumn(
        "copies", chunk_sizes
    )
    num_partitions = row_counts.sparkSession.sparkContext.defaultParallelism
    return (
        union_by_name(small_counts, chunked_counts.repartition(num_partitions))
        .withColumn("copies", F.expr("explode(sequence(1L, copies))"))
        .drop("copies")
    )


def apply_changes(
    table: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply ``changes`` to ``table`` and return ``columns``. Excess deletes are ignored."""
    return repeat_rows(
        _sum_net_counts(columns, (table, F.lit(1)), (changes, row_count_delta()))
    )


def diff_snapshots(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the inserts and deletes, with their ``copies``, that turn ``old`` into ``new``."""
    return _sum_net_counts(columns, (old, F.lit(-1)), (new, F.lit(1))).selectExpr(
        f"if(copies > 0, '{INSERT}', '{DELETE}') AS change_action",
        "abs(copies) AS copies",
        *columns,
    )
