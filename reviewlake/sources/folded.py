"""Merge-on-read tables, where each batch appends only its own delta."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewlake.functions.measures import sum_aggs
from reviewlake.operators.joins import broadcast_if_small
from reviewlake.runtime import pin
from reviewlake.sources.tables import BASE, MERGED, BatchedTable

Reducer = Callable[[DataFrame], DataFrame]


def make_sum_reducer(keys: Sequence[str], counters: Sequence[str]) -> Reducer:
    """Return a reducer that sums counters per key and drops keys whose totals are all zero."""
    any_nonzero = " OR ".join(f"{counter} != 0" for counter in counters)
    return lambda df: df.groupBy(*keys).agg(*sum_aggs(*counters)).filter(any_nonzero)


def make_count_reducer(key: str, schema: StructType) -> Reducer:
    """Return a reducer that sums ``copies`` per ``key``, which must determine all other columns."""
    first_aggs = [
        f"first({name}) AS {name}"
        for name in schema.names
        if name not in (key, "copies")
    ]

    def reduce_counts(df: DataFrame) -> DataFrame:
        # Aggregate the other columns instead of grouping by them, so unused ones can be pruned.
        return (
            df.groupBy(key)
            .agg(*sum_aggs("copies"), *map(F.expr, first_aggs))
            .filter("copies != 0")
        )

    return reduce_counts


class MergeOnReadTable:
    """A base plus per-batch deltas, which ``reducer`` merges at read time.

    ``reducer`` must give the same result however its input is split or pre-aggregated, as with
    sums, minima or top-N lists. Write cost then depends only on batch size. Deltas are compacted
    into a new base once there are ``merge_after`` of them and they make up 20% of the bytes, so a
    large base is rarely rewritten. Compaction is forced after ``max_contributions`` deltas.
    """

    merge_after = 16
    max_contributions = 1_000

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, reducer: Reducer
    ):
        self.rows = BatchedTable(spark, path, schema)
        self._fold = reducer

    def start_from(self, reduced_df: DataFrame) -> None:
        """Initialize the table with ``reduced_df`` if it has never been written."""
        if not self.rows.batches():
            self.rows.reload(reduced_df)

    def replace(
        self, reduced_df: DataFrame, included_batches: Collection[str] = ()
    ) -> DataFrame:
        """Overwrite with ``reduced_df``, covering ``included_batches``; return the stored rows."""
        self.rows.reload(reduced_df, included_batches)
        return self.rows.read()

    def add(self, delta_df: DataFrame, batch: str) -> DataFrame:
        """Append a batch idempotently and return its stored delta."""
        if batch not in self.rows.batches():
            if self._merge_is_due():
                self.rows.rewrite(self.read())
            self.rows.put(delta_df, batch)
        return self.rows.read_batches([batch])

    def _merge_is_due(self) -> bool:
        part_count = len(self.rows.parts())
        meets_thresholds = (
            part_count > self.merge_after and self.rows.appended_share() >= 0.2
        )
        return meets_thresholds or part_count > self.max_contributions

    def read(self) -> DataFrame:
        df = self.rows.read()
        return df if self.rows.parts().keys() in ({BASE}, {MERGED}) else self._fold(df)

    def read_by(self, key: str) -> DataFrame:
        """Read a large table that is reduced per ``key``. Each delta must already be reduced.

        Keys with one row bypass the reducer, so full rows are shuffled only for duplicate keys.
        """
        parts = self.rows.parts().keys()
        base_parts = parts & {BASE, MERGED}
        delta_parts = parts - {BASE, MERGED}
        if not (base_parts and delta_parts):
            return self.read()
        df = self.rows.read()
        delta_keys = broadcast_if_small(self.rows.read_batches(delta_parts).select(key))
        counts = df.select(key).join(delta_keys, key, "left_semi").groupBy(key).count()
        duplicate_keys = broadcast_if_small(pin(counts.filter("count > 1").select(key)))
        unique_df = df.join(duplicate_keys, key, "left_anti")
        return unique_df.unionByName(
            self._fold(df.join(duplicate_keys, key, "left_semi"))
        )

    def look_up(
        self, keys: DataFrame, before: str | None = None, among: str = "true"
    ) -> DataFrame:
        """Return the merged rows for ``keys``, which should be materialized with ``pin``.

        A small key set scans the table without shuffling it.
        ``before`` names the current batch, which is excluded so a retry cannot see its own delta.
        ``among`` is a predicate for data skipping; all rows for these keys must satisfy it.
        """
        df = self.rows.read(excluding=before).filter(among)
        if self.rows.parts().keys() - {before}:
            df = df.join(broadcast_if_small(keys), keys.columns, "left_semi")
        return self._fold(df)


def with_balances(
    changes: DataFrame,
    counts: MergeOnReadTable,
    key: str,
    batch: str,
    extra_columns: Sequence[str] = (),
    among: str = "true",
) -> DataFrame:
    """Add the net effect of a batch's signed ``copies`` per ``key``, given the stored ``counts``.

    A delete may arrive before its insert, so a stored count can be negative; it is then treated as
    zero. ``gained`` is the net change in live copies. ``appeared`` is 1 when a key gains its first
    copy, -1 when it loses its last, and 0 otherwise. ``extra_columns`` are joined in from
    ``counts``, and the ``among`` predicate narrows the lookup.
    """
    changes = pin(changes)
    stored = counts.look_up(changes.select(key), batch, among)
    stored = stored.selectExpr(key, "copies AS stored", *extra_columns)
    before = "greatest(stored, 0)"
    after = "greatest(coalesce(stored, 0) + copies, 0)"
    balances = {
        "gained": F.expr(f"{after} - {before}"),
        "appeared": F.expr(f"least({after}, 1) - least({before}, 1)"),
    }
    return pin(changes.join(stored, key, "left").withColumns(balances).drop("stored"))
