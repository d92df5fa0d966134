"""Propagate Bronze deletes and updates to the fact table; the standard load is append-only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.keys import digest, empty_as_null, id_key
from reviewlake.functions.measures import sum_aggs
from reviewlake.operators.changes import DELETE, filter_inserts, repeat_rows
from reviewlake.operators.joins import broadcast_if_small, union_by_name
from reviewlake.plans.dimensions import REGION, TASTER, WINE, to_silver_columns
from reviewlake.plans.silver import build_facts_with_key_lookup, merge_dimensions
from reviewlake.runtime import log, pin, step
from reviewlake.schemas import BYTES, FACT_TABLE, LONG, build_schema
from reviewlake.sources.change_feed import Consumer
from reviewlake.sources.folded import MergeOnReadTable, make_sum_reducer
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import schema_alignment_exprs


@dataclass(frozen=True)
class ApplyResult:
    """Counts of changes processed by a call and of deletes not yet matched to a fact."""

    changes: int
    unmatched_deletes: int


def _get_pending_deletes(lake: Lake) -> MergeOnReadTable:
    """Return the state table of out-of-order deletes, which cancel their inserts on arrival."""
    schema = build_schema(content=BYTES, waiting=LONG)
    reducer = make_sum_reducer(["content"], ["waiting"])
    return MergeOnReadTable(
        lake.spark, lake.path("state", "unmatched_deletes"), schema, reducer
    )


def _fact_content_key() -> Column:
    """Hash a fact's review key, dimension natural keys and values to identify equal facts."""
    region_columns = (
        F.expr(f"if(country_name != '', nullif({n}, ''), NULL) AS {n}")
        for n in REGION.names
    )
    name_columns = map(empty_as_null, WINE.names + TASTER.names)
    value_columns = (
        F.expr("double(price) AS price"),
        "points",
        "description",
        "review_title",
    )
    return digest(["review_key", *name_columns, *region_columns, *value_columns]).alias(
        "content"
    )


def apply_batch(lake: Lake, changes_df: DataFrame, batch: str, salt: str = "") -> None:
    """Add a fact for each insert and remove one matching fact for each delete.

    Only facts for changed reviews are compared; the rest are copied unchanged. The fact table
    write commits the batch, so retrying after a failure completes it.
    """
    if batch in lake.facts.batches():
        return
    inserts_df = filter_inserts(changes_df)
    new_facts_df = build_facts_with_key_lookup(
        inserts_df, merge_dimensions(lake, inserts_df, batch, salt=salt)
    )
    keyed_changes_df = to_silver_columns(changes_df).withColumn(
        "review_key", id_key("id")
    )
    star = lake.star()
    changed_keys_df = broadcast_if_small(
        pin(keyed_changes_df.select("review_key").distinct())
    )
    existing_facts_df = star.describe(
        star.fact.join(changed_keys_df, "review_key", "left_semi")
    )

    def to_counted_rows(facts_df: DataFrame) -> DataFrame:
        row_struct = F.struct(
            *map(F.expr, schema_alignment_exprs(facts_df.columns, lake.facts.schema))
        )
        return facts_df.select(
            _fact_content_key(), row_struct.alias("row"), F.expr("1L AS copies")
        )

    deletes_df = keyed_changes_df.filter(F.col("change_action") == DELETE).select(
        _fact_content_key(), F.expr("-1L copies")
    )
    pending_deletes = _get_pending_deletes(lake)
    prior_deletes_df = pending_deletes.rows.read(excluding=batch).withColumn(
        "copies", -F.col("waiting")
    )
    net_counts_df = pin(
        union_by_name(
            to_counted_rows(existing_facts_df),
            to_counted_rows(new_facts_df),
            deletes_df,
            prior_deletes_df,
        )
        .groupBy("content")
        .agg(F.min("row").alias("row"), *sum_aggs("copies", "waiting"))
    )
    with step("unmatched_deletes"):
        pending_delta_df = net_counts_df.selectExpr(
            "content", "greatest(-copies, 0) - nvl(waiting, 0) AS waiting"
        )
        pending_deletes.add(pending_delta_df.filter("waiting != 0"), batch)
    with step(FACT_TABLE):
        unchanged_df = star.fact.join(changed_keys_df, "review_key", "left_anti")
        lake.facts.rewrite(
            union_by_name(unchanged_df, repeat_rows(net_counts_df).select("row.*")),
            [batch],
        )


def apply_pending_changes(
    lake: Lake, changes_df: DataFrame, salt: str = ""
) -> ApplyResult:
    """Apply the unconsumed rows of a change feed. Use instead of ``silver.load_changes``.

    Changes are marked as consumed only after every table is written.
    """
    with Consumer(lake, "silver", "change_id").take(changes_df) as change_batch:
        if change_batch.row_count:
            apply_batch(lake, change_batch.rows, change_batch.name, salt)
    unmatched_count = (
        _get_pending_deletes(lake).rows.read().agg(F.sum("waiting")).first()[0] or 0
    )
    log.info(
        "%d changes applied to Silver; %d deletes unmatched",
        change_batch.row_count,
        unmatched_count,
    )
    return ApplyResult(change_batch.row_count, unmatched_count)
