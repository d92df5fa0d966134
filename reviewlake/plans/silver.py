"""Build the Silver star schema from Bronze with full or incremental loads."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.keys import id_key, member_key
from reviewlake.operators.changes import filter_inserts
from reviewlake.plans.dimensions import (
    COUNTRY,
    DIMENSIONS,
    FACT_DIMENSIONS,
    REGION,
    Dimension,
    to_silver_columns,
    numbered_members,
    resolve_members,
    get_stored_members,
    with_member_key,
)
from reviewlake.runtime import log, run_concurrently, step
from reviewlake.schemas import FACT_TABLE
from reviewlake.sources.change_feed import Consumer, ChangeBatch
from reviewlake.sources.lake import Lake
from reviewlake.sources.star import Star


def _write_dimensions(
    lake: Lake,
    dimension_dfs: Mapping[Dimension, DataFrame],
    write_fn: Callable[[Dimension, DataFrame], None],
) -> None:
    """Write dimensions concurrently, but write regions after the countries they reference."""

    def write_dimension(dimension: Dimension) -> None:
        write_fn(dimension, dimension_dfs[dimension])
        if dimension is COUNTRY and REGION in dimension_dfs:
            with step(REGION.table):
                write_fn(
                    REGION,
                    with_member_key(
                        dimension_dfs[REGION], dimension_dfs[COUNTRY], COUNTRY
                    ),
                )

    if REGION in dimension_dfs and COUNTRY not in dimension_dfs:
        raise ValueError("regions can only be loaded together with countries")
    run_concurrently(
        lake.spark,
        {
            d.table: partial(write_dimension, d)
            for d in dimension_dfs
            if d is not REGION
        },
    )


def _map_dimensions(
    lake: Lake,
    dimensions: Sequence[Dimension],
    build_fn: Callable[[Dimension], DataFrame],
) -> dict[Dimension, DataFrame]:
    results = run_concurrently(
        lake.spark, {d.table: partial(build_fn, d) for d in dimensions}
    )
    return {dimension: results[dimension.table] for dimension in dimensions}


def rebuild_dimensions(
    lake: Lake, reviews_df: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> None:
    """Truncate and reload dimension tables from raw reviews, with sequential keys starting at 1."""
    dimension_dfs = _map_dimensions(
        lake, dimensions, partial(numbered_members, to_silver_columns(reviews_df))
    )
    _write_dimensions(
        lake,
        dimension_dfs,
        lambda dimension, df: lake.silver[dimension.table].reload(df),
    )


def rebuild_star(lake: Lake) -> None:
    """Truncate and reload all five tables from Bronze, with sequential dimension keys.

    Each review becomes one fact with a unique key. Fact keys have gaps because they are assigned
    during the scan to avoid sorting the widest table. Use ``initialize_star`` instead if
    incremental loads will follow.
    """
    reviews_df = lake.bronze.read()
    source_batches = lake.bronze.batches()
    rebuild_dimensions(lake, reviews_df)
    star = lake.star()
    facts_df = to_silver_columns(reviews_df).withColumn(
        "review_key", F.monotonically_increasing_id() + 1
    )
    for dimension in FACT_DIMENSIONS:
        facts_df = with_member_key(
            facts_df, get_stored_members(star, dimension), dimension
        )
    with step(FACT_TABLE):
        lake.facts.reload(facts_df, source_batches)


def build_facts_with_key_lookup(
    reviews_df: DataFrame, dimension_dfs: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Build Silver facts, hashing the review id and looking up foreign keys in ``dimension_dfs``."""
    facts_df = to_silver_columns(reviews_df).withColumn("review_key", id_key("id"))
    for dimension in FACT_DIMENSIONS:
        facts_df = with_member_key(facts_df, dimension_dfs[dimension], dimension)
    return facts_df


def initialize_star(lake: Lake, salt: str = "") -> None:
    """Truncate and reload all five tables from Bronze, with the same keys incremental loads use."""
    reviews_df = lake.bronze.read()
    source_batches = lake.bronze.batches()
    empty_star = Star(lambda name: lake.silver[name].read_batches([]))
    resolve_fn = partial(
        resolve_members, to_silver_columns(reviews_df), empty_star, salt=salt
    )
    dimension_dfs = _map_dimensions(lake, DIMENSIONS, resolve_fn)
    _write_dimensions(
        lake,
        dimension_dfs,
        lambda dimension, df: lake.silver[dimension.table].reload(df),
    )
    with step(FACT_TABLE):
        lake.facts.reload(
            build_facts_with_key_lookup(reviews_df, dimension_dfs), source_batches
        )


def merge_dimensions(
    lake: Lake,
    reviews_df: DataFrame,
    batch: str,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    salt: str = "",
) -> dict[Dimension, DataFrame]:
    """Insert new dimension members and return all members in the batch with their keys."""
    resolve_fn = partial(
        resolve_members, to_silver_columns(reviews_df), lake.star(), salt=salt
    )
    dimension_dfs = _map_dimensions(lake, dimensions, resolve_fn)
    _write_dimensions(
        lake,
        dimension_dfs,
        lambda d, df: lake.silver[d.table].append(df.filter("is_new"), batch),
    )
    return dimension_dfs


def load_batch(lake: Lake, reviews_df: DataFrame, batch: str, salt: str = "") -> None:
    """Merge the four dimensions, then append one fact per review.

    The fact table write commits the batch, so a retry completes a failed load and is a no-op after
    success. A re-sent id duplicates its ``review_key``, which the uniqueness check reports.
    """
    if batch in lake.facts.batches():
        return
    facts_df = build_facts_with_key_lookup(
        reviews_df, merge_dimensions(lake, reviews_df, batch, salt=salt)
    )
    with step(FACT_TABLE):
        lake.facts.put(facts_df, batch)


def load_changes(lake: Lake, changes_df: DataFrame, salt: str = "") -> ChangeBatch:
    """Load the unconsumed inserts of a change feed and return the batch with its row count.

    Inserts are marked as consumed only after every table is written.
    """
    with Consumer(lake, "silver", "change_id").take(
        filter_inserts(changes_df)
    ) as change_batch:
        if change_batch.row_count:
            load_batch(lake, change_batch.rows, change_batch.name, salt)
    log.info("%d inserts loaded into Silver", change_batch.row_count)
    return change_batch


def catch_up(lake: Lake, salt: str = "") -> list[str]:
    """Load the Bronze batches missing from the fact table and return their names."""
    pending_batches = sorted(lake.bronze.batches() - lake.facts.batches())
    for batch in pending_batches:
        load_batch(lake, lake.bronze.read_batches([batch]), batch, salt)
    return pending_batches


def build_facts_with_hash_keys(reviews_df: DataFrame, salt: str = "") -> DataFrame:
    """Build Silver facts with four keys hashed from the row itself, avoiding joins and shuffles.

    The keys match any star created by ``initialize_star`` or a key migration, or populated only
    by merges.
    """
    foreign_keys = {
        d.key: d.foreign_key(member_key(d.names, salt)) for d in FACT_DIMENSIONS
    }
    return to_silver_columns(reviews_df).withColumns(
        {"review_key": id_key("id"), **foreign_keys}
    )
