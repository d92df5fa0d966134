"""Migrate a star schema from sequential surrogate keys to hashes of the natural keys.

Facts appended without dimension lookups can only join to dimensions that use these hash keys.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.keys import member_key
from reviewlake.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from reviewlake.plans.dimensions import (
    COUNTRY,
    DIMENSIONS,
    FACT_DIMENSIONS,
    REGION,
    Dimension,
    get_stored_members,
)
from reviewlake.runtime import run_concurrently, step
from reviewlake.schemas import FACT_TABLE
from reviewlake.sources.lake import Lake
from reviewlake.sources.star import Star


class KeyCollision(RuntimeError):
    """Different natural keys hash to the same surrogate key. Retry with a different salt."""


def _build_key_mapping(star: Star, dimension: Dimension, salt: str) -> DataFrame:
    new_key = member_key(dimension.names, salt).alias("new_key")
    mapping_df = get_stored_members(star, dimension).select(
        F.col(dimension.key).alias("old_key"), new_key
    )
    return mapping_df.select(F.lit(dimension.table).alias("dimension"), "*")


def _remap_keys(
    df: DataFrame, mappings_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Replace old dimension keys with new ones, leaving null and unmatched keys unchanged."""
    dimension_mapping_df = mappings_df.filter(
        F.col("dimension") == dimension.table
    ).dropna()
    lookup_df = broadcast_if_small(
        dimension_mapping_df.selectExpr(f"old_key AS {dimension.key}", "new_key")
    )
    joined_df = null_safe_join(df, lookup_df, [dimension.key], "left")
    return joined_df.withColumn(
        dimension.key, F.coalesce("new_key", dimension.key)
    ).drop("new_key")


def migrate_keys(star: Star, target: Lake, salt: str = "") -> None:
    """Write ``star`` with hash keys to a separate lake, so a failure cannot corrupt the source.

    Members are deduplicated by natural key. Facts retain their old keys as ``old_wine_key`` etc.,
    and the Silver table ``key_mapping`` maps every ``old_key`` to its ``new_key``.
    """
    key_pairs_df = union_by_name(
        *(_build_key_mapping(star, dimension, salt) for dimension in DIMENSIONS)
    )
    with step("key_mapping"):
        mappings_df = target.table("silver", "key_mapping").replace(key_pairs_df)

    def migrate_dimension(dimension: Dimension) -> None:
        members_df = get_stored_members(star, dimension)
        key_exprs = [member_key(dimension.names, salt).alias(dimension.key)]
        if dimension is REGION:
            region_countries_df = star.table(REGION.table).select(
                REGION.key, COUNTRY.key
            )
            members_df = members_df.join(
                _remap_keys(region_countries_df, mappings_df, COUNTRY), REGION.key
            )
            key_exprs.append(F.min(COUNTRY.key).alias(COUNTRY.key))
        table = target.silver[dimension.table]
        table.reload(members_df.groupBy(*dimension.names).agg(*key_exprs))
        if (
            collision := table.read()
            .groupBy(dimension.key)
            .count()
            .filter("count > 1")
            .first()
        ):
            raise KeyCollision(
                f"several members of {dimension.table} hash to {collision[0]}"
            )

    def migrate_facts() -> None:
        facts_df = star.fact.withColumns(
            {f"old_{d.key}": F.col(d.key) for d in FACT_DIMENSIONS}
        )
        for dimension in FACT_DIMENSIONS:
            facts_df = _remap_keys(facts_df, mappings_df, dimension)
        target.facts.add_columns(facts_df.schema)
        target.facts.reload(facts_df)

    steps = {
        dimension.table: partial(migrate_dimension, dimension)
        for dimension in DIMENSIONS
    }
    run_concurrently(target.spark, steps | {FACT_TABLE: migrate_facts})
