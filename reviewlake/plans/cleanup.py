"""Data cleanup: deduplicate reviews and wines, remove invalid values and canonicalize names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.text import normalize_text
from reviewlake.operators.components import connected_components
from reviewlake.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from reviewlake.plans.dimensions import WINE, get_stored_members
from reviewlake.runtime import pin
from reviewlake.schemas import (
    LONG,
    POINTS_IN_RANGE,
    BRONZE_REVIEW_SCHEMA,
    REVIEW_COLUMNS,
    build_schema,
)
from reviewlake.sources.lake import Lake
from reviewlake.sources.star import Star


def get_latest_versions(bronze: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each non-null id, with its ``received_count``.

    Ties are broken by highest ``load_id``, then by content ascending, nulls last. Uses ``min``
    instead of a window so that heavily duplicated ids are partially aggregated before the shuffle.
    """
    content_columns = [name for name in REVIEW_COLUMNS if name != "id"]
    sort_exprs = [
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' - loaded_at AS age",
        "~load_id AS load_order",
        *(f"{name} IS NULL AS no_{name}, {name}" for name in content_columns),
        "load_id",
        "loaded_at",
    ]
    return (
        bronze.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.expr(f"min(struct({', '.join(sort_exprs)})) AS chosen"),
            F.count("*").alias("received_count"),
        )
        .select("id", "chosen.*", "received_count")
        .select(*BRONZE_REVIEW_SCHEMA.names, "received_count")
    )


def deduplicate_reviews(bronze: DataFrame) -> DataFrame:
    """Return the latest row per id, plus all rows with a null id, which cannot be matched."""
    null_id_rows = bronze.filter("id IS NULL").selectExpr(
        *BRONZE_REVIEW_SCHEMA.names, "1L AS received_count"
    )
    return union_by_name(get_latest_versions(bronze), null_id_rows)


def clear_invalid_prices(lake: Lake) -> None:
    """Set zero and negative prices to null so they no longer fall in the Budget band."""
    lake.facts.update({"price": F.expr("if(price > 0, price, NULL)")})


def delete_out_of_range_facts(lake: Lake) -> None:
    """Delete facts with out-of-range points. Facts with null points are kept."""
    lake.facts.delete(F.expr(f"NOT {POINTS_IN_RANGE}"))


def find_duplicate_wines(star: Star) -> DataFrame:
    """Map each duplicate ``wine_key`` to its ``surviving_key``, the lowest key for that wine."""
    wines = get_stored_members(star, WINE)
    duplicate_groups = (
        wines.groupBy(*WINE.names)
        .agg(F.min("wine_key").alias("surviving_key"), F.count("*").alias("keys"))
        .filter("keys > 1")
    )
    duplicates = null_safe_join(wines, duplicate_groups, WINE.names).filter(
        "wine_key != surviving_key"
    )
    return duplicates.select("wine_key", "surviving_key")


def deduplicate_wines(lake: Lake) -> None:
    """Deduplicate the wine dimension, keeping each wine's lowest key, and remap the facts to it.

    Each fact's original key is preserved in ``old_wine_key``. Facts are rewritten before the
    dimension, so a failure between the two writes leaves no orphan keys.
    """
    star = lake.star()
    key_mapping = broadcast_if_small(pin(find_duplicate_wines(star)))
    original_key = F.coalesce(
        *(key for key in ("old_wine_key", "wine_key") if key in star.fact.columns)
    )
    facts = star.fact.join(key_mapping, "wine_key", "left").withColumns(
        {
            "old_wine_key": original_key,
            "wine_key": F.coalesce("surviving_key", "wine_key"),
        }
    )
    lake.facts.add_columns(build_schema(old_wine_key=LONG))
    lake.facts.rewrite(facts)
    lake.silver[WINE.table].rewrite(
        star.wine.join(key_mapping, "wine_key", "left_anti")
    )


def _build_one_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges connecting nodes in the same country whose names are within edit distance 1.

    Each name is expanded into patterns with a wildcard substituted or inserted at each position.
    Names that share a pattern are all within one edit of each other, so linking each to the
    lowest ``node`` is enough and avoids generating every pair.
    """
    patterns = names.selectExpr(
        "node",
        "country",
        "explode(transform(sequence(0, 2 * length(name)), i ->"
        " concat(left(name, i div 2), '?', substring(name, (i + 1) div 2 + 1)))) AS pattern",
    )
    shared_patterns = (
        patterns.groupBy("country", "pattern")
        .agg(F.min("node").alias("b"), F.count("*").alias("names"))
        .filter("names > 1")
    )
    return null_safe_join(patterns, shared_patterns, ["country", "pattern"]).selectExpr(
        "node AS a", "b"
    )


def map_canonical_spellings(bronze: DataFrame) -> DataFrame:
    """Map each winery spelling to the most frequent spelling in its cluster, per country.

    Spellings are clustered transitively when their normalized forms (lowercase letters and
    digits) are within edit distance 1.
    """
    spellings = pin(
        bronze.groupBy("country", "winery")
        .agg(F.count("*").alias("review_count"))
        .withColumn("name", normalize_text("winery"))
    )
    # Repartition explicitly: Spark's size estimate misses that each name explodes into dozens of
    # patterns.
    num_partitions = bronze.sparkSession.sparkContext.defaultParallelism
    names = (
        spellings.filter("name != ''")
        .select("country", "name")
        .distinct()
        .repartition(num_partitions)
    )
    names = pin(names.withColumn("node", F.monotonically_increasing_id()))
    name_components = names.join(
        connected_components(_build_one_edit_edges(names)), "node", "left"
    )
    clustered = pin(
        null_safe_join(spellings, name_components, ["country", "name"]).selectExpr(
            "country",
            "winery",
            "review_count",
            "coalesce(component, node) AS component",
        )
    )
    canonical_names = clustered.groupBy("component").agg(
        F.expr("min((-review_count, winery)).winery AS canonical_winery"),
        F.count("*").alias("group_size"),
    )
    return null_safe_join(clustered, canonical_names, ["component"]).drop("component")
