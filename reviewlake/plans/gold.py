"""The three Gold tables: supplier metrics, price-band metrics and top wines."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.bands import NAMED_BANDS, NUMERIC_BANDS, PriceBands
from reviewlake.functions.measures import (
    measures_from_totals,
    measure_aggs,
    merge_total_aggs,
    totals,
)
from reviewlake.operators.joins import broadcast_if_small
from reviewlake.operators.ranking import ascending, descending, top_per_group, with_rank
from reviewlake.runtime import cached, is_small, pin, run_concurrently
from reviewlake.schemas import FAVOURABLE_POINTS
from reviewlake.sources.lake import Lake
from reviewlake.sources.star import Star

SUPPLIER_GRAIN = ("winery", "country", "province")
SUPPLIER_MEASURES = (
    "review_count",
    "distinct_wines",
    "avg_points",
    "avg_price",
    "min_points",
    "max_points",
)
SUPPLIER_ORDER_COLUMNS = ("avg_points", "review_count")
SUPPLIER_RANK_COLUMN = "rank_in_country_by_points"

BAND_GRAIN = ("price_band", "country")
BAND_MEASURES = ("review_count", "distinct_wines", "avg_points", "avg_price")

BUCKET_GRAIN = ("country", "variety", "price_band")
BUCKET_RANK_COLUMN = "rank_within_bucket"
TOP_WINE_COLUMNS = (
    "review_key",
    "wine_key",
    "review_title",
    "description",
    "winery",
    "variety",
    "designation",
    "country",
    "province",
    "price",
    "points",
    "price_band",
)


@dataclass(frozen=True)
class GoldRules:
    """Business rules for the Gold tables.

    ``geography="left"`` keeps facts with no matching country under a null country; ``"inner"``
    drops them. Top-N lists hold up to ``list_length`` reviews with at least ``min_points``.
    """

    bands: PriceBands = NAMED_BANDS
    geography: Literal["left", "inner"] = "left"
    min_points: int = FAVOURABLE_POINTS
    list_length: int = 10


INITIAL_RULES = GoldRules()
REFRESH_RULES = GoldRules(bands=NUMERIC_BANDS, geography="inner")


def _aggregate_wine_totals(
    star: Star, rules: GoldRules, *extra_keys: Column
) -> DataFrame:
    """Aggregate fact totals by wine, country, province and any ``extra_keys``."""
    facts = star.located_facts(rules.geography)
    return facts.groupBy("wine_key", "country", "province", *extra_keys).agg(*totals())


def _aggregate_by_supplier(wine_totals: DataFrame, star: Star) -> DataFrame:
    return (
        wine_totals.join(star.wine, "wine_key")
        .groupBy(*SUPPLIER_GRAIN)
        .agg(F.count("*").alias("distinct_wines"), *merge_total_aggs())
        .select(*SUPPLIER_GRAIN, *measures_from_totals(*SUPPLIER_MEASURES))
    )


def supplier_measures(star: Star, rules: GoldRules = INITIAL_RULES) -> DataFrame:
    """Compute volume, quality and price measures per winery, country and province.

    Facts with no matching wine are excluded. Pre-aggregating by wine and location shrinks the join
    to the large wine dimension, avoids key skew and turns the distinct count into a plain count.
    """
    return _aggregate_by_supplier(_aggregate_wine_totals(star, rules), star)


def rank_suppliers(suppliers: DataFrame) -> DataFrame:
    """Rank suppliers within each country by average points, then review count, both descending."""
    return with_rank(
        pin(suppliers), ["country"], SUPPLIER_ORDER_COLUMNS, SUPPLIER_RANK_COLUMN
    )


def winery_metrics(star: Star, rules: GoldRules = INITIAL_RULES) -> DataFrame:
    """Compute supplier measures and rank each supplier within its country."""
    return rank_suppliers(supplier_measures(star, rules))


def price_band_metrics(star: Star, rules: GoldRules = INITIAL_RULES) -> DataFrame:
    """Compute volume, quality and price measures per price band and country."""
    facts = star.located_facts(rules.geography)
    return facts.groupBy(rules.bands.label(), "country").agg(
        *measure_aggs(*BAND_MEASURES)
    )


def top_wines(star: Star, rules: GoldRules = INITIAL_RULES) -> DataFrame:
    """Return the top reviews per country, variety and band, by most points, then lowest price.

    Reviews with a null price are excluded. Descriptions and titles dominate the fact table's size,
    so a large table is first ranked without them and full rows are fetched only for the top keys.
    """
    facts = star.located_facts(rules.geography).filter(
        (F.col("points") >= rules.min_points) & F.col("price").isNotNull()
    )

    def select_top_n(candidates: DataFrame, tie_breakers: tuple[str, ...]) -> DataFrame:
        joined = candidates.join(star.wine, "wine_key").withColumn(
            "price_band", rules.bands.label()
        )
        order = [*descending("points"), *ascending("price", *tie_breakers)]
        return top_per_group(
            joined, BUCKET_GRAIN, order, rules.list_length, BUCKET_RANK_COLUMN
        )

    if not is_small(star.fact):
        top_keys = pin(select_top_n(facts, ("review_key",)).select("review_key"))
        facts = facts.join(broadcast_if_small(top_keys), "review_key", "left_semi")
    return select_top_n(facts, TOP_WINE_COLUMNS).select(
        *TOP_WINE_COLUMNS, BUCKET_RANK_COLUMN
    )


GOLD_TABLES = {
    "price_band_metrics": price_band_metrics,
    "winery_metrics": winery_metrics,
    "top_wines": top_wines,
}


def publish(
    lake: Lake, name: str, rules: GoldRules, star: Star | None = None
) -> DataFrame:
    """Rebuild one Gold table from ``star`` (default: the lake's) and return the stored result."""
    return lake.gold(name).replace(GOLD_TABLES[name](star or lake.star(), rules))


def publish_all(
    lake: Lake, rules: GoldRules = REFRESH_RULES, star: Star | None = None
) -> dict[str, DataFrame]:
    """Rebuild all three Gold tables.

    A table that fails is left unchanged and is named in the raised ``StepFailedError``.
    The supplier and price-band tables share a single scan of the fact table.
    """
    star = star or lake.star()

    def aggregate_by_wine(*keys: str) -> DataFrame:
        return wine_totals.groupBy("wine_key", *keys).agg(*merge_total_aggs())

    def publish_suppliers() -> DataFrame:
        ranked = rank_suppliers(
            _aggregate_by_supplier(aggregate_by_wine("country", "province"), star)
        )
        return lake.gold("winery_metrics").replace(ranked)

    def publish_bands() -> DataFrame:
        wine_count = F.count("wine_key").alias("distinct_wines")
        band_totals = (
            aggregate_by_wine(*BAND_GRAIN)
            .groupBy(*BAND_GRAIN)
            .agg(wine_count, *merge_total_aggs())
        )
        band_metrics = band_totals.select(
            *BAND_GRAIN, *measures_from_totals(*BAND_MEASURES)
        )
        return lake.gold("price_band_metrics").replace(band_metrics)

    publish_top_wines = partial(publish, lake, "top_wines", rules, star)
    steps = {
        "price_band_metrics": publish_bands,
        "winery_metrics": publish_suppliers,
        "top_wines": publish_top_wines,
    }
    with cached(
        _aggregate_wine_totals(star, rules, rules.bands.label())
    ) as wine_totals:
        return run_concurrently(lake.spark, steps)
