"""Gold tables maintained incrementally from each batch, without rescanning earlier reviews.

Each job stores mergeable state alongside its table. None uses a watermark: late-arriving reviews
are always counted, and the result does not depend on batch boundaries or order. ``start`` runs a
job on a stream; ``apply`` processes one named batch from any other source, such as a load pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reviewlake.functions import measures
from reviewlake.functions.keys import digest, empty_as_null
from reviewlake.operators.changes import compute_net_changes
from reviewlake.operators.ranking import ascending, descending, top_per_group
from reviewlake.plans import gold
from reviewlake.plans.dimensions import WINE
from reviewlake.runtime import cached, run_concurrently
from reviewlake.schemas import BYTES, LONG, REVIEW_COLUMNS, TEXT, build_schema
from reviewlake.sources.folded import (
    Reducer,
    MergeOnReadTable,
    make_sum_reducer,
    with_balances,
)
from reviewlake.sources.lake import Lake
from reviewlake.sources.tables import PartitionedTable
from reviewlake.streaming.runner import start_stream


def _state(
    lake: Lake, name: str, schema: StructType, reducer: Reducer
) -> MergeOnReadTable:
    return MergeOnReadTable(lake.spark, lake.path("state", name), schema, reducer)


def _get_counts_table(lake: Lake, name: str, key: str) -> MergeOnReadTable:
    """Return a state table of occurrence counts, keyed by the digest column ``key``."""
    return _state(
        lake,
        name,
        build_schema(**{key: BYTES}, copies=LONG),
        make_sum_reducer([key], ["copies"]),
    )


def _group_schema(group_cols: Sequence[str], totals_schema: StructType) -> StructType:
    return build_schema(
        build_schema(**dict.fromkeys(group_cols, TEXT), distinct_wines=LONG),
        totals_schema,
    )


def _normalize_names(reviews: DataFrame) -> DataFrame:
    """Set empty names and provinces without a country to null, as the star schema does."""
    cleaned = reviews.withColumns(
        {name: empty_as_null(name) for name in ("country", *WINE.names)}
    )
    return cleaned.withColumn(
        "province", F.expr("nvl2(country, nullif(province, ''), NULL)")
    )


def _distinct_wine_key(group_cols: Sequence[str]) -> Column:
    """Hash the group and wine columns into a key for counting distinct wines per group."""
    return digest(list(dict.fromkeys([*group_cols, *WINE.names]))).alias("wine")


class StreamingWineryMetrics:
    """Maintains the supplier table from a stream of raw reviews.

    Ranks never span countries, so countries are hashed into ``parts`` buckets, by which the state
    is sorted and the table is partitioned. Each batch reads, ranks and overwrites only the
    partitions that it affects.
    """

    parts = 256

    def __init__(self, lake: Lake):
        self._lake = lake
        wine_schema = build_schema(part=LONG, wine=BYTES, copies=LONG)
        self._wines = _state(
            lake, "winery_metrics/wines", wine_schema, self._count_wines
        )
        supplier_schema = build_schema(
            _group_schema(gold.SUPPLIER_GRAIN, measures.TOTALS_SCHEMA), part=LONG
        )
        self._totals = _state(
            lake, "winery_metrics/totals", supplier_schema, self._merge
        )
        self.table = PartitionedTable(
            lake.spark, lake.path("gold", "live_winery_metrics")
        )

    @staticmethod
    def _count_wines(wines: DataFrame) -> DataFrame:
        return make_sum_reducer(["part", "wine"], ["copies"])(
            wines
        ).sortWithinPartitions("part")

    @staticmethod
    def _merge(totals: DataFrame) -> DataFrame:
        aggs = [*measures.sum_aggs("distinct_wines"), *measures.merge_total_aggs()]
        return (
            totals.groupBy("part", *gold.SUPPLIER_GRAIN)
            .agg(*aggs)
            .sortWithinPartitions("part")
        )

    def start(
        self, reviews: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        projected = reviews.select(
            "country", "province", *WINE.names, "points", "price"
        )
        return start_stream(
            projected, self._lake, "winery_metrics", self.apply, trigger_interval
        )

    def apply(self, reviews: DataFrame, batch_name: str) -> None:
        partition_expr = F.pmod(F.xxhash64("country"), F.lit(self.parts)).alias("part")
        per_wine = (
            _normalize_names(reviews)
            .groupBy(
                partition_expr,
                *gold.SUPPLIER_GRAIN,
                _distinct_wine_key(gold.SUPPLIER_GRAIN),
            )
            .agg(F.count("*").alias("copies"), *measures.totals())
        )
        with cached(per_wine):
            partition_ids = per_wine.agg(F.collect_set("part")).first()[0]
            partition_filter = (
                f"part IN ({', '.join(map(str, partition_ids)) or 'NULL'})"
            )
            wines = with_balances(
                per_wine, self._wines, "wine", batch_name, among=partition_filter
            )
        totals = self._merge(wines.withColumnRenamed("appeared", "distinct_wines"))
        writes = {
            "wines": partial(
                self._wines.add, wines.sortWithinPartitions("part"), batch_name
            ),
            "totals": partial(self._totals.add, totals, batch_name),
        }
        run_concurrently(self._lake.spark, writes)
        measure_cols = measures.measures_from_totals(*gold.SUPPLIER_MEASURES)
        suppliers = (
            self._totals.read()
            .filter(partition_filter)
            .select(*gold.SUPPLIER_GRAIN, *measure_cols)
        )
        self.table.replace_parts(gold.rank_suppliers(suppliers), partition_expr)


class StreamingPriceBands:
    """Maintains the price-band table from Bronze and its stream of inserts, updates and deletes."""

    def __init__(self, lake: Lake, rules: gold.GoldRules = gold.INITIAL_RULES):
        self._lake = lake
        self._bands = rules.bands
        self._merge = make_sum_reducer(
            gold.BAND_GRAIN, ["distinct_wines", *measures.ADDITIVE_TOTALS_SCHEMA.names]
        )
        self._reviews = _get_counts_table(lake, "price_bands/reviews", "review")
        self._wines = _get_counts_table(lake, "price_bands/wines", "wine")
        schema = _group_schema(gold.BAND_GRAIN, measures.ADDITIVE_TOTALS_SCHEMA)
        self._totals = _state(lake, "price_bands/totals", schema, self._merge)
        self.table = lake.gold("live_price_band_metrics")

    def start(
        self, bronze: DataFrame, changes: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming ``changes``. ``bronze`` is the initial snapshot and is read only once."""
        if not self.table.exists():
            self._start_from(bronze)
        return start_stream(
            changes, self._lake, "price_bands", self.apply, trigger_interval
        )

    def _per_wine(self, reviews: DataFrame, weight: str) -> DataFrame:
        return (
            _normalize_names(reviews)
            .withColumn("price_band", self._bands.label())
            .groupBy(*gold.BAND_GRAIN, _distinct_wine_key(gold.BAND_GRAIN))
            .agg(*measures.weighted_total_aggs(weight))
            .withColumn("copies", F.col("review_count"))
        )

    def _start_from(self, bronze: DataFrame) -> None:
        reviews = bronze.groupBy(digest(REVIEW_COLUMNS).alias("review"))
        wines = self._per_wine(bronze, weight="1")
        totals = self._merge(wines.withColumn("distinct_wines", F.lit(1)))
        writes = {
            "reviews": partial(
                self._reviews.start_from, reviews.agg(F.count("*").alias("copies"))
            ),
            "wines": partial(self._wines.start_from, wines),
            "totals": partial(self._totals.start_from, totals),
        }
        run_concurrently(self._lake.spark, writes)
        self._publish()

    def apply(self, changes: DataFrame, batch_name: str) -> None:
        net_changes = compute_net_changes(changes, REVIEW_COLUMNS).withColumn(
            "review", digest(REVIEW_COLUMNS)
        )
        reviews = with_balances(
            net_changes.drop("description", "title"),
            self._reviews,
            "review",
            batch_name,
        )
        wines = with_balances(
            self._per_wine(reviews, "gained"), self._wines, "wine", batch_name
        )
        totals = self._merge(wines.withColumnRenamed("appeared", "distinct_wines"))
        writes = {
            "reviews": partial(self._reviews.add, reviews, batch_name),
            "wines": partial(self._wines.add, wines, batch_name),
            "totals": partial(self._totals.add, totals, batch_name),
        }
        run_concurrently(self._lake.spark, writes)
        self._publish()

    def _publish(self) -> None:
        measure_cols = measures.measures_from_totals(*gold.BAND_MEASURES)
        self.table.replace(self._totals.read().select(*gold.BAND_GRAIN, *measure_cols))


class StreamingTopWines:
    """Maintains the top wines per country, variety and price band from a stream of raw reviews."""

    _ENTRY = build_schema(
        build_schema(
            **dict.fromkeys(gold.BUCKET_GRAIN, TEXT), **{gold.BUCKET_RANK_COLUMN: LONG}
        ),
        id=LONG,
        title=TEXT,
        winery=TEXT,
        designation=TEXT,
        price=LONG,
        points=LONG,
    )

    def __init__(self, lake: Lake, rules: gold.GoldRules = gold.INITIAL_RULES):
        self._lake = lake
        self._rules = rules
        self._lists = _state(lake, "top_wines/lists", self._ENTRY, self._best)
        self.table = lake.gold("live_top_wines")

    def _best(self, candidates: DataFrame) -> DataFrame:
        order_by = [
            *descending("points"),
            *ascending("price", "id", "title", "winery", "designation"),
        ]
        top_wines = top_per_group(
            candidates,
            gold.BUCKET_GRAIN,
            order_by,
            self._rules.list_length,
            gold.BUCKET_RANK_COLUMN,
        )
        return top_wines.select(*self._ENTRY.names)

    def start(
        self, reviews: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        projected = reviews.select(
            "id", "title", "country", "province", *WINE.names, "points", "price"
        )
        return start_stream(
            projected, self._lake, "top_wines", self.apply, trigger_interval
        )

    def apply(self, reviews: DataFrame, batch_name: str) -> None:
        candidates = (
            _normalize_names(reviews)
            .filter(
                (F.col("points") >= self._rules.min_points) & F.col("price").isNotNull()
            )
            .withColumn("price_band", self._rules.bands.label())
        )
        self._lists.add(self._best(candidates), batch_name)
        self.table.replace(self._lists.read())
