"""Diagnostics for failed checks: affected rows, dates and keys, and threshold calibration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.clock import hours_between
from reviewlake.functions.keys import digest, empty_as_null
from reviewlake.functions.measures import sum_aggs
from reviewlake.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from reviewlake.operators.ranking import ascending, with_preceding_aggregate
from reviewlake.plans import checks
from reviewlake.runtime import pin
from reviewlake.schemas import REVIEW_SCHEMA, TEXT
from reviewlake.sources.star import RELATIONSHIPS, Relationship, Star


def orphan_keys(
    star: Star, relationships: Sequence[Relationship] = RELATIONSHIPS
) -> DataFrame:
    """Check referential integrity per relationship. Null keys are counted, but not as orphans."""
    coverage_dfs = (
        checks.compute_key_coverage(
            star.table(rel.child), star.table(rel.parent), rel.key
        ).select(F.lit(rel.name).alias("relationship"), "*")
        for rel in relationships
    )
    return union_by_name(*coverage_dfs).withColumn(
        "status", checks.status(F.col("orphan_rows"), 0)
    )


def failing_facts(star: Star) -> DataFrame:
    """Return one row per fact and failed row-level check.

    ``key_rows`` is the number of facts with the same ``review_key``.
    """
    predicates = {
        checks.PRICE_NULL_RATE: "price IS NULL",
        checks.KEY_UNIQUENESS: "key_rows > 1",
        checks.ORPHAN_WINES: "wine_key IS NOT NULL AND known_wine IS NULL",
        checks.POINTS_RANGE: checks.POINTS_OUT_OF_RANGE,
    }
    failed_checks = F.array(
        *(F.when(F.expr(rule), check.name) for check, rule in predicates.items())
    )
    facts = star.fact.select("review_key", "wine_key", "price", "points")
    duplicate_keys = (
        facts.groupBy("review_key")
        .agg(F.count("*").alias("key_rows"))
        .filter("key_rows > 1")
    )
    return (
        null_safe_join(
            facts, broadcast_if_small(pin(duplicate_keys)), ["review_key"], "left"
        )
        .join(
            star.wine.selectExpr("wine_key", "true AS known_wine"), "wine_key", "left"
        )
        .select(
            F.explode(F.array_compact(failed_checks)).alias("check_name"),
            *facts.columns,
            F.expr("coalesce(key_rows, 1) AS key_rows"),
        )
    )


def daily_completeness(bronze: DataFrame) -> DataFrame:
    """Count nulls and empty strings per load date and review column. Only price gets a status."""
    column_stats = (
        F.expr(
            f"('{field.name}' AS column_name, count(*) AS row_count,"
            f" count(*) - count({field.name}) AS null_count,"
            f" {f'count_if(octet_length({field.name}) = 0)' if field.dataType == TEXT else '0L'}"
            " AS empty_count)"
        )
        for field in REVIEW_SCHEMA
    )
    price_status = checks.status(F.col("null_rate"), checks.PRICE_NULL_RATE.threshold)
    return (
        bronze.groupBy(F.col("loaded_at").cast("date").alias("load_date"))
        .agg(F.array(*column_stats).alias("columns"))
        .selectExpr("load_date", "inline(columns)")
        .withColumn("null_rate", F.expr("null_count / row_count"))
        .withColumn("status", F.when(F.col("column_name") == "price", price_status))
    )


def reconcile_by_country(bronze: DataFrame, star: Star) -> DataFrame:
    """Match Bronze rows to facts one-to-one by content and count unmatched rows per country.

    Rows are compared by content hash to avoid shuffling the tasting notes.
    """

    def hash_rows(df: DataFrame, source_flag: str) -> DataFrame:
        # Adding 0D casts the price to double and normalizes -0.0 to 0.0.
        normalized = df.withColumn("price", F.expr("price + 0D"))
        content_hash = digest(["review_title", "description", "points", "price"]).alias(
            "content"
        )
        return normalized.select(
            empty_as_null("country"), content_hash, F.lit(True).alias(source_flag)
        )

    raw = bronze.withColumnRenamed("title", "review_title")
    return (
        union_by_name(
            hash_rows(raw, "in_bronze"), hash_rows(star.located_facts(), "in_silver")
        )
        .groupBy("country", "content")
        .agg(
            F.count("in_bronze").alias("bronze_rows"),
            F.count("in_silver").alias("fact_rows"),
        )
        .withColumn("matched_rows", F.least("bronze_rows", "fact_rows"))
        .groupBy("country")
        .agg(*sum_aggs("bronze_rows", "fact_rows", "matched_rows"))
        .selectExpr(
            "*",
            "bronze_rows - matched_rows AS bronze_only",
            "fact_rows - matched_rows AS fact_only",
        )
    )


def failure_spells(log: DataFrame) -> DataFrame:
    """Return one alert per streak of consecutive run dates on which a check failed.

    Dates without a run neither end a streak nor count toward it. The log is first aggregated to
    one row per check and date, so window partition size is bounded by the number of dates.
    """
    is_failure = f"status = '{checks.FAIL}'"
    daily_results = log.groupBy(
        "check_name", F.col("run_ts").cast("date").alias("day")
    ).agg(
        F.expr(f"bool_or({is_failure}) AS failed"),
        F.expr(
            f"max(metric_value) FILTER (WHERE {is_failure} AND NOT isnan(metric_value)) AS worst"
        ),
    )
    check_window = Window.partitionBy("check_name").orderBy("day")
    return (
        daily_results.withColumn(
            "passes_so_far", F.count_if(~F.col("failed")).over(check_window)
        )
        .withColumn("is_latest", F.lead("day").over(check_window).isNull())
        .filter("failed")
        .groupBy("check_name", "passes_so_far")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("*").alias("failed_days"),
            F.max("worst").alias("worst_value"),
            F.bool_or("is_latest").alias("still_open"),
        )
        .drop("passes_so_far")
    )


def with_load_gaps(load_times: DataFrame) -> DataFrame:
    """Add ``previous_load`` and ``gap_hours`` to distinct load times, dropping the first load."""
    order = ascending("loaded_at")
    return (
        with_preceding_aggregate(
            load_times, [], order, F.max, F.col("loaded_at"), "previous_load"
        )
        .filter("previous_load IS NOT NULL")
        .withColumn("gap_hours", hours_between("previous_load", "loaded_at"))
    )


def calibrate_thresholds(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compare the null-rate and freshness thresholds against Bronze's load history."""

    def profile_metric(
        name: str, threshold: float, observations: DataFrame
    ) -> DataFrame:
        percentiles = (
            f"percentile_approx(double(value), array(0.5, 0.95, 0.99), {accuracy})"
        )
        return observations.selectExpr(
            f"'{name}' AS metric_name",
            f"{threshold}D AS threshold",
            "count(*) AS observations",
            f"count_if(value > {threshold}D) AS breaches",
            *(
                f"{percentiles}[{i}] AS {alias}"
                for i, alias in enumerate(("p50", "p95", "p99"))
            ),
        )

    null_rates = bronze.groupBy("load_id").agg(
        F.expr("count_if(price IS NULL) / count(*) AS value")
    )
    gaps = with_load_gaps(bronze.select("loaded_at").distinct()).selectExpr(
        "gap_hours AS value"
    )
    return union_by_name(
        profile_metric("price_null_rate", checks.PRICE_NULL_RATE.threshold, null_rates),
        profile_metric("load_gap_hours", checks.FRESHNESS.threshold, gaps),
    )


# Per dimension: the raw natural key columns, the key expression built by concatenating without a
# separator, and the predicate for rows that would produce a member.
_CONCATENATED_KEYS = {
    "wine": (
        ("winery", "variety", "designation"),
        "concat(winery, variety, coalesce(designation, ''))",
        "true",
    ),
    "region": (
        ("country", "province", "region_1", "region_2"),
        "concat(province, coalesce(region_1, ''), coalesce(region_2, ''))",
        "true",
    ),
    "taster": (
        ("taster_name", "taster_twitter_handle"),
        "taster_name",
        "taster_name IS NOT NULL",
    ),
}


def find_concatenated_key_collisions(bronze: DataFrame) -> DataFrame:
    """Find keys that would collide across dimension members if built by plain concatenation."""
    member_dfs = (
        bronze.filter(predicate)
        .groupBy(*columns)
        .count()
        .selectExpr(f"'{name}' AS dimension_name", f"{key_expr} AS key_text", "count")
        for name, (columns, key_expr, predicate) in _CONCATENATED_KEYS.items()
    )
    return (
        union_by_name(*member_dfs)
        .groupBy("dimension_name", "key_text")
        .agg(F.count("*").alias("member_count"), F.sum("count").alias("review_count"))
        .filter("member_count > 1")
    )
