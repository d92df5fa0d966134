"""Post-load data quality checks and their result log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.clock import hours_between, time_literal, utc_time
from reviewlake.operators.joins import combine_aggregates
from reviewlake.runtime import pin
from reviewlake.schemas import CHECK_RESULT_SCHEMA, POINTS_IN_RANGE
from reviewlake.sources.lake import Lake
from reviewlake.sources.star import Star
from reviewlake.sources.tables import PartitionedTable, align_to_schema

PASS, FAIL = "PASS", "FAIL"
POINTS_OUT_OF_RANGE = f"NOT {POINTS_IN_RANGE}"

_MONTH_PREFIX_LENGTH = len("yyyy-mm")


@dataclass(frozen=True)
class Check:
    """A check that ``metric``, a SQL expression over the measurements, is at most ``threshold``."""

    name: str
    layer: str
    threshold: float
    metric: str


# Default checks. Their names, layers and thresholds are written to the check log.
RECONCILIATION = Check(
    "bronze_to_silver_reconciliation", "SILVER", 0, "abs(bronze_rows - facts)"
)
PRICE_NULL_RATE = Check(
    "fact_price_null_rate", "SILVER", 0.10, "try_divide(null_prices, facts)"
)
KEY_UNIQUENESS = Check("fact_review_key_uniqueness", "SILVER", 0, "facts - review_keys")
ORPHAN_WINES = Check("fact_orphan_wine_keys", "SILVER", 0, "orphan_rows")
POINTS_RANGE = Check("fact_points_out_of_range", "SILVER", 0, "off_scale")
FRESHNESS = Check("bronze_freshness_hours", "BRONZE", 24, "hours_since_load")
CHECKS = (
    RECONCILIATION,
    PRICE_NULL_RATE,
    KEY_UNIQUENESS,
    ORPHAN_WINES,
    POINTS_RANGE,
    FRESHNESS,
)


def status(metric: Column, threshold: Column | float) -> Column:
    """Return ``PASS`` if the metric is at most the threshold, else ``FAIL``. Null metrics fail."""
    return F.when(metric <= threshold, PASS).otherwise(FAIL)


def evaluate_checks(
    measurements: DataFrame, checks: Sequence[Check], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one result per check and ``measurements`` row, passing through the ``keep`` columns."""
    result_structs = (
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.layer).alias("layer"),
            F.expr(f"double({check.metric}) AS metric_value"),
            F.lit(float(check.threshold)).alias("threshold"),
        )
        for check in checks
    )
    results = measurements.select(*keep, F.inline(F.array(*result_structs)))
    return results.withColumn(
        "status", status(F.col("metric_value"), F.col("threshold"))
    )


def compute_key_coverage(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return one row with counts of child rows, null keys, orphan rows and distinct orphan keys.

    The child is pre-aggregated by key so that hot or null keys do not skew the join.
    """
    is_orphan = f"{key} IS NOT NULL AND known IS NULL"
    return (
        child.groupBy(key)
        .count()
        .join(parent.selectExpr(key, "true AS known"), key, "left")
        .selectExpr(
            "coalesce(sum(count), 0) AS child_rows",
            f"coalesce(sum(count) FILTER (WHERE {key} IS NULL), 0) AS null_keys",
            f"coalesce(sum(count) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
            f"count_if({is_orphan}) AS orphan_keys",
        )
    )


def compute_check_metrics(bronze: DataFrame, star: Star, now: datetime) -> DataFrame:
    """Return one row of measurements for the default checks, without reading any text columns."""
    return combine_aggregates(
        bronze.agg(
            F.count("*").alias("bronze_rows"),
            hours_between(F.max("loaded_at"), time_literal(now)).alias(
                "hours_since_load"
            ),
        ),
        star.fact.selectExpr(
            "count(*) AS facts",
            "count_if(price IS NULL) AS null_prices",
            f"count_if({POINTS_OUT_OF_RANGE}) AS off_scale",
        ),
        # Run the distinct count separately so it shuffles only keys, not three counters per key.
        star.fact.selectExpr("count(DISTINCT review_key) AS review_keys"),
        compute_key_coverage(star.fact, star.wine, "wine_key").select("orphan_rows"),
    )


class CheckLog:
    """Check results, partitioned by month to keep rewrites small and the file count low."""

    schema = CHECK_RESULT_SCHEMA

    def __init__(self, lake: Lake):
        table_id = "monitoring", "check_log"
        on_commit = partial(lake.announce, *table_id)
        self._table = PartitionedTable(
            lake.spark, lake.path(*table_id), self.schema, on_commit
        )

    def record(self, results: DataFrame) -> None:
        """Write ``results``, overwriting any existing rows for the same dates.

        Rows with a null ``run_ts`` are treated as one date. A failed write leaves the log unchanged.
        """
        results = align_to_schema(results, self.schema)
        run_date = F.expr("coalesce(string(date(run_ts)), 'undated')")
        if run_dates := results.agg(F.collect_set(run_date)).first()[0]:
            existing = self._table.read(
                {date[:_MONTH_PREFIX_LENGTH] for date in run_dates}
            )
            merged = existing.filter(~run_date.isin(run_dates)).union(results)
            self._table.replace_parts(merged, run_date.substr(1, _MONTH_PREFIX_LENGTH))

    def sources(self) -> list[str]:
        """Return the paths or glob patterns that match exactly the current data."""
        return self._table.sources()

    def read(self) -> DataFrame:
        return self._table.read()

    def newest_first(self) -> DataFrame:
        return self.read().orderBy(F.desc("run_ts"), "check_name")


def run_checks(
    lake: Lake,
    now: datetime | None = None,
    checks: Sequence[Check] = CHECKS,
    bronze: DataFrame | None = None,
    star: Star | None = None,
) -> DataFrame:
    """Run ``checks``, log the results under the run date and return them.

    ``bronze`` and ``star`` default to the lake's tables. Failed checks are logged, not raised.
    """
    now = utc_time(now)
    bronze = lake.bronze.read() if bronze is None else bronze
    measurements = compute_check_metrics(bronze, star or lake.star(), now).withColumn(
        "run_ts", time_literal(now)
    )
    results = pin(evaluate_checks(measurements, checks, keep=["run_ts"]))
    CheckLog(lake).record(results)
    return results
