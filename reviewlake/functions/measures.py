"""Review measures shared by reports, as direct aggregates and as mergeable partial aggregates.

Averages are not additive, so a job that aggregates in stages or across batches computes
``totals``, combines them with ``merge_total_aggs`` and finalizes with ``measures_from_totals``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reviewlake.schemas import LONG, build_schema

_AGGREGATE_EXPRS = {
    "review_count": "count(*)",
    "distinct_wines": "count(DISTINCT wine_key)",
    "avg_points": "avg(points)",
    "avg_price": "avg(price)",
    "min_points": "min(points)",
    "max_points": "max(points)",
}

_FROM_TOTALS_EXPRS = {
    "avg_points": "try_divide(double(points_sum), points_count)",
    "avg_price": "try_divide(double(price_sum), price_count)",
}

# Store sums as exact decimals so that retracting a very large price leaves no rounding error.
EXACT_SUM_TYPE = DecimalType(38, 0)
ADDITIVE_TOTALS_SCHEMA = build_schema(
    review_count=LONG,
    points_sum=EXACT_SUM_TYPE,
    points_count=LONG,
    price_sum=EXACT_SUM_TYPE,
    price_count=LONG,
)
TOTALS_SCHEMA = build_schema(ADDITIVE_TOTALS_SCHEMA, min_points=LONG, max_points=LONG)


def measure_aggs(*names: str) -> list[Column]:
    """Return aggregate expressions for the named measures over reviews or facts."""
    return [F.expr(f"{_AGGREGATE_EXPRS[name]} AS {name}") for name in names]


def totals() -> list[Column]:
    """Return aggregates that reduce reviews or facts to the columns of ``TOTALS_SCHEMA``."""
    aggs = measure_aggs("review_count", "min_points", "max_points")
    for column in ("points", "price"):
        aggs.append(F.expr(f"sum(double({column})) AS {column}_sum"))
        aggs.append(F.expr(f"count({column}) AS {column}_count"))
    return aggs


def weighted_total_aggs(weight_col: str) -> list[Column]:
    """Return ``ADDITIVE_TOTALS_SCHEMA`` aggregates over raw reviews with signed row weights."""
    aggs = [F.expr(f"sum({weight_col}) AS review_count")]
    for column in ("points", "price"):
        aggs.append(
            F.expr(f"sum(CAST({column} AS DECIMAL(19)) * {weight_col}) AS {column}_sum")
        )
        aggs.append(F.expr(f"sum(nvl2({column}, {weight_col}, 0)) AS {column}_count"))
    return aggs


def sum_aggs(*names: str) -> list[Column]:
    """Return a sum of each column, aliased to its original name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def merge_total_aggs() -> list[Column]:
    """Return aggregates that merge ``TOTALS_SCHEMA`` rows into one."""
    min_max_aggs = [
        F.expr("min(min_points) AS min_points"),
        F.expr("max(max_points) AS max_points"),
    ]
    return sum_aggs(*ADDITIVE_TOTALS_SCHEMA.names) + min_max_aggs


def measures_from_totals(*names: str) -> list[Column]:
    """Return expressions that derive the named measures from pre-aggregated totals."""
    return [F.expr(f"{_FROM_TOTALS_EXPRS.get(name, name)} AS {name}") for name in names]
