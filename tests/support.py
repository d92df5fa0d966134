"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from reviewlake.schemas import INPUT_SCHEMAS, STAR_SCHEMAS
from reviewlake.sources.star import Star

# Disable partition coalescing and automatic broadcast joins so small inputs run like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def frame(spark, schema, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the given schema, filling omitted columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_star(spark, **tables: list[dict]) -> Star:
    return Star(lambda name: frame(spark, STAR_SCHEMAS[name], tables.get(name, [])))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]


@cache
def stored(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connect_duckdb(data_dir: str, **overrides: list[dict]) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view per input table, using override rows if given."""
    connection = duckdb.connect()
    for name, schema in INPUT_SCHEMAS.items():
        if name in overrides:
            connection.register(
                name, pa.Table.from_pylist(overrides[name], to_arrow_schema(schema))
            )
        else:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def group_rows(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _sort_key(value: object) -> str:
    if isinstance(value, list | tuple):
        return repr([_sort_key(element) for element in value])
    return f"{round(value, 11) + 0.0:.6e}" if isinstance(value, float) else repr(value)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    mismatches = [(a, b) for a, b in zip(actual, expected) if not _values_match(a, b)]
    assert not mismatches[:2] and len(actual) == len(expected), (
        len(actual),
        len(expected),
        mismatches[:2],
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_near_quantiles(
    values: list[float], quantiles: dict[float, float], rank_error: float
) -> None:
    """Assert each quantile is in ``values`` and ranks within ``rank_error`` of its probability."""
    for probability, quantile in quantiles.items():
        assert quantile in values
        assert (
            sum(value < quantile for value in values)
            <= (probability + rank_error) * len(values) + 1
        )
        assert (
            sum(value <= quantile for value in values)
            >= (probability - rank_error) * len(values) - 1
        )
