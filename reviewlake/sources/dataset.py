"""Read-only access to a directory of input tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reviewlake.runtime import enable_skew_join_optimization
from reviewlake.schemas import INPUT_SCHEMAS
from reviewlake.sources.lake import Lake
from reviewlake.sources.star import Star


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` with its declared schema."""
    return (
        enable_skew_join_optimization(spark)
        .read.schema(INPUT_SCHEMAS[name])
        .parquet(_table_path(data_dir, name))
    )


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Return the star schema backed by the five tables in ``data_dir``."""
    return Star(partial(read_table, spark, data_dir))


def create_lake_from_tables(spark: SparkSession, data_dir: str, *names: str) -> Lake:
    """Create a lake from the named Bronze and star schema tables, without copying them."""
    lake = Lake.new(spark)
    tables = {"bronze_reviews": lake.bronze, **lake.silver}
    for name in names:
        tables[name].attach(_table_path(data_dir, name))
    return lake
