"""Initial full load of a lake, from landing files through to Gold."""

from __future__ import annotations

from pyspark.sql import SparkSession

from reviewlake.plans import bronze, gold, silver
from reviewlake.runtime import step
from reviewlake.sources.lake import Lake


def run_full_load(
    lake: Lake,
    landing_folder: str,
    options: bronze.LoadOptions = bronze.DEFAULT_LOAD,
    rules: gold.GoldRules = gold.INITIAL_RULES,
    salt: str = "",
) -> Lake:
    """Load Bronze, build the Silver star schema and publish Gold. A rerun overwrites every layer."""
    with step("bronze"):
        bronze.reload_bronze(lake, landing_folder, options)
    with step("silver"):
        silver.initialize_star(lake, salt)
    with step("gold"):
        gold.publish_all(lake, rules)
    return lake


def build_lake(spark: SparkSession, landing_folder: str, root: str, **kwargs) -> Lake:
    """Create a ``Lake`` at ``root`` and populate it with ``run_full_load``."""
    return run_full_load(Lake(spark, root), landing_folder, **kwargs)
