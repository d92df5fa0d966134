"""Queries that apply role-based PII masking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators.joins import union_by_name
from reviewlake.plans import governance
from reviewlake.plans.catalog import Catalog
from reviewlake.queries import sql
from reviewlake.sources.dataset import read_star, read_table
from reviewlake.sources.lake import Lake


def governance_apply(
    spark: SparkSession, data_dir: str, prefix: str = "governed"
) -> DataFrame:
    """Publish the taster dimension and read it as the owner, as an analyst and with no role."""
    lake = Lake.new(spark)
    lake.silver["dim_taster"].reload(read_table(spark, data_dir, "dim_taster"))
    catalog = Catalog(lake, prefix).publish_tables(["silver"])
    return union_by_name(
        *(
            catalog.read("silver", "dim_taster", role).select(
                F.lit(role or "none").alias("viewer_role"), "*"
            )
            for role in (governance.OWNER_ROLE, "analyst", None)
        )
    )


GOVERNANCE_APPLY_SQL = """
SELECT 'owner' AS viewer_role, * FROM dim_taster
UNION ALL
SELECT unnest(['analyst', 'none']), taster_key, '***RESTRICTED***', '***RESTRICTED***'
FROM dim_taster
"""


def masked_assessor_metrics(
    spark: SparkSession, data_dir: str, role: str = "analyst"
) -> DataFrame:
    """Compute score metrics per taster key, masking PII according to ``role``."""
    return governance.assessor_metrics(read_star(spark, data_dir), role)


MASKED_ASSESSOR_METRICS_SQL = f"""
SELECT taster_key, '***RESTRICTED***' AS taster_name, '***RESTRICTED***' AS taster_twitter,
    coalesce(taster_key IN (SELECT taster_key FROM dim_taster), false) AS known_taster,
    {sql.BASE_AGGREGATES}, {sql.MIN_MAX_POINTS}
FROM fact_wine_review GROUP BY taster_key
"""


def bronze_masked_export(
    spark: SparkSession, data_dir: str, role: str = "analyst"
) -> DataFrame:
    """Export Bronze, masking taster names and handles in the files according to ``role``."""
    governed_table = governance.governed_bronze(
        read_table(spark, data_dir, "bronze_reviews")
    )
    return governed_table.export(
        Lake.new(spark).table("exports", "masked_reviews"), role
    )


BRONZE_MASKED_EXPORT_SQL = """
SELECT * REPLACE ('***RESTRICTED***' AS taster_name, '***RESTRICTED***' AS taster_twitter_handle)
FROM bronze_reviews
"""
