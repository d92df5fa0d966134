"""Role-based PII masking and publishing of documented tables to the Spark catalog.

The role is supplied by the caller and is not verified, so masking is not access control:
storage permissions must prevent other roles from reading the unmasked files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.measures import measure_aggs
from reviewlake.sources.star import Star
from reviewlake.sources.tables import Table

OWNER_ROLE = "owner"


@dataclass(frozen=True)
class MaskingPolicy:
    """Policy that replaces values, including nulls, with ``mask`` for all roles but the owner."""

    owner: str = OWNER_ROLE
    mask: str = "***RESTRICTED***"


@dataclass(frozen=True)
class GovernedTable:
    """A table with a masking policy applied to selected columns."""

    rows: DataFrame
    policy: MaskingPolicy
    columns: tuple[str, ...]

    def __post_init__(self):
        if missing_columns := set(self.columns) - set(self.rows.columns):
            raise ValueError(f"cannot mask missing columns: {sorted(missing_columns)}")

    def read(self, role: str | None = None) -> DataFrame:
        """Return the table masked for ``role``. Masked columns are pruned from the scan."""
        if role == self.policy.owner:
            return self.rows
        return self.rows.withColumns(
            dict.fromkeys(self.columns, F.lit(self.policy.mask))
        )

    def export(self, target: Table, role: str | None = None) -> DataFrame:
        """Overwrite ``target`` with a copy masked for ``role`` and return the stored rows."""
        return target.replace(self.read(role))


IDENTITY_POLICY = MaskingPolicy()
TASTER_PII_COLUMNS = ("taster_name", "taster_twitter")
BRONZE_PII_COLUMNS = ("taster_name", "taster_twitter_handle")


def governed_tasters(
    tasters_df: DataFrame, policy: MaskingPolicy = IDENTITY_POLICY
) -> GovernedTable:
    return GovernedTable(tasters_df, policy, TASTER_PII_COLUMNS)


def governed_bronze(
    bronze_df: DataFrame, policy: MaskingPolicy = IDENTITY_POLICY
) -> GovernedTable:
    return GovernedTable(bronze_df, policy, BRONZE_PII_COLUMNS)


def assessor_metrics(
    star: Star, role: str | None = None, policy: MaskingPolicy = IDENTITY_POLICY
) -> DataFrame:
    """Aggregate review metrics per taster key, with PII masked for ``role``."""
    measure_names = (
        "review_count",
        "avg_points",
        "avg_price",
        "min_points",
        "max_points",
    )
    tasters_df = (
        governed_tasters(star.taster, policy)
        .read(role)
        .withColumn("known", F.lit(True))
    )
    metrics_df = (
        star.fact.groupBy("taster_key")
        .agg(*measure_aggs(*measure_names))
        .join(tasters_df, "taster_key", "left")
        .selectExpr(
            "taster_key",
            *TASTER_PII_COLUMNS,
            "known IS NOT NULL AS known_taster",
            *measure_names,
        )
    )
    # Mask again to cover the nulls that the left join produces for unmatched taster keys.
    return governed_tasters(metrics_df, policy).read(role)
