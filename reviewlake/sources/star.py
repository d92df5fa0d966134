"""The Silver star schema as a set of DataFrames, and its foreign key relationships."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from reviewlake.schemas import FACT_TABLE


@dataclass(frozen=True)
class Relationship:
    """A many-to-one relationship from ``child`` to ``parent`` on the shared join key ``key``."""

    name: str
    child: str
    parent: str
    key: str


# Declared but not enforced: a foreign key may be null or match nothing.
RELATIONSHIPS = (
    Relationship("fact_to_wine", FACT_TABLE, "dim_wine", "wine_key"),
    Relationship("fact_to_taster", FACT_TABLE, "dim_taster", "taster_key"),
    Relationship("fact_to_region", FACT_TABLE, "dim_region", "region_key"),
    Relationship("region_to_country", "dim_region", "dim_country", "country_key"),
)


class Star:
    """One fact table and four dimensions. Each is a snapshot taken on first access."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self.table = cache(read_table)

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT_TABLE)

    @property
    def wine(self) -> DataFrame:
        return self.table("dim_wine")

    @property
    def taster(self) -> DataFrame:
        return self.table("dim_taster")

    def regions(self, how: str = "left") -> DataFrame:
        """Join regions to countries to add ``country_name``."""
        return self.table("dim_region").join(
            self.table("dim_country"), "country_key", how
        )

    def located_facts(self, how: str = "left") -> DataFrame:
        """Return facts with ``country`` and ``province``; ``inner`` drops unmatched facts."""
        locations = self.regions(how).selectExpr(
            "region_key", "country_name AS country", "province"
        )
        return self.fact.join(locations, "region_key", how)

    def describe(self, facts: DataFrame) -> DataFrame:
        """Enrich ``facts`` with all dimension attributes, which are null for unmatched keys."""
        return (
            facts.join(self.taster, "taster_key", "left")
            .join(self.regions().drop("country_key"), "region_key", "left")
            .join(self.wine, "wine_key", "left")
        )
