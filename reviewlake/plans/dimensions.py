"""Natural key definitions and surrogate key assignment for the four dimensions.

Natural keys are compared exactly and null-safely, with empty strings treated as null.
A full build assigns sequential keys from 1. A merge assigns each new member a hash of its natural
key, which needs no counter and does not depend on how the reviews were batched.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.keys import empty_as_null, member_key
from reviewlake.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from reviewlake.operators.ranking import ascending, with_row_number
from reviewlake.runtime import pin
from reviewlake.sources.star import Star


@dataclass(frozen=True)
class Dimension:
    """A dimension table with surrogate key ``key`` and natural key columns ``names``.

    A member exists if any ``member_needs`` column is non-null, and a fact references it if any
    ``fact_needs`` column is non-null. An empty tuple means no requirement.
    """

    table: str
    key: str
    names: tuple[str, ...]
    member_needs: tuple[str, ...] = ()
    fact_needs: tuple[str, ...] = ()

    def foreign_key(self, key: Column) -> Column:
        """Return ``key`` for reviews that reference a member, and null otherwise."""
        return F.when(_any_not_null(self.fact_needs), key).alias(self.key)


_TASTER_COLUMNS = ("taster_name", "taster_twitter")

COUNTRY = Dimension("dim_country", "country_key", ("country_name",), ("country_name",))
REGION = Dimension(
    "dim_region",
    "region_key",
    ("country_name", "province", "region_1", "region_2"),
    fact_needs=("country_name",),
)
TASTER = Dimension(
    "dim_taster",
    "taster_key",
    _TASTER_COLUMNS,
    member_needs=_TASTER_COLUMNS,
    fact_needs=_TASTER_COLUMNS,
)
WINE = Dimension("dim_wine", "wine_key", ("variety", "winery", "designation"))

DIMENSIONS = (COUNTRY, REGION, TASTER, WINE)
FACT_DIMENSIONS = (TASTER, REGION, WINE)

_SILVER_COLUMN_MAPPING = {
    "country": "country_name",
    "taster_twitter_handle": "taster_twitter",
    "title": "review_title",
}


def _any_not_null(columns: tuple[str, ...]) -> Column:
    return F.coalesce(*columns).isNotNull() if columns else F.lit(True)


def to_silver_columns(reviews: DataFrame) -> DataFrame:
    """Rename raw columns to their Silver names and convert empty natural key values to null."""
    key_exprs = {
        name: empty_as_null(name)
        for dimension in DIMENSIONS
        for name in dimension.names
    }
    return reviews.withColumnsRenamed(_SILVER_COLUMN_MAPPING).withColumns(key_exprs)


def members(reviews: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct dimension members in ``reviews``, which must use Silver column names."""
    return (
        reviews.filter(_any_not_null(dimension.member_needs))
        .select(*dimension.names)
        .distinct()
    )


def numbered_members(reviews: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the members with consecutive surrogate keys from 1, assigned in natural key order."""
    order = ascending(*dimension.names)
    return with_row_number(members(reviews, dimension), [], order, dimension.key)


def get_stored_members(star: Star, dimension: Dimension) -> DataFrame:
    """Return each stored row's surrogate and natural key. A member may have several rows."""
    dim_df = star.regions() if dimension is REGION else star.table(dimension.table)
    return dim_df.select(dimension.key, *map(empty_as_null, dimension.names))


def resolve_members(
    reviews: DataFrame, star: Star, dimension: Dimension, salt: str = ""
) -> DataFrame:
    """Return a batch's members with their surrogate keys, flagging unstored ones as ``is_new``.

    Existing members keep their stored key (the lowest, if duplicated). The dimension is filtered
    to the batch's members before aggregating, so a small batch never shuffles a large dimension.
    """
    key, natural_key = dimension.key, dimension.names
    incoming = pin(members(reviews, dimension))
    stored = get_stored_members(star, dimension)
    matched = null_safe_join(
        stored, broadcast_if_small(incoming), natural_key, "left_semi"
    )
    resolved = (
        union_by_name(incoming, matched)
        .groupBy(*natural_key)
        .agg(F.min(key).alias(key))
        .withColumn("is_new", F.isnull(key))
        .withColumn(key, F.coalesce(key, member_key(natural_key, salt)))
    )
    stored_keys = star.table(dimension.table).select(key)
    # Hash collisions are possible with billions of members. Rehash any new members that collide.
    for attempt in count(1):
        resolved = pin(resolved)
        lookup = broadcast_if_small(resolved)
        new_keys = resolved.filter("is_new").select(key)
        used_keys = stored_keys.join(lookup.filter("is_new"), key, "left_semi")
        collisions = (
            union_by_name(new_keys, used_keys).groupBy(key).count().filter("count > 1")
        )
        if collisions.isEmpty():
            return lookup
        rehashed_key = F.when(
            F.expr("is_new AND count > 1"), member_key(natural_key, f"{salt}#{attempt}")
        )
        resolved = null_safe_join(resolved, collisions, [key], "left")
        resolved = resolved.withColumn(key, F.coalesce(rehashed_key, key)).drop("count")


def with_member_key(
    df: DataFrame, keyed_members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add the dimension's foreign key to ``df``. ``keyed_members`` must have one key per member."""
    lookup = keyed_members.select(dimension.key, *dimension.names)
    joined = null_safe_join(df, lookup, dimension.names, "left")
    return joined.withColumn(dimension.key, dimension.foreign_key(F.col(dimension.key)))
