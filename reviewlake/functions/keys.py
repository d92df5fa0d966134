"""Deterministic keys derived from row values, stable across runs and batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_as_null(column: str) -> Column:
    """Replace empty strings with null, preserving the column name."""
    return F.expr(f"nullif(`{column}`, '') AS `{column}`")


def member_key(columns: Sequence[str], salt: str = "") -> Column:
    """Hash string columns into a 64-bit surrogate key, treating null as an empty string.

    Each column's hash is seeded with the hash of the preceding columns, so moving a character
    or a null to another column changes the key. A secret ``salt`` protects personal names
    against dictionary attacks.
    """
    return F.xxhash64(
        F.lit(salt), *(F.coalesce(column, F.lit("")) for column in columns)
    )


def id_key(column: str) -> Column:
    """Hash a source id into a 64-bit surrogate key; all null ids map to the same key.

    The hash is a permutation of the 64-bit integers, so distinct ids never collide. It also
    spreads the keys away from the small integers assigned by a full build.
    """
    return F.nvl2(column, F.xxhash64(column), F.xxhash64(F.lit("no id")))


def digest(columns: Sequence[Column | str]) -> Column:
    """Return a 16-byte row content hash that distinguishes null from an empty string."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))
