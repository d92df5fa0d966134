"""Price bands."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PriceBands:
    """Ascending ``(upper bound, label)`` bands, plus labels for higher and null prices."""

    steps: tuple[tuple[float, str], ...]
    above: str
    missing: str
    inclusive: bool = False

    def label(self, column: str = "price") -> Column:
        """Return the band label for the price in ``column``, aliased as ``price_band``."""
        price = F.col(column)
        band = F.when(price.isNull(), self.missing)
        for bound, label in self.steps:
            band = band.when(price <= bound if self.inclusive else price < bound, label)
        return band.otherwise(self.above).alias("price_band")


# The two banding schemes used in published reports. Cutoffs are in dollars.
BUDGET = "Budget (<15)"
MID = "Mid (15-30)"
PREMIUM = "Premium (30-75)"
LUXURY = "Luxury (>75)"
NAMED_BANDS = PriceBands(
    ((15, BUDGET), (30, MID), (75, PREMIUM)), above=LUXURY, missing="Unknown"
)
NUMERIC_BANDS = PriceBands(
    ((10, "0-10"), (20, "11-20"), (50, "21-50")),
    above="50+",
    missing="50+",
    inclusive=True,
)
