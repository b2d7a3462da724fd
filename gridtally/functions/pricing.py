"""Price expressions.

The standard price applies when a reading is marked standard; every other
tariff name, whatever its spelling, gets the one other price.  The cost of a
reading is its usage times that price, as an unrounded double.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TariffPrices:
    """The two prices every reading is priced with."""

    standard: float
    other: float


def unit_price(is_standard: Column, prices: TariffPrices) -> Column:
    return F.when(is_standard, F.lit(prices.standard)).otherwise(F.lit(prices.other))


def cost(meter_usage: Column, price: Column) -> Column:
    return meter_usage.cast("double") * price


def above_average(u_price: Column, avg_price: Column) -> Column:
    """``'Y'`` when the cost is strictly above the average, else ``'N'``."""
    return F.when(u_price > avg_price, F.lit("Y")).otherwise(F.lit("N"))
