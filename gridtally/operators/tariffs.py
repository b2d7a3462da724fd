"""Reducing the tariff collection to the two prices, and pricing readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.parsing import STANDARD
from gridtally.functions.pricing import TariffPrices, cost, unit_price

# Decimal number text as a price: optional sign, digits with an optional
# fraction, optional exponent, optional surrounding blanks.
PRICE_TEXT = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def tariff_prices(tariffs: DataFrame) -> DataFrame:
    """One row ``(standard_price, other_price)`` from the tariff collection.

    Rows count in ``seq`` order: the last row named exactly ``standard`` sets
    the standard price and the last other row the other price; a missing
    class costs 0.0.  A price that is not a finite decimal number fails the
    job, whichever of the two columns is read.
    """
    text = F.col("price")
    number = text.try_cast("double")
    bad = (~F.coalesce(text.rlike(PRICE_TEXT), F.lit(False))
           | number.isNull() | F.isnan(number)
           | (F.abs(number) == F.lit(float("inf"))))
    is_std = F.col("teriff_type") == F.lit(STANDARD)
    summary = tariffs.agg(
        F.max_by(number, F.when(is_std, F.col("seq"))).alias("standard_price"),
        F.max_by(number, F.when(~is_std, F.col("seq"))).alias("other_price"),
        F.count_if(bad).alias("bad_prices"),
        F.max_by(text, F.when(bad, F.col("seq"))).alias("bad_example"),
    )
    failure = F.raise_error(F.concat(F.lit("tariff price is not a finite number: "),
                                     F.coalesce(F.col("bad_example"), F.lit("null"))))
    return summary.select(*(
        F.when(F.col("bad_prices") > 0, failure).otherwise(F.coalesce(F.col(name), F.lit(0.0))).alias(name)
        for name in ("standard_price", "other_price")))


def resolve_prices(tariffs: DataFrame) -> TariffPrices:
    """Read the two prices once, before any reading is priced.

    The collection reduces to exactly one row of two doubles, so fetching it
    to the driver is bounded; jobs then carry the prices as literals, which
    needs no join and keeps them fixed for the whole run.
    """
    row = tariff_prices(tariffs).first()
    return TariffPrices(standard=float(row["standard_price"]), other=float(row["other_price"]))


def with_price(readings: DataFrame, prices: TariffPrices) -> DataFrame:
    """Add ``price`` (per unit) from the ``is_standard`` column."""
    return readings.withColumn("price", unit_price(F.col("is_standard"), prices))


def with_cost(readings: DataFrame, prices: TariffPrices) -> DataFrame:
    """Add ``u_price`` = usage x price, unrounded."""
    return readings.withColumn(
        "u_price", cost(F.col("meter_usage"), unit_price(F.col("is_standard"), prices)))
