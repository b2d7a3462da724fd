"""Result rows in their stored forms: row keys, JSON documents, text lines, cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.encoding import (CELL_FAMILY, json_document, row_key,
                                          status_cells, text_line)


def with_row_key(readings: DataFrame) -> DataFrame:
    return readings.withColumn("row_key", row_key(F.col("meter_id"), F.col("timestamp")))


def row_key_counts(readings: DataFrame) -> DataFrame:
    """Number of readings sharing each row key (map-side combined)."""
    return with_row_key(readings).groupBy("row_key").agg(F.count(F.lit(1)).alias("readings"))


def documents(results: DataFrame, *keep: str) -> DataFrame:
    """``meter_data``: one compact JSON document per result row."""
    return results.select(*keep, json_document().alias("meter_data"))


def text_lines(results: DataFrame, *keep: str) -> DataFrame:
    """``line``: the record form ``MeterReading(...)`` of each result row."""
    return results.select(*keep, text_line().alias("line"))


def wide_column_cells(results: DataFrame, *keep: str) -> DataFrame:
    """Six ``cf`` cells per result row under its row key; prices are left out."""
    keyed = with_row_key(results).select(*keep, "row_key", F.inline(status_cells()))
    return keyed.select(*keep, "row_key", F.lit(CELL_FAMILY).alias("family"),
                        "qualifier", "value")
