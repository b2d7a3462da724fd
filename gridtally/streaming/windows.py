"""Windowed peer comparison on streams.

Per zip code and epoch-aligned 5-second ingestion-time window, the average
reading cost is a streaming aggregation (partial sums combined map-side,
one small state row per open window and zip); it is emitted once the
watermark passes the window end.  Readings wait for it in files rather than in
the state, which would take them in and give them back row by row.  The few
averages of a micro-batch are then joined to them as tables, so a zip code with very
many readings costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = "5 seconds"


def with_window(stream: DataFrame, event_col: str = "ingest_ts",
                duration: str = WINDOW) -> DataFrame:
    return stream.withColumn("window", F.window(F.col(event_col), duration))


def window_averages(windowed: DataFrame, keys: list[str]) -> DataFrame:
    """``window``, ``keys``, ``readings`` and ``avg_price``, emitted when a window closes."""
    return (windowed.groupBy("window", *keys)
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("u_price").alias("avg_price")))


def readings_and_averages(windowed: DataFrame, keys: list[str], event_col: str = "ingest_ts") -> DataFrame:
    """Each reading as it comes and each average when its window closes, in one stream.

    ``windowed`` must carry a watermark on ``event_col`` and a ``window`` column.  Rows have
    ``window_start`` and ``keys``; ``closed`` is true for averages, which have ``avg_price``
    and no other column of a reading.
    """
    start = F.col("window.start").alias("window_start")
    averages = window_averages(windowed, keys).select(F.lit(True).alias("closed"), start, *keys, "avg_price")
    readings = windowed.select(F.lit(False).alias("closed"), start,
                               *(c for c in windowed.columns if c not in ("window", event_col)))
    return readings.unionByName(averages, allowMissingColumns=True)


def with_peer_average(readings: DataFrame, averages: DataFrame, keys: list[str]) -> DataFrame:
    """Each reading with ``avg_price`` of its window and keys, from rows of :func:`readings_and_averages`."""
    return readings.drop("avg_price").join(averages.select("window_start", *keys, "avg_price"), ["window_start", *keys])
