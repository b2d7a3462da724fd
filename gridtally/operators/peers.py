"""Peer comparison: each reading's cost against its group's average cost.

A group is a zip code within a micro-batch (batch jobs) or within a 5-second
ingestion-time window (streaming jobs).  The average is a plain mean per
reading: repeated rows count every time.

The group table is far smaller than the readings.  It comes from a partial
(map-side) aggregation and is written once under the shared checkpoint folder,
so Spark knows its size when it joins: a small one is broadcast, a large one is
shuffle-joined, with adaptive execution splitting hot groups across tasks.  The
readings are never gathered by group, so a zip code holding a third of all rows
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.pricing import above_average
from gridtally.workspace import new_run_dir

def group_average(priced: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``readings`` (row count) and ``avg_price`` (mean u_price) per group."""
    return (priced.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("u_price").alias("avg_price")))


def materialize_groups(groups: DataFrame) -> DataFrame:
    """Write a small derived table under the checkpoint folder and read it back.

    A lost executor then re-reads it instead of aggregating the input again.
    """
    spark = groups.sparkSession
    path = new_run_dir(spark, "groups")
    groups.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def attach_group_average(priced: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``avg_price`` of each row's group; every row finds its group once."""
    groups = materialize_groups(group_average(priced, keys).drop("readings"))
    return priced.join(groups, on=keys, how="inner")


def flag_above_average(with_average: DataFrame) -> DataFrame:
    """Add ``exceed_status``: 'Y' if u_price > avg_price, else 'N'.  No row is removed."""
    return with_average.withColumn(
        "exceed_status", above_average(F.col("u_price"), F.col("avg_price")))


def compare_with_peers(priced: DataFrame, keys: list[str]) -> DataFrame:
    """Average per group, attached to each row, and the flag."""
    return flag_above_average(attach_group_average(priced, keys))
