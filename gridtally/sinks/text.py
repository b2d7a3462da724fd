"""Console-style text output: one line per row, one folder per write."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators.exports import text_lines
from gridtally.sinks.files import create_folder


def write_raw_lines(lines: DataFrame, folder: str, batch: int) -> None:
    """Write a ``line`` column unchanged.  Writing a batch again replaces its lines."""
    lines.select("line").write.text(f"{folder}/batch={batch}/write={time.time_ns()}")


def write_text_lines(results: DataFrame, folder: str, batch: int) -> None:
    """``MeterReading(...)`` lines of result rows."""
    write_raw_lines(text_lines(results), folder, batch)


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``line``: every line of each batch's newest write."""
    create_folder(spark, folder)
    # lineSep "\n" keeps a carriage return that belongs to the text itself.
    lines = spark.read.option("lineSep", "\n").text(folder)
    if "batch" in lines.columns:  # else nothing has been written
        newest = lines.groupBy("batch").agg(F.max("write").alias("write"))
        # One row per batch.  Dealt by batch, all lines of a batch would go to one task.
        lines = lines.join(F.broadcast(newest), ["batch", "write"])
    return lines.select(F.col("value").alias("line"))
