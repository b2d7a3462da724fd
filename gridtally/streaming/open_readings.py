"""Readings that wait for the average of their window, kept as files beside a job's offsets.

Each micro-batch writes its readings once.  The name of an empty folder notes between
which windows they lie, so that closing a window reads only the micro-batches that
can hold some of its readings.  A micro-batch that runs again replaces its own readings.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtally.sinks.files import create_folder, hadoop_path


class OpenReadings:
    """The readings of the job whose offsets lie in ``checkpoint``; ``schema`` is that of its micro-batches.

    Rows have a ``window_start``, and ``closed`` tells the averages of closed windows from readings.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, schema: T.StructType | str):
        self.spark, self.schema = spark, schema
        self.rows, self.spans = f"{checkpoint}/readings/rows", f"{checkpoint}/readings/spans"
        create_folder(spark, self.spans)

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch and return the averages in it."""
        name = f"{batch_id}_{time.time_ns()}"
        batch.write.parquet(f"{self.rows}/{name}")
        written = self._read([name])
        first, last = window_span(written.where(~F.col("closed")))
        if first is not None:
            create_folder(self.spark, f"{self.spans}/{name}_{first}_{last}")
        return written.where("closed")

    def between(self, first: int | None, last: int | None) -> DataFrame:
        """The readings of every micro-batch that has some between two windows, given in microseconds."""
        path, files = hadoop_path(self.spark, self.spans)
        spans = sorted(tuple(map(int, found.getPath().getName().split("_"))) for found in files.listStatus(path))
        newest = {batch: (write, low, high) for batch, write, low, high in spans}
        return self._read([f"{batch}_{write}" for batch, (write, low, high) in newest.items()
                           if first is not None and low <= last and high >= first]).where(~F.col("closed"))

    def _read(self, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.rows}/{name}" for name in names))


def window_span(rows: DataFrame) -> tuple[int | None, int | None]:
    """The first and the last ``window_start``, in microseconds."""
    start = F.unix_micros("window_start")
    return tuple(rows.agg(F.min(start), F.max(start)).first())
