"""Stores of rows in batches that survive runs and replays.

Every write adds files of its own and then records which batches they hold.
Readers keep, for each batch, the rows of its newest recorded write.  So a
replayed batch replaces its own rows and no others, a write that fails half-way
stays invisible, and no file is ever changed.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtally.sinks.files import create_folder

_RECORD = "batch_id bigint, write_id bigint"


class BatchStore:
    """Rows with a ``batch_id`` column, kept as Parquet under ``folder``.

    ``schema`` is that of the rows; reading works before anything is stored.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType | str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        empty = spark.createDataFrame([], schema)
        self.schema = empty.schema
        for part in ("rows", "batches"):
            create_folder(spark, f"{self.folder}/{part}")

    def append(self, rows: DataFrame) -> DataFrame:
        """Store whole batches and return the stored rows, read back."""
        write_id = time.time_ns()
        path = f"{self.folder}/rows/write_id={write_id}"
        rows.select(*self.schema.names).write.parquet(path)
        written = self.spark.read.schema(self.schema).parquet(path)
        (written.select("batch_id").distinct()
         .write.parquet(f"{self.folder}/batches/write_id={write_id}"))
        return written

    def read(self) -> DataFrame:
        """The rows of every batch as its newest write left them."""
        rows = T.StructType([*self.schema.fields, T.StructField("write_id", T.LongType())])
        newest = (self.spark.read.schema(_RECORD).parquet(f"{self.folder}/batches")
                  .groupBy("batch_id").agg(F.max("write_id").alias("write_id")))
        return (self.spark.read.schema(rows).parquet(f"{self.folder}/rows")
                .join(newest, ["batch_id", "write_id"]).select(*self.schema.names))
