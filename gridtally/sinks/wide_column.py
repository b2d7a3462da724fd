"""Wide-column status store: versioned cells that persist between runs.

A store's folder holds ``writes/``, the cells of every upsert, and
``merged/``, whole stores as merges left them.  The newest merge and the
writes after it make up the current store, and the next merge starts from
there.

Each written cell carries the place of its result: the batch and the ``seq``.
The last place wins, whenever it was written, so neither the order of writes nor
the replay of an earlier batch changes the store.  Of writes of one place the
newest counts, which lets a batch be corrected.  Cells that the store started
with have no place and lose to every write.  One job at a time may write to a store.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtally.operators.exports import wide_column_cells, with_row_key
from gridtally.operators.status_store import CELL_KEY, latest_result_per_key
from gridtally.schemas import STATUS_CELL
from gridtally.sinks.files import create_folder, hadoop_path


STORED_CELL = T.StructType([*STATUS_CELL.fields, T.StructField("batch", T.LongType()),
                            T.StructField("seq", T.LongType())])


class StatusStore:
    """The status store at ``folder``; ``initial`` cells count until the first merge."""

    def __init__(self, spark: SparkSession, folder: str, initial: DataFrame | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.initial = initial
        for part in ("writes", "merged"):
            create_folder(spark, f"{self.folder}/{part}")

    def upsert(self, results: DataFrame, batch: str = "batch_id") -> None:
        """Write six cells per row key, from its result that is last by ``batch``, then ``seq``."""
        placed = with_row_key(results).withColumn("batch", F.expr(batch).cast("bigint"))
        cells = wide_column_cells(latest_result_per_key(placed, ("batch", "seq")), "batch", "seq")
        written = self._next_id()
        # Versions are in milliseconds.
        cells = cells.withColumn("version", F.lit(written // 1_000_000).cast("bigint"))
        cells.select(*STORED_CELL.names).write.parquet(f"{self.folder}/writes/write_id={written}")

    def merge(self) -> DataFrame:
        """Write the current store as one table, from which later runs start; returns it."""
        path = f"{self.folder}/merged/merge_id={self._next_id()}"
        self.cells().write.parquet(path)
        return self.spark.read.schema(STORED_CELL).parquet(path)

    def cells(self) -> DataFrame:
        """The current value of every cell with its place and version."""
        last = F.max_by(F.struct("value", "version", "batch", "seq"), F.struct("batch", "seq", "version"))
        return (self._all_cells().groupBy(*CELL_KEY).agg(last.alias("cell"))
                .select(*CELL_KEY, "cell.*").select(*STORED_CELL.names))

    def _all_cells(self) -> DataFrame:
        since = max(self._written("merged"), default=0)
        written = (self.spark.read.schema(T.StructType([*STORED_CELL, T.StructField("write_id", T.LongType())]))
                   .parquet(f"{self.folder}/writes").where(F.col("write_id") > since).select(*STORED_CELL.names))
        if since:
            written = written.unionByName(
                self.spark.read.schema(STORED_CELL).parquet(f"{self.folder}/merged/merge_id={since}"))
        elif self.initial is not None:
            written = written.unionByName(self.initial.select(*STATUS_CELL.names), allowMissingColumns=True)
        return written

    def _written(self, part: str) -> list[int]:
        """The numbers of all completed writes or merges."""
        path, files = hadoop_path(self.spark, f"{self.folder}/{part}")
        found = [s.getPath() for s in files.listStatus(path)]
        whole = [p.getName() for p in found if files.exists(hadoop_path(self.spark, f"{p}/_SUCCESS")[0])]
        return [int(name.partition("=")[2]) for name in whole]

    def _next_id(self) -> int:
        """The time in nanoseconds, or a later one if the clock has gone back since the last write."""
        newest = max([*self._written("writes"), *self._written("merged")], default=0)
        return max(time.time_ns(), newest + 1_000_000)


def current_values(cells: DataFrame) -> DataFrame:
    return cells.select(*CELL_KEY, "value")
