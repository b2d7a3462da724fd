"""Stored tables as streams, in the order their files arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtally.tables import table_path

#: Files that one micro-batch reads at most, which bounds the state it adds.
FILES_PER_BATCH = 256


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The table ``name`` as a stream, oldest files first."""
    # As a pattern, the path may name a single file as well as a folder of files.
    path = table_path(tables_dir, name)
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def fits_one_batch(table: DataFrame, files_per_batch: int = FILES_PER_BATCH) -> bool:
    """Whether a stream of the stored ``table`` reads all its files in one micro-batch."""
    return len(table.inputFiles()) <= files_per_batch


def delay_without_drops(table: DataFrame, event_col: str = "ingest_ts") -> str:
    """A watermark delay under which a stream of the stored ``table`` drops no row.

    It is the furthest that any file reaches back behind the latest event of the
    files up to it.  Only one row per file is compared.
    """
    files = (table.select(F.col("_metadata.file_path").alias("file"), F.col(event_col).alias("at"),
                          F.col("_metadata.file_modification_time").alias("arrived"))
             .groupBy("file", "arrived").agg(F.min("at").alias("first"), F.max("at").alias("last")))
    so_far = F.max("last").over(Window.orderBy("arrived"))  # with files of the same time
    back = files.select((F.unix_seconds(so_far) - F.unix_seconds("first")).alias("back"))
    return f"{(back.agg(F.max('back')).first()[0] or 0) + 1} seconds"
