"""End of input for bounded streams.

A windowed stream emits a window once the watermark passes its end, so the
last windows of a finished input would stay open forever.  A bounded run
therefore ends by appending one heartbeat to the job's own control folder,
a second source of the same query: its event time lies at the end of time,
which moves the watermark past every real window, the way a bounded source
ends with a final watermark.  The heartbeat's own window never closes, so
it never reaches any output.  After it the stream is finished; later data
would be late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridtally.sinks.files import create_folder

# Event time of the heartbeat: far beyond any real reading, with room for
# window arithmetic below the largest timestamp.
END_OF_TIME = dt.datetime(9999, 1, 1)


def heartbeat_row(schema: T.StructType, event_col: str = "ingest_ts") -> dict:
    """Non-null filler for every column so no inferred null filter removes it."""
    filler = {T.LongType: -1, T.IntegerType: 0, T.StringType: "", T.BooleanType: False,
              T.DoubleType: 0.0, T.BinaryType: b""}
    row = {}
    for f in schema.fields:
        row[f.name] = END_OF_TIME if f.name == event_col else filler[type(f.dataType)]
    return row


def write_heartbeat(spark: SparkSession, folder: str, schema: T.StructType,
                    event_col: str = "ingest_ts") -> None:
    """Append the end-of-input heartbeat to a control folder."""
    row = heartbeat_row(schema, event_col)
    spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema) \
        .write.mode("append").parquet(folder)


def with_control(stream: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """``stream`` plus the rows of the control folder, which share its schema."""
    create_folder(spark, folder)
    control = spark.readStream.schema(stream.schema).parquet(folder)
    return stream.unionByName(control)
