"""What a stopped windowed job has read but not yet stored, from its checkpoint.

Reading it changes nothing, so a job that starts again on the checkpoint
still completes its open windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators.peers import materialize_groups
from gridtally.streaming.open_readings import OpenReadings, window_span


def operator_state(spark: SparkSession, checkpoint: str, operator: str, **options: str) -> DataFrame:
    """``key`` and ``value`` of everything that the only stateful ``operator`` of that name holds."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    number = operators.where(F.col("operatorName") == operator).select("operatorId").first()[0]
    return spark.read.format("statestore").options(operatorId=number, **options).load(checkpoint)


def readings_in_open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``seq, window_start`` of each reading that waits for its window to close, repeats included.

    ``checkpoint`` is that of a stopped windowed usage-status job.  A window is open while its
    average is still in the making.
    """
    unfinished = materialize_groups(operator_state(spark, checkpoint, "stateStoreSave").select(
        F.col("key.window.start").alias("window_start"), "key.zip_code"))
    waiting = OpenReadings(spark, checkpoint, "closed boolean, window_start timestamp, zip_code int, seq long")
    return (waiting.between(*window_span(unfinished)).join(unfinished, ["window_start", "zip_code"], "left_semi")
            .select("seq", "window_start"))


def pending_by_partition(pending: DataFrame, messages: DataFrame) -> DataFrame:
    """``window_start, topic, kafka_partition, readings, first_offset`` of the pending readings.

    ``first_offset`` is where a job without the checkpoint would have to begin.
    Only messages from the oldest open window on are read.  The state is read once: what
    it says about each message is written first.
    """
    per_message = materialize_groups(pending.groupBy("seq", "window_start").agg(F.count("*").alias("readings")))
    oldest = per_message.agg(F.min("window_start")).first()[0]
    places = (messages.where(F.col("ingest_ts") >= F.lit(oldest).cast("timestamp"))
              .select("seq", "topic", "kafka_partition", "kafka_offset").distinct())
    return (per_message.join(places, "seq").groupBy("window_start", "topic", "kafka_partition")
            .agg(F.sum("readings").alias("readings"), F.min("kafka_offset").alias("first_offset")))
