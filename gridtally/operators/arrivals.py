"""Ingestion-time lateness of topic messages.

A message is late by how far its ingestion time falls behind the latest
ingestion time of the messages before it in its partition (smaller offset).
That is a running maximum in offset order, which this module computes
without putting a whole partition in one task: offsets are cut into fixed
blocks, each block computes its own running maximum, and a small table of
per-block maxima supplies the carry from earlier blocks.  A partition
holding a third of all messages is spread over as many tasks as it has
blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.operators.peers import materialize_groups

# Offsets per block of the running maximum; bounds the rows one task sorts.
OFFSET_BLOCK = 1 << 20

PARTITION = ["topic", "kafka_partition"]


def window_start(ts: F.Column, seconds: int = 5) -> F.Column:
    """Start of the epoch-aligned ``seconds`` interval holding ``ts``."""
    return F.window(ts, f"{seconds} seconds").start


def with_lateness(messages: DataFrame, offset_block: int = OFFSET_BLOCK) -> DataFrame:
    """One row per distinct seq, with ``late_by_us`` (0 when not late).

    Copies of a message are identical rows, so they collapse with a plain
    distinct.  Rows are hash-partitioned once by offset block; the distinct
    and the in-block running maximum both reuse that partitioning.  The blocks'
    maxima come from the raw messages, where copies change nothing, so the
    messages are shuffled only once.
    """
    block_key = PARTITION + ["_block"]
    blocked = (messages.select("seq", *PARTITION, "kafka_offset", "ingest_ts")
               .withColumn("_block", F.floor(F.col("kafka_offset") / F.lit(offset_block))))
    block_max = blocked.groupBy(*block_key).agg(F.max("ingest_ts").alias("_block_max"))
    blocked = blocked.repartition(*block_key).distinct()
    in_block = Window.partitionBy(*block_key).orderBy("kafka_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    # Copies are gone, and one (topic, partition, offset) is one message, so
    # "smaller offset" is exactly "earlier row" in this order.
    local = blocked.withColumn("_prev_in_block", F.max("ingest_ts").over(in_block))

    earlier = Window.partitionBy(*PARTITION).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = block_max.select(*block_key, F.max("_block_max").over(earlier).alias("_carry"))
    joined = local.join(materialize_groups(carry), on=block_key, how="inner")
    before = F.greatest(F.col("_prev_in_block"), F.col("_carry"))
    late = F.unix_micros(before) - F.unix_micros(F.col("ingest_ts"))
    late_by = F.when(late > 0, late).otherwise(F.lit(0)).cast("bigint")
    return joined.withColumn("late_by_us", late_by).drop("_block", "_prev_in_block", "_carry")


def lateness_report(messages: DataFrame, offset_block: int = OFFSET_BLOCK) -> DataFrame:
    """Per topic: distinct messages, how many were late, and the largest lateness."""
    late = with_lateness(messages, offset_block)
    return (late.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("late_by_us") > 0).alias("late"),
                 F.max("late_by_us").alias("max_late_us")))
