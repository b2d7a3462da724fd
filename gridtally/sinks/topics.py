"""Publishing rows of text as keyless messages to a topic folder."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from gridtally.sources.topics import broker_seq, read_topics, topic_folder
from gridtally.workspace import new_run_dir

LOG = logging.getLogger(__name__)


def publish(lines: DataFrame, root: str, topic: str, value: str = "value", partitions: int = 1,
            order: tuple[str, ...] = (), at: datetime | None = None) -> int:
    """Append each row's ``value`` as one message of ``topic``; logs and returns how many were sent.

    A message keeps the text unchanged.  Offsets count 0, 1, 2 and on in every
    topic partition, over all publishes.  With ``order``, messages of a topic with
    one partition stand in the order of those columns.  Their ingestion time is
    ``at``, by default now.  A failed write raises and publishes nothing.  One
    job at a time may publish to a topic folder.

    The texts are stored first, each with its place in the task that wrote it.
    Then the counts of the tasks before it give a message's offset, so that no
    task has to see all rows.
    """
    if order and partitions > 1:
        raise ValueError("only a topic with one partition has an order")
    spark = lines.sparkSession
    staged = new_run_dir(spark, "publish")
    place = F.monotonically_increasing_id()  # the task above the lower 33 bits, then the row
    (lines.orderBy(*order) if order else lines).select(
        F.col(value).cast("string").alias("value"), F.shiftright(place, 33).alias("task"),
        place.bitwiseAND((1 << 33) - 1).alias("row")).write.parquet(f"{staged}/texts")
    texts = spark.read.parquet(f"{staged}/texts")

    earlier = Window.partitionBy("kafka_partition").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ends = read_topics(spark, root, topic).groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("end"))
    (texts.groupBy("task").agg(F.count("*").alias("messages"))
     .withColumn("kafka_partition", (F.col("task") % partitions).cast("int"))
     .withColumn("before", F.coalesce(F.sum("messages").over(earlier), F.lit(0)))
     .join(ends, "kafka_partition", "left")
     .select("task", "messages", "kafka_partition", (F.coalesce("end", F.lit(0)) + F.col("before")).alias("first"))
     .write.parquet(f"{staged}/tasks"))
    tasks = spark.read.parquet(f"{staged}/tasks")

    offset = F.col("first") + F.col("row")
    (texts.join(tasks, "task")
     .select(broker_seq(F.col("kafka_partition"), offset).alias("seq"), "kafka_partition",
             offset.alias("kafka_offset"), F.lit(at or datetime.now(timezone.utc)).alias("ingest_ts"), "value")
     .write.mode("append").parquet(topic_folder(root, topic)))
    count = int(tasks.agg(F.sum("messages")).first()[0] or 0)
    LOG.info("sent %d messages to topic %s", count, topic)
    return count


def publish_kafka(lines: DataFrame, bootstrap_servers: str, topic: str,
                  value: str = "value", options: dict[str, str] | None = None) -> int:
    """Send each row's ``value`` as a keyless message to a broker topic.

    Returns the number of messages handed to the producer; a failed send
    fails the write.  Needs the Kafka connector on the classpath, which this
    library's tests do not have.
    """
    sent = Observation(f"sent_kafka_{topic}")
    messages = lines.select(F.col(value).cast("string").alias("value")).observe(
        sent, F.count(F.lit(1)).alias("messages"))
    writer = (messages.write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))
    for key, opt in (options or {}).items():
        writer = writer.option(key, opt)
    writer.save()
    return int(sent.get.get("messages", 0))
