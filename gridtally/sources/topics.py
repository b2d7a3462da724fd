"""Topics in folder form, and a broker's topics with the same columns.

A topic root holds one folder per topic, ``<root>/topic=<name>/``, of Parquet
files with the message columns.  Reads subscribe to a list of topic names;
repeated names count once, and a topic without messages is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridtally.schemas import TOPIC_MESSAGE
from gridtally.sinks.files import create_folder

MESSAGE_COLUMNS = TOPIC_MESSAGE.names
STORED_SCHEMA = T.StructType([f for f in TOPIC_MESSAGE.fields if f.name != "topic"])
_OFFSET_BITS = 44


def topic_names(topics: str | list[str]) -> list[str]:
    """Split a comma-separated list; repeated names count once, order kept."""
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    return list(dict.fromkeys(n for n in names if n != ""))


def topic_folder(root: str, topic: str) -> str:
    return f"{root.rstrip('/')}/topic={topic}"


def in_topics(topics: str | list[str]) -> Column:
    """Whether a message belongs to a listed topic."""
    return F.col("topic").isin(topic_names(topics))


def read_topics(spark: SparkSession, root: str, topics: str | list[str]) -> DataFrame:
    """All stored messages of the listed topics (batch)."""
    create_folder(spark, root)
    return spark.read.schema(TOPIC_MESSAGE).parquet(root).where(in_topics(topics)).select(*MESSAGE_COLUMNS)


def stream_topics(spark: SparkSession, root: str, topics: str | list[str],
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the listed topics' messages, repeated deliveries included."""
    create_folder(spark, root)
    reader = spark.readStream.schema(TOPIC_MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(root).where(in_topics(topics)).select(*MESSAGE_COLUMNS)


def broker_seq(partition: Column, offset: Column) -> Column:
    """A message's identity within its topic: the partition above the lower 44 bits, then the offset."""
    return F.shiftleft(partition.cast("bigint"), _OFFSET_BITS) + offset


def stream_kafka_topics(spark: SparkSession, bootstrap_servers: str, topics: str | list[str],
                        options: dict[str, str] | None = None) -> DataFrame:
    """The listed topics of a broker as a stream of topic messages, without keys.

    ``seq`` comes from :func:`broker_seq`.  Needs the Kafka connector on the
    classpath, which this library's tests do not have.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topic_names(topics))))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(broker_seq(F.col("partition"), F.col("offset")).alias("seq"), "topic",
                                F.col("partition").alias("kafka_partition"),
                                F.col("offset").alias("kafka_offset"),
                                F.col("timestamp").alias("ingest_ts"),
                                F.col("value").cast("string").alias("value"))
