"""Batch jobs and reports over the stored topic messages and the lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators import arrivals, readings, tariffs
from gridtally.sources.lookups import scan_lookups
from gridtally.tables import read_table
from gridtally.workspace import new_run_dir

# Lookup collections scanned by default.
LOOKUP_COLLECTIONS = "meter_users,tariffs"


def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of the valid topic messages; invalid ones go to a quarantine."""
    messages = read_table(spark, tables_dir, "topic_messages")
    quarantine = f"{new_run_dir(spark, 'parse_readings')}/quarantine"
    readings.reject_bad_lines(messages).write.mode("errorifexists").parquet(quarantine)
    return readings.parse_readings(messages)


def reject_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages that are not readings, with the first reason each fails."""
    return readings.reject_bad_lines(read_table(spark, tables_dir, "topic_messages"))


def agg_tariff_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard price and the price for every other tariff, as one row."""
    return tariffs.tariff_prices(read_table(spark, tables_dir, "tariffs"))


def join_tariff_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-unit price of each parsed message: standard or other, never by name."""
    prices = tariffs.resolve_prices(read_table(spark, tables_dir, "tariffs"))
    parsed = readings.parse_readings(read_table(spark, tables_dir, "topic_messages"))
    return tariffs.with_price(parsed, prices).select("seq", "is_standard", "price")


def scan_lookup_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each lookup collection, by collection name."""
    names = LOOKUP_COLLECTIONS.split(",")
    collections = {n: read_table(spark, tables_dir, n) for n in names}
    return scan_lookups(collections, LOOKUP_COLLECTIONS)


def stream_ingestion_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestion time, 5-second window and lateness of each distinct message."""
    late = arrivals.with_lateness(read_table(spark, tables_dir, "topic_messages"))
    return late.select("seq", "topic", "kafka_offset", "ingest_ts",
                       arrivals.window_start(F.col("ingest_ts")).alias("window_start"),
                       "late_by_us")


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: messages, late messages and the largest lateness in microseconds."""
    return arrivals.lateness_report(read_table(spark, tables_dir, "topic_messages"))
