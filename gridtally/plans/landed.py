"""Batch jobs and reports over readings already landed with types.

The core is :func:`landed_results`: valid readings priced with the two
tariff prices (read once), averaged per (batch_id, zip_code) with a
map-side-combined aggregation, and flagged.  Every export and store job
derives from those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.pricing import TariffPrices
from gridtally.operators import exports
from gridtally.operators import peers
from gridtally.operators.readings import missing_field_rows, valid_landed
from gridtally.operators.status_store import status_rows
from gridtally.operators.tariffs import resolve_prices, with_cost
from gridtally.schemas import RESULT_FIELDS
from gridtally.sinks.batches import BatchStore
from gridtally.sinks.documents import append_documents, read_documents
from gridtally.sinks.fan_out import fan_out
from gridtally.sinks.text import read_text_lines, write_text_lines
from gridtally.sinks.wide_column import StatusStore, current_values
from gridtally.tables import read_table
from gridtally.workspace import new_run_dir

BATCH_GROUP = ["batch_id", "zip_code"]
# The text of a batch job's run is one batch.
RUN_TEXT = 0
RESULT_COLUMNS = ["seq", "batch_id", *RESULT_FIELDS]


def priced_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed readings with ``u_price``; prices are read once, first."""
    prices = resolve_prices(read_table(spark, tables_dir, "tariffs"))
    readings = read_table(spark, tables_dir, "meter_readings")
    return with_cost(valid_landed(readings), prices)


def results_of(readings: DataFrame, prices: TariffPrices) -> DataFrame:
    """Result rows: each valid reading with its batch-and-zip average and flag."""
    priced = with_cost(valid_landed(readings), prices)
    return peers.flag_above_average(peers.attach_group_average(priced, BATCH_GROUP)).select(
        *RESULT_COLUMNS)


def landed_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows of the landed readings; prices are read once, first."""
    prices = resolve_prices(read_table(spark, tables_dir, "tariffs"))
    return results_of(read_table(spark, tables_dir, "meter_readings"), prices)


def price_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of each valid landed reading: usage x its tariff price."""
    return priced_landed(spark, tables_dir).select("seq", "batch_id", "u_price")


def agg_zip_average_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and mean cost per zip code within each micro-batch."""
    return peers.group_average(priced_landed(spark, tables_dir), BATCH_GROUP)


def join_batch_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid landed reading with its zip's average cost in its micro-batch."""
    joined = peers.attach_group_average(priced_landed(spark, tables_dir), BATCH_GROUP)
    return joined.select("seq", "batch_id", "zip_code", "u_price", "avg_price")


def flag_above_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Y' for readings costing more than their zip's batch average, else 'N'."""
    return landed_results(spark, tables_dir).select("seq", "batch_id", "exceed_status")


def exceed_summary_by_zip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zip code over the whole table: readings, flagged readings, mean cost."""
    results = landed_results(spark, tables_dir)
    return (results.groupBy("zip_code")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("exceed_status") == F.lit("Y")).alias("flagged"),
                 F.avg("u_price").alias("mean_cost")))


def validate_landed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed readings lacking a needed field, with the first missing one, quarantined."""
    readings = read_table(spark, tables_dir, "meter_readings")
    quarantine = f"{new_run_dir(spark, 'validate_landed_readings')}/quarantine"
    missing_field_rows(readings).write.mode("errorifexists").parquet(quarantine)
    return spark.read.parquet(quarantine)


def export_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide-column row key of each valid landed reading, with how many share it."""
    readings = valid_landed(read_table(spark, tables_dir, "meter_readings"))
    return exports.row_key_counts(readings)


def export_json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON document string per result row."""
    return exports.documents(landed_results(spark, tables_dir))


def export_wide_column_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six binary ``cf`` cells per result row under its row key."""
    return exports.wide_column_cells(landed_results(spark, tables_dir))


def stored_results(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Compute the results once, store them at ``folder`` and return this run's rows."""
    results = landed_results(spark, tables_dir)
    return BatchStore(spark, folder, results.schema).append(results)


def sink_text_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Result rows printed as ``MeterReading(...)`` lines into a text folder, read back."""
    folder = f"{output or new_run_dir(spark, 'sink_text_lines')}/text"
    write_text_lines(landed_results(spark, tables_dir), folder, RUN_TEXT)
    return read_text_lines(spark, folder)


def sink_document_append(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Result rows added to the document store at ``output``, one document each; returns the store.

    Batches stored by earlier runs stay; one that is stored again replaces its own documents.
    """
    store = f"{output or new_run_dir(spark, 'sink_document_append')}/documents"
    append_documents(landed_results(spark, tables_dir), store)
    return read_documents(spark, store)


def sink_fan_out(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The same results sent to the console text and to the document store.

    Results are computed and stored once; both sinks write from that copy.
    """
    run = output or new_run_dir(spark, "sink_fan_out")
    fan_out(stored_results(spark, tables_dir, f"{run}/results"), [
        lambda rows: write_text_lines(rows, f"{run}/console", RUN_TEXT),
        lambda rows: append_documents(rows, f"{run}/documents"),
    ])
    console = read_text_lines(spark, f"{run}/console").select(
        F.lit("console").alias("sink"), F.col("line").alias("payload"))
    docs = read_documents(spark, f"{run}/documents").select(
        F.lit("document").alias("sink"), F.col("meter_data").alias("payload"))
    return console.unionByName(docs)


def sink_keyed_upsert(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The status store at ``output`` after merging the results; the last write per key wins.

    A new store starts from the table ``status_cells``.  The merged store is
    written, and the next run starts from it.
    """
    folder = f"{output or new_run_dir(spark, 'sink_keyed_upsert')}/cells"
    store = StatusStore(spark, folder, read_table(spark, tables_dir, "status_cells"))
    store.upsert(landed_results(spark, tables_dir))
    return current_values(store.merge())


def read_status_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest status cells of every row key, decoded into one typed row."""
    return status_rows(read_table(spark, tables_dir, "status_cells"))


def usage_status_readings(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Main job over landed readings: price, average, flag, and store every result.

    Results are computed and stored once; the document store and the status
    store write from that copy, while rows lacking a field go to a quarantine.
    All stores lie under ``output`` and keep what earlier runs stored.  Returns
    this run's result rows.
    """
    run = output or new_run_dir(spark, "usage_status_readings")
    missing = missing_field_rows(read_table(spark, tables_dir, "meter_readings"))
    results = stored_results(spark, tables_dir, f"{run}/results")
    fan_out(results, [
        lambda rows: append_documents(rows, f"{run}/documents"),
        lambda rows: StatusStore(spark, f"{run}/cells").upsert(rows),
        lambda rows: BatchStore(spark, f"{run}/quarantine", missing.schema).append(missing),
    ])
    return results.select(*RESULT_COLUMNS)
