"""The usage-status job on a stream of topic messages or landed readings.

Per 5-second ingestion-time window (the arrival batch of a message) and zip
code, every valid reading is priced, compared with the window's average
cost and flagged.  Results go, once per micro-batch, to the result table,
the document store, the wide-column store and the text output; invalid
input goes to a quarantine with its seq.  Offsets, the watermark, open windows and
their readings live in the checkpoint, so a stopped job resumes where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridtally.functions.pricing import TariffPrices, above_average
from gridtally.operators.peers import materialize_groups
from gridtally.operators.readings import (landed_missing_reason, parse_lines, rejected_lines,
                                          valid_landed, valid_lines)
from gridtally.operators.tariffs import with_cost
from gridtally.schemas import READING_FIELDS
from gridtally.sinks.batches import BatchStore
from gridtally.sinks.documents import append_documents
from gridtally.sinks.fan_out import fan_out
from gridtally.sinks.files import create_folder
from gridtally.sinks.text import write_text_lines
from gridtally.sinks.wide_column import StatusStore
from gridtally.streaming.end_of_input import with_control, write_heartbeat
from gridtally.streaming.open_readings import OpenReadings, window_span
from gridtally.streaming.runs import refuse_drops, run_available, start_stream
from gridtally.streaming.windows import readings_and_averages, with_peer_average, with_window

PRICED_COLUMNS = ["seq", *READING_FIELDS, "u_price", "ingest_ts"]


def price_messages(messages: DataFrame, prices: TariffPrices) -> DataFrame:
    """Valid messages as priced readings (stream or batch)."""
    return with_cost(valid_lines(parse_lines(messages)), prices).select(*PRICED_COLUMNS)


def reject_messages(messages: DataFrame) -> DataFrame:
    """Invalid messages with their place in the topic and the first check each fails."""
    return rejected_lines(parse_lines(messages)).select(
        "seq", "topic", "kafka_partition", "kafka_offset", "value", "reason")


def price_landed(readings: DataFrame, prices: TariffPrices) -> DataFrame:
    return with_cost(valid_landed(readings), prices).select(*PRICED_COLUMNS)


def reject_landed(readings: DataFrame) -> DataFrame:
    marked = landed_missing_reason(readings)
    return marked.where(F.col("reason").isNotNull()).select("seq", "batch_id", "reason")


@dataclass(frozen=True)
class JobFolders:
    """Where one deployment of a streaming job keeps its state and outputs."""

    root: str

    def _sub(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint(self) -> str:
        return self._sub("checkpoint")

    @property
    def control(self) -> str:
        return self._sub("control")

    @property
    def results(self) -> str:
        return self._sub("results")

    @property
    def documents(self) -> str:
        return self._sub("documents")

    @property
    def text(self) -> str:
        return self._sub("text")

    @property
    def cells(self) -> str:
        return self._sub("cells")

    @property
    def quarantine(self) -> str:
        return self._sub("quarantine")

    @property
    def quarantine_checkpoint(self) -> str:
        return self._sub("quarantine_checkpoint")


class WindowedUsageStatus:
    """Builds and runs the windowed job over an input stream.

    ``source`` returns the raw input stream (topic messages or landed
    readings); ``kind`` says which.  Every :meth:`run` processes what has
    arrived and stops; :meth:`finish` ends a bounded input so every window
    closes, and :meth:`run_last` does both at once.  With ``keep_all`` a run raises an error if it drops a late row.

    Results, documents, text and cells lie in the job's folders and persist.
    ``initial_cells`` is the status store to start from.
    """

    def __init__(self, spark: SparkSession, folders: JobFolders, source, kind: str,
                 prices: TariffPrices, watermark_delay: str, label: str = "window_start",
                 stores: bool = True, keep_all: bool = False, state_partitions: int | None = None,
                 initial_cells: DataFrame | None = None):
        self.spark = spark
        self.folders = folders
        self.source = source
        self.kind = kind
        self.prices = prices
        self.delay = watermark_delay
        self.label = label
        self.stores = stores
        self.keep_all = keep_all
        self.state_partitions = state_partitions
        self.cells = StatusStore(spark, folders.cells, initial_cells) if stores else None
        self.progress: list = []

    def _priced(self) -> DataFrame:
        """Priced readings with a watermark that follows everything read, valid or not."""
        raw = with_control(self.source(), self.spark, self.folders.control).withWatermark("ingest_ts", self.delay)
        if self.kind == "messages":
            # Spark would drop invalid messages before it has seen their times, but for text that depends on the time.
            timed = F.when(F.col("ingest_ts").isNotNull(), F.col("value"))
            return price_messages(raw.withColumn("value", timed), self.prices)
        return price_landed(raw, self.prices)

    def _rejected(self) -> DataFrame:
        raw = self.source()
        return reject_messages(raw) if self.kind == "messages" else reject_landed(raw)

    def stream(self) -> DataFrame:
        """Priced readings as they come, and the averages of windows as they close."""
        return readings_and_averages(with_window(self._priced()), ["zip_code"])

    def _compared(self, readings: DataFrame, averages: DataFrame) -> DataFrame:
        return with_peer_average(readings, averages, ["zip_code"]).select(
            "seq", F.col("window_start").alias(self.label), *READING_FIELDS, "u_price",
            "avg_price", above_average(F.col("u_price"), F.col("avg_price")).alias("exceed_status"))

    def _result_store(self) -> BatchStore:
        rows = self.spark.createDataFrame([], self.stream().schema)
        return BatchStore(self.spark, self.folders.results,
                          T.StructType([*self._compared(rows, rows).schema, T.StructField("batch_id", T.LongType())]))

    def _write_batch(self, stream: DataFrame):
        """A function that stores the results of a micro-batch once and feeds the other sinks from that copy."""
        store, waiting = self._result_store(), OpenReadings(self.spark, self.folders.checkpoint, stream.schema)

        def write(batch: DataFrame, batch_id: int) -> None:
            averages = materialize_groups(waiting.add(batch, batch_id))
            first, last = window_span(averages)
            if first is None:  # no window has closed
                return
            compared = self._compared(waiting.between(first, last), averages)
            rows = store.append(compared.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
            if not self.stores:
                return
            fan_out(rows, [
                lambda rows: append_documents(rows, self.folders.documents),
                lambda rows: write_text_lines(rows, self.folders.text, batch_id),
                lambda rows: self.cells.upsert(rows, f"unix_micros({self.label})"),
            ])
        return write

    def _run_results(self) -> None:
        stream = self.stream()
        self.progress += run_available(stream, self.folders.checkpoint, self._write_batch(stream),
                                       state_partitions=self.state_partitions)
        if self.keep_all:
            refuse_drops(self.progress, self.delay)

    def run(self) -> None:
        """Price, compare and store everything that has arrived, and set invalid input aside."""
        self._run_results()
        run_available(self._rejected(), self.folders.quarantine_checkpoint, path=self.folders.quarantine)

    def start(self, interval: str = "5 seconds") -> list[StreamingQuery]:
        """Run live: results and quarantine queries with one micro-batch per ``interval``.

        Returns both running queries; stop them to end the job, and a later
        :meth:`start` or :meth:`run` resumes from the checkpoints.
        """
        stream = self.stream()
        return [start_stream(stream, self.folders.checkpoint, self._write_batch(stream), interval=interval,
                             state_partitions=self.state_partitions),
                start_stream(self._rejected(), self.folders.quarantine_checkpoint,
                             path=self.folders.quarantine, interval=interval)]

    def finish(self) -> None:
        """End of a bounded input: close every open window and store it."""
        write_heartbeat(self.spark, self.folders.control, self.source().schema)
        self._run_results()

    def run_last(self) -> None:
        """:meth:`run` and :meth:`finish` in one, for a rest of the input that one micro-batch takes in.

        The end comes with the last rows, so the open windows are gone through once and
        not once more for each of the two steps.
        """
        write_heartbeat(self.spark, self.folders.control, self.source().schema)
        self.run()

    def results(self) -> DataFrame:
        return self._result_store().read()

    def quarantine(self) -> DataFrame:
        create_folder(self.spark, self.folders.quarantine)
        return self.spark.read.schema(self._rejected().schema).parquet(self.folders.quarantine)
