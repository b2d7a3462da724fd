"""Windowed streaming aggregations that close every window at end of input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridtally.sinks.files import create_folder
from gridtally.streaming.end_of_input import with_control, write_heartbeat
from gridtally.streaming.runs import refuse_drops, run_available


class WindowedAggregate:
    """``build`` turns a watermarked input stream into an append-mode aggregate.

    The aggregate is appended to ``output`` (Parquet) as windows close; the
    checkpoint keeps offsets, watermark and open windows across runs.  With
    ``keep_all`` a run raises an error if it drops a late row.
    """

    def __init__(self, spark: SparkSession, root: str, source: Callable[[], DataFrame],
                 build: Callable[[DataFrame], DataFrame], watermark_delay: str,
                 event_col: str = "ingest_ts", keep_all: bool = False, state_partitions: int | None = None):
        self.spark = spark
        self.root = root
        self.source = source
        self.build = build
        self.delay = watermark_delay
        self.event_col = event_col
        self.keep_all = keep_all
        self.state_partitions = state_partitions
        self.progress: list = []

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    def stream(self) -> DataFrame:
        raw = with_control(self.source(), self.spark, f"{self.root}/control")
        return self.build(raw.withWatermark(self.event_col, self.delay))

    def run(self) -> None:
        self.progress += run_available(self.stream(), f"{self.root}/checkpoint", path=self.output,
                                       state_partitions=self.state_partitions)
        if self.keep_all:
            refuse_drops(self.progress, self.delay)

    def finish(self) -> None:
        write_heartbeat(self.spark, f"{self.root}/control", self.source().schema, self.event_col)
        self.run()

    def rows(self) -> DataFrame:
        create_folder(self.spark, self.output)
        return self.spark.read.schema(self.stream().schema).parquet(self.output)
