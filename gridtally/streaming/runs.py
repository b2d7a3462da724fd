"""Running streaming queries, live or to the end of what has arrived."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridtally.sinks.files import create_folder

#: State lies in files beside the executors rather than in their heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else every state partition reserves several megabytes of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

#: Live, a checkpoint adds a log of what changed, which suits many small micro-batches.  A few large ones
#: add files of the state instead: reading the state again would else repeat every change, row by row.
CHANGE_LOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"

Sink = Callable[[DataFrame, int], None]


def start_stream(stream: DataFrame, checkpoint: str, sink: Sink | None = None, path: str | None = None,
                 interval: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query: one micro-batch every ``interval``, or until the input that has arrived is used up.

    Offsets, watermark and state live in ``checkpoint``, so a later start resumes
    where this one stopped.  ``sink`` is a ``foreachBatch`` function; otherwise
    rows are appended as Parquet under ``path``.

    ``state_partitions`` is the number of partitions of stateful operators.  The
    first start records it in the checkpoint for good, so set it to the size the
    cluster will have.  The default is one per core that is there at the first start.
    """
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    writer = writer.foreachBatch(sink) if sink else writer.format("parquet").option("path", path)
    settings = STATE_SETTINGS | {
        CHANGE_LOG: str(interval is not None).lower(),
        "spark.sql.shuffle.partitions": str(state_partitions or stream.sparkSession.sparkContext.defaultParallelism)}
    with session_settings(stream.sparkSession, settings):  # the query clones them when it starts
        return writer.start()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Have the session use ``settings`` within the block."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_available(stream: DataFrame, checkpoint: str, sink: Sink | None = None, path: str | None = None,
                  state_partitions: int | None = None) -> list[dict]:
    """Process everything that has arrived, then stop; returns the report of every micro-batch."""
    query = start_stream(stream, checkpoint, sink, path, state_partitions=state_partitions)
    reports: dict[tuple, dict] = {}
    ended = False
    while not ended:  # Spark keeps only the latest reports, so collect them while it runs
        ended = query.awaitTermination(1)
        reports |= {(report["batchId"], report["timestamp"]): report for report in query.recentProgress}
    return list(reports.values())


def rows_dropped_late(progress: list[dict]) -> int:
    """Rows that stateful operators dropped as late, over all reported batches."""
    return sum(int(operator["numRowsDroppedByWatermark"] or 0)
               for report in progress for operator in report["stateOperators"] or [])


def refuse_drops(progress: list[dict], delay: str) -> None:
    """Raise if a run that must keep every row dropped one."""
    if dropped := rows_dropped_late(progress):
        raise RuntimeError(f"{dropped} rows came later than the watermark delay of {delay}; use a longer one")


class StoredStream:
    """A stream whose rows go to ``sink`` or are appended as Parquet under ``<root>/output``."""

    def __init__(self, spark: SparkSession, stream: Callable[[], DataFrame], root: str,
                 sink: Sink | None = None):
        self.spark, self.stream, self.root, self.sink = spark, stream, root, sink
        self.output = None if sink else f"{root}/output"

    def run(self) -> None:
        """Process everything that has arrived."""
        run_available(self.stream(), f"{self.root}/checkpoint", self.sink, self.output)

    def start(self, interval: str = "5 seconds") -> StreamingQuery:
        """Run live until stopped; a later start resumes."""
        return start_stream(self.stream(), f"{self.root}/checkpoint", self.sink, self.output, interval)

    def rows(self) -> DataFrame:
        create_folder(self.spark, f"{self.root}/output")
        return self.spark.read.schema(self.stream().schema).parquet(f"{self.root}/output")
