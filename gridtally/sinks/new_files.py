"""Loading a drop directory that keeps filling: every file is published once, over all runs.

The files of a run are recorded before its messages are sent.  They count as
published once the topic holds messages of that run's time, so a run that
fails on the way is made up for by the next one, and none is published twice.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators.lines import non_empty
from gridtally.sinks.files import create_folder
from gridtally.sinks.topics import publish
from gridtally.sources.text_dir import lines_of, list_regular_files
from gridtally.sources.topics import read_topics

_RUNS = "run int, ingest_ts timestamp, file_path string"


class NewFileLoader:
    """Publishes new files to ``topic`` under ``folder``, which also keeps the record of published ones.

    The topic has one partition: files stand by time, then path, and lines by number.
    """

    def __init__(self, spark: SparkSession, folder: str, topic: str):
        self.spark, self.topic = spark, topic
        self.topics, self.record = f"{folder}/topics", f"{folder}/runs"
        create_folder(spark, self.record)

    def run(self, lines: DataFrame) -> int:
        """Publish the non-empty lines of files that no earlier run has published; returns how many.

        ``lines`` has ``file_path, line_no, value, modified_ts``.  A file's time is its latest.
        """
        files = lines.groupBy("file_path").agg(F.max("modified_ts").alias("file_ts"))
        new, at = self._begin(files)
        return self._send(lines.join(new, "file_path"), at)

    def run_directory(self, directory: str) -> int:
        """The same for a real directory of text files, of which only new ones are opened."""
        files = list_regular_files(self.spark, directory)
        new, at = self._begin(files.withColumn("file_ts", F.col("modified_ts")))
        return self._send(lines_of(new.drop("file_ts")).withColumn("file_ts", F.col("modified_ts")), at)

    def messages(self) -> DataFrame:
        """``kafka_offset, run, value`` of everything published."""
        runs = self._runs().select("run", "ingest_ts").distinct()
        return read_topics(self.spark, self.topics, self.topic).join(runs, "ingest_ts").select(
            "kafka_offset", "run", "value")

    def _runs(self) -> DataFrame:
        return self.spark.read.schema(_RUNS).parquet(self.record)

    def _begin(self, files: DataFrame) -> tuple[DataFrame, datetime]:
        """Record the next run; returns its files and its time."""
        last, latest = self._runs().agg(F.max("run"), F.max(F.unix_micros("ingest_ts"))).first()
        run = (last or 0) + 1
        micros = max(int(datetime.now(timezone.utc).timestamp() * 1_000_000), (latest or 0) + 1)
        at = datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)
        sent = read_topics(self.spark, self.topics, self.topic).select("ingest_ts").distinct()
        published = self._runs().join(sent, "ingest_ts", "left_semi").select("file_path")
        new = files.join(published, "file_path", "left_anti").select(
            F.lit(run).alias("run"), F.lit(at).alias("ingest_ts"), "file_path")
        begun = self.spark.createDataFrame([(run, at, None)], _RUNS)  # also recorded if no file is new
        new.unionByName(begun).write.mode("append").parquet(self.record)
        return files.join(self._runs().where(F.col("run") == run).select("file_path"), "file_path"), at

    def _send(self, lines: DataFrame, at: datetime) -> int:
        return publish(non_empty(lines), self.topics, self.topic, order=("file_ts", "file_path", "line_no"), at=at)
