"""Jobs over the drop directory's lines and topic publishing.

The drop directory is given as the table of its lines ``(file_path, line_no,
value, modified_ts)``; :func:`gridtally.sources.text_dir.read_text_dir`
produces the same lines from a live directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.functions.pricing import TariffPrices
from gridtally.operators import lines as dir_lines
from gridtally.operators import peers
from gridtally.operators.readings import parse_lines, rejected_lines, valid_lines
from gridtally.operators.tariffs import resolve_prices, with_cost
from gridtally.schemas import RESULT_FIELDS
from gridtally.sinks.new_files import NewFileLoader
from gridtally.sinks.topics import publish
from gridtally.sources.text_dir import read_text_dir
from gridtally.sources.topics import read_topics
from gridtally.tables import read_table
from gridtally.workspace import new_run_dir

# The drop directory the loader and the backfill read.
DROP_DIR = "/landing/meter-drop"
# Topic the loader publishes to.
LOAD_TOPIC = "meter-load"
# Topic whose messages are republished, and where to.
REPLAY_SOURCE_TOPIC = "meter-audit"
REPLAY_TOPIC = "meter-replay"


def drop_dir_lines(spark: SparkSession, tables_dir: str, directory: str = DROP_DIR) -> DataFrame:
    files = read_table(spark, tables_dir, "meter_files")
    return dir_lines.lines_directly_in(files, directory)


def scan_text_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every file directly in the drop directory."""
    return drop_dir_lines(spark, tables_dir).select("file_path", "line_no", "value")


def filter_empty_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drop directory's lines without exactly empty ones."""
    return dir_lines.non_empty(scan_text_dir(spark, tables_dir))


def files_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every non-empty line of the drop directory to a topic; read it back."""
    root = f"{new_run_dir(spark, 'files_to_topic')}/topics"
    publish(filter_empty_lines(spark, tables_dir), root, LOAD_TOPIC)
    return read_topics(spark, root, LOAD_TOPIC).select("value", "topic")


def load_directory_to_topic(spark: SparkSession, directory: str, root: str,
                           topic: str = LOAD_TOPIC) -> int:
    """Loader over a live directory: publish its non-empty lines; returns messages sent.

    Reads every regular file directly in ``directory`` (hidden files too,
    subfolders not) in one distributed read and raises if it is missing.
    """
    return publish(dir_lines.non_empty(read_text_dir(spark, directory)), root, topic)


def load_new_files(spark: SparkSession, directory: str, folder: str, topic: str = LOAD_TOPIC) -> int:
    """Loader for a live directory that keeps filling: publish only files that no earlier run has published.

    The topic and the record of published files lie under ``folder``.  Returns the messages sent.
    """
    return NewFileLoader(spark, folder, topic).run_directory(directory)


def sink_topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish the audit topic's message texts to another topic; read it back."""
    messages = read_table(spark, tables_dir, "topic_messages")
    texts = messages.where((F.col("topic") == F.lit(REPLAY_SOURCE_TOPIC))
                           & F.col("value").isNotNull())
    root = f"{new_run_dir(spark, 'sink_topic_publish')}/topics"
    publish(texts, root, REPLAY_TOPIC)
    return read_topics(spark, root, REPLAY_TOPIC).select("topic", "value")


def status_of_lines(lines: DataFrame, prices: TariffPrices, quarantine: str) -> DataFrame:
    """Price and flag reading lines as one batch; invalid ones go to ``quarantine``.

    ``lines`` has ``file_path, line_no, value``, as from a table of lines or from
    :func:`gridtally.sources.text_dir.read_text_dir`.
    """
    parsed = parse_lines(lines)
    rejected_lines(parsed).select("file_path", "line_no", "value", "reason") \
        .write.mode("errorifexists").parquet(quarantine)
    flagged = peers.compare_with_peers(with_cost(valid_lines(parsed), prices), ["zip_code"])
    return flagged.select("file_path", "line_no", *RESULT_FIELDS)


def usage_status_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: price and flag every reading line of the drop directory as one batch.

    Invalid lines go to a quarantine with their file and line number.
    """
    prices = resolve_prices(read_table(spark, tables_dir, "tariffs"))
    return status_of_lines(drop_dir_lines(spark, tables_dir), prices,
                           f"{new_run_dir(spark, 'usage_status_files')}/quarantine")
