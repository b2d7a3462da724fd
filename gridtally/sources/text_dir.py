"""Every line of every regular file directly inside a directory.

The directory is listed on the driver (names, sizes and times only), and
subdirectories are never entered.  A file is cut into splits that many tasks read in
bounded chunks.  One pass counts the line feeds of every split but a file's last, and
their running totals give each line the number that a single reader would.
Spark's own text source neither numbers lines nor takes hidden files.  A file
that can't be read is skipped and logged by name.
"""

from __future__ import annotations

import io
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridtally.sinks.files import hadoop_path

LOG = logging.getLogger(__name__)
#: Bytes of a file that one task reads, and lines that it holds at a time.
SPLIT_BYTES = 128 << 20
LINES_PER_CHUNK = 10_000
_FILES = "file_path string, modified_ts timestamp, size long, first_split int"
_COUNTED = "file_path string, modified_ts timestamp, start long, end long, split int, breaks long"
_LINES = "file_path string, line_no int, value string, modified_ts timestamp"


def list_regular_files(spark: SparkSession, directory: str) -> DataFrame:
    """The regular files directly in ``directory``, for :func:`lines_of`; raises if it is missing."""
    path, files = hadoop_path(spark, directory)
    if not files.exists(path) or not files.getFileStatus(path).isDirectory():
        raise FileNotFoundError(f"directory not found: {directory}")
    found, splits = [], 0
    for status in files.listStatus(path):
        if status.isFile():
            modified = datetime.fromtimestamp(status.getModificationTime() / 1000, timezone.utc)
            found.append((_with_authority(status.getPath().toString()), modified, status.getLen(), splits))
            splits += -(-status.getLen() // SPLIT_BYTES)
    return spark.createDataFrame(found, _FILES)


def _with_authority(path: str) -> str:
    """``file:/a`` as ``file:///a``, the form that pyarrow takes."""
    return "file://" + path[len("file:"):] if path.startswith("file:/") and path[6:7] != "/" else path


@contextmanager
def _opened(path: str, position: int) -> Iterator[io.BufferedReader]:
    files, name = fs.FileSystem.from_uri(path)
    with files.open_input_file(name) as source:
        source.seek(position)
        yield io.BufferedReader(source)


def count_breaks(path: str, start: int, end: int) -> int:
    """Line feeds between two positions of a file."""
    found = 0
    with _opened(path, start) as source:
        while start < end and (part := source.read(min(end - start, 1 << 20))):
            found += part.count(b"\n")
            start += len(part)
    return found


def read_lines(path: str, start: int, end: int, breaks: int) -> Iterator[pd.DataFrame]:
    """The numbered lines that begin in a split, a chunk at a time; ``breaks`` line feeds come before it."""
    with _opened(path, max(0, start - 1)) as source:
        # From the byte before the split, the rest of a line that began earlier, or only its line feed.
        position = start - 1 + len(source.readline()) if start else 0
        number = breaks + 1 + (position > start)
        lines: list[str] = []
        while position < end and (line := source.readline()):
            position += len(line)
            lines.append(line.removesuffix(b"\n").removesuffix(b"\r").decode("utf-8", "replace"))
            if len(lines) == LINES_PER_CHUNK or position >= end:
                yield pd.DataFrame({"file_path": path, "line_no": range(number, number + len(lines)), "value": lines})
                number += len(lines)
                lines = []
        if lines:
            yield pd.DataFrame({"file_path": path, "line_no": range(number, number + len(lines)), "value": lines})


def _count_splits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for splits in batches:
        breaks = []
        for path, start, end, size in splits[["file_path", "start", "end", "size"]].itertuples(index=False):
            try:  # nothing follows a file's last split
                breaks.append(count_breaks(path, start, end) if end < size else 0)
            except OSError as error:
                LOG.warning("skipping unreadable file %s: %s", path, error)
                breaks.append(0)
        yield splits.drop(columns="size").assign(breaks=breaks)


def _read_splits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for splits in batches:
        for split in splits.itertuples():
            try:
                for lines in read_lines(split.file_path, split.start, split.end, split.breaks):
                    yield lines.assign(modified_ts=split.modified_ts)
            except OSError as error:
                LOG.warning("skipping unreadable file %s: %s", split.file_path, error)


def lines_of(files: DataFrame) -> DataFrame:
    """The lines of listed files, see :func:`read_text_dir`."""
    tasks = files.agg(F.max(F.col("first_split") + F.ceil(F.col("size") / SPLIT_BYTES))).first()[0] or 1
    starts = F.posexplode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(SPLIT_BYTES))).alias("number", "start")
    splits = files.where("size > 0").select("*", starts).select(
        "file_path", "modified_ts", "start", F.least(F.col("start") + SPLIT_BYTES, "size").alias("end"),
        (F.col("first_split") + F.col("number")).alias("split"), "size")
    counted = splits.repartitionById(tasks, "split").mapInPandas(_count_splits, _COUNTED)
    before = Window.partitionBy("file_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    numbered = counted.withColumn("breaks", F.coalesce(F.sum("breaks").over(before), F.lit(0)))
    return numbered.repartitionById(tasks, "split").mapInPandas(_read_splits, _LINES)


def read_text_dir(spark: SparkSession, directory: str) -> DataFrame:
    """``file_path, line_no, value, modified_ts``: each line of each regular file in ``directory``.

    Lines end at a line feed only, and a carriage return before it belongs to the
    line ending; nothing else is trimmed.  ``file_path`` is the file's URI, and
    lines count from 1.
    """
    return lines_of(list_regular_files(spark, directory))
