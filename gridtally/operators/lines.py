"""Lines of the files of a drop directory, held as rows ``(file_path, line_no, value)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.parsing import strip_line_ending


def parent_dir(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"\A(.*)/[^/]*\z", 1)


def lines_directly_in(lines: DataFrame, directory: str, require_exists: bool = True) -> DataFrame:
    """Lines of files sitting directly in ``directory``; hidden files count, subfolders not.

    A carriage return ending a line belongs to the line ending and is removed.
    Raises ``FileNotFoundError`` when no file lies in or under the directory.
    """
    directory = directory.rstrip("/")
    if require_exists:
        under = lines.where(F.col("file_path").startswith(directory + "/"))
        if under.limit(1).count() == 0:
            raise FileNotFoundError(f"directory not found: {directory}")
    direct = lines.where(F.col("file_path").startswith(directory + "/")
                         & (parent_dir(F.col("file_path")) == F.lit(directory)))
    return direct.withColumn("value", strip_line_ending(F.col("value")))


def non_empty(lines: DataFrame) -> DataFrame:
    """Drops lines that are exactly empty; whitespace-only lines stay."""
    return lines.where(F.col("value") != F.lit(""))
