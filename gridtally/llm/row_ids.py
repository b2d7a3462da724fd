"""Carrying row ids and columns through an operator unchanged.

A batch with a missing id would turn the others into floating-point numbers,
which lose digits from 2**53 on.  As text they stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ids_as_text(rows: DataFrame) -> DataFrame:
    return rows.withColumn("doc_id", F.col("doc_id").cast("string"))


def ids_as_numbers(rows: DataFrame) -> DataFrame:
    return rows.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores after it until no column is called so, whatever its case."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
