"""Document store: one compact JSON document per result row, grouped by ``batch_id``.

Repeated results stay separate documents.  A batch that is stored again
replaces its own documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators.exports import documents
from gridtally.sinks.batches import BatchStore


def _store(spark: SparkSession, folder: str) -> BatchStore:
    return BatchStore(spark, folder, "batch_id bigint, meter_data string")


def append_documents(results: DataFrame, folder: str) -> None:
    """Add the documents of whole batches to the store at ``folder``."""
    _store(results.sparkSession, folder).append(
        documents(results, "batch_id").sortWithinPartitions("batch_id"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``batch_id`` and ``meter_data`` of every current document."""
    return _store(spark, folder).read()
