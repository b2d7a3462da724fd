"""The wide-column status store: typed rows, and the results to write.

The store is a set of versioned cells ``(row_key, family, qualifier, value,
version)``; the highest version of each (row_key, family, qualifier) is
current.  All reductions are partial aggregations (``max_by``), so a row key
with very many versions is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.encoding import CELL_FAMILY, CELL_QUALIFIERS, bytes_int, bytes_text

CELL_KEY = ["row_key", "family", "qualifier"]


def status_rows(cells: DataFrame) -> DataFrame:
    """One typed row per row key with a current ``cf`` cell.

    Integer cells decode 4-byte big-endian values (null for other lengths),
    string cells decode UTF-8, and a missing qualifier gives null.
    """
    cf = cells.where(F.col("family") == F.lit(CELL_FAMILY))
    newest = []
    for name, _ in CELL_QUALIFIERS:
        mine = F.col("qualifier") == F.lit(name)
        newest.append(F.max_by(F.when(mine, F.col("value")),
                               F.when(mine, F.col("version"))).alias(name))
    per_key = cf.groupBy("row_key").agg(*newest)
    decoded = [F.col("row_key")]
    for name, is_int in CELL_QUALIFIERS:
        decode = bytes_int if is_int else bytes_text
        decoded.append(decode(F.col(name)).alias(name))
    return per_key.select(*decoded)


def latest_result_per_key(results: DataFrame, order: tuple[str, ...] = ("batch_id", "seq")) -> DataFrame:
    """Of results sharing a row key, the one that is last in ``order``, with those columns."""
    fields = ["meter_id", "tariff", "timestamp", "meter_usage", "zip_code", "exceed_status"]
    winner = F.max_by(F.struct(*fields, *order), F.struct(*order)).alias("w")
    return results.groupBy("row_key").agg(winner).select("row_key", "w.*")
