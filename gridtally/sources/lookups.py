"""Lookup collections, scanned whole and exposed by name.

Each collection named in a comma-separated list is read unfiltered, registered
as a temporary view under its name, and mapped onto the common shape
``(collection, seq, lookup_key, lookup_value)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How known collections map onto (seq, lookup_key, lookup_value).  Any other collection has its
# first column as the key and the whole row, as JSON, as the value.
LOOKUP_SHAPES = {
    "tariffs": ("seq", "teriff_type", "price"),
    "meter_users": (None, "meter_id", "user_info"),
}


def scan_lookups(collections: dict[str, DataFrame], names: str | list[str]) -> DataFrame:
    """All rows of the named collections, repeats and nulls kept, text verbatim."""
    wanted = names.split(",") if isinstance(names, str) else list(names)
    wanted = list(dict.fromkeys(n for n in wanted if n))
    parts = []
    for name in wanted:
        df = collections[name]
        df.createOrReplaceTempView(name)
        seq, key, value = LOOKUP_SHAPES.get(name, (None, df.columns[0], None))
        parts.append(df.select(
            F.lit(name).alias("collection"),
            (F.col(seq).cast("bigint") if seq else F.lit(None).cast("bigint")).alias("seq"),
            F.col(key).cast("string").alias("lookup_key"),
            (F.col(value).cast("string") if value else F.to_json(F.struct(*df.columns)))
            .alias("lookup_value")))
    return reduce(DataFrame.unionByName, parts)
