"""Integer vectors, and comparing a set of queries with all rows in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps per unit: a component x becomes floor(STEPS * x).
STEPS = 256


def integer_vector(vector: Column) -> Column:
    """A vector with whole components, or null if it is null or has a null or non-finite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(float(STEPS)) * x.cast("double"))))


def in_blocks(rows: DataFrame, key: str, size: int, name: str) -> tuple[DataFrame, int]:
    """``rows`` with the number ``name`` of a block of about ``size`` keys, and how many blocks there are."""
    blocks = max(1, -(-rows.count() // size))
    return rows.withColumn(name, F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")), blocks


def every_tile(queries: DataFrame, parts: int, rows: DataFrame, blocks: int, schema: str,
               compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """What ``compare`` finds between each ``part`` of the queries and each ``block`` of the rows.

    A task holds one part and one block at a time, however many there are.
    """
    def tile(found_queries: pd.DataFrame, found_rows: pd.DataFrame) -> pd.DataFrame:
        return compare(found_queries, found_rows)

    left = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return (left.groupBy("part", "block").cogroup(right.groupBy("part", "block"))
            .applyInPandas(tile, schema))


def matrix(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """Vectors as rows of ``width`` components (the longest one's); missing components are 0."""
    lengths = vectors.map(len)
    width = int(lengths.max()) if width is None else width
    if (lengths == width).all():
        return np.stack(vectors.to_numpy()).astype(np.int64, copy=False)
    padded = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(padded, vectors):
        row[:len(vector)] = vector[:width]
    return padded


def highest(scores: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` highest scores in order, lower positions first between equals."""
    found = np.arange(len(scores))
    if len(scores) > most:
        found = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return found[np.argsort(-scores[found], kind="stable")][:most]
