"""Connected components of a graph of links, by repeated joins."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.workspace import new_run_dir


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one link down, or only links up: then its neighbour names its component."""
    ends = (links.select(F.col("a").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up"))
            .union(links.select("b", F.lit(0), F.lit(1))))
    nodes = ends.groupBy("id").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return not nodes.agg(F.bool_or(F.expr("down > 1 OR (down = 1 AND up = 1)"))).first()[0]


def _towards_larger(links: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest node it knows."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .distinct())


def _towards_smaller(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id, class_id`` for every linked id but the smallest of each component, which names it.

    ``links`` has two id columns, in any order and with repeats.  The rounds needed
    grow with the logarithm of the longest chain.  The links are written after each
    step, so that a lost executor doesn't set the work back and plans stay short.
    """
    folder, steps = new_run_dir(spark, "components"), itertools.count()

    def stored(frame: DataFrame) -> DataFrame:
        path = f"{folder}/{next(steps)}"
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    links = links.toDF("a", "b").where("a != b")
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _all_stars(links):
        links = stored(_towards_smaller(stored(_towards_larger(links))))
    return links.select(F.col("a").alias("id"), F.col("b").alias("class_id"))
