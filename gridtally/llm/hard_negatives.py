"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

Anchors and candidates meet in tiles of bounded size, whose scores are one
integer matrix product each.  A first pass finds every anchor's positives.  The
second looks, for each positive, at the window of scores a little below it.  A
tile keeps only the best few of each, and the best few of any number of tiles
together are the best of their union, so tiles merge in any order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm.strassen import multiply
from gridtally.llm.vectors import every_tile, highest, in_blocks, integer_vector, matrix
from gridtally.workspace import new_run_dir

#: Sides of a tile.
TILE_ANCHORS = 1024
TILE_ROWS = 8192


@dataclass(frozen=True)
class Mining:
    """How many positives an anchor has, and which negatives each of them gets.

    A negative's score lies between ``least`` and ``most`` hundredths of the positive's.
    """

    positives: int = 5
    negatives: int = 3
    least: int = 50
    most: int = 95


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, mining: Mining = Mining()) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, embedding, label``, and ``anchors`` is some of them.
    The score of a row is its integer inner product with the anchor, and of equal
    scores the smaller id comes first.  An anchor's positives are the best rows of
    its label, itself aside, and each of them gets the best rows of other labels
    within its window; there are fewer where no more exist.

    Rows without an id or a label, without a vector, or with a null or
    non-finite component take no part.  Of rows that share an id, the one with the
    greatest label, then vector, counts.  Components missing at the end of a
    shorter vector are 0.  Scores are exact while they fit in 56 bits.
    """
    usable = f"{new_run_dir(rows.sparkSession, 'hard-negatives')}/rows"
    _usable(rows).write.parquet(usable)  # both passes read it
    candidates, blocks = in_blocks(rows.sparkSession.read.parquet(usable), "vec_id", TILE_ROWS, "block")
    asked, parts = in_blocks(_usable(anchors), "vec_id", TILE_ANCHORS, "part")

    near = every_tile(asked, parts, candidates, blocks, "anchor_id long, positive_id long, positive_score long",
                      lambda a, c: _positives(a, c, mining.positives))
    positives = _first(near, ["anchor_id"], "positive", mining.positives).groupBy("anchor_id").agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))
    asked = asked.join(positives, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")

    below = every_tile(asked, parts, candidates, blocks, "anchor_id long, positive_id long, positive_score long, "
                       "negative_id long, negative_score long", lambda a, c: _negatives(a, c, mining))
    return _first(below, ["anchor_id", "positive_id"], "negative", mining.negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _usable(rows: DataFrame) -> DataFrame:
    usable = (rows.select("vec_id", "label", integer_vector(F.col("embedding")).alias("vector"))
              .where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"))
    return (usable.groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("row"))
            .select("vec_id", "row.label", "row.vector"))


def _first(found: DataFrame, keys: list[str], kind: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _scored(anchors: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    components = matrix(rows["vector"])
    return multiply(matrix(anchors["vector"], components.shape[1]), components.T)


def _positives(anchors: pd.DataFrame, rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """The best rows of each anchor's label in a tile; only equal labels are multiplied."""
    found = [([], [], [])]
    rows = rows.sort_values("vec_id")
    for label, mine in anchors.groupby("label"):
        same = rows[rows["label"] == label]
        if not len(same):
            continue
        ids = same["vec_id"].to_numpy()
        for anchor_id, scores in zip(mine["vec_id"], _scored(mine, same)):
            first = highest(scores, most + 1)
            first = first[ids[first] != anchor_id][:most]
            found.append(([anchor_id] * len(first), ids[first], scores[first]))
    return _table(found, ["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pd.DataFrame, rows: pd.DataFrame, mining: Mining) -> pd.DataFrame:
    """For each positive, the best rows of other labels in a tile whose scores lie in its window."""
    found = [([],) * 5]
    if len(anchors) and len(rows):
        rows = rows.sort_values("vec_id")
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        for anchor, scores in zip(anchors.itertuples(), _scored(anchors, rows)):
            other = np.flatnonzero(labels != anchor.label)
            hundredfold = 100 * scores[other]
            for positive_id, score in zip(anchor.positive_ids, anchor.positive_scores):
                window = other[(hundredfold >= mining.least * score) & (hundredfold <= mining.most * score)]
                first = window[highest(scores[window], mining.negatives)]
                found.append(([anchor.vec_id] * len(first), [positive_id] * len(first), [score] * len(first),
                              ids[first], scores[first]))
    return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _table(found: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame({name: np.concatenate([np.asarray(part, np.int64) for part in column])
                         for name, column in zip(names, zip(*found))})
