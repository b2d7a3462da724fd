"""Exact top-k search over an impact-ordered index, one score at a time.

Rows are dealt into blocks by the hash of their id.  For every dimension, a
block's index lists its members from the highest component to the lowest, cut
into segments of about equal components.  A query takes the segments in falling
order of the most that one of their postings can add to a score, and sums up
partial scores.  It stops only when it has proof: a member whose partial score
and all that is still to come stay below the k-th best exact score so far can't
be among the best.  The members left over are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm.vectors import every_tile, highest, in_blocks, integer_vector, matrix

#: Rows in a block of the index, and queries that a task compares with it at a time.
BLOCK_ROWS = 8192
PART_QUERIES = 1024
#: Segments that a dimension's postings are cut into, by component.
LEVELS = 8
#: How often a query looks for proof before it has used all segments that raise a score.
CHECKS = 8

INDEX = "block int, dimension int, members binary, components binary"
#: The row of a block that lists its ids in place of a dimension's postings.
IDS = -1
_OUT = -2**62


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Postings of the rows ``vec_id, embedding``; write them once and search them often.

    Rows without an id, without a vector, or with a null or non-finite component
    are left out.  Of rows that share an id, the one with the greatest vector
    counts.  Components missing at the end of a shorter vector are 0.
    """
    usable = (vectors.select("vec_id", integer_vector(F.col("embedding")).alias("vector"))
              .where("vec_id IS NOT NULL AND vector IS NOT NULL"))
    dealt, _ = in_blocks(usable, "vec_id", block_rows, "block")
    return (dealt.repartition("block").groupBy("block", "vec_id").agg(F.max("vector").alias("vector"))
            .groupBy("block").applyInPandas(_postings, INDEX))


def _postings(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id")
    components = matrix(rows["vector"])
    found = [(IDS, rows["vec_id"].to_numpy(np.int64).tobytes(), b"")]
    for dimension, column in enumerate(components.T):
        order = np.argsort(-column, kind="stable")
        found.append((dimension, order.astype(np.int32).tobytes(), column[order].tobytes()))
    postings = pd.DataFrame(found, columns=["dimension", "members", "components"])
    postings.insert(0, "block", rows["block"].iloc[0])
    return postings


class Block:
    """One block of the index, ready for queries."""

    def __init__(self, postings: pd.DataFrame):
        lists = postings.set_index("dimension")
        self.ids = np.frombuffer(lists.loc[IDS, "members"], np.int64)
        self.width = len(lists) - 1
        self.components = np.zeros((len(self.ids), self.width), np.int64)
        self.members, self.values, dimensions = [], [], []
        for dimension in range(self.width):
            members = np.frombuffer(lists.loc[dimension, "members"], np.int32).astype(np.intp)
            values = np.frombuffer(lists.loc[dimension, "components"], np.int64)
            self.components[members, dimension] = values
            level = (values[0] - values) // ((values[0] - values[-1]) // LEVELS + 1)
            cuts = np.flatnonzero(np.diff(level)) + 1
            self.members += np.split(members, cuts)
            self.values += np.split(values, cuts)
            dimensions += [dimension] * (len(cuts) + 1)
        self.dimensions = np.array(dimensions, int)
        self.sizes = np.array([len(values) for values in self.values], int)
        self.greatest = np.array([values[0] for values in self.values], np.int64)
        self.least = np.array([values[-1] for values in self.values], np.int64)

    def best(self, query_id: int, query: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the ``most`` best members other than the query itself."""
        weights = query[self.dimensions]
        impacts = np.maximum(weights * self.greatest, weights * self.least)
        order = np.argsort(-impacts)
        order = order[impacts[order] > 0]  # the others can only lower a score
        partial = np.zeros(len(self.ids), np.int64)
        partial[self.ids == query_id] = _OUT
        step = -(-len(order) // CHECKS) or 1
        for start in range(0, max(1, len(order)), step):
            for segment in order[start:start + step]:
                partial[self.members[segment]] += weights[segment] * self.values[segment]
            rest = order[start + step:]
            to_come = np.zeros(self.width, np.int64)
            np.maximum.at(to_come, self.dimensions[rest], impacts[rest])
            possible = np.flatnonzero(partial + to_come.sum() >= self._proven(partial, query, most))
            if len(possible) * self.width <= self.sizes[rest].sum():
                break  # scoring them takes less than going on
        scores = self.components[possible] @ query
        first = highest(scores, most)
        return self.ids[possible[first]], scores[first]

    def _proven(self, partial: np.ndarray, query: np.ndarray, most: int) -> int:
        """A score that ``most`` members reach, or one below all but the query itself."""
        leading = np.argpartition(partial, -most)[-most:] if len(partial) > most else np.arange(0)
        leading = leading[partial[leading] > _OUT // 2]
        return (self.components[leading] @ query).min() if len(leading) == most else _OUT // 2


def search(index: DataFrame, queries: DataFrame, most: int, part_queries: int = PART_QUERIES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``most`` rows with the highest inner product with each query.

    ``queries`` has ``vec_id, embedding``, treated as in :func:`build_index`.
    A row with the query's own id is not compared with it.  Between equal scores
    the smaller id comes first; a query gets fewer rows if there are no more.
    Scores are exact while they fit in 62 bits.
    """
    wanted = (queries.select(F.col("vec_id").alias("query_id"), integer_vector(F.col("embedding")).alias("vector"))
              .where("query_id IS NOT NULL AND vector IS NOT NULL")
              .groupBy("query_id").agg(F.max("vector").alias("vector")))
    wanted, parts = in_blocks(wanted, "query_id", part_queries, "part")
    blocks = (index.agg(F.max("block")).first()[0] or 0) + 1

    def compare(asked: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(postings):
            block = Block(postings)
            for query_id, query in zip(asked["query_id"], matrix(asked["vector"], block.width)):
                ids, scores = block.best(query_id, query, most)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    best = every_tile(wanted, parts, index, blocks, "query_id long, vec_id long, score long", compare)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("query_id", "rank", "vec_id", "score"))
