"""Pack tokenised documents into as few training sequences as possible."""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.row_ids import ids_as_numbers, ids_as_text
from gridtally.llm.token_files import byte_pair_ids
from gridtally.workspace import new_run_dir

CAPACITY = 1024
END_OF_TEXT = 2
#: Documents are packed in random groups of about this many pieces.  A group leaves a handful
#: of sequences unfilled, whatever its size.
GROUP_PIECES = 20_000

_PIECES = "doc_id string, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first, which has the rest."""
    first = tokens % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, tokens, capacity)]


def cut_documents(docs: DataFrame, rank_file: str, capacity: int = CAPACITY,
                  end_id: int = END_OF_TEXT) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    A document's tokens are those of its whole text, then ``end_id``.  The name of a
    special token inside a text is that one token.  A null text is empty and
    gives one piece with the end token alone.
    """
    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([end_id], "<u4")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(byte_pair_ids(rank_file, text or ""), end)
                data = memoryview(ids.astype("<u4").tobytes())
                rows += [(doc_id, piece, start, length, zlib.crc32(data[4 * start:4 * (start + length)]))
                         for piece, (start, length) in enumerate(cut(len(ids), capacity))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return ids_as_numbers(ids_as_text(docs.select("doc_id", "text")).mapInPandas(tokenise, _PIECES))


def place(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each piece, by the sum-of-squares rule.

    Pieces come longest first.  Each goes to the open sequence whose choice
    makes the sum of squared counts of open sequences per residual gap
    smallest, the tightest one between equals.  A new sequence opens only when
    no open one has room.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        gaps = np.flatnonzero(count[size:capacity]) + size if size < capacity else []
        if len(gaps):
            # By how much each choice changes the sum of squares, but for a constant.
            rise = np.where(gaps > size, 2 * count[gaps - size] + 1, 0) - 2 * count[gaps]
            gap = int(gaps[rise.argmin()])
            chosen = by_gap[gap].pop()
            count[gap] -= 1
        else:
            gap, chosen = capacity, opened
            opened += 1
        sequence[i], offset[i] = chosen, capacity - gap
        if gap > size:
            by_gap[gap - size].append(chosen)
            count[gap - size] += 1
    return sequence, offset


def _pack_group(capacity: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "piece"], ignore_index=True)
        sequence, pieces["offset"] = place(pieces["length"].to_numpy(), capacity)
        pieces["sequence_id"] = (int(key[0]) << 32) + sequence
        return pieces.drop(columns="pack_group")
    return pack


def pack_documents(spark: SparkSession, docs: DataFrame, rank_file: str, capacity: int = CAPACITY,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every document's pieces in sequences of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` with
    one row per piece; a sequence's pieces lie one after another from offset 0.
    Repeated rows are packed once each.  Other columns are ignored; an empty
    table gives an empty result.

    Pieces are written once, so that a lost executor doesn't repeat the
    tokenising, and spread over groups at random, so that no source or length
    weighs on one task.
    """
    folder = new_run_dir(spark, "pieces")
    cut_documents(docs, rank_file, capacity).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    grouped = ids_as_text(pieces).withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return ids_as_numbers(grouped.groupBy("pack_group").applyInPandas(
        _pack_group(capacity), f"{_PIECES}, sequence_id bigint, offset bigint"))
