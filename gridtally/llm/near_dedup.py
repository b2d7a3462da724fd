"""Near-duplicate classes of documents, by Order MinHash and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType

from gridtally.llm.components import connected_components
from gridtally.llm.order_minhash import (SIMILARITY, aligned_similarity, labelled_shingles, remainders,
                                         sketch, text_words)
from gridtally.llm.rare_elements import rare_keys
from gridtally.llm.row_ids import ids_as_numbers, ids_as_text
from gridtally.workspace import new_run_dir

#: Members of a bucket that are compared with each other in one task.
BLOCK_MEMBERS = 4096
#: A bucket with more members than this that stays unlike is split by rare elements.
SPLIT_MEMBERS = 64
#: Bits of the map that bounds the similarity of two texts from above.
MAP_BITS = 2048


def _sketch_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def row(text: str | None) -> tuple:
        words = text_words(text)
        elements = labelled_shingles(words)
        return xxhash.xxh3_128_digest(b" ".join(words)), sketch(elements).view(np.int64), remainders(elements)

    for batch in batches:  # one text's words at a time, as they take far more memory than the text
        found = pd.DataFrame([row(text) for text in batch["text"]], columns=["digest", "sketch", "remainders"])
        found.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield found


@F.pandas_udf(ArrayType(LongType()))
def _elements(texts: pd.Series) -> pd.Series:
    return pd.Series([labelled_shingles(text_words(t)).view(np.int64) for t in texts])


@F.pandas_udf(BinaryType())
def _bit_map(elements: pd.Series) -> pd.Series:
    """Bit i is set if an element falls on i."""
    maps = np.zeros((len(elements), MAP_BITS), bool)
    for row, values in zip(maps, elements):
        row[values.view(np.uint64) % np.uint64(MAP_BITS)] = True
    return pd.Series([m.tobytes() for m in np.packbits(maps, axis=1)])


@F.pandas_udf(BooleanType())
def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([aligned_similarity(x, y) >= SIMILARITY for x, y in zip(a, b)])


def _open_pairs(members: pd.DataFrame) -> pd.DataFrame:
    """Pairs of a bucket's members in different classes that may still be similar.

    Two texts differ in at least as many elements as their maps differ in bits,
    so no similar pair is left out.
    """
    ids, classes, sizes = (members[c].to_numpy() for c in ("id", "class_id", "size"))
    first_block = (members["block"] == members["low"]).to_numpy()
    one_block = bool((members["low"] == members["high"]).iloc[0])
    maps = np.frombuffer(b"".join(members["bits"]), np.uint64).reshape(len(members), -1)
    found = []
    for i in range(len(members)):
        others = np.flatnonzero(classes != classes[i])
        others = others[others > i]
        if not one_block:
            others = others[first_block[others] != first_block[i]]
        differ = np.bitwise_count(maps[others] ^ maps[i]).sum(axis=1, dtype=np.int64)
        most = (sizes[others] + sizes[i]) * (1 - SIMILARITY) / (1 + SIMILARITY)
        near = others[differ <= most + 1e-9]
        found.append(np.stack([np.full(len(near), ids[i]), ids[near]], axis=1))
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def _short_pairs(sketches: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that link all similar texts of few elements.

    A text that is itself the remainder of others is similar to all of them.  Texts
    that share a remainder of eight or more elements and lack one each are similar too,
    so one of them stands for all.
    """
    texts = (sketches.where(F.size("remainders") > 0).groupBy("digest")
             .agg(F.min("doc_id").alias("b"), F.first("remainders").alias("remainders")).where("b IS NOT NULL"))
    keys = (texts.select("b", F.size(F.col("remainders")[1]).alias("size"), F.posexplode("remainders").alias("left_out", "keys"))
            .select("b", "size", "left_out", F.explode("keys").alias("key")))
    leaders = keys.groupBy("key").agg(
        F.min(F.when(F.col("left_out") == 0, F.col("b"))).alias("whole"),
        F.min(F.when((F.col("left_out") == 1) & (F.col("size") >= 9), F.col("b"))).alias("lacking"))
    return (keys.where("left_out > 0").join(leaders, "key")
            .where("whole IS NOT NULL OR (left_out = 1 AND lacking != b)")
            .select(F.coalesce("whole", "lacking").alias("a"), "b").distinct())


def _with_several_classes(members: DataFrame) -> DataFrame:
    """The rows of the buckets whose members are in different classes, with the number of ``members``."""
    split = (members.groupBy("bucket").agg(F.count("*").alias("members"), F.min("class_id").alias("x"), F.max("class_id").alias("y"))
             .where("x != y").select("bucket", "members"))
    return members.select("bucket", "id", "class_id").join(split, "bucket")


def unsettled_buckets(spark: SparkSession, unsettled: DataFrame, elements: DataFrame) -> DataFrame:
    """``bucket, id, class_id, members``: whom to compare, from the same columns of buckets with several classes.

    Small buckets stay as they are.  Members of large ones meet in a bucket for each rare
    element that they share, which all similar pairs of different classes do.  So texts with a template
    in common aren't compared for its sake, and the work grows with their number, not with its square.
    """
    large = unsettled.where(F.col("members") > SPLIT_MEMBERS).select("id", "class_id").distinct()
    keys = rare_keys(spark, elements.join(large, "id"), SIMILARITY)
    return (unsettled.where(F.col("members") <= SPLIT_MEMBERS)
            .unionByName(_with_several_classes(keys.withColumnRenamed("key", "bucket"))))


def near_duplicate_classes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, kept``: the class of near copies of each document.

    Two texts are near copies if at least 0.8 of their five-word shingles are
    shared in the same order, after dropping case and punctuation.  Classes are
    chains of near copies; the smallest id names its class and stays.

    1. Texts with the same words become one.
    2. Each bucket of an Order MinHash entry compares all its members with one
       leader, the member that shares the most buckets.  A group of near copies
       mostly joins here, at one comparison per member.
       Texts of few shingles also join those they share all but one or two with.
    3. Members of a bucket that are still in different classes are compared in
       blocks, those of a large bucket only if they share a rare element, as all
       similar texts do.  So no similar pair that shares a bucket goes untested.

    Null and empty texts are copies of each other.  Rows that repeat an id share
    its result.  A document without an id joins a class only as an exact copy.
    Other columns are ignored; an empty table gives an empty result.
    """
    folder = new_run_dir(spark, "near-copies")
    docs = docs.select("doc_id", "text")

    def stored(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    sketches = stored("sketches", ids_as_numbers(ids_as_text(docs).mapInPandas(
        _sketch_documents, "doc_id string, digest binary, sketch array<bigint>, remainders array<array<bigint>>")))
    first = sketches.groupBy("digest").agg(F.min("doc_id").alias("id"))
    texts = (sketches.join(first.select("id"), sketches["doc_id"] == first["id"], "left_semi")
             .dropDuplicates(["doc_id"]))
    entries = (texts.select(F.col("doc_id").alias("id"), F.posexplode("sketch"))
               .select("id", F.xxhash64("pos", "col").alias("bucket")))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = stored("members", entries.join(shared, "bucket"))

    short = stored("short-pairs", _short_pairs(sketches))

    involved = members.select("id").union(short.select("a")).union(short.select("b")).distinct()
    elements = stored("elements", docs.join(involved, docs["doc_id"] == involved["id"])
                      .select("id", "text").dropDuplicates(["id"]).select("id", _elements("text").alias("elements")))

    def verified(pairs: DataFrame) -> DataFrame:
        right = pairs.join(elements.toDF("b", "eb"), "b")
        return right.join(elements.toDF("a", "ea"), "a").where(_similar("ea", "eb")).select("a", "b")

    known = members.groupBy("id").agg(F.sum(F.log("members")).alias("rank"))
    leaders = (members.join(known, "id").groupBy("bucket")
               .agg(F.max(F.struct("rank", (-F.col("id")).alias("id"))).alias("leader"))
               .select("bucket", (-F.col("leader.id")).alias("a")))
    stars = (members.join(leaders, "bucket").where("a != id").select("a", F.col("id").alias("b")))
    links = stored("leader-links", verified(stars.union(short).distinct()))
    classes = connected_components(spark, links)

    placed = (members.where("members > 2").join(classes, "id", "left")
              .select("bucket", "id", F.coalesce("class_id", "id").alias("class_id")))
    several = stored("several-classes", _with_several_classes(placed))
    unsettled = stored("unsettled", unsettled_buckets(spark, several, elements))
    maps = elements.select("id", F.size("elements").alias("size"), _bit_map("elements").alias("bits"))
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS)
    in_blocks = (unsettled.join(maps, "id")
                 .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
                 .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
                 .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
                 .drop("members", "other"))
    rest = in_blocks.groupBy("bucket", "low", "high").applyInPandas(_open_pairs, "a bigint, b bigint").distinct()
    more = stored("other-links", verified(rest))
    if not more.isEmpty():
        classes = connected_components(spark, classes.union(more))

    return (sketches.select("doc_id", "digest").join(first, "digest").join(classes, "id", "left")
            .select("doc_id", F.coalesce("class_id", "id").alias("class_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with one of each class of near copies, all columns as they were."""
    lost = near_duplicate_classes(spark, docs).where("NOT kept").select(F.col("doc_id").alias("_lost"))
    return docs.join(lost, docs["doc_id"] == lost["_lost"], "left_anti")
