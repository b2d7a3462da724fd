"""Exact duplicate groups of documents, safe for groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.row_ids import free_name

#: White space to fold: every run that isn't already one space.
_LOOSE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def fold_space(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _LOOSE_SPACE, " ")


def group_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       salts: int = 16) -> DataFrame:
    """For every document, the copy that stays and the size of its group of equal texts.

    Texts are equal when they are identical after folding white space.  Groups
    combine in three steps, each of which compares the full text and not just
    its digest: tasks first combine the copies they hold, then copies meet in
    ``salts`` parts per digest, then the winners of the parts meet.  So at most
    one row per task and text is shuffled, and at most ``salts`` rows per text
    reach the last step, however many copies there are.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` with one row per
    input row.  The smallest id stays.  Null and empty texts form one group.
    Rows that repeat an id and its text share one result.  A null id never
    wins against another id.  Other columns are ignored; an empty table gives
    an empty result.
    """
    content = (docs.select(F.col(id_col).alias("doc_id"), fold_space(F.col(text_col)).alias("content"))
               .withColumn("text_sha256", F.sha2("content", 256)))
    salted = (content.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
              .groupBy("text_sha256", "content", "salt")
              .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")))
    winners = (salted.groupBy("text_sha256", "content")
               .agg(F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
               .drop("content"))
    return (content.select("doc_id", "text_sha256").join(winners, "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without copies: one row per distinct text, all columns as they were."""
    def row_key(doc_id: str, digest: Column) -> Column:
        return F.concat_ws(" ", F.col(doc_id), digest)  # a missing id leaves the digest

    row = free_name(docs, "row")
    lost = (group_exact_copies(docs, id_col, text_col).where(~F.col("kept"))
            .select(row_key("doc_id", F.col("text_sha256")).alias(row)))
    # The join and the removal of repeated rows share one shuffle by this key.
    marked = docs.withColumn(row, row_key(id_col, F.sha2(fold_space(F.col(text_col)), 256)))
    return marked.join(lost, row, "left_anti").dropDuplicates([row]).drop(row)
