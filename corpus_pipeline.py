"""Corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes (spark, docs, tables_dir) and
returns a DataFrame, which is written as Parquet and read again as the next
stage's documents.  All columns of the documents pass through every stage but the
last, whatever their names.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.compression_rules import compression_verdict
from gridtally.llm.exact_dedup import drop_exact_copies
from gridtally.llm.language_id import UNDETERMINED, fit_language_model, predict_language
from gridtally.llm.near_dedup import drop_near_copies
from gridtally.llm.packing import pack_documents
from gridtally.llm.row_ids import free_name
from gridtally.llm.token_files import tokenizer_file
from gridtally.tables import read_table
from gridtally.workspace import new_run_dir

#: A document stays if one language is at least this likely.
LEAST_LANGUAGE_SCORE = 0.5
#: A document stays if its code is at most this many times as long as usual in its language.
#: Nearly all clean texts stay below 2; a few short ones that are mostly numbers don't.
#: Languages never learned and random letters lie far above.
MOST_LANGUAGE_EXCESS = 2.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, without a clear language or in none of the learned ones.

    Null and empty texts have no letters.  If no document has a language, none is kept.
    """
    model, name = fit_language_model(docs), free_name(docs, "language")
    judged = docs.withColumn(name, predict_language(spark, model, F.col("text")))
    language = F.col(name)
    return judged.where((language["lang_pred"] != UNDETERMINED) & (language["score"] >= LEAST_LANGUAGE_SCORE)
                        & (language["excess"] <= MOST_LANGUAGE_EXCESS)).drop(name)


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, null and empty texts among them."""
    name = free_name(docs, "verdict")
    return docs.withColumn(name, compression_verdict(F.col("text"))).where(F.col(name)["kept"]).drop(name)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts; a null text equals an empty one."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return drop_near_copies(spark, docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(spark, docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_text),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_similar),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
