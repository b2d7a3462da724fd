"""A text-quality score from a sparse ensemble of readable rules.

Shallow trees over document statistics suggest rules: every path from a root
is a conjunction of limits.  A logistic regression with lasso penalty weighs
them and drops most.  What is left compiles to one Spark column.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import zstandard
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gridtally.llm.compression_rules import SYMBOLS
from gridtally.llm.words import WORD, count_repeated_lines, count_repeated_window_words
from gridtally.workspace import new_run_dir

STATISTICS = ["words", "word_length", "distinct_words", "repeated_windows", "repeated_lines",
              "upper_case", "digits", "symbols", "signs", "compressed", "line_length"]
#: About this many labelled documents fit the rules.
SAMPLE_DOCS = 20_000
TREES = 24
TREE_DEPTH = 3
PENALTY = 0.002
_SEED = 11

#: (statistic, whether it must lie above the limit, limit)
Condition = tuple[str, bool, float]

_ROW = StructType([StructField(name, DoubleType()) for name in STATISTICS])


def _bytes_of(chars: str) -> np.ndarray:
    return np.frombuffer(chars.encode(), np.uint8)


_UPPER, _LOWER, _DIGITS, _SYMBOLS, _SIGNS = map(_bytes_of, (
    string.ascii_uppercase, string.ascii_lowercase, string.digits, SYMBOLS, string.punctuation))


def text_statistics(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple[float, ...]:
    """The statistics of one whole text, in the order of ``STATISTICS``."""
    text = text or ""
    words, lines = WORD.findall(text), text.count("\n") + 1
    n = max(1, len(words))
    data = text.encode("utf-8", "replace")
    size = max(1, len(data))
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower = int(seen[_UPPER].sum()), int(seen[_LOWER].sum())
    return (float(len(words)), sum(map(len, words)) / n, len(set(words)) / n,
            count_repeated_window_words(words) / n, count_repeated_lines(text) / lines,
            upper / max(1, upper + lower), seen[_DIGITS].sum() / size, seen[_SYMBOLS].sum() / size,
            seen[_SIGNS].sum() / size, len(compressor.compress(data)) / size, len(text) / lines)


@F.pandas_udf(_ROW)
def _statistics(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    compressor = zstandard.ZstdCompressor(level=3)
    for texts in batches:
        yield pd.DataFrame([text_statistics(t, compressor) for t in texts], columns=STATISTICS)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every whole text; a null text is empty."""
    return docs.select("doc_id", _statistics("text").alias("s")).select("doc_id", "s.*")


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted conjunctive rules and a base weight, all in log odds."""

    base: float
    rules: list[tuple[float, tuple[Condition, ...]]]

    def score(self) -> Column:
        """The probability of good quality, from columns named as in ``STATISTICS``."""
        total = reduce(Column.__add__, (F.when(holds(rule), weight).otherwise(0.0)
                                        for weight, rule in self.rules), F.lit(self.base))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(Column.__and__, (F.col(name) > limit if above else F.col(name) <= limit
                                   for name, above, limit in rule))


def tree_rules(description: str) -> list[tuple[Condition, ...]]:
    """Every path of a tree as a rule, from the model's indented description."""
    rules, path = [], []
    for indent, feature, sign, limit in re.findall(
            r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.MULTILINE):
        while path and path[-1][0] >= len(indent):
            path.pop()
        path.append((len(indent), (STATISTICS[int(feature)], sign == ">", float(limit))))
        rules.append(tuple(condition for _, condition in path))
    return rules


def fit_rules(spark: SparkSession, labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> RuleEnsemble:
    """Learn rules from ``doc_id``, the statistics and ``label`` (1: good, 0: bad, null: left out).

    At most about ``sample_docs`` documents are used, drawn by their ids.  With
    labels of one kind only, or none, the score is the same for every text.
    """
    labelled = labelled.where("label IS NOT NULL")
    rows, good = labelled.agg(F.count("*"), F.sum(F.col("label").cast("double"))).first()
    if not rows or good in (0, rows):
        share = ((good or 0) + 1) / (rows + 2)
        return RuleEnsemble(float(np.log(share / (1 - share))), [])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000.0
    path = new_run_dir(spark, "quality-sample")
    labelled.where(draw < sample_docs / rows).write.parquet(path)
    sample = spark.read.parquet(path).withColumn("label", F.col("label").cast("double"))

    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=_SEED).fit(
        VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(sample))
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)))
    if not rules:
        return RuleEnsemble(float(np.log(good / (rows - good))), [])
    fired = array_to_vector(F.array(*(holds(rule).cast("double") for rule in rules)))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(
        sample.select("label", fired.alias("features")))
    return RuleEnsemble(lasso.intercept, [(float(weight), rule) for weight, rule
                                          in zip(lasso.coefficients.toArray(), rules) if weight])
