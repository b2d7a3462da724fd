import random

import pytest
from pyspark.sql import functions as F

from gridtally.llm.rule_ensemble import STATISTICS, RuleEnsemble, document_statistics, fit_rules, tree_rules


def text(good, seed):
    """Made-up documents: plain words, or shouted ones with signs."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 200))]
    return " ".join(words) if good else "!! ".join(words).upper()


def test_held_out_accuracy_and_odd_texts(spark, make_docs):
    rows = [(i, text(i % 3 > 0, i)) for i in range(400)]
    statistics = document_statistics(make_docs(rows + [(900, None), (901, ""), (902, "w " * 200_000)]))
    labelled = statistics.where("doc_id < 300").withColumn("label", (F.col("doc_id") % 3 > 0).cast("int"))
    scored = {r.doc_id: r.s for r in statistics.select(
        "doc_id", fit_rules(spark, labelled).score().alias("s")).collect()}
    assert sum((scored[i] >= 0.5) == (i % 3 > 0) for i in range(300, 400)) >= 98
    assert all(0 <= s <= 1 for s in scored.values()) and scored[900] == scored[901]


@pytest.mark.parametrize("labels,low,high", [([], 0.5, 0.5), ([1, 1, None], 0.7, 0.8), ([0, 0], 0.2, 0.3)])
def test_one_kind_of_label_gives_one_score(spark, make_docs, labels, low, high):
    statistics = document_statistics(make_docs([(i, "some text") for i in range(len(labels))]))
    given = spark.createDataFrame(list(enumerate(labels)), "doc_id long, label int")
    model = fit_rules(spark, statistics.join(given, "doc_id"))
    score = spark.range(1).select(model.score()).first()[0]
    assert model.rules == [] and low <= score <= high


def test_paths_become_rules():
    description = """DecisionTree: depth=2
  If (feature 0 <= 1.5)
   If (feature 2 <= 0.25)
    Predict: 0.0
   Else (feature 2 > 0.25)
    Predict: 1.0
  Else (feature 0 > 1.5)
   Predict: 1.0
"""
    a, b = STATISTICS[0], STATISTICS[2]
    assert tree_rules(description) == [((a, False, 1.5),), ((a, False, 1.5), (b, False, 0.25)),
                                       ((a, False, 1.5), (b, True, 0.25)), ((a, True, 1.5),)]


def test_score_is_the_weighted_sum_of_rules(spark):
    model = RuleEnsemble(0.0, [(2.0, (("words", True, 1.0), ("upper_case", False, 0.5)))])
    rows = spark.createDataFrame([(2.0, 0.1), (1.0, 0.1), (2.0, 0.9)], "words double, upper_case double")
    assert [round(r[0], 3) for r in rows.select(model.score()).collect()] == [0.881, 0.5, 0.5]
