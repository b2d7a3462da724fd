import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridtally.llm.language_id import (CONTEXTS, ORDER, LanguageModel, build_tree, context_trees, count_contexts,
                                       fit_language_model, predict_language)

# Made-up languages: each has its own syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "ei", "tz"], "cc": ["ção", "lh", "ou", "é"]}


def text(lang, words, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def learn(frame, contexts=CONTEXTS):
    counts = pd.concat(count_contexts(iter([frame]))).groupby(["lang", "gram"], as_index=False)["seen"].sum()
    return LanguageModel({lang: build_tree(rows["gram"].to_numpy(), rows["seen"].to_numpy(), contexts)
                          for lang, rows in counts.groupby("lang")})


@pytest.fixture(scope="module")
def training():
    return [(i, text(lang, 60, i), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]


def test_held_out_texts_and_odd_texts(spark, make_docs, training):
    model = fit_language_model(make_docs(training + [(900, None, "aa"), (901, "", "bb"), (902, "no label", None)]))
    tests = [(i, text(lang, 8, 1000 + i), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    odd = [(100, None, None), (101, "", None), (102, "12 34 !", None), (104, "½ ² ① _", None), (103, text("bb", 300_000, 5), "bb")]
    docs = make_docs(tests + odd)
    rows = {r.doc_id: r for r in docs.select(
        "doc_id", "lang", predict_language(spark, model, F.col("text")).alias("p")).collect()}
    assert all(rows[i].p.lang_pred == "und" and rows[i].p.score == 0 for i in (100, 101, 102, 104))
    assert rows[103].p.lang_pred == "bb" and 0 <= rows[103].p.score <= 1
    assert np.mean([rows[i].p.lang_pred == lang for i, _, lang in tests]) >= 0.95


def test_no_labels_means_undetermined(spark, make_docs):
    model = fit_language_model(make_docs([(1, "abc", None)]))
    assert model.predict("abc") == ("und", 0.0)


def test_code_lengths_follow_the_recursive_definition(training):
    """Every byte's cost equals escaping step by step from the longest known context."""
    frame = pd.DataFrame(training, columns=["doc_id", "text", "lang"])[["lang", "text"]]
    model = learn(frame)
    seen = {}
    for lang, data in frame.itertuples(index=False):
        raw = b"\n" * ORDER + data.encode()
        for i in range(ORDER, len(raw)):
            for depth in range(ORDER + 1):
                after = seen.setdefault((lang, raw[i - depth:i]), {})
                after[raw[i]] = after.get(raw[i], 0) + 1

    def chances(lang, context):
        shorter = chances(lang, context[1:]) if context else dict.fromkeys(range(256), 1 / 256)
        after = seen.get((lang, context))
        if not after:
            return shorter
        total, kinds = sum(after.values()), len(after)
        left = sum(p for b, p in shorter.items() if b not in after)
        return {b: after[b] / (total + kinds) if b in after else kinds / (total + kinds) * p / left
                for b, p in shorter.items()}

    sample = "kato schung zz é ж"
    raw = b"\n" * ORDER + sample.encode()
    for k, lang in enumerate(model.languages):
        bits = 0.0
        for i in range(ORDER, len(raw)):
            table = chances(lang, raw[i - ORDER:i])
            assert sum(table.values()) == pytest.approx(1)
            bits -= np.log2(table[raw[i]])
        assert model.code_lengths(sample)[k] == pytest.approx(bits, rel=1e-4)


def test_the_model_grows_with_its_languages():
    rng = random.Random(3)

    def size(languages, contexts=CONTEXTS):
        # Made-up texts of random letters, which have more contexts than a tree keeps.
        frame = pd.DataFrame([(f"l{k}", "".join(rng.choices("abcdefghijklmnopqrst", k=40_000))) for k in range(languages)],
                             columns=["lang", "text"])
        return sum(tree.child.nbytes + tree.bits.nbytes for tree in learn(frame, contexts).trees.values())

    one = size(1)
    assert size(50) == 50 * one < 2**30
    assert size(1, None) > one > size(1, 100)


def test_fitting_takes_little_more_memory_than_the_model(make_docs):
    rng = random.Random(5)
    # Made-up text of random letters, which has more contexts than a tree keeps.
    docs = make_docs([(k, "".join(rng.choices("abcdefghijklmnopqrst", k=20_000)), "aa") for k in range(4)])
    tracemalloc.start()
    try:
        tree = fit_language_model(docs).trees["aa"]
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 4 * (tree.child.nbytes + tree.bits.nbytes)


def test_no_task_hands_the_whole_model_to_the_driver(make_docs, training):
    docs = make_docs(training)
    model = sum(tree.child.nbytes + tree.bits.nbytes for tree in fit_language_model(docs).trees.values())
    returned = (context_trees(docs).groupBy(F.spark_partition_id())
                .agg(F.sum(F.length("child") + F.length("bits")).alias("size")).toPandas())
    assert len(returned) == len(SYLLABLES) and returned["size"].max() < model / 4
