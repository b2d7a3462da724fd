"""Language identification by prediction by partial matching (PPM).

Each language has frozen statistics of which byte follows which context of up
to ``ORDER`` bytes.  A byte unseen after a long context is predicted from the
next shorter one at the cost of an escape, so every text has an exact code
length in every language; the language with the shortest code wins.

Each language has a context tree of its own, so the model grows in proportion to
its languages, and Spark builds the trees side by side.  Escapes are resolved once, when
a tree is built: ``bits`` holds the final code length of every byte after every
context, and scoring a text only walks the trees and sums.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of context.
ORDER = 4
#: About this many labelled documents of each language are read to fit the model.
SAMPLE_DOCS = 2000
#: Each language's tree keeps its most frequent contexts, this many unless told otherwise.
CONTEXTS = 20_000
BLOCK_BYTES = 1 << 20
#: Tasks that build the trees, so that few languages share one.
BUILD_TASKS = 64
UNDETERMINED = "und"

_LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")  # also fractions and the like
_START = b"\n" * ORDER


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _LETTER_OR_NUMBER.finditer(text))


@dataclass(frozen=True)
class ContextTree:
    """``classes`` numbers the bytes seen in a language's training texts (0: any other).
    ``child[node, class]`` is the context one byte longer (0: none; node 1 is the empty context),
    and ``bits[node, class]`` a byte's code length after a context.  ``usual`` is the average code
    length of a byte of the training texts."""

    classes: np.ndarray
    child: np.ndarray
    bits: np.ndarray
    usual: float

    def code_length(self, data: np.ndarray) -> float:
        """Bits that the bytes after the first ``ORDER`` take."""
        total, width = 0.0, self.child.shape[1]
        steps, bits = self.child.ravel(), self.bits.ravel()
        for start in range(ORDER, len(data), BLOCK_BYTES):
            block = self.classes[data[start - ORDER:start + BLOCK_BYTES]]
            size = len(block) - ORDER
            node = longest = np.ones(size, np.int32)
            for back in range(1, ORDER + 1):
                node = steps[node * width + block[ORDER - back:ORDER - back + size]]
                longest = np.maximum(longest, node)  # longer contexts have larger numbers
            total += bits[longest * width + block[ORDER:]].sum(dtype=np.float64)
        return total


@dataclass(frozen=True)
class LanguageModel:
    """The context tree of each language, in alphabetical order."""

    trees: dict[str, ContextTree]

    @property
    def languages(self) -> list[str]:
        return list(self.trees)

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that the text takes in each language."""
        data = np.frombuffer(_START + text.encode("utf-8", "replace"), np.uint8)
        return np.array([tree.code_length(data) for tree in self.trees.values()])

    def judge(self, text: str | None) -> tuple[str, float, float]:
        """The likeliest language, its probability among the model's languages, and how
        many times the usual length the text's code has in it."""
        if not self.trees or not text or not has_letter(text):
            return UNDETERMINED, 0.0, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        lang = self.languages[best]
        usual = self.trees[lang].usual * len(text.encode("utf-8", "replace"))
        return lang, float(1 / np.exp2(bits[best] - bits).sum()), float(bits[best] / usual)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability among the model's languages."""
        return self.judge(text)[:2]


def count_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each run of ``ORDER + 1`` bytes occurs, by language."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            found = []
            for text in texts:
                data = np.frombuffer(_START + text.encode("utf-8", "replace"), np.uint8).astype(np.int64)
                gram = np.zeros(max(0, len(data) - ORDER), np.int64)
                for i in range(ORDER + 1):
                    gram = (gram << 8) | data[i:i + len(gram)]
                found.append(np.stack(np.unique(gram, return_counts=True)))
            pairs = np.concatenate(found, axis=1)
            gram, where = np.unique(pairs[0], return_inverse=True)
            yield pd.DataFrame({"lang": lang, "gram": gram,
                                "seen": np.bincount(where, pairs[1]).astype(np.int64)})


def _blend(counts: np.ndarray, shorter: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The probability of one byte of each class after contexts with these counts.

    ``shorter`` has the next shorter contexts' probabilities, which share the escape mass
    among bytes not seen here; ``sizes`` is the number of bytes in each class.
    """
    total = counts.sum(axis=1, keepdims=True)
    seen = counts > 0
    unseen = np.where(seen, 0, shorter)
    mass = (unseen * sizes).sum(axis=1, keepdims=True)
    escapes = np.where(mass > 0, seen.sum(axis=1, keepdims=True), 0)
    return counts / (total + escapes) + unseen * (escapes / (total + escapes) / np.where(mass > 0, mass, 1))


def build_tree(gram: np.ndarray, seen: np.ndarray, contexts: int | None = CONTEXTS) -> ContextTree:
    """Freeze one language's counts into a tree of its ``contexts`` most frequent contexts (None: all)."""
    classes = np.zeros(256, np.int32)
    known = np.unique(np.append(gram & 255, _START[0]))
    classes[known] = np.arange(1, len(known) + 1)
    width = len(known) + 1
    sizes = np.ones(width)
    sizes[0] = 256 - len(known)

    context = gram >> 8  # the newest byte of the context is the lowest
    pieces = [context & ((1 << 8 * depth) - 1) for depth in range(ORDER + 1)]
    found = []
    for depth in range(1, ORDER + 1):
        names, where = np.unique(pieces[depth], return_inverse=True)
        found.append(pd.DataFrame({"depth": depth, "name": names, "seen": np.bincount(where, seen)}))
    kept = pd.concat(found).sort_values(["seen", "depth", "name"], ascending=[False, True, True])
    kept = kept.head(len(kept) if contexts is None else contexts)

    child = np.zeros((len(kept) + 2, width), np.int32)
    chance = np.ones((len(kept) + 2, width), np.float32)
    at = longest = np.ones(len(gram), np.int64)  # each gram's context of the current depth, 0: not kept
    first, names, shorter = 1, np.zeros(1, np.int64), np.full((1, width), 1 / 256)
    for depth in range(ORDER + 1):
        if depth:
            first += len(names)
            names = np.sort(kept.loc[kept["depth"] == depth, "name"].to_numpy(np.int64))
            if not len(names):
                break
            place = np.minimum(np.searchsorted(names, pieces[depth]), len(names) - 1)
            hit = (names[place] == pieces[depth]) & (at > 0)
            parents = np.zeros(len(names), np.int64)
            parents[place[hit]] = at[hit]
            child[parents, classes[names >> 8 * (depth - 1)]] = first + np.arange(len(names))
            at = np.where(hit, first + place, 0)
            longest = np.maximum(longest, at)
            shorter = chance[parents]
        here = at > 0
        cell = (at[here] - first) * width + classes[gram[here] & 255]
        table = np.bincount(cell, seen[here], len(names) * width).reshape(len(names), width)
        chance[first:first + len(names)] = _blend(table, shorter, sizes)
    bits = -np.log2(np.maximum(chance, 1e-12))
    return ContextTree(classes, child, bits, float(np.average(bits[longest, classes[gram & 255]], weights=seen)))


def context_trees(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, contexts: int | None = CONTEXTS) -> DataFrame:
    """One row per language with its tree as compressed bytes, built by tasks of their own.

    The driver needs one piece of memory for all that a task returns, so this bounds what it
    must find at once, however many languages there are.  The numbers one by one would take many
    times the memory of the trees.
    """
    def build(grams: pd.DataFrame) -> pd.DataFrame:
        tree = build_tree(grams["gram"].to_numpy(), grams["seen"].to_numpy(), contexts)
        return pd.DataFrame({"lang": grams["lang"].iloc[:1], "classes": [tree.classes.tobytes()],
                             "child": [zlib.compress(tree.child.tobytes(), 1)],
                             "bits": [zlib.compress(tree.bits.tobytes(), 1)], "usual": [tree.usual]})

    labelled = docs.select("doc_id", "text", "lang").where(
        "lang IS NOT NULL AND text IS NOT NULL AND text != ''")
    share = labelled.groupBy("lang").agg((F.lit(float(sample_docs)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000.0
    sample = labelled.join(F.broadcast(share), "lang").where(draw < F.col("share"))
    grams = (sample.select("lang", "text")
             .mapInPandas(count_contexts, "lang string, gram bigint, seen bigint")
             .groupBy("lang", "gram").agg(F.sum("seen").alias("seen")))
    return grams.repartition(BUILD_TASKS, "lang").groupBy("lang").applyInPandas(
        build, "lang string, classes binary, child binary, bits binary, usual double")


def fit_language_model(docs: DataFrame, sample_docs: int = SAMPLE_DOCS,
                       contexts: int | None = CONTEXTS) -> LanguageModel:
    """Learn every language in column ``lang`` from about ``sample_docs`` whole documents each.

    ``docs`` has ``doc_id, text, lang``.  Rows without text or language are left
    out.  Without labelled rows the model knows no language.  ``contexts`` limits the size
    of each language's tree; None keeps every context.
    """
    def tree_of(row: dict) -> ContextTree:
        classes = np.frombuffer(row["classes"], np.int32)
        child = np.frombuffer(zlib.decompress(row["child"]), np.int32)
        bits = np.frombuffer(zlib.decompress(row["bits"]), np.float32)
        width = int(classes.max()) + 1
        return ContextTree(classes, child.reshape(-1, width), bits.reshape(-1, width), row["usual"])

    trees = context_trees(docs, sample_docs, contexts).toArrow()
    return LanguageModel({row["lang"]: tree_of(row) for row in sorted(trees.to_pylist(), key=lambda row: row["lang"])})


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct ``lang_pred, score, excess`` for each whole text.

    ``score`` compares the model's languages with each other only.  ``excess`` tells
    whether the text is in any of them: it is the text's code length in the predicted
    language over that of as many bytes of its training texts, so about 1 if it is.

    Text that is null or has no letter is ``und`` with score and excess 0.  Between equal
    code lengths the alphabetically first language wins.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, excess double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.judge(t) for t in texts], columns=["lang_pred", "score", "excess"])

    return predict(text)
