"""What text filters remove alone, together and in every order, kept up to date as files arrive.

A stream goes through the files of documents in micro-batches.  Four filters look
at one text only; the fifth fails a text that a smaller id has too, and which
document has the smallest can change with every file.  The stream therefore keeps
the smallest id of every text as state.  When a smaller one arrives, the earlier
document's set of failed filters is taken back from the counters of its part and
counted again as that of a copy.

The counters hold, for every part of the corpus and set of failed filters, the
number of documents, and all reports follow from them.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridtally.sinks.batches import BatchStore
from gridtally.streaming.runs import run_available

#: The filters by letter: A too few words, B too few different words, C too many capitals,
#: D symbols of markup, E text of a smaller id.  A set of failed filters has a bit for each.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
CAPITALS = re.compile("[A-Z]")
SYMBOLS = re.compile(r"[#$%&*|]")

#: Texts whose state is kept together.  One state for each text would take Spark some milliseconds a text.
TEXTS_PER_STATE = 256
#: A document without an id comes after all others.
_NO_ID = 2**63 - 1

_JUDGED = "doc_id long, part string, text binary, failed int"
_COUNTED = "text binary, doc_id long, part string, failed int, good boolean, toxic boolean, documents long"
_STATE = ("text array<binary>, doc_id array<long>, part array<string>, failed array<int>, good array<boolean>, "
          "toxic array<boolean>, documents array<long>")
_CHANGE = "part string, failed int, good boolean, toxic boolean, documents long"


def failed_filters(text: str) -> int:
    """The filters that a text fails by itself, as bits."""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    failures = (len(words) < LEAST_WORDS,
                100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
                100 * len(CAPITALS.findall(text)) > MOST_CAPITALS_PERCENT * len(text),
                SYMBOLS.search(text) is not None)
    return sum(1 << bit for bit, failure in enumerate(failures) if failure)


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch.pop("text").fillna("")
        batch["text"] = [hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest() for text in texts]
        batch["failed"] = [failed_filters(text) for text in texts]
        yield batch


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count equal texts together, so that a text with very many copies stays a few rows."""
    for batch in batches:
        smallest = batch.groupby("text")["doc_id"].transform("min")
        batch["copy"] = batch["doc_id"] > smallest
        keys = ["text", "copy", "part", "failed", "good", "toxic"]
        # All copies have a smaller id before them, whatever their own is.
        yield batch.groupby(keys, as_index=False).agg(doc_id=("doc_id", "min"), documents=("doc_id", "size"))[
            ["text", "doc_id", "part", "failed", "good", "toxic", "documents"]]


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters from newly arrived documents; the state holds each text's smallest id."""
    smallest: dict[bytes, tuple[int, Counter]] = {}
    if state.exists:
        for text, doc_id, *kind, documents in zip(*state.get):
            smallest.setdefault(bytes(text), (doc_id, Counter()))[1][tuple(kind)] += documents
    changes: Counter = Counter()

    def count(kind: tuple, documents: int, copy: bool) -> None:
        part, failed, good, toxic = kind
        changes[part, failed | COPY * copy, good, toxic] += documents

    for batch in batches:
        for text, doc_id, *kind, documents in batch[[f.split()[0] for f in _COUNTED.split(", ")]].itertuples(index=False):
            kind = tuple(kind)
            held_id, held = smallest.get(text, (None, None))
            if held is None or doc_id < held_id:
                for earlier, number in (held or {}).items():
                    count(earlier, -number, copy=False)
                    count(earlier, number, copy=True)
                smallest[text] = (doc_id, Counter({kind: documents}))
            elif doc_id == held_id:
                held[kind] += documents
            count(kind, documents, copy=held is not None and doc_id > held_id)
    rows = [(text, doc_id, *kind, documents) for text, (doc_id, held) in smallest.items()
            for kind, documents in held.items()]
    state.update(tuple(list(column) for column in zip(*rows)))
    yield pd.DataFrame([(*kind, number) for kind, number in changes.items() if number],
                       columns=["part", "failed", "good", "toxic", "documents"])


def document_changes(documents: DataFrame, flags: DataFrame, states: int) -> DataFrame:
    """Changes of the counters from a stream of documents, copies found among ``states`` groups of texts."""
    judged = documents.select(F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("doc_id"),
                              F.coalesce("source", F.lit("")).alias("part"), "text").mapInPandas(_judge, _JUDGED)
    labelled = judged.join(flags, "doc_id", "left").fillna(False, ["good", "toxic"])
    return (labelled.mapInPandas(_combine, _COUNTED)
            .withColumn("state", F.pmod(F.xxhash64("text"), F.lit(states)))
            .groupBy("state").applyInPandasWithState(_update, _CHANGE, _STATE, "append", GroupStateTimeout.NoTimeout))


class FilterCounters:
    """Counters under ``root`` that a stream of documents keeps up to date.

    ``labels`` has ``doc_id, quality, toxic``; it is read once, at the first run.
    ``texts`` is about how many different texts to expect over time.  Every
    :meth:`run` takes in the files that have arrived since the last one.
    """

    def __init__(self, spark: SparkSession, root: str, labels: DataFrame, texts: int):
        self.root = root
        self.states = max(1, texts // TEXTS_PER_STATE)
        self.store = BatchStore(spark, f"{root}/changes", f"{_CHANGE}, batch_id long")
        flags = labels.groupBy("doc_id").agg(F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
                                             F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
        flags.where("doc_id IS NOT NULL AND (good OR toxic)").write.mode("ignore").parquet(f"{root}/flags")
        self.flags = spark.read.parquet(f"{root}/flags")

    def run(self, documents: DataFrame) -> None:
        def add(changes: DataFrame, batch_id: int) -> None:
            summed = changes.groupBy("part", "failed", "good", "toxic").agg(F.sum("documents").alias("documents"))
            self.store.append(summed.withColumn("batch_id", F.lit(batch_id).cast("long")))

        run_available(document_changes(documents, self.flags, self.states), f"{self.root}/checkpoint", add)

    def counts(self) -> DataFrame:
        """``part, failed, good, toxic, documents`` of every combination that has documents."""
        return (self.store.read().groupBy("part", "failed", "good", "toxic")
                .agg(F.sum("documents").alias("documents")).where("documents > 0"))


def filter_steps() -> list[dict]:
    """Every step of every order of the filters: its own bit and those of the steps before it."""
    found = []
    for order in permutations(FILTERS):
        bits = [1 << FILTERS.index(letter) for letter in order]
        found += [{"filter_order": "".join(order), "step": step + 1, "own": bit, "earlier": sum(bits[:step])}
                  for step, bit in enumerate(bits)]
    return found


def filter_interactions(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, one row per part, order and step.

    ``kept`` counts the part's documents after the step and ``removed`` those it
    removes, ``good_lost`` and ``toxic_lost`` of them with these labels.
    ``redundant`` ones fail it but went earlier, ``unique_fails`` fail nothing
    else, and ``shapley`` sums up what the filter removes over all orders.
    """
    steps = filter_steps()
    orders = len(steps) // len(FILTERS)
    # At most one entry for each set of filters and pair of labels.
    per_part = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "good", "toxic", "documents")).alias("c"))
    arms = F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in step.items())) for step in steps))
    own, earlier = F.col("own"), F.col("earlier")

    def total(chosen, weight=lambda c: c.documents):
        return F.aggregate(F.filter("c", chosen), F.lit(0).cast("long"), lambda so_far, c: so_far + weight(c))

    fails = lambda c: c.failed.bitwiseAND(own) != 0
    gone = lambda c: c.failed.bitwiseAND(earlier) != 0
    share = lambda c: c.documents * F.floor(F.lit(orders) / F.bit_count(c.failed))
    return per_part.select("part", "c", F.inline(arms)).select(
        "part", "filter_order", "step",
        total(lambda c: ~fails(c) & ~gone(c)).alias("kept"),
        total(lambda c: fails(c) & ~gone(c)).alias("removed"),
        total(lambda c: fails(c) & gone(c)).alias("redundant"),
        total(lambda c: c.failed == own).alias("unique_fails"),
        total(lambda c: fails(c) & ~gone(c) & c.good).alias("good_lost"),
        total(lambda c: fails(c) & ~gone(c) & c.toxic).alias("toxic_lost"),
        total(fails, share).alias("shapley"))
