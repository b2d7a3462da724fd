"""The filter audit against plain SQL, and its counters while smaller ids keep arriving."""

import random
from collections import Counter

import pytest

from compare import diff
from gridtally.llm import jobs
from gridtally.llm.filter_audit import COPY, FilterCounters, failed_filters

SCHEMA = "doc_id long, text string, lang string, source string, part string, failed int, good string, documents long"


def made_up_documents(seed=5):
    """Texts with many copies across sources, repeated rows, and missing ids, texts and sources."""
    pick = random.Random(seed)
    long = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", "a few words", long, long.upper(), f"{long} # {long}", "٣ x \x1c y" * 20]
    rows = [(i, pick.choice(texts), None, pick.choice([None, "web", "books"]), "p", 1, "g", 2) for i in range(400)]
    rows += rows[:30] + [(None, long, None, "web", "p", 1, "g", 2)] * 2
    pick.shuffle(rows)
    return rows


def expected_counts(rows, good, toxic):
    last = 2**63
    smallest = {}
    for doc_id, text, *_ in rows:
        smallest[text or ""] = min(smallest.get(text or "", last), last if doc_id is None else doc_id)
    return Counter((r[3] or "", failed_filters(r[1] or "") | COPY * ((last if r[0] is None else r[0]) > smallest[r[1] or ""]),
                    r[0] in good, r[0] in toxic) for r in rows)


def test_counters_follow_the_smallest_id_over_files_and_restarts(spark, scratch):
    rows = sorted(made_up_documents(), key=lambda r: -1 if r[0] is None else -r[0])
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0)) for i in range(0, 400, 5)] + [(None, 1, 1), (3, None, 1)],
                                   "doc_id long, quality int, toxic int")
    good, toxic = set(range(5, 400, 10)), set(range(0, 400, 15)) | {3}
    seen = []
    for start in range(0, len(rows), 120):  # later files hold smaller ids
        seen += rows[start:start + 120]
        spark.createDataFrame(rows[start:start + 120], SCHEMA).repartition(3).write.mode("append").parquet(f"{scratch}/docs")
        counters = FilterCounters(spark, f"{scratch}/audit", labels, texts=600)
        counters.run(spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 2).parquet(f"{scratch}/docs"))
        found = {(r.part, r.failed, r.good, r.toxic): r.documents for r in counters.counts().collect()}
        assert found == expected_counts(seen, good, toxic)


@pytest.mark.parametrize("text,failed", [
    ("", "A"), ("one two", "A"), (" ".join("abcdefghij" * 6), "B"), (" ".join(map(str, range(50))), ""),
    (" ".join(map(str, range(49))), "A"), (" ".join(f"A{i}" for i in range(60)), "C"),
    (" ".join(map(str, range(50))) + "|", "D"), ("\u00a0".join(map(str, range(60))), "A")])
def test_filters_of_one_text(text, failed):
    assert failed_filters(text) == sum(1 << "ABCD".index(letter) for letter in failed)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_the_statement(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, spark_only, sql_only = diff(jobs.filter_audit(spark, tables), tables, jobs.FILTER_AUDIT_SQL)
    assert not spark_only and not sql_only
