"""Vector search and hard-negative mining against plain products of all pairs."""

import math
import random

import numpy as np
import pytest

from compare import diff
from gridtally.llm import jobs
from gridtally.llm.hard_negatives import Mining, mine_hard_negatives
from gridtally.llm.impact_index import build_index, search
from gridtally.llm.strassen import multiply

SCHEMA = "vec_id long, embedding array<double>, label int, score string, block string, part int, rank int, query_id string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, label, "s", "b", 1, 2, "q") for i, v, label in rows], SCHEMA).repartition(3)


def made_up_rows(count=300, seed=1):
    """Vectors with ties and copies, and some that can't take part."""
    pick = random.Random(seed)
    rows = [(i, [pick.choice([-1.0, -0.25, 0.0, 0.5, pick.random()]) for _ in range(6)], pick.randrange(3))
            for i in range(count)]
    rows += [(count + i, rows[i][1], 1) for i in range(40)]
    rows += [(7, rows[7][1], rows[7][2]), (-50, [0.5] * 6, 0), (2**60, [0.25] * 6, 2), (2000, [0.5, 1.0], 1),
             (2050, [], 0), (None, [1.0] * 6, 1), (2100, None, 1), (2101, [1.0, None], 1), (2102, [math.nan], 1),
             (2103, [math.inf] * 6, 2), (2104, [1.0] * 6, None)]
    return rows


def whole(vector):
    return [math.floor(256 * x) for x in vector]


def usable(rows):
    return {i: (whole(v), label) for i, v, label in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}


def dot(a, b):
    return sum(x * y for x, y in zip(a, b))


def test_search_finds_the_best_of_all_rows(spark):
    rows = made_up_rows()
    given = usable(rows)
    queries = {i for i in given if i % 10 == 0}
    frame = vectors(spark, rows)
    found = search(build_index(frame, block_rows=70), frame.where("vec_id % 10 = 0"), 5, part_queries=9)
    expected = set()
    for q in queries:
        others = sorted((-dot(given[q][0], v), i) for i, (v, _) in given.items() if i != q)
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(others[:5], 1)}
    assert {tuple(r) for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_few_or_no_rows(spark):
    few = vectors(spark, [(50, [1.0, 2.0], 1), (51, [0.5, 0.5], 1)])
    assert [tuple(r) for r in search(build_index(few), few.where("vec_id = 50"), 5).collect()] == [(50, 1, 51, 98304)]
    none = few.where("vec_id < 0")
    assert search(build_index(none), few, 5).count() == 0
    assert search(build_index(few), none, 5).count() == 0
    assert mine_hard_negatives(none, none).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 7, 3), (33, 17, 40), (64, 65, 31)])
def test_strassen_equals_the_plain_product(shape):
    rng = np.random.default_rng(3)
    a = rng.integers(-2**25, 2**25, shape[:2])
    b = rng.integers(-2**25, 2**25, shape[1:])
    assert (multiply(a, b, shortest=2) == a @ b).all()


def test_negatives_are_the_best_of_each_window(spark, monkeypatch):
    monkeypatch.setattr("gridtally.llm.hard_negatives.TILE_ROWS", 90)
    monkeypatch.setattr("gridtally.llm.hard_negatives.TILE_ANCHORS", 10)
    rows = made_up_rows()
    given = {i: row for i, row in usable(rows).items() if row[1] is not None}
    frame = vectors(spark, rows)
    found = mine_hard_negatives(frame, frame.where("vec_id % 10 = 0"), Mining(positives=4, negatives=2))
    expected = set()
    for a in (i for i in given if i % 10 == 0):
        scored = sorted((-dot(given[a][0], v), i, label) for i, (v, label) in given.items() if i != a)
        for positive, p, _ in [s for s in scored if s[2] == given[a][1]][:4]:
            window = [(n, i) for n, i, label in scored
                      if label != given[a][1] and 50 * -positive <= 100 * -n <= 95 * -positive][:2]
            expected |= {(a, p, rank, i, -positive, -n) for rank, (n, i) in enumerate(window, 1)}
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearest_embeddings_match_the_statement(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    _, spark_only, sql_only = diff(jobs.nearest_embeddings(spark, tables), tables, jobs.NEAREST_EMBEDDINGS_SQL)
    assert not spark_only and not sql_only
