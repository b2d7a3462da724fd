"""Peer averages and flags: laws that hold for any input, and both join paths."""

import random
from contextlib import contextmanager

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridtally.operators import peers

ROW = st.tuples(st.integers(0, 3), st.integers(0, 4), st.integers(-50, 50))


def priced(spark, rows):
    data = [(i, b, z, float(u)) for i, (b, z, u) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, batch_id long, zip_code int, u_price double")


@settings(max_examples=8, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40))
def test_laws(spark, rows):
    df = priced(spark, rows)
    out = peers.compare_with_peers(df, ["batch_id", "zip_code"]).collect()
    assert len(out) == len(rows)
    groups = {}
    for r in out:
        groups.setdefault((r.batch_id, r.zip_code), []).append(r)
    for (b, z), members in groups.items():
        costs = [u for (bb, zz, u) in rows if (bb, zz) == (b, z)]
        mean = sum(costs) / len(costs)
        assert all(m.avg_price == mean for m in members)
        assert any(m.exceed_status == "N" for m in members)
        assert all((m.exceed_status == "Y") == (m.u_price > mean) for m in members)


@contextmanager
def shuffled_joins(spark):
    """No table is small enough to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_shuffle_path_equals_broadcast_path(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 9), rng.choice([1, 1, 1, 2, 3]), rng.randint(0, 500))
            for _ in range(500)]
    df = priced(spark, rows)
    cols = ["seq", "avg_price", "exceed_status"]
    small = peers.compare_with_peers(df, ["batch_id", "zip_code"]).select(*cols)
    expected = sorted(small.collect())
    with shuffled_joins(spark):
        assert sorted(peers.compare_with_peers(df, ["batch_id", "zip_code"]).select(*cols).collect()) == expected


def test_partitioning_does_not_change_result(spark):
    rows = [(i % 3, i % 2, (i * 37) % 101) for i in range(300)]
    df = priced(spark, rows)
    a = peers.compare_with_peers(df, ["batch_id", "zip_code"]).select("seq", "exceed_status")
    b = peers.compare_with_peers(df.repartition(7, F.rand(3)), ["batch_id", "zip_code"]) \
        .select("seq", "exceed_status")
    assert sorted(a.collect()) == sorted(b.collect())


def test_ties_and_lone_readings_are_not_flagged(spark):
    df = priced(spark, [(0, 1, 10), (0, 1, 10), (0, 2, 5), (1, 1, 7)])
    assert {r.exceed_status for r in peers.compare_with_peers(df, ["batch_id", "zip_code"])
            .collect()} == {"N"}


def test_same_zip_in_two_batches_is_independent(spark):
    df = priced(spark, [(0, 1, 10), (0, 1, 30), (1, 1, 100)])
    got = {r.seq: r.avg_price for r in peers.compare_with_peers(df, ["batch_id", "zip_code"])
           .collect()}
    assert got == {0: 20.0, 1: 20.0, 2: 100.0}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_size_of_the_group_table_decides_the_join(spark):
    df = priced(spark, [(i % 3, i % 5, i) for i in range(100)])
    assert "BroadcastHashJoin" in physical_plan(peers.attach_group_average(df, ["batch_id", "zip_code"]))
    with shuffled_joins(spark):
        plan = physical_plan(peers.attach_group_average(df, ["batch_id", "zip_code"]))
    assert "BroadcastHashJoin" not in plan
