"""Message lateness, with tiny offset blocks so the carry between blocks is exercised."""

import datetime as dt
import random

import pytest

from gridtally.operators import arrivals


def brute_force(rows):
    seen, out = {}, {}
    for seq, topic, part, offset, ts in rows:
        seen.setdefault(seq, (topic, part, offset, ts))
    for seq, (topic, part, offset, ts) in seen.items():
        before = [t for (tp, p, o, t) in seen.values() if (tp, p) == (topic, part) and o < offset]
        late = int((max(before) - ts) / dt.timedelta(microseconds=1)) if before else 0
        out[seq] = max(late, 0)
    return out


@pytest.mark.parametrize("block", [1, 3, 1 << 20])
def test_lateness_matches_brute_force(spark, block):
    rng = random.Random(block)
    base = dt.datetime(2026, 3, 2, 6, 0, 0)
    rows = []
    for part in range(3):
        for offset in range(40):
            ts = base + dt.timedelta(milliseconds=offset * 100 - rng.choice([0, 0, 0, 2500]))
            seq = part * 1000 + offset
            rows.append((seq, "t" if part < 2 else "u", part % 2, offset, ts))
    rows += rows[:5]  # copies of delivered messages
    df = spark.createDataFrame(rows, "seq long, topic string, kafka_partition int, "
                                     "kafka_offset long, ingest_ts timestamp")
    got = {r.seq: r.late_by_us for r in arrivals.with_lateness(df, block).collect()}
    assert got == brute_force(rows)
    report = {r.topic: (r.messages, r.late) for r in arrivals.lateness_report(df, block).collect()}
    expected = brute_force(rows)
    assert report["t"][0] + report["u"][0] == len(expected)
    assert report["t"][1] + report["u"][1] == sum(1 for v in expected.values() if v > 0)
