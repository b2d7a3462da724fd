"""The wide-column store, checked against plain Python over the same cells."""

import pandas as pd

from gridtally.plans import landed
from gridtally.tables import read_table


def newest_cells(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values("version")
    return cells.groupby(["row_key", "family", "qualifier"], as_index=False).last()


def decode(qualifier, value):
    if value is None:
        return None
    value = bytes(value)
    if qualifier in ("meter_id", "meter_usage", "zip_code"):
        return int.from_bytes(value, "big", signed=True) if len(value) == 4 else None
    return value.decode("utf-8", errors="replace")


def test_read_status_store(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = f"{data_root}/{folder}"
        cells = read_table(spark, tables, "status_cells").toPandas()
        current = newest_cells(cells[cells.family == "cf"])
        expected = {}
        for r in current.itertuples():
            row = expected.setdefault(r.row_key, {})
            row[r.qualifier] = decode(r.qualifier, r.value)
        got = {r.row_key: r.asDict() for r in landed.read_status_store(spark, tables).collect()}
        assert set(got) == set(expected)
        for key, fields in expected.items():
            for q in ("meter_id", "tariff", "timestamp", "meter_usage", "zip_code",
                      "exceed_status"):
                assert got[key][q] == fields.get(q), (key, q)


def test_keyed_upsert(spark, data_root):
    tables = f"{data_root}/sf0.001"
    stored = read_table(spark, tables, "status_cells").toPandas()
    results = landed.landed_results(spark, tables).toPandas()
    results["row_key"] = results.meter_id.astype(str) + "_" + results.timestamp
    winners = results.sort_values(["batch_id", "seq"]).groupby("row_key").last()
    expected = {(r.row_key, r.family, r.qualifier): bytes(r.value)
                for r in newest_cells(stored).itertuples()}
    for key, w in winners.iterrows():
        for q in ("meter_id", "meter_usage", "zip_code"):
            expected[(key, "cf", q)] = int(w[q]).to_bytes(4, "big", signed=True)
        for q in ("tariff", "timestamp", "exceed_status"):
            expected[(key, "cf", q)] = w[q].encode()
    got = {(r.row_key, r.family, r.qualifier): bytes(r.value)
           for r in landed.sink_keyed_upsert(spark, tables).collect()}
    assert got == expected
