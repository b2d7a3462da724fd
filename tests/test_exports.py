"""Output encodings: exact round trips of documents, text lines and cells."""

import json

import pytest
from pyspark.sql import functions as F

from gridtally.functions.encoding import bytes_int, bytes_text, int_bytes
from gridtally.operators import exports
from gridtally.plans import landed

DOUBLES = [(2000.0, "2000.0"), (16250000.0, "1.625E7"), (0.0001, "1.0E-4"), (0.001, "0.001"),
           (9999999.5, "9999999.5"), (-30.0, "-30.0"), (0.0, "0.0"),
           (1234.5678901234567, "1234.5678901234567")]


@pytest.mark.parametrize("value, text", DOUBLES)
def test_double_text(spark, value, text):
    df = spark.createDataFrame([(1, "s", "t", 1, 1, value, value, "N")],
                               "meter_id int, tariff string, timestamp string, meter_usage int, "
                               "zip_code int, u_price double, avg_price double, "
                               "exceed_status string")
    line = exports.text_lines(df).first().line
    assert line == f"MeterReading(1,s,t,1,1,{text},{text},N)"
    doc = exports.documents(df).first().meter_data
    assert f'"u_price":{text},' in doc


def test_json_escapes_only_quote_backslash_and_controls(spark):
    # Made-up tariff text with every kind of character that needs a decision.
    tariff = 'a"b\\c\nd\te\u0001é/€'
    df = spark.createDataFrame([(1, tariff, "t", 1, 1, 1.0, 1.0, "N")],
                               "meter_id int, tariff string, timestamp string, meter_usage int, "
                               "zip_code int, u_price double, avg_price double, "
                               "exceed_status string")
    doc = exports.documents(df).first().meter_data
    assert '"tariff":"a\\"b\\\\c\\nd\\te\\u0001é/€"' in doc
    assert json.loads(doc)["tariff"] == tariff
    assert list(json.loads(doc)) == ["meter_id", "tariff", "timestamp", "meter_usage", "zip_code",
                                     "u_price", "avg_price", "exceed_status"]


@pytest.mark.parametrize("n", [0, 1, -1, 505050, -2147483648, 2147483647, 102])
def test_int_cell_round_trip(spark, n):
    row = spark.createDataFrame([(n,)], "n int").select(
        int_bytes(F.col("n")).alias("b")).select("b", bytes_int(F.col("b")).alias("back")).first()
    assert bytes(row.b) == n.to_bytes(4, "big", signed=True)
    assert row.back == n


def test_bytes_int_rejects_other_lengths(spark):
    df = spark.createDataFrame([(b"\x00\x01",), (b"\x00\x00\x00\x00\x01",), (b"",)], "b binary")
    assert [r.v for r in df.select(bytes_int(F.col("b")).alias("v")).collect()] == [None] * 3


def test_text_cells_decode_utf8(spark):
    df = spark.createDataFrame([("Ādruvivi Şpa".encode(),), (b"\xff\xfe",)], "b binary")
    got = [r.v for r in df.select(bytes_text(F.col("b")).alias("v")).collect()]
    assert got[0] == "Ādruvivi Şpa" and got[1] == "��"


def test_documents_and_lines_round_trip_results(spark, small_tables):
    results = landed.landed_results(spark, small_tables)
    expected = sorted(tuple(r) for r in results.select(
        "meter_id", "tariff", "timestamp", "meter_usage", "zip_code", "u_price", "avg_price",
        "exceed_status").collect())
    docs = [json.loads(r.meter_data) for r in landed.sink_document_append(spark, small_tables)
            .collect()]
    assert sorted(tuple(d.values()) for d in docs) == expected
    lines = [r.line for r in landed.sink_text_lines(spark, small_tables).collect()]
    from_lines = []
    for line in lines:
        assert line.startswith("MeterReading(") and line.endswith(")")
        f = line[len("MeterReading("):-1].split(",")
        # tariff or timestamp may hold commas; the other six fields never do.
        head, tail = f[0], f[-5:]
        middle = ",".join(f[1:-5])
        tariff_ts = [(t, ts) for t, ts, *_ in [(d["tariff"], d["timestamp"]) for d in docs]
                     if f"{t},{ts}" == middle][:1]
        assert tariff_ts, line
        t, ts = tariff_ts[0]
        from_lines.append((int(head), t, ts, int(tail[0]), int(tail[1]), float(tail[2]),
                           float(tail[3]), tail[4]))
    assert sorted(from_lines) == expected


def test_fan_out_sends_each_result_to_both_sinks(spark, small_tables):
    out = landed.sink_fan_out(spark, small_tables)
    counts = {r.sink: r["count"] for r in out.groupBy("sink").count().collect()}
    n = landed.landed_results(spark, small_tables).count()
    assert counts == {"console": n, "document": n}
