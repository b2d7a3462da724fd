"""Eight sample readings priced 10 (standard) and 20 (other): meters 102 and 106 stand out."""

from pyspark.sql import functions as F

from gridtally.functions.pricing import TariffPrices
from gridtally.operators import exports, peers
from gridtally.operators.readings import parse_readings
from gridtally.operators.tariffs import resolve_prices, with_cost

LINES = [
    "101,standard,10-12-2017:10:10:00,100,505050",
    "102,standard,10-12-2017:10:10:00,200,505050",
    "103,standard,10-12-2017:10:10:00,100,505051",
    "104,dynamic,10-12-2017:10:10:00,100,505052",
    "105,standard,10-12-2017:10:10:00,100,505050",
    "106,standard,10-12-2017:10:10:00,200,505050",
    "107,standard,10-12-2017:10:10:00,100,505051",
    "108,dynamic,10-12-2017:10:10:00,100,505052",
]

EXPECTED = {
    101: (1000.0, 1500.0, "N"), 102: (2000.0, 1500.0, "Y"), 103: (1000.0, 1000.0, "N"),
    104: (2000.0, 2000.0, "N"), 105: (1000.0, 1500.0, "N"), 106: (2000.0, 1500.0, "Y"),
    107: (1000.0, 1000.0, "N"), 108: (2000.0, 2000.0, "N"),
}


def golden_results(spark):
    tariffs = spark.createDataFrame(
        [(1, "standard", "", "10"), (2, "dyanamic", "", "20")],
        "seq long, teriff_type string, date_time_slot string, price string")
    prices = resolve_prices(tariffs)
    assert prices == TariffPrices(10.0, 20.0)
    msgs = spark.createDataFrame([(i, v) for i, v in enumerate(LINES)], "seq long, value string")
    priced = with_cost(parse_readings(msgs), prices).withColumn("batch_id", F.lit(0).cast("long"))
    return peers.compare_with_peers(priced, ["batch_id", "zip_code"])


def test_flags(spark):
    rows = golden_results(spark).collect()
    got = {r.meter_id: (r.u_price, r.avg_price, r.exceed_status) for r in rows}
    assert got == EXPECTED


def test_output_forms_of_meter_102(spark):
    results = golden_results(spark).where("meter_id = 102")
    line = exports.text_lines(results).first().line
    assert line == "MeterReading(102,standard,10-12-2017:10:10:00,200,505050,2000.0,1500.0,Y)"
    doc = exports.documents(results).first().meter_data
    assert doc == ('{"meter_id":102,"tariff":"standard","timestamp":"10-12-2017:10:10:00",'
                   '"meter_usage":200,"zip_code":505050,"u_price":2000.0,"avg_price":1500.0,'
                   '"exceed_status":"Y"}')
    cells = {r.qualifier: bytes(r.value).hex().upper()
             for r in exports.wide_column_cells(results).collect()}
    assert cells == {
        "meter_id": "00000066", "tariff": "7374616E64617264",
        "timestamp": "31302D31322D323031373A31303A31303A3030", "meter_usage": "000000C8",
        "zip_code": "0007B4DA", "exceed_status": "59"}
    key = exports.with_row_key(results).first().row_key
    assert key == "102_10-12-2017:10:10:00"
