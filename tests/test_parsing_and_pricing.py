"""Line parsing, tariff reduction and pricing on small rows built here."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import AnalysisException

from gridtally.functions.pricing import TariffPrices
from gridtally.operators.readings import parse_lines, parse_readings, reject_bad_lines
from gridtally.operators.tariffs import resolve_prices, tariff_prices, with_cost

PRICES = TariffPrices(standard=10.0, other=20.0)


def messages(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq long, value string")


@pytest.mark.parametrize("line, cost", [
    ("1,Standard,t,3,7", 60.0),          # the match is case-sensitive
    ('1,"standard",t,3,7', 60.0),        # quotes are data
    ("1,nonstandard,t,3,7", 60.0),       # a whole field must match
    ("1,,t,3,7", 60.0),                  # an empty tariff is valid
    ("1,dynamic,t,3,7,standard", 30.0),  # any field can match
    ("+1,standard,t,-3,007", -30.0),     # signs and leading zeros parse
    ("1,standard,t,3,7,,", 30.0),        # extra empty fields are allowed
])
def test_valid_lines_cost(spark, line, cost):
    priced = with_cost(parse_readings(messages(spark, [line])), PRICES).collect()
    assert [r.u_price for r in priced] == [cost]


@pytest.mark.parametrize("line, reason", [
    (None, "null"),
    ("", "too_few_fields"),
    ("1,standard,t,3", "too_few_fields"),
    ("1,standard,t,3,", "too_few_fields"),
    (",,,,", "too_few_fields"),
    ("1,standard,t,,,,,", "too_few_fields"),
    ("1,standard,t,,,x", "bad_usage"),
    ("1,standard,t, 3,7", "bad_usage"),
    ("1,standard,t,1.5,7", "bad_usage"),
    ("2147483648,standard,t,3,7", "bad_meter_id"),
    ("1,standard,t,3,7\r", "bad_zip"),
    ("1,standard,t,3,7\n", "bad_zip"),
    ("١,standard,t,3,7", "bad_meter_id"),  # Arabic-Indic digit one
    ("1;standard;t;3;7", "too_few_fields"),
])
def test_invalid_lines_reason(spark, line, reason):
    rows = reject_bad_lines(messages(spark, [line])).collect()
    assert [r.reason for r in rows] == [reason]
    assert parse_readings(messages(spark, [line])).count() == 0


def test_parse_keeps_repeats_and_fields_verbatim(spark):
    lines = ["5,dynamik , 02-03-2026:05:45:00,10,-0", "5,dynamik , 02-03-2026:05:45:00,10,-0"]
    rows = parse_readings(messages(spark, lines)).collect()
    assert len(rows) == 2
    assert rows[0].tariff == "dynamik " and rows[0].timestamp == " 02-03-2026:05:45:00"
    assert rows[0].zip_code == 0 and rows[0].is_standard is False


def test_int_bounds(spark):
    rows = parse_lines(messages(spark, ["-2147483648,x,t,2147483647,0"])).collect()
    assert rows[0].meter_id == -2147483648 and rows[0].meter_usage == 2147483647
    assert rows[0].valid is True


def tariffs(spark, rows):
    return spark.createDataFrame(rows, "seq long, teriff_type string, date_time_slot string, "
                                       "price string")


@pytest.mark.parametrize("rows, expected", [
    ([], (0.0, 0.0)),
    ([(1, "standard", "", "10")], (10.0, 0.0)),
    ([(1, "standard", "", "10"), (2, "dyanamic", "", "20"), (3, "standard", None, "12"),
      (4, "peak", "17:00", "35")], (12.0, 35.0)),
    ([(4, "Standard", "", "30"), (2, "standard ", "", "40"), (1, "standard", "", "9.25")],
     (9.25, 30.0)),
])
def test_tariff_reduction(spark, rows, expected):
    row = tariff_prices(tariffs(spark, rows)).first()
    assert (row.standard_price, row.other_price) == expected


@pytest.mark.parametrize("price", ["abc", "NaN", "Infinity", "", "1,5"])
def test_tariff_reduction_fails_on_bad_price(spark, price):
    with pytest.raises((PySparkException, AnalysisException, Exception)):
        resolve_prices(tariffs(spark, [(1, "standard", "", "10"), (2, "peak", "", price)]))


def test_fail_mode_raises_on_first_invalid_line(spark):
    ok = parse_readings(messages(spark, ["1,standard,t,3,7"]), on_error="fail").collect()
    assert len(ok) == 1
    with pytest.raises(Exception, match="too_few_fields"):
        parse_readings(messages(spark, ["1,standard,t,3,7", "1,standard"]),
                       on_error="fail").collect()
