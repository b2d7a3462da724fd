"""The line parser against a plain-Python statement of the rules, on random lines."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridtally.operators.readings import parse_lines, rejected_lines, valid_lines

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def as_int(text):
    body = text[1:] if text[:1] in ("+", "-") else text
    if not body or any(c not in "0123456789" for c in body):
        return None
    value = int(text)
    return value if INT_MIN <= value <= INT_MAX else None


def expected(line):
    """(reason, fields) by the rules: split at every comma, no empty fields at the end, three integers."""
    if line is None:
        return "null", None
    f = line.rstrip(",").split(",")
    if len(f) < 5:
        return "too_few_fields", None
    meter_id, usage, zip_code = as_int(f[0]), as_int(f[3]), as_int(f[4])
    if meter_id is None:
        return "bad_meter_id", None
    if usage is None:
        return "bad_usage", None
    if zip_code is None:
        return "bad_zip", None
    return None, (meter_id, f[1], f[2], usage, zip_code, "standard" in f)


FIELD = st.one_of(
    st.integers(-3_000_000_000, 3_000_000_000).map(str),
    st.integers(0, 99).map(lambda n: f"+{n:03d}"),
    st.sampled_from(["standard", "Standard", "standard ", '"standard"', "", " ", "dynamik",
                     "1.5", "٣", "12\r", "7\n", "-", "+", "0x1F", "１２"]),
    st.text(alphabet="0123456789+- ,;a\r\n١", max_size=8),
)
LINE = st.one_of(st.none(), st.lists(FIELD, min_size=0, max_size=8).map(",".join),
                 st.text(alphabet="0123456789,+-s \r\n", max_size=25))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(LINE, min_size=1, max_size=60))
def test_parser_matches_rules(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "seq long, value string")
    parsed = parse_lines(df)
    good = {r.seq: (r.meter_id, r.tariff, r.timestamp, r.meter_usage, r.zip_code, r.is_standard)
            for r in valid_lines(parsed).collect()}
    bad = {r.seq: r.reason for r in rejected_lines(parsed).collect()}
    for i, line in enumerate(lines):
        reason, fields = expected(line)
        if reason is None:
            assert good.get(i) == fields, (line, good.get(i), fields)
            assert i not in bad
        else:
            assert bad.get(i) == reason, (line, bad.get(i), reason)
            assert i not in good
