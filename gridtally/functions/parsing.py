"""Parsing of comma-separated reading lines.

A line ``meter_id,tariff,timestamp,meter_usage,zip_code`` splits at every
comma: no quoting, no trimming, no header handling.  Extra trailing fields
are allowed, and empty fields at the end don't count.  The three integer fields accept ASCII digits with an optional
sign and must fit in 32 bits; anything else (padding, fractions, other
scripts' digits, overflow) makes the line invalid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign, ASCII digits, nothing else.  \A and \z anchor
# at the real ends of the text, unlike ^ and $, which accept a final newline.
INT_TEXT = r"\A[+-]?[0-9]+\z"

# The word that selects the standard price wherever it appears as a field.
STANDARD = "standard"

# Reasons a line is set aside, in the order they are checked.
REASONS = ["null", "too_few_fields", "bad_meter_id", "bad_usage", "bad_zip"]


def split_fields(value: Column) -> Column:
    """The fields of a line up to the last one that isn't empty."""
    return F.split(F.rtrim(value, F.lit(",")), ",", -1)


def ascii_int(text: Column) -> Column:
    """``text`` as INT if it is a signed ASCII integer in range, else null."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


# Shape of a valid line: integer, two comma-free fields, integer, integer,
# then a comma or the end.  Fields 2 and 3 cannot hold a comma because the
# line splits at every comma.
LINE_SHAPE = r"\A[+-]?[0-9]+,[^,]*,[^,]*,[+-]?[0-9]+,[+-]?[0-9]+(,|\z)"

# A field equal to the standard word, anywhere in the line.
STANDARD_FIELD = r"(\A|,)standard(,|\z)"


def field(value: Column, n: int) -> Column:
    """The ``n``-th comma-separated field (1-based) of a line with at least ``n`` fields."""
    return F.substring_index(F.substring_index(value, ",", n), ",", -1)


def parsed_line(value: Column) -> Column:
    """A struct with the typed fields, ``is_standard`` and ``valid``.

    Validity is one anchored pattern plus three range-checked casts, so the
    line is scanned a handful of times however often the plan refers to it;
    the fields of a valid line are cut out with plain substring search.
    """
    meter_id = field(value, 1).try_cast("int")
    meter_usage = field(value, 4).try_cast("int")
    zip_code = field(value, 5).try_cast("int")
    valid = (F.coalesce(value.rlike(LINE_SHAPE), F.lit(False))
             & meter_id.isNotNull() & meter_usage.isNotNull() & zip_code.isNotNull())
    return F.struct(
        meter_id.alias("meter_id"),
        field(value, 2).alias("tariff"),
        field(value, 3).alias("timestamp"),
        meter_usage.alias("meter_usage"),
        zip_code.alias("zip_code"),
        F.coalesce(value.rlike(STANDARD_FIELD), F.lit(False)).alias("is_standard"),
        valid.alias("valid"),
    )


def reject_reason(value: Column) -> Column:
    """The first check a line fails, in order, or null when it is a valid reading."""
    fields = split_fields(value)
    meter_id = ascii_int(F.get(fields, 0))
    meter_usage = ascii_int(F.get(fields, 3))
    zip_code = ascii_int(F.get(fields, 4))
    return (F.when(value.isNull(), F.lit("null"))
            .when(F.size(fields) < 5, F.lit("too_few_fields"))
            .when(meter_id.isNull(), F.lit("bad_meter_id"))
            .when(meter_usage.isNull(), F.lit("bad_usage"))
            .when(zip_code.isNull(), F.lit("bad_zip")))


def strip_line_ending(value: Column) -> Column:
    """Remove one carriage return that ends a line read from a file."""
    return F.regexp_replace(value, r"\r\z", "")


def first_missing_field(columns: list[str]) -> Column:
    """``'null_<name>'`` for the first null column of ``columns``, else null."""
    reason = None
    for name in columns:
        check = F.col(name).isNull()
        label = F.lit(f"null_{name}")
        reason = F.when(check, label) if reason is None else reason.when(check, label)
    return reason
