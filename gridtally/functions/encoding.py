"""Output encodings of a result record.

* text line: ``MeterReading(<eight fields joined by ','>)``;
* JSON document: one compact object with the eight fields in order;
* wide-column cells: integers as 4-byte big-endian two's complement,
  strings as UTF-8;
* row key: ``<meter_id>_<timestamp>``.

Doubles are printed the JVM way (``2000.0``, ``1.625E7``), which is what both
``CAST(d AS STRING)`` and ``to_json`` produce.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtally.schemas import RESULT_FIELDS

# Qualifiers of the six status cells, in write order, and whether each holds
# a 32-bit integer.  Prices are not stored.
CELL_QUALIFIERS = [
    ("meter_id", True),
    ("tariff", False),
    ("timestamp", False),
    ("meter_usage", True),
    ("zip_code", True),
    ("exceed_status", False),
]
CELL_FAMILY = "cf"

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def row_key(meter_id: Column, timestamp: Column) -> Column:
    return F.concat(meter_id.cast("string"), F.lit("_"), timestamp)


def as_text(column: Column) -> Column:
    return column.cast("string")


def text_line() -> Column:
    """The record form of a result row, built from its eight columns."""
    return F.concat(F.lit("MeterReading("),
                    F.concat_ws(",", *[as_text(F.col(c)) for c in RESULT_FIELDS]),
                    F.lit(")"))


def json_document() -> Column:
    """One compact JSON object holding the eight result fields in order."""
    return F.to_json(F.struct(*[F.col(c) for c in RESULT_FIELDS]))


def int_bytes(value: Column) -> Column:
    """4-byte big-endian two's complement of a 32-bit integer."""
    low32 = value.cast("bigint").bitwiseAND(F.lit(_TWO_32 - 1))
    return F.unhex(F.lpad(F.hex(low32), 8, "0"))


def utf8_bytes(value: Column) -> Column:
    return value.cast("binary")


def bytes_int(value: Column) -> Column:
    """Inverse of :func:`int_bytes`; null unless the value is exactly 4 bytes."""
    unsigned = F.conv(F.hex(value), 16, 10).cast("bigint")
    signed = F.when(unsigned >= _TWO_31, unsigned - F.lit(_TWO_32)).otherwise(unsigned)
    return F.when(F.length(value) == 4, signed.cast("int"))


def bytes_text(value: Column) -> Column:
    """UTF-8 text of a cell value; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def status_cells() -> Column:
    """Array of ``(qualifier, value)`` structs for the six status cells."""
    cells = []
    for name, is_int in CELL_QUALIFIERS:
        encoded = int_bytes(F.col(name)) if is_int else utf8_bytes(F.col(name))
        cells.append(F.struct(F.lit(name).alias("qualifier"), encoded.alias("value")))
    return F.array(*cells)
