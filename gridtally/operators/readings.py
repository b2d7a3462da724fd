"""Turning raw lines and landed rows into valid readings, and setting the rest aside."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.functions.parsing import first_missing_field, parsed_line, reject_reason
from gridtally.schemas import READING_FIELDS


def parse_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed fields of ``value`` to every row.

    Adds ``meter_id``, ``tariff``, ``timestamp``, ``meter_usage``,
    ``zip_code``, ``is_standard`` and ``valid``; the fields are meaningful
    only for valid lines.  Rows are neither dropped nor multiplied.
    """
    parsed = lines.withColumn("_parsed", parsed_line(F.col(value)))
    kept = [c for c in lines.columns if c not in READING_FIELDS]
    return parsed.select(*kept, "_parsed.*")


def valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("valid")).drop("valid")


def rejected_lines(parsed: DataFrame, value: str = "value") -> DataFrame:
    """Invalid lines with ``reason``, the first check each fails."""
    rejected = parsed.where(~F.col("valid")).drop("valid")
    return rejected.withColumn("reason", reject_reason(F.col(value)))


def parse_readings(messages: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Typed readings of the valid messages: seq, the five fields and is_standard.

    ``on_error="quarantine"`` leaves invalid messages out (see
    :func:`reject_bad_lines` for them); ``on_error="fail"`` makes the first
    invalid message fail the job with its reason instead.
    """
    parsed = parse_lines(messages)
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("invalid reading ("),
                                         F.coalesce(reject_reason(F.col("value")), F.lit("?")),
                                         F.lit("): "), F.coalesce(F.col("value"), F.lit("null"))))
        parsed = parsed.withColumn("valid", F.when(F.col("valid"), F.lit(True)).otherwise(failure))
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return valid_lines(parsed).select("seq", *READING_FIELDS, "is_standard")


def reject_bad_lines(messages: DataFrame) -> DataFrame:
    """Messages that are not readings, with the first check each one fails."""
    return rejected_lines(parse_lines(messages)).select("seq", "value", "reason")


def landed_missing_reason(readings: DataFrame) -> DataFrame:
    """Landed readings with ``reason`` = 'null_<first missing field>' or null."""
    return readings.withColumn("reason", first_missing_field(READING_FIELDS))


def valid_landed(readings: DataFrame) -> DataFrame:
    """Landed readings with all five fields present, marked standard or not."""
    present = [F.col(c).isNotNull() for c in READING_FIELDS]
    complete = readings.where(reduce(lambda a, b: a & b, present))
    return complete.withColumn("is_standard", F.col("tariff") == F.lit("standard"))


def missing_field_rows(readings: DataFrame) -> DataFrame:
    """seq, batch_id and reason of each landed reading that lacks a field."""
    marked = landed_missing_reason(readings)
    return marked.where(F.col("reason").isNotNull()).select("seq", "batch_id", "reason")
