"""Parsing meter-gateway CSV export lines into typed readings.

Gateways write text; the loader accepts only unambiguous forms and quarantines the
rest with a reason instead of guessing:

* end time ``yyyy-MM-dd HH:mm:ss`` or with ``T`` between date and time, optionally
  followed by ``.`` and 1 to 6 fraction digits, and it must be a real calendar
  instant (day-first dates, impossible dates, ``N/A`` and empty text are rejected);
* energy an optionally signed decimal with ``.`` as separator and an optional
  exponent (comma decimals, ``NaN`` and words are rejected);
* meter name non-empty after trimming, kept otherwise as written.

Every text is first trimmed of surrounding white space. Header lines (the three
text columns equal to their column names) are skipped. A file delivered twice
repeats its lines exactly, so lines are unique by (file, line number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.functions.calendar import METER, TIME, USAGE

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("export_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField(TIME, T.StringType(), True),
        T.StructField(METER, T.StringType(), True),
        T.StructField(USAGE, T.StringType(), True),
        T.StructField("exported_at", T.TimestampNTZType(), True),
    ]
)

ACCEPTED_COLUMNS = ["export_file", "line_no", TIME, METER, USAGE]
QUARANTINE_COLUMNS = ["export_file", "line_no", TIME, METER, USAGE, "exported_at", "reason"]

# Accepted text forms, as full-match regular expressions.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
USAGE_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def trimmed(c: str) -> Column:
    """Text with surrounding white space (spaces, tabs, line breaks) removed."""
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def is_header(df: DataFrame) -> Column:
    return (
        (trimmed(TIME) == F.lit(TIME))
        & (trimmed(METER) == F.lit(METER))
        & (trimmed(USAGE) == F.lit(USAGE))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed values and a rejection reason (NULL when accepted) for each export line.

    Header lines are removed. Parsing uses only built-in expressions: a full-match
    pattern test, then a ``try_cast`` that yields NULL for impossible instants.
    """
    body = lines.where(~F.coalesce(is_header(lines), F.lit(False)))
    time_text = trimmed(TIME)
    usage_text = trimmed(USAGE)
    meter_text = trimmed(METER)
    time_ok = F.coalesce(time_text.rlike(TIME_PATTERN), F.lit(False))
    parsed_time = F.when(
        time_ok, F.regexp_replace(time_text, "T", " ").try_cast("timestamp_ntz")
    )
    usage_ok = F.coalesce(usage_text.rlike(USAGE_PATTERN), F.lit(False))
    parsed_usage = F.when(usage_ok, usage_text.try_cast("double"))
    reason = (
        F.when(parsed_time.isNull(), F.lit("bad_end_date_time"))
        .when(F.coalesce(F.length(meter_text), F.lit(0)) == 0, F.lit("missing_meter_name"))
        .when(
            parsed_usage.isNull() | F.isnan(parsed_usage) | F.abs(parsed_usage).eqNullSafe(float("inf")),
            F.lit("bad_total_usage_kwh"),
        )
    )
    return body.select(
        "export_file",
        "line_no",
        F.col(TIME).alias("raw_end_date_time"),
        F.col(METER).alias("raw_meter_name"),
        F.col(USAGE).alias("raw_total_usage_kwh"),
        "exported_at",
        parsed_time.alias(TIME),
        meter_text.alias(METER),
        parsed_usage.alias(USAGE),
        reason.alias("reason"),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted lines as readings, with the file and line number for lineage."""
    return parsed.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected lines as written, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "export_file",
        "line_no",
        F.col("raw_end_date_time").alias(TIME),
        F.col("raw_meter_name").alias(METER),
        F.col("raw_total_usage_kwh").alias(USAGE),
        "exported_at",
        "reason",
    )


def unique_lines(lines: DataFrame) -> DataFrame:
    """One copy of each (file, line number): a re-delivered file counts once."""
    return lines.dropDuplicates(["export_file", "line_no"])
