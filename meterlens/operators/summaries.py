"""The dashboard's two summaries and the grains beneath them.

* ``monthly_summary``: per calendar month and meter, the number of charging days
  and the total energy of *all* readings (negatives and zeros included).
* ``weekday_usage``: per calendar year, weekday and meter, the energy of *positive*
  readings only. Because it drops non-positive readings before summing it cannot be
  derived from the monthly summary.

Both are single aggregations with map-side partial aggregation, so a meter holding a
large share of all readings costs no more than any other: each task emits at most
one partial row per group before the shuffle. Charging days are counted with a
per-month day bit mask (``bit_or`` of ``1 << day``), exact and one shuffle, instead
of a distinct aggregation that would shuffle every (group, day) pair.

Group keys follow SQL: a NULL meter or a NULL end time forms its own group, sums skip
NULLs (NULL when all are NULL) and propagate NaN. Meter names are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.functions.calendar import (
    METER,
    TIME,
    USAGE,
    charging_day_mask,
    day_name_of,
    day_no,
    days_in_mask,
    is_positive,
    month_start,
    month_no,
    reading_date,
    year_no,
    year_text,
)

MONTHLY_COLUMNS = ["month", "year_no", "month_no", METER, "charging_events", USAGE]
WEEKDAY_COLUMNS = ["year", "day_name", METER, USAGE, "day_no"]


def positive_readings(readings: DataFrame) -> DataFrame:
    """Readings with usage strictly above zero (NaN kept), each as often as stored."""
    return readings.where(is_positive(USAGE))


def monthly_state(readings: DataFrame) -> DataFrame:
    """Mergeable monthly state: (month, meter) -> day mask and energy sum.

    The state can be combined across batches by grouping again with ``bit_or`` and
    ``sum``, which the incremental and streaming jobs rely on.
    """
    return readings.groupBy(month_start(TIME).alias("month"), F.col(METER)).agg(
        charging_day_mask(TIME, USAGE).alias("day_mask"),
        F.sum(USAGE).alias(USAGE),
    )


def monthly_from_state(state: DataFrame) -> DataFrame:
    """Project mergeable monthly state to the published monthly summary columns."""
    return state.select(
        "month",
        year_no("month").alias("year_no"),
        month_no("month").alias("month_no"),
        METER,
        days_in_mask("day_mask").alias("charging_events"),
        F.col(USAGE).cast("double").alias(USAGE),
    )


def order_monthly(df: DataFrame) -> DataFrame:
    return df.orderBy(
        F.asc_nulls_last("year_no"), F.asc_nulls_last("month_no"), F.asc_nulls_last(METER)
    )


def monthly_summary(readings: DataFrame, ordered: bool = True) -> DataFrame:
    """Charging days and total energy per calendar month and meter.

    Grouping uses the month start only; year and month numbers are derived from it
    afterwards, which keeps the shuffle key small.
    """
    out = monthly_from_state(monthly_state(readings))
    return order_monthly(out) if ordered else out


def monthly_usage(readings: DataFrame) -> DataFrame:
    """Total energy per calendar month and meter, negative and zero readings included."""
    return readings.groupBy(month_start(TIME).alias("month"), F.col(METER)).agg(
        F.sum(USAGE).alias(USAGE)
    )


def monthly_charging_days(readings: DataFrame) -> DataFrame:
    """Distinct days with a positive reading per calendar month and meter (0 if none)."""
    return readings.groupBy(month_start(TIME).alias("month"), F.col(METER)).agg(
        days_in_mask(charging_day_mask(TIME, USAGE)).alias("charging_events")
    )


def weekday_state(readings: DataFrame) -> DataFrame:
    """Mergeable weekday state: (year number, weekday ordinal, meter) -> positive energy."""
    day = reading_date(TIME)
    return (
        positive_readings(readings)
        .groupBy(
            F.year(day).alias("year_num"),
            day_no(day).alias("day_no"),
            F.col(METER),
        )
        .agg(F.sum(USAGE).alias(USAGE))
    )


def weekday_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        year_text("year_num").alias("year"),
        day_name_of("day_no").alias("day_name"),
        METER,
        F.col(USAGE).cast("double").alias(USAGE),
        F.col("day_no").cast("long").alias("day_no"),
    )


def order_weekday(df: DataFrame) -> DataFrame:
    """Sort weekday rows by meter, year and weekday ordinal (Sunday first), NULLs last."""
    return df.orderBy(F.asc_nulls_last(METER), F.asc_nulls_last("year"), F.asc_nulls_last("day_no"))


def weekday_order(readings: DataFrame, ordered: bool = True) -> DataFrame:
    """Positive energy per year text, weekday name and meter, with a weekday ordinal.

    ``day_no`` is 1 for Sunday through 7 for Saturday. The grouping runs on the
    integer year and weekday ordinal, and the text columns are derived after the
    shuffle.
    """
    out = weekday_from_state(weekday_state(readings))
    return order_weekday(out) if ordered else out


def weekday_usage(readings: DataFrame, ordered: bool = True) -> DataFrame:
    """The day-of-week profile: year, weekday name, meter and positive energy."""
    out = weekday_order(readings, ordered=ordered)
    return out.select("year", "day_name", METER, USAGE)


def daily_meter_usage(readings: DataFrame) -> DataFrame:
    """Per calendar day and meter: reading count, energy and whether it charged."""
    return (
        readings.where(F.col(TIME).isNotNull())
        .groupBy(reading_date(TIME).alias("day"), F.col(METER))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum(USAGE).alias(USAGE),
            F.coalesce(F.bool_or(is_positive(USAGE)), F.lit(False)).alias("charged"),
        )
    )


def calendar_columns(readings: DataFrame) -> DataFrame:
    """Every calendar attribute the summaries derive, one row per distinct reading date."""
    days = (
        readings.select(reading_date(TIME).alias("day")).where(F.col("day").isNotNull()).distinct()
    )
    return days.select(
        "day",
        F.col("day").cast("timestamp_ntz").alias("day_start"),
        F.trunc("day", "month").alias("month"),
        year_no("day").alias("year_no"),
        month_no("day").alias("month_no"),
        F.dayofmonth("day").cast("long").alias("day_of_month"),
        F.date_format("day", "yyyy").alias("year"),
        F.date_format("day", "EEEE").alias("day_name"),
        F.make_date(F.year("day"), F.month("day"), F.lit(1)).alias("rebuilt_month"),
    )
