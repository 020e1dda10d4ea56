"""Calendar and measure expressions shared by every summary.

All helpers return Spark ``Column`` expressions built from built-in functions, so
they stay inside whole-stage code generation. Reading times are wall-clock
``TIMESTAMP_NTZ`` values: a reading belongs wholly to the calendar date it ends on,
and a reading ending at midnight belongs to the new day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME = "end_date_time"
METER = "meter_name"
USAGE = "total_usage_kwh"

# English weekday names in the dashboard's order, Sunday first; position + 1 is
# Spark's dayofweek() number (1 = Sunday ... 7 = Saturday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Labels of the two measures on the usage cards and in the totals columns.
EVENTS_LABEL = "Charging Events"
USAGE_LABEL = "Total Usage (kWh)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reading_date(ts: str | Column = TIME) -> Column:
    """Calendar date a reading ends on (wall clock; midnight starts the new day)."""
    return col(ts).cast("date")


def month_start(ts: str | Column = TIME) -> Column:
    """First day of the reading's calendar month, as a DATE.

    Truncating through DATE keeps the result independent of the session time zone.
    """
    return F.trunc(reading_date(ts), "month")


def year_no(day: str | Column) -> Column:
    return F.year(col(day)).cast("long")


def month_no(day: str | Column) -> Column:
    return F.month(col(day)).cast("long")


def year_text(year: str | Column) -> Column:
    """A year number written with at least four digits ('2024')."""
    text = col(year).cast("string")
    return F.when(F.length(text) < 4, F.lpad(text, 4, "0")).otherwise(text)


def day_no(day: str | Column) -> Column:
    """Weekday ordinal, 1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(col(day)).cast("long")


def day_name_of(day_number: str | Column) -> Column:
    """Full English weekday name for a 1..7 weekday ordinal (NULL stays NULL)."""
    number = col(day_number).cast("int")
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(number.isNotNull(), F.element_at(names, number))


def month_label(month: str | Column) -> Column:
    """Chart label of a month such as 'Jan 2024'."""
    return F.date_format(col(month), "MMM yyyy")


def is_positive(usage: str | Column = USAGE) -> Column:
    """The charging-activity rule: usage strictly above zero, NaN counting as above zero.

    Spark orders NaN above every number, so ``usage > 0`` already holds for NaN. The
    explicit ``isnan`` term keeps the predicate out of Parquet row-group pruning:
    Parquet min/max statistics ignore NaN, so a pushed ``usage > 0`` would skip a row
    group holding only NaN and non-positive values and lose its NaN readings.
    """
    u = col(usage)
    return (u > 0) | F.isnan(u)


def day_bit(ts: str | Column = TIME) -> Column:
    """A one-bit mask for the reading's day of month (bit d for day d)."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.dayofmonth(reading_date(ts)))


def charging_day_mask(ts: str | Column = TIME, usage: str | Column = USAGE) -> Column:
    """Aggregate: OR of day bits over positive readings; NULL when none is positive.

    Within one calendar month the number of distinct charging days equals the number
    of set bits, which needs a single shuffle instead of a distinct aggregation.
    """
    return F.bit_or(F.when(is_positive(usage), day_bit(ts)))


def days_in_mask(mask: str | Column) -> Column:
    """Number of charging days held in a mask; 0 for NULL."""
    return F.coalesce(F.bit_count(col(mask)).cast("long"), F.lit(0).cast("long"))


def zero_if_missing(usage: str | Column = USAGE) -> Column:
    """NULL or NaN usage as 0.0, the cleaning the pivot and totals apply."""
    u = col(usage)
    return F.when(u.isNull() | F.isnan(u), F.lit(0.0)).otherwise(u)


def exact_sum(x: str | Column) -> Column:
    """Aggregate: sum of energies carried out in decimal, then as a double.

    Energies have at most three decimals, so summing them as DECIMAL(38, 6) is exact
    and independent of the order rows reach the aggregate. Rounding a total to cents
    then depends only on the data, not on how Spark partitioned it. An energy too large
    for that type, such as infinity, makes the total a plain sum of doubles.
    """
    exact = col(x).cast("decimal(38,6)")
    return F.when(F.bool_or(exact.isNull() & col(x).isNotNull()), F.sum(col(x))).otherwise(F.sum(exact).cast("double"))


def round_half_even_2(x: str | Column) -> Column:
    """Round to 2 decimals by scaling by 100 and rounding halves to even.

    ``rint`` rounds the scaled binary value half to even, so 1.015 gives 1.01 and
    0.125 gives 0.12, unlike ``round``/``bround`` on the decimal text.
    """
    return F.rint(col(x) * 100) / 100


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A wall-clock TIMESTAMP_NTZ literal, independent of the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def first_month_on_or_after(day: dt.date) -> dt.date:
    """The first month start that is not before ``day``."""
    if day.day == 1:
        return day
    return add_months(day.replace(day=1), 1)


def add_months(day: dt.date, months: int) -> dt.date:
    """Shift a month start by whole months (``day`` must be a first of month)."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)
