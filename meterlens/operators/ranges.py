"""Date-range selection as the dashboard sidebar applies it.

* The monthly summary keeps months whose **first day** lies in ``[start, end]``:
  a start of 15 March drops all of March, an end of 10 June keeps all of June.
* The weekday profile keeps **whole years** from ``start.year`` to ``end.year``.
* An inverted range (``start > end``) filters nothing and raises a warning.
* The default range runs from the earliest month in the data to the caller's "now".

When starting from raw readings, ``monthly_summary_for_range`` and
``weekday_order_for_range`` turn the month or year bounds into bounds on the raw end
time, which reach the Parquet scan as pushed filters, and then aggregate only the
selected rows. The results equal filtering the finished summaries.
"""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.functions.calendar import (
    TIME,
    add_months,
    first_month_on_or_after,
    ntz_literal,
)
from meterlens.operators.summaries import monthly_summary, weekday_order


class InvertedRangeWarning(UserWarning):
    """The start date lies after the end date, so no range filter is applied."""


def is_inverted(start: dt.date, end: dt.date) -> bool:
    return start > end


def warn_if_inverted(start: dt.date, end: dt.date) -> bool:
    """Warn when ``start > end``; return whether the range filters at all."""
    if is_inverted(start, end):
        warnings.warn(
            f"start date {start} is after end date {end}; showing all data",
            InvertedRangeWarning,
            stacklevel=3,
        )
        return False
    return True


def filter_month_range(monthly: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Monthly rows whose month start lies in [start, end]; all rows if inverted."""
    if not warn_if_inverted(start, end):
        return monthly
    return monthly.where(F.col("month").between(F.lit(start), F.lit(end)))


def filter_year_range(weekday: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Weekday rows whose year lies in [start.year, end.year]; all rows if inverted."""
    if not warn_if_inverted(start, end):
        return weekday
    return weekday.where(F.col("year").cast("int").between(start.year, end.year))


def month_time_bounds(start: dt.date, end: dt.date) -> tuple[dt.date, dt.date]:
    """Raw end-time bounds ``[lo, hi)`` equal to the month-start test on [start, end]."""
    return first_month_on_or_after(start), add_months(end.replace(day=1), 1)


def readings_between(readings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Readings whose month start lies in [start, end]; none if start is after end."""
    lo, hi = month_time_bounds(start, end)
    ts = F.col(TIME)
    return readings.where((ts >= ntz_literal(lo)) & (ts < ntz_literal(hi)))


def readings_in_months(readings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Readings whose month start lies in [start, end] (all readings if inverted)."""
    return readings if is_inverted(start, end) else readings_between(readings, start, end)


def readings_in_years(readings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Readings in the whole years of [start, end] (all readings if inverted)."""
    if is_inverted(start, end):
        return readings
    ts = F.col(TIME)
    return readings.where(
        (ts >= ntz_literal(dt.date(start.year, 1, 1)))
        & (ts < ntz_literal(dt.date(end.year + 1, 1, 1)))
    )


def monthly_summary_for_range(
    readings: DataFrame, start: dt.date, end: dt.date, ordered: bool = True
) -> DataFrame:
    """``filter_month_range(monthly_summary(readings))`` with the bounds pushed to the scan."""
    warn_if_inverted(start, end)
    return monthly_summary(readings_in_months(readings, start, end), ordered=ordered)


def weekday_order_for_range(
    readings: DataFrame, start: dt.date, end: dt.date, ordered: bool = True
) -> DataFrame:
    """``filter_year_range(weekday_order(readings))`` with the bounds pushed to the scan."""
    warn_if_inverted(start, end)
    return weekday_order(readings_in_years(readings, start, end), ordered=ordered)


def earliest_month(monthly: DataFrame) -> dt.date | None:
    """The earliest non-NULL month of a monthly summary (one scalar, one small job)."""
    return monthly.agg(F.min("month")).first()[0]


def default_range(monthly: DataFrame, as_of: dt.datetime) -> tuple[dt.date | None, dt.date]:
    """The default sidebar range: earliest month in the data to the date of ``as_of``."""
    return earliest_month(monthly), as_of.date()


def filter_default_range(monthly: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Apply the default range, hiding months that start after ``as_of``'s date.

    The start is the earliest non-NULL month (fetched as one scalar); when even that
    month lies after ``as_of`` the range is inverted and every row is kept.
    """
    start, end = default_range(monthly, as_of)
    if start is None:
        return monthly.where(F.col("month").isNotNull())
    return filter_month_range(monthly, start, end)


def monthly_summary_for_default_range(readings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``filter_default_range(monthly_summary(readings))`` with the bounds pushed to the scan.

    The earliest month comes from the earliest end time, a scan of that column alone.
    """
    first = readings.agg(F.min(TIME)).first()[0]
    if first is None:
        return monthly_summary(readings.where(F.col(TIME).isNotNull()))
    return monthly_summary_for_range(readings, first.date().replace(day=1), as_of.date())


def has_data(summaries: dict[str, DataFrame]) -> DataFrame:
    """One row per named summary telling whether it holds any row.

    Each test reads at most one row (``LIMIT 1``), so a large summary stops early.
    """
    parts = [
        df.limit(1)
        .agg((F.count(F.lit(1)) > 0).alias("has_data"))
        .select(F.lit(name).alias("summary"), "has_data")
        for name, df in summaries.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def sections_with_data(readings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``has_data`` for both summaries over a range, probing the readings directly.

    Every reading forms a monthly group, and every positive reading a weekday group,
    so a summary has rows in the range exactly when some (positive) reading lies in
    it. Each probe is a ``LIMIT 1`` scan with the range bounds pushed to Parquet, which
    stops at the first matching row instead of aggregating the table.
    """
    from meterlens.operators.summaries import positive_readings

    return has_data(
        {
            "monthly": readings_in_months(readings, start, end).select(F.lit(1).alias("x")),
            "weekday": positive_readings(readings_in_years(readings, start, end)).select(
                F.lit(1).alias("x")
            ),
        }
    )


def range_report(
    monthly: DataFrame, weekday: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Rows kept by each range filter and whether the range filtered at all."""
    filtered = warn_if_inverted(start, end)
    if filtered:
        kept_monthly = monthly.where(F.col("month").between(F.lit(start), F.lit(end)))
        kept_weekday = weekday.where(F.col("year").cast("int").between(start.year, end.year))
    else:
        kept_monthly, kept_weekday = monthly, weekday
    counts = kept_monthly.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("monthly").alias("summary"), "rows"
    ).unionByName(
        kept_weekday.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("weekday").alias("summary"), "rows"
        )
    )
    return counts.select(
        "summary", F.col("rows").cast("long").alias("rows"), F.lit(filtered).alias("filtered")
    )
