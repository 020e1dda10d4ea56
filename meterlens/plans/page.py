"""One dashboard page run: both summaries, the resolved range and every section.

The page scans the readings twice: once for the monthly summary and once for the
weekday profile. Both summaries are written once to the run's folder and every
section is computed from those small tables, so the cards, the series, the totals
table and the weekday profile never rescan the readings.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterlens.operators import pivot, ranges, series, summaries, totals
from meterlens.plans import storage


@dataclass(frozen=True)
class PageRequest:
    """What a user picked: sidebar dates (None = default), legend picks and "now"."""

    as_of: dt.datetime
    start: dt.date | None = None
    end: dt.date | None = None
    chosen: tuple[str, ...] = ()


def run_page(spark: SparkSession, readings: DataFrame, request: PageRequest, folder: str) -> DataFrame:
    """Compute and write every section of one page; return ``section, rows, path``.

    Sections: ``monthly`` and ``weekday`` (the summaries), ``cards`` (usage cards
    over the range), ``series`` (the trailing window with legend flags),
    ``totals_table`` (the month-by-meter table with totals) and ``weekday_profile``
    (the years of the range side by side).
    """
    summaries.monthly_summary(readings, ordered=False).write.parquet(f"{folder}/monthly")
    summaries.weekday_order(readings, ordered=False).write.parquet(f"{folder}/weekday")
    monthly = spark.read.parquet(f"{folder}/monthly")
    weekday = spark.read.parquet(f"{folder}/weekday")

    first_month = ranges.earliest_month(monthly)
    start = request.start or first_month
    end = request.end or request.as_of.date()
    sections: dict[str, DataFrame] = {}
    if start is None:
        in_range, years = monthly.limit(0), weekday.limit(0)
    elif not ranges.warn_if_inverted(start, end):
        in_range, years = monthly, weekday
    else:
        in_range = ranges.filter_month_range(monthly, start, end)
        years = ranges.filter_year_range(weekday, start, end)
    sections["cards"] = totals.meter_kpis(in_range)
    trail = series.trailing_months(series.usage_series(in_range), request.as_of)
    sections["series"] = series.flag_selected(trail, list(request.chosen))
    table = pivot.MonthByMeterTable(in_range)
    sections["totals_table"] = table.with_totals()
    sections["weekday_profile"] = pivot.weekday_facets(years)

    out = [("monthly", monthly.count(), f"{folder}/monthly"), ("weekday", weekday.count(), f"{folder}/weekday")]
    for name, df in sections.items():
        path = f"{folder}/{name}"
        df.write.parquet(path)
        out.append((name, spark.read.parquet(path).count(), path))
    storage.commit(spark, folder)
    return spark.createDataFrame(out, "section string, rows bigint, path string")


def dashboard_page_run(
    spark: SparkSession, readings: DataFrame, request: PageRequest, root: str
) -> DataFrame:
    """Run one page into a fresh committed version folder under ``root``."""
    return run_page(spark, readings, request, storage.new_version(root))
