"""Answering every dashboard page request at once.

Each request carries its own "now", sidebar dates, legend picks, dragged interval and
pointer date. Instead of looping over requests, all are answered by one distributed plan:
totals over a range are the difference of two running totals, and the chart views join
each request's months to the monthly summary.

Resolution follows the page: a missing start is the earliest month in the data, a
missing end is the date of the request's time, and an inverted range filters
nothing. Only months that the data holds count, so a range reaching far outside the data
adds no rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.calendar import METER, USAGE, round_half_even_2
from meterlens.functions.joins import size_checked_join
from meterlens.functions.materialize import materialize
from meterlens.operators.series import in_trailing_window, selected_by_list, usage_series
from meterlens.operators.totals import cleaned_monthly


class DataBounds:
    """The months and years that the summaries hold, which requests resolve against.

    Both lists are bounded by the calendar. Each is fetched (one small aggregate job) only
    when a view first needs it, so views over the monthly summary never read the weekday
    profile.
    """

    def __init__(self, summaries: RequestViews):
        self._summaries = summaries

    @cached_property
    def _month_row(self):
        return self._summaries.monthly.agg(F.array_sort(F.collect_set("month")), F.count(F.lit(1))).first()

    @cached_property
    def _year_row(self):
        year = F.col("year").cast("int")
        return self._summaries.weekday.agg(F.array_sort(F.collect_set(year)), F.count(F.lit(1))).first()

    @property
    def first_month(self):
        return self._month_row[0][0] if self._month_row[0] else None

    @property
    def months(self) -> Column:
        """Array of the data's months, ascending."""
        return F.lit([m.isoformat() for m in self._month_row[0]]).cast("array<date>")

    @property
    def monthly_rows(self) -> int:
        return int(self._month_row[1])

    @property
    def years(self) -> Column:
        """Array of the data's years, ascending."""
        return F.lit(list(self._year_row[0])).cast("array<int>")

    @property
    def weekday_rows(self) -> int:
        return int(self._year_row[1])


def resolve(requests: DataFrame, bounds: DataBounds) -> DataFrame:
    """Each request with its resolved ``start``, ``end`` and ``inverted`` flag."""
    start = F.coalesce(F.col("start_date"), F.lit(bounds.first_month).cast("date"))
    end = F.coalesce(F.col("end_date"), F.col("requested_at").cast("date"))
    return requests.select(
        "*",
        start.alias("start"),
        end.alias("end"),
        F.coalesce(start > end, F.lit(False)).alias("inverted"),
    )


def months_in_range(bounds: DataBounds) -> Column:
    """The data's months whose first day lies in a resolved request's range, ascending."""
    return F.filter(bounds.months, lambda m: F.col("inverted") | m.between(F.col("start"), F.col("end")))


def years_in_range(bounds: DataBounds) -> Column:
    """The data's years that a resolved request's range touches, ascending."""
    return F.filter(bounds.years, lambda y: F.col("inverted") | y.between(F.year("start"), F.year("end")))


# Energies from here on do not fit DECIMAL(38, 6) and count as infinite in running totals.
HUGE_KWH = 1e32


def running_totals(monthly: DataFrame, months: Column) -> DataFrame:
    """Per data month (``upto``) and meter: exact totals of all months up to it.

    A meter's totals stand until its next month with readings, so every month from its
    first one on has a row.
    """
    cells = cleaned_monthly(monthly).withColumn("upto", F.array_position(months, F.col("month")).cast("int"))
    by_month = Window.partitionBy(METER).orderBy("upto")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    energy = F.when(F.abs(USAGE) < HUGE_KWH, F.col(USAGE)).otherwise(0.0).cast("decimal(38,6)")
    sums = {
        "cells": F.lit(1),
        "charging_events": F.col("charging_events"),
        "kwh": energy,
        "above": (F.col(USAGE) >= HUGE_KWH).cast("int"),
        "below": (F.col(USAGE) <= -HUGE_KWH).cast("int"),
    }
    stands = F.sequence("upto", F.coalesce(F.lead("upto").over(by_month) - 1, F.size(months)))
    totals = cells.select(METER, stands.alias("stands"), *[F.sum(v).over(so_far).alias(k) for k, v in sums.items()])
    return totals.select(F.explode("stands").alias("upto"), METER, *sums)


class RequestViews:
    """All per-request views over one monthly summary and one weekday profile."""

    def __init__(self, requests: DataFrame, monthly: DataFrame, weekday: DataFrame):
        self._requests, self._monthly, self._weekday = requests, monthly, weekday
        self.bounds = DataBounds(self)

    # Each summary feeds its bounds job and every view on it, so it is written once, when a
    # view first needs it.

    @cached_property
    def monthly(self) -> DataFrame:
        return materialize(self._monthly)

    @cached_property
    def weekday(self) -> DataFrame:
        return materialize(self._weekday)

    @cached_property
    def resolved(self) -> DataFrame:
        return resolve(self._requests, self.bounds)

    def _join_months(self, months: DataFrame, dim: DataFrame) -> DataFrame:
        return size_checked_join(months, dim, ["month"], spread_by=["request_id"])

    def usage_cards(self) -> DataFrame:
        """Per request and meter: charging days and energy (rounded) over its range.

        The totals up to the range's last month less those up to the month before it.
        """
        months = self.bounds.months
        running = materialize(running_totals(self.monthly, months))
        chosen = self.resolved.select("request_id", months_in_range(self.bounds).alias("chosen")).where(F.size("chosen") > 0)
        first, last = (F.array_position(months, F.element_at("chosen", i)).cast("int") for i in (1, -1))
        ends = F.array(
            F.struct(last.alias("upto"), F.lit(1).alias("sign")),
            F.struct((first - 1).alias("upto"), F.lit(-1).alias("sign")),
        )
        ends = chosen.select("request_id", F.inline(ends)).where(F.col("upto") > 0)
        joined = size_checked_join(ends, running, ["upto"], spread_by=["request_id"])

        def within(name: str) -> Column:
            return F.sum(F.when(F.col("sign") > 0, F.col(name)).otherwise(-F.col(name)))

        names = ["cells", "charging_events", "kwh", "above", "below"]
        cards = joined.groupBy("request_id", METER).agg(*[within(n).alias(n) for n in names]).where(F.col("cells") > 0)
        infinite = F.when(F.col("above") > 0, F.lit(float("inf"))).otherwise(0.0)
        infinite = infinite - F.when(F.col("below") > 0, F.lit(float("inf"))).otherwise(0.0)
        return cards.select(
            "request_id",
            METER,
            F.col("charging_events").cast("long").alias("charging_events"),
            round_half_even_2(F.col("kwh").cast("double") + infinite).alias(USAGE),
        )

    def _series(self) -> DataFrame:
        return usage_series(self.monthly)

    def trailing_series(self) -> DataFrame:
        """Per request: its range's series points inside the trailing window, flagged."""
        month = F.explode(months_in_range(self.bounds)).alias("month")
        months = self.resolved.select("request_id", "requested_at", "chosen_meters", month).where(
            in_trailing_window(F.col("month"), F.col("requested_at"))
        )
        joined = self._join_months(months.select("request_id", "chosen_meters", "month"), self._series())
        return joined.select(
            "request_id",
            "month",
            "month_label",
            METER,
            USAGE,
            selected_by_list(F.col(METER), F.col("chosen_meters")).alias("selected"),
        )

    def zoomed_series(self) -> DataFrame:
        """Per request with a dragged interval: its range's points inside the interval."""
        zoomed = self.resolved.where(F.col("zoom_from").isNotNull() & F.col("zoom_to").isNotNull())
        month = F.explode(months_in_range(self.bounds)).alias("month")
        months = zoomed.select("request_id", "zoom_from", "zoom_to", month).where(
            F.col("month").between(
                F.least("zoom_from", "zoom_to"), F.greatest("zoom_from", "zoom_to")
            )
        )
        joined = self._join_months(months.select("request_id", "month"), self._series())
        return joined.select("request_id", "month", METER, USAGE)

    def nearest_month(self) -> DataFrame:
        """Per request with a pointer date: every meter's point at the nearest series month."""
        probing = self.resolved.where(F.col("probe_date").isNotNull())
        distances = F.transform(
            months_in_range(self.bounds),
            lambda m: F.struct(F.abs(F.datediff(m, F.col("probe_date"))).alias("d"), m.alias("month")),
        )
        best = probing.select("request_id", F.array_min(distances)["month"].alias("month"))
        joined = self._join_months(best, self._series())
        return joined.select("request_id", "month", METER, USAGE)

    def weekday_profiles(self) -> DataFrame:
        """Per request: each meter's positive energy per weekday over its whole years."""
        chosen = self.resolved.select("request_id", years_in_range(self.bounds).alias("years"))
        profile = self.weekday.where(F.col("year").isNotNull()).select(
            F.col("year").cast("int").alias("year_num"), METER, "day_name", "day_no", USAGE
        )
        # Requests share few different year ranges, so each range is summed once.
        spans = chosen.select("years").distinct().select("years", F.explode("years").alias("year_num"))
        sums = spans.join(profile, "year_num").groupBy("years", METER, "day_name", "day_no").agg(F.sum(USAGE).alias(USAGE))
        sums = materialize(sums)
        joined = size_checked_join(chosen, sums, ["years"], spread_by=["request_id"])
        return joined.select("request_id", METER, "day_name", "day_no", USAGE)

    def has_data(self) -> DataFrame:
        """Per request: whether its monthly and its weekday sections have rows."""
        b = self.bounds

        def any_rows(rows: int, chosen: Column) -> Column:
            return F.when(F.col("inverted"), F.lit(rows > 0)).otherwise(F.coalesce(F.size(chosen) > 0, F.lit(False)))

        return self.resolved.select(
            "request_id",
            any_rows(b.monthly_rows, months_in_range(b)).alias("monthly_has_data"),
            any_rows(b.weekday_rows, years_in_range(b)).alias("weekday_has_data"),
        )
