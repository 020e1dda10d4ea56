"""Views of meters over their days in service: silence, estimates for it, and fair growth.

A meter is in service from ``commissioned_on`` to ``retired_on``, both included. Only the
observed span counts, from the first to the last date of any clean reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.calendar import METER, TIME, USAGE, exact_sum, month_start, reading_date
from meterlens.functions.joins import size_checked_join
from meterlens.functions.materialize import materialize

# Silence is reported from this many days on: longer than a weekend.
MIN_DAYS = 3
# Days of one weekday that an estimate is the mean of.
LIKE_DAYS = 4


def daily_energy(curated: DataFrame) -> DataFrame:
    """Energy per meter and day with a clean reading; stored, as the views below read it twice."""
    return materialize(curated.groupBy(METER, reading_date(TIME).alias("day")).agg(exact_sum(USAGE).alias("kwh")))


def observed_span(daily: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    return tuple(daily.agg(F.min("day"), F.max("day")).first())


def service_spans(daily: DataFrame, registry: DataFrame) -> DataFrame:
    """Each registered meter's first and last service day within the observed span, if it has one."""
    first, last = (F.lit(day).cast("date") for day in observed_span(daily))
    spans = registry.select(
        METER,
        "site_name",
        F.greatest("commissioned_on", first).alias("from_day"),
        F.least(F.coalesce("retired_on", last), last).alias("to_day"),
        last.alias("span_end"),
    )
    # Without any reading both limits are NULL, which greatest and least would pass over.
    return spans.where(F.col("span_end").isNotNull() & (F.col("from_day") <= F.col("to_day")))


def whole_months(first: Column, last: Column) -> Column:
    """First days of the months that lie wholly between two dates, NULL if there are none."""
    start = F.trunc(F.add_months(F.date_sub(first, 1), 1), "month")
    end = F.add_months(F.trunc(F.date_add(last, 1), "month"), -1)
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month")))


def silent_periods(daily: DataFrame, registry: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Runs of at least ``min_days`` service days on which a meter delivered no clean reading.

    The days before and after its service bound a meter's days with readings, and every silent
    run lies between two neighbours of that list.
    """
    spans = service_spans(daily, registry)
    heard = size_checked_join(daily.select(METER, "day"), spans, [METER], spread_by=["day"]).where(
        F.col("day").between(F.col("from_day"), F.col("to_day"))
    )
    bounds = spans.select("*", F.explode(F.array(F.date_sub("from_day", 1), F.date_add("to_day", 1))).alias("day"))
    before = F.lag("day").over(Window.partitionBy(METER).orderBy("day"))
    runs = heard.unionByName(bounds).select(
        METER, "site_name", F.date_add(before, 1).alias("silent_from"), F.date_sub("day", 1).alias("silent_to"), "span_end"
    )
    days = (F.datediff("silent_to", "silent_from") + 1).cast("long")
    return runs.withColumn("silent_days", days).where(F.col("silent_days") >= min_days).select(
        METER, "site_name", "silent_from", "silent_to", "silent_days", (F.col("silent_to") == F.col("span_end")).alias("ongoing")
    )


def complete_monthly_usage(
    daily: DataFrame, registry: DataFrame, min_days: int = MIN_DAYS, like_days: int = LIKE_DAYS
) -> DataFrame:
    """Per meter and month in service: energy measured, and estimated for silent days.

    A silent day is estimated as the mean of the meter's ``like_days`` nearest other days of
    the same weekday, the earlier one first of two equally near. Service days without
    readings that are too few to be silent count as days without use.
    """
    spans = service_spans(daily, registry).select(METER, F.explode(F.sequence("from_day", "to_day")).alias("day"))
    silent = silent_periods(daily, registry, min_days).select(
        METER, F.explode(F.sequence("silent_from", "silent_to")).alias("day"), F.lit(True).alias("silent")
    )
    days = spans.join(silent, [METER, "day"], "left").join(daily, [METER, "day"], "left").select(
        METER, "day", F.coalesce("silent", F.lit(False)).alias("silent"), F.coalesce("kwh", F.lit(0.0)).alias("kwh")
    )
    # A weekday comes some 52 times a year, so the arrays are bounded by the calendar.
    same_weekday = Window.partitionBy(METER, F.dayofweek("day"))
    normal = F.when(~F.col("silent"), F.struct("day", "kwh"))
    earlier = F.count(normal).over(same_weekday.orderBy("day"))
    days = days.withColumn("earlier", earlier).withColumn("normal", F.collect_list(normal).over(same_weekday))
    first = F.greatest(F.col("earlier") - like_days, F.lit(0)) + 1
    near = F.slice(F.array_sort("normal"), first.cast("int"), (F.col("earlier") + like_days - first + 1).cast("int"))
    by_distance = F.transform(near, lambda d: F.struct(F.abs(F.datediff(d["day"], F.col("day"))), d["day"], d["kwh"].alias("kwh")))
    nearest = F.slice(F.array_sort(by_distance), 1, like_days)
    mean = F.aggregate(nearest, F.lit(0.0), lambda total, d: total + d["kwh"]) / F.nullif(F.size(nearest), F.lit(0))
    estimated = days.select(METER, "day", "silent", "kwh", F.when(F.col("silent"), mean).alias("estimate"))
    unknown = F.bool_or(F.col("silent") & F.col("estimate").isNull())
    return estimated.groupBy(METER, month_start("day").alias("month")).agg(
        F.sum(F.when(F.col("silent"), 0.0).otherwise(F.col("kwh"))).alias("measured_kwh"),
        F.count_if("silent").alias("silent_days"),
        F.when(~unknown, F.coalesce(F.sum("estimate"), F.lit(0.0))).alias("estimated_kwh"),
    )


def like_for_like_growth(daily: DataFrame, registry: DataFrame) -> DataFrame:
    """Each site's energy per month beside the same month a year earlier, over the same meters.

    Only meters in service from the start of the earlier month to the end of the later one
    count, so a new charger changes no ratio. Both months lie wholly in the observed span.
    """
    spans = service_spans(daily, registry)
    months = spans.select(METER, "site_name", "to_day", F.explode(whole_months(F.col("from_day"), F.col("to_day"))).alias("earlier"))
    panel = months.withColumn("month", F.add_months("earlier", 12)).where(F.last_day("month") <= F.col("to_day"))
    monthly = materialize(daily.groupBy(METER, month_start("day").alias("month")).agg(exact_sum("kwh").alias("kwh")))
    both = panel.join(monthly, [METER, "month"], "left").join(
        monthly.select(METER, F.col("month").alias("earlier"), F.col("kwh").alias("earlier_kwh")), [METER, "earlier"], "left"
    )
    sums = both.groupBy("site_name", "month").agg(
        F.count(F.lit(1)).alias("meters"),
        F.coalesce(exact_sum("kwh"), F.lit(0.0)).alias("usage_kwh"),
        F.coalesce(exact_sum("earlier_kwh"), F.lit(0.0)).alias("year_earlier_kwh"),
    )
    return sums.withColumn("ratio", F.when(F.col("year_earlier_kwh") > 0, F.col("usage_kwh") / F.col("year_earlier_kwh")))
