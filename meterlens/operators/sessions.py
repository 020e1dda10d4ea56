"""Charging sessions, rebuilt from readings, and how many of a site's chargers ran at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.calendar import METER, TIME, USAGE, exact_sum, month_start, ntz_literal
from meterlens.functions.joins import size_checked_join

GAP = dt.timedelta(minutes=60)
MICROSECOND = dt.timedelta(microseconds=1)
EPOCH = dt.datetime(1970, 1, 1)


def charging_sessions(curated: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Stretches of each meter's positive readings that follow each other by at most ``gap``.

    Time is cut into cells as wide as the gap. Readings in one cell always share a session, so
    they are summed up before the shuffle, however many a meter has, and only the cells of a
    meter, which the calendar bounds, are put in order and joined where they are near enough.
    """
    if gap < dt.timedelta(0):
        raise ValueError("the gap can't be negative")
    cell = F.floor(F.timestamp_diff("MICROSECOND", ntz_literal(EPOCH), F.col(TIME)) / F.lit(max(gap // MICROSECOND, 1)))
    cells = curated.where(F.col(USAGE) > 0).groupBy(METER, cell.alias("cell")).agg(
        F.min(TIME).alias("first"), F.max(TIME).alias("last"), F.count(F.lit(1)).alias("readings"), exact_sum(USAGE).alias(USAGE)
    )
    in_order = Window.partitionBy(METER).orderBy("cell")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > F.lit(gap), F.lit(True))
    numbered = cells.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(in_order))
    return numbered.groupBy(METER, "session").agg(
        F.min("first").alias("first_reading_at"),
        F.max("last").alias("last_reading_at"),
        F.sum("readings").alias("readings"),
        exact_sum(USAGE).alias(USAGE),
    ).drop("session")


def peak_site_load(sessions: DataFrame, registry: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Per site and month: the most meters in use at once, when that first was, and for how long.

    A meter is in use from ``gap`` before a session's first reading until just before its last.
    Use is cut at midnight, so each day of a site is counted apart: the meters running at one
    instant are a running sum over the day's starts and stops, summed up by instant first.
    """
    sites = registry.select(METER, "site_name")
    used = size_checked_join(sessions, sites, [METER], spread_by=["first_reading_at"]).select(
        "site_name", (F.col("first_reading_at") - F.lit(gap)).alias("from"), F.col("last_reading_at").alias("to")
    )
    day = F.explode(F.sequence(F.col("from").cast("date"), (F.col("to") - F.lit(MICROSECOND)).cast("date"))).alias("day")
    used = used.where(F.col("from") < F.col("to")).select("site_name", "from", "to", day)
    midnight, next_midnight = (F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz"))
    turns = F.array(
        F.struct(F.greatest("from", midnight).alias("at"), F.lit(1).alias("turn")),
        F.struct(F.least("to", next_midnight).alias("at"), F.lit(-1).alias("turn")),
    )
    turns = used.select("site_name", "day", F.inline(turns)).groupBy("site_name", "day", "at").agg(F.sum("turn").alias("turn"))
    in_order = Window.partitionBy("site_name", "day").orderBy("at")
    levels = turns.select(
        "site_name",
        "day",
        "at",
        F.sum("turn").over(in_order).alias("meters"),
        F.timestamp_diff("MICROSECOND", F.col("at"), F.lead("at").over(in_order)).alias("lasts"),
    )
    # Of the levels in a month, first the time at each is summed up, then the highest is taken.
    by_level = levels.where("meters > 0").groupBy("site_name", month_start("day").alias("month"), "meters").agg(
        F.min("at").alias("since"), F.sum("lasts").alias("lasts")
    )
    highest = F.max(F.struct("meters", "since", "lasts")).alias("peak")
    return by_level.groupBy("site_name", "month").agg(highest).select(
        "site_name",
        "month",
        F.col("peak.meters").alias("peak_meters"),
        F.col("peak.since").alias("peak_from"),
        (F.col("peak.lasts") / 60_000_000).alias("peak_minutes"),
    )
