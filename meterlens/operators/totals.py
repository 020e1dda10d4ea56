"""Per-meter and per-month totals over a range-filtered monthly summary.

The dashboard totals a pivot of the monthly summary; pivoting drops NULL keys and
turns missing or NaN energy into zero. Every total here therefore starts from the
same *cleaned long form*: rows with a NULL month or meter are dropped and NULL or
NaN energy counts as 0. Charging days add up as meter-days: two meters charging on
one date count twice, and totals are never recounted at a coarser grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.functions.calendar import (
    EVENTS_LABEL,
    METER,
    USAGE,
    USAGE_LABEL,
    exact_sum,
    round_half_even_2,
    zero_if_missing,
)


def cleaned_monthly(monthly: DataFrame) -> DataFrame:
    """Drop NULL months and meters; count NULL or NaN energy as 0."""
    return monthly.where(F.col("month").isNotNull() & F.col(METER).isNotNull()).select(
        "month",
        "year_no",
        "month_no",
        METER,
        F.col("charging_events").cast("long").alias("charging_events"),
        zero_if_missing(USAGE).alias(USAGE),
    )


def meter_totals(monthly: DataFrame) -> DataFrame:
    """Per meter: summed charging days and energy, energy rounded half-even to 2 places.

    The energy total is summed exactly (see ``exact_sum``) before rounding, so a total
    that lies on a half cent rounds the same way however the rows were partitioned.
    """
    return (
        cleaned_monthly(monthly)
        .groupBy(METER)
        .agg(
            F.sum("charging_events").cast("long").alias("charging_events"),
            round_half_even_2(exact_sum(USAGE)).alias(USAGE),
        )
    )


def meter_kpis(monthly: DataFrame) -> DataFrame:
    """The usage cards as rows: one labelled value and its display text per meter and measure."""
    totals = meter_totals(monthly)
    events = totals.select(
        METER,
        F.lit(EVENTS_LABEL).alias("metric"),
        F.col("charging_events").cast("double").alias("value"),
        F.col("charging_events").cast("string").alias("display_value"),
    )
    # Adding 0.0 turns a rounded -0.0 into 0.0, so it is not shown with a sign.
    usage = F.col(USAGE) + F.lit(0.0)
    energy = totals.select(
        METER,
        F.lit(USAGE_LABEL).alias("metric"),
        usage.alias("value"),
        F.format_string("%.2f", usage).alias("display_value"),
    )
    return events.unionByName(energy)


def summary_total_columns(monthly: DataFrame) -> DataFrame:
    """Per month: both measures summed across meters (meter-days; unrounded energy)."""
    return (
        cleaned_monthly(monthly)
        .groupBy("year_no", "month_no")
        .agg(
            F.sum("charging_events").cast("long").alias("total_charging_events"),
            F.sum(USAGE).alias(USAGE),
        )
    )


def distinct_meters(monthly: DataFrame) -> DataFrame:
    """The meters present in a (range-filtered) monthly summary, sorted by name."""
    return (
        monthly.where(F.col("month").isNotNull() & F.col(METER).isNotNull())
        .select(METER)
        .distinct()
        .orderBy(METER)
    )
