"""Views that combine readings with the fleet registry.

``monthly_utilisation`` relates each registered meter's monthly energy to what its
charger could deliver running at rated power for the whole month, and its charging
days to the days in the month. Names match the registry exactly; readings under
unregistered or respelled names are left out (see
:func:`meterlens.operators.quality.unregistered_names` to find them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.functions.calendar import METER, USAGE
from meterlens.functions.joins import size_checked_join
from meterlens.operators.totals import cleaned_monthly


def monthly_utilisation(monthly: DataFrame, registry: DataFrame) -> DataFrame:
    """Per month and registered meter: energy as a share of rated capacity, and
    charging days as a share of the month's days.

    ``utilisation`` is NULL where the rated power is missing or not positive.
    """
    chargers = registry.select(METER, "site_name", "rated_power_kw")
    cells = cleaned_monthly(monthly).select("month", METER, "charging_events", USAGE)
    joined = size_checked_join(cells, chargers, [METER], spread_by=["month"])
    days = F.dayofmonth(F.last_day("month"))
    capacity = F.col("rated_power_kw") * days * 24
    return joined.select(
        "month",
        METER,
        "site_name",
        "rated_power_kw",
        "charging_events",
        USAGE,
        F.when(F.col("rated_power_kw") > 0, F.col(USAGE) / capacity).alias("utilisation"),
        (F.col("charging_events") / days).alias("charging_day_share"),
    )


def site_monthly_summary(monthly: DataFrame, registry: DataFrame) -> DataFrame:
    """Per month and site: registered meters with data, meter-days charged and energy.

    Charging days add up as meter-days, as in the totals table; energy counts NULL
    or NaN as 0. Only exactly registered names are attributed to a site.
    """
    chargers = registry.select(METER, "site_name")
    cells = cleaned_monthly(monthly).select("month", METER, "charging_events", USAGE)
    joined = size_checked_join(cells, chargers, [METER], spread_by=["month"])
    return joined.groupBy("month", "site_name").agg(
        F.count(F.lit(1)).alias("meters"),
        F.sum("charging_events").cast("long").alias("charging_events"),
        F.sum(USAGE).alias(USAGE),
    )


def readings_outside_service(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered meter: readings dated before commissioning or after retirement.

    The service window is compared on the reading's date. Counts are map-side
    aggregated per meter after a size-checked join with the registry.
    """
    from meterlens.functions.calendar import TIME, reading_date

    chargers = registry.select(METER, "commissioned_on", "retired_on")
    rows = readings.where(F.col(TIME).isNotNull() & F.col(METER).isNotNull())
    joined = size_checked_join(rows, chargers, [METER], spread_by=[TIME])
    day = reading_date(TIME)
    before = day < F.col("commissioned_on")
    after = F.col("retired_on").isNotNull() & (day > F.col("retired_on"))
    return joined.groupBy(METER).agg(
        F.sum(F.when(before, 1).otherwise(0)).cast("long").alias("before_commissioning"),
        F.sum(F.when(after, 1).otherwise(0)).cast("long").alias("after_retirement"),
        F.count(F.lit(1)).cast("long").alias("readings"),
    )
