"""Fleet-scale distributions: percentiles of charging energy and active-fleet size.

Percentiles use Spark's mergeable quantile sketch (``percentile_approx``): each task
builds a sketch per group and only sketches are shuffled, so a meter with a large
share of the readings costs one sketch, not a sort of its rows. With accuracy ``A``
the returned value's rank is within ``n / A`` of the exact rank; the default keeps
that at a hundredth of the tolerance the views promise (1% of ``n``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.functions.calendar import METER, TIME, USAGE, is_positive, month_start
from meterlens.operators.summaries import daily_meter_usage

# Rank error of the sketches as a fraction of the group size.
RANK_TOLERANCE = 0.01
SKETCH_ACCURACY = 10_000


def usage_percentiles(readings: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per meter: count and approximate 50th, 90th and 99th percentile of charging readings."""
    usage = F.col(USAGE)
    charging = readings.where(is_positive(USAGE) & ~F.isnan(usage))
    q = F.percentile_approx(usage, [0.5, 0.9, 0.99], accuracy)
    return charging.groupBy(METER).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        METER,
        F.col("n").cast("long").alias("n"),
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def active_meters_by_month(readings: DataFrame) -> DataFrame:
    """Per month: the number of distinct meters that charged.

    The count is exact: the (month, meter) pairs are first reduced map-side, and the
    pair set is small (months times fleet size), so counting it costs little.
    """
    charging = readings.where(
        F.col(TIME).isNotNull() & F.col(METER).isNotNull() & is_positive(USAGE)
    )
    month = month_start(TIME).alias("month")
    pairs = charging.select(month, F.col(METER)).distinct()
    return pairs.groupBy("month").agg(F.count(F.lit(1)).cast("double").alias("active_meters"))


def daily_usage_quantiles(readings: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per month: count and approximate median and 90th percentile of charging meter-days."""
    days = daily_meter_usage(readings).where(
        F.col(METER).isNotNull()
        & F.col("charged")
        & F.col(USAGE).isNotNull()
        & ~F.isnan(F.col(USAGE))
    )
    q = F.percentile_approx(USAGE, [0.5, 0.9], accuracy)
    return days.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("meter_days"), q.alias("_q")
    ).select(
        "month",
        F.col("meter_days").cast("long").alias("meter_days"),
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
    )
