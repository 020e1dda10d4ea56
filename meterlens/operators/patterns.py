"""Patterns of single meters: months at which use changed for good, and meters used alike."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.calendar import METER, TIME, USAGE, exact_sum, month_start
from meterlens.functions.materialize import materialize
from meterlens.operators.service import service_spans, whole_months

HOURS = 24
# Meters whose curves one task compares with as many others.
METER_BLOCK = 1_000


def best_periods(series: np.ndarray, min_months: int, strictness: float) -> list[int]:
    """First places of the periods that the series falls into at the least cost.

    The best way to divide the months up to some point is the best way to divide those
    before its last period, so each point needs only the ways of the points before it.
    Costs that differ by rounding alone are equal; then fewer periods win, then earlier cuts.
    """
    size = len(series)
    if size < 2 * min_months:
        return [0]
    penalty = strictness * math.log(size) * float(np.mean(np.diff(series) ** 2)) / 2
    centred = series - series.mean()
    sums, squares = (np.append(0.0, np.cumsum(x)) for x in (centred, centred**2))
    rounding = 1e-9 * float(squares[-1]) + 1e-12
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * size
    for end in range(min_months, size + 1):
        for start in range(end - min_months + 1):
            if best[start] is None:
                continue
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            cost, cuts = best[start][0] + spread + penalty, [*best[start][1], start]
            if best[end] is not None:
                gain = best[end][0] - cost
                if gain < -rounding or (gain <= rounding and (len(cuts), cuts) >= (len(best[end][1]), best[end][1])):
                    continue
            best[end] = cost, cuts
    return best[size][1]


def usage_change_points(daily: DataFrame, registry: DataFrame, min_months: int = 3, strictness: float = 3.0) -> DataFrame:
    """Periods of at least ``min_months`` months over which a meter's monthly energy kept its level.

    ``daily`` is the energy per meter and day. Months count if they lie wholly in the meter's
    service and in the observed span; without readings they count as 0. A meter's series is as
    long as the calendar, however many readings it has.
    """
    spans = service_spans(daily, registry)
    months = spans.select(METER, F.explode(whole_months(F.col("from_day"), F.col("to_day"))).alias("month"))
    monthly = daily.groupBy(METER, month_start("day").alias("month")).agg(exact_sum("kwh").alias("kwh"))
    series = months.join(monthly, [METER, "month"], "left").select(METER, "month", F.coalesce("kwh", F.lit(0.0)).alias("kwh"))

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month", ignore_index=True)
        starts = best_periods(rows["kwh"].to_numpy(), min_months, strictness)
        ends = [*starts[1:], len(rows)]
        means = [rows["kwh"][a:b].mean() for a, b in zip(starts, ends)]
        return pd.DataFrame(
            {
                METER: rows[METER][0],
                "from_month": rows["month"][starts].to_numpy(),
                "to_month": rows["month"][[end - 1 for end in ends]].to_numpy(),
                "mean_kwh": means,
                "change_kwh": [None, *np.diff(means)],
            }
        )

    return series.groupBy(METER).applyInPandas(periods, f"{METER} string, from_month date, to_month date, mean_kwh double, change_kwh double")


def daily_curves(curated: DataFrame) -> DataFrame:
    """Each meter's share of energy per hour of the day, over its positive readings."""
    hourly = curated.where(F.col(USAGE) > 0).groupBy(METER, F.hour(TIME).alias("hour")).agg(exact_sum(USAGE).alias("kwh"))
    by_hour = hourly.groupBy(METER).agg(exact_sum("kwh").alias("total"), F.map_from_entries(F.collect_list(F.struct("hour", "kwh"))).alias("hours"))
    share = F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)), lambda h: F.coalesce(F.element_at("hours", h), F.lit(0.0)) / F.col("total"))
    return by_hour.select(METER, share.alias("curve"))


def similar_meters(curated: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` meters whose daily curves are nearest to each meter's, and how far they are.

    Distances are Euclidean and rounded to 6 decimals; equal ones go by name. Blocks of
    meters are compared with each other, and of every block only a meter's ``k`` nearest leave
    the task.
    """
    curves = materialize(daily_curves(curated))
    blocks = curves.count() // METER_BLOCK + 1
    block, every = F.pmod(F.xxhash64(METER), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = curves.withColumn("own", block).withColumn("other", every)
    others = curves.withColumn("other", block).withColumn("own", every)

    def nearest(asked: pa.Table, offered: pa.Table) -> pa.Table:
        rows = []
        if len(asked) and len(offered):
            names = np.array(offered.column(METER).to_pylist(), dtype=object)
            by_name = np.argsort(names, kind="stable")
            names, points = names[by_name], np.array(offered.column("curve").to_pylist())[by_name]
            for name, curve in zip(asked.column(METER).to_pylist(), asked.column("curve").to_pylist()):
                distances = np.sqrt(((points - np.array(curve)) ** 2).sum(axis=1)).round(6)
                order = [i for i in np.argsort(distances, kind="stable")[: k + 1] if names[i] != name][:k]
                rows += [(name, names[i], float(distances[i])) for i in order]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64()))], names=[METER, "similar_meter", "distance"])

    near = own.groupBy("own", "other").cogroup(others.groupBy("own", "other"))
    near = near.applyInArrow(nearest, f"{METER} string, similar_meter string, distance double")
    rank = F.row_number().over(Window.partitionBy(METER).orderBy("distance", "similar_meter")).cast("long")
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select(METER, "rank", "similar_meter", "distance")
