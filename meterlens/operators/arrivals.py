"""What totals looked like at earlier times, before late readings had arrived.

A summary has two time axes: the month a reading belongs to and the moment it was loaded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.calendar import METER, TIME, USAGE, charging_day_mask, days_in_mask, exact_sum, month_start
from meterlens.functions.materialize import materialize

# Requests and meters that one task sets against each other.
REQUEST_BLOCK, METER_BLOCK = 5_000, 100
SHOWN = ["charging_events", "usage_kwh"]


def cell_changes(loaded: DataFrame) -> DataFrame:
    """By how much each month and meter of the monthly summary changed with each load.

    ``events`` and ``kwh`` add up, over the loads up to any moment, to that moment's summary
    as the usage cards show it: days are counted once, and a month with a NaN reading counts
    as 0 from then on. ``cells`` is 1 when the month first got a reading of the meter.
    """
    rows = loaded.where(F.col(METER).isNotNull() & F.col(TIME).isNotNull())
    per_load = rows.groupBy(METER, month_start(TIME).alias("month"), "loaded_at").agg(
        charging_day_mask().alias("mask"),
        exact_sum(F.when(~F.isnan(USAGE), F.col(USAGE))).alias("kwh"),
        F.max(F.isnan(USAGE)).alias("nan"),
    )
    by_load = Window.partitionBy(METER, "month").orderBy("loaded_at")
    energy = F.coalesce(F.sum("kwh").over(by_load), F.lit(0.0))
    so_far = per_load.select(
        METER,
        "month",
        "loaded_at",
        days_in_mask(F.bit_or("mask").over(by_load)).alias("events"),
        F.when(F.coalesce(F.max("nan").over(by_load), F.lit(False)), 0.0).otherwise(energy).alias("kwh"),
    )

    def change(column: str) -> Column:
        return (F.col(column) - F.coalesce(F.lag(column).over(by_load), F.lit(0))).alias(column)

    first = F.lag("month").over(by_load).isNull().cast("int").alias("cells")
    return so_far.select(METER, "month", "loaded_at", first, change("events"), change("kwh"))


def _earliest_months(loaded: DataFrame) -> list[tuple]:
    """(load time, earliest month in the data from then on), for each time it moved back.

    Each entry is an earlier month than the one before, so the calendar bounds the list.
    """
    per_month = loaded.where(F.col(TIME).isNotNull()).groupBy(month_start(TIME).alias("month")).agg(F.min("loaded_at").alias("at"))
    steps: list[tuple] = []
    for month, at in sorted(per_month.collect(), key=lambda row: (row.at, row.month)):
        if not steps or month < steps[-1][1]:
            steps.append((at, month))
    return steps


def _looked_up(changes: pa.Table, requests: pa.Table) -> pa.Table:
    """Both answers of a block of requests for a block of meters.

    A meter's changes fill a table of months by load times, summed up along both, in which a
    range of months at a moment is the difference of two entries.
    """
    ids = requests.column("request_id").to_numpy()
    asked = requests.column("requested_at").to_numpy()
    bounds = {c: requests.column(c).to_numpy() for c in ("shown_from", "shown_to", "current_from", "current_to")}
    columns = {c: changes.column(c).to_numpy() for c in ("month_no", "loaded_at", "cells", "events", "kwh")}
    names, which = np.unique(np.array(changes.column(METER).to_pylist(), dtype=object), return_inverse=True)
    found = []
    for i, name in enumerate(names):
        months, loads, cells, events, kwh = (c[which == i] for c in columns.values())
        own_months, month = np.unique(months, return_inverse=True)
        own_loads, load = np.unique(loads, return_inverse=True)
        totals = np.zeros((3, len(own_loads) + 1, len(own_months) + 1))
        # In millionths energies are whole numbers, whose sums are exact in any order.
        for total, values in zip(totals, (cells, events, np.rint(kwh * 1e6))):
            np.add.at(total, (load + 1, month + 1), values)
        totals = totals.cumsum(axis=1).cumsum(axis=2)
        answers = []
        for moment, kind in ((np.searchsorted(own_loads, asked, side="right"), "shown"), (np.full(len(ids), len(own_loads)), "current")):
            first = np.searchsorted(own_months, bounds[f"{kind}_from"])
            last = np.maximum(first, np.searchsorted(own_months, bounds[f"{kind}_to"], side="right"))
            answers.append(totals[:, moment, last] - totals[:, moment, first])
        present = (answers[0][0] > 0) | (answers[1][0] > 0)
        arrays = [pa.array(ids[present]), pa.array([name] * int(present.sum()), pa.string())]
        for lacks, events, micro in ((a[0][present] <= 0, *a[1:, present]) for a in answers):
            arrays += [pa.array(events.astype(np.int64), mask=lacks), pa.array(micro / 1e6, mask=lacks)]
        found.append(pa.Table.from_arrays(arrays, names=["request_id", METER, *[f"{k}_{c}" for k in ("shown", "current") for c in SHOWN]]))
    return pa.concat_tables(found)


def audit_shown_totals(loaded: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request and meter: its usage card as shown at the time, and as it is today.

    The work is that of the output. Readings are first reduced to the changes that each load
    made to a month of a meter; then blocks of meters meet blocks of requests. Months of a
    request are resolved twice, since a missing start means the earliest month in the data.
    """
    steps = _earliest_months(loaded)
    changes = cell_changes(loaded).withColumn("month_no", F.unix_date("month"))
    changes = materialize(changes)
    moves = F.lit([f"{at.isoformat()}|{month.isoformat()}" for at, month in steps]).cast("array<string>")
    known = F.filter(moves, lambda m: F.split_part(m, F.lit("|"), F.lit(1)).cast("timestamp_ntz") <= F.col("requested_at"))
    earliest = {"shown": F.get(known, F.size(known) - 1), "current": F.get(moves, F.size(moves) - 1)}
    end = F.coalesce("end_date", F.col("requested_at").cast("date"))
    resolved = []
    for kind, step in earliest.items():
        start = F.coalesce("start_date", F.split_part(step, F.lit("|"), F.lit(2)).cast("date"))
        everything = F.coalesce(start > end, F.lit(False))
        # Day numbers beyond any date stand for a range without limits.
        resolved += [
            F.when(everything | start.isNull(), -(2**31)).otherwise(F.unix_date(start)).cast("long").alias(f"{kind}_from"),
            F.when(everything, 2**31).otherwise(F.unix_date(end)).cast("long").alias(f"{kind}_to"),
        ]
    request_blocks = requests.count() // REQUEST_BLOCK + 1
    meter_blocks = changes.select(METER).distinct().count() // METER_BLOCK + 1

    def blocks(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asked = requests.select("request_id", "requested_at", *resolved).withColumn("meter_block", blocks(meter_blocks)).withColumn(
        "request_block", F.pmod(F.xxhash64("request_id"), F.lit(request_blocks)).cast("int")
    )
    changed = changes.withColumn("request_block", blocks(request_blocks)).withColumn(
        "meter_block", F.pmod(F.xxhash64(METER), F.lit(meter_blocks)).cast("int")
    )
    keys = ["request_block", "meter_block"]
    schema = f"request_id long, {METER} string, " + ", ".join(f"{k}_charging_events long, {k}_usage_kwh double" for k in ("shown", "current"))

    def both(changes: pa.Table, requests: pa.Table) -> pa.Table:
        if not len(changes) or not len(requests):
            return pa.table({name: pa.array([], kind) for name, kind in kinds})
        return _looked_up(changes, requests)

    kinds = [("request_id", pa.int64()), (METER, pa.string())]
    kinds += [(f"{k}_{c}", t) for k in ("shown", "current") for c, t in zip(SHOWN, (pa.int64(), pa.float64()))]
    return changed.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(both, schema)


def estimate_final_usage(curated: DataFrame) -> DataFrame:
    """At every past month start: each earlier month's energy so far, estimated in full, and in the end.

    Late readings make months grow with age. How much all months seen so far grew from one age
    to the next gives a factor an age, and a month is scaled by those of all ages ahead of it.
    Readings are summed up per month and month of loading first; what follows is as large as
    the calendar squared.
    """
    loads = curated.groupBy(month_start(TIME).alias("month"), month_start("loaded_at").alias("loaded")).agg(exact_sum(USAGE).alias("kwh"))
    loads = materialize(loads)
    first, last = loads.agg(F.min("month"), F.max("loaded")).first()
    step, last = F.expr("interval 1 month"), F.lit(last).cast("date")
    # Every month, also one without readings, at each later month's start.
    months = loads.select(F.lit(first).cast("date").alias("first")).limit(1).select(F.explode(F.sequence("first", last, step)).alias("month"))
    starts = months.where(F.col("month") < last).select("month", F.explode(F.sequence(F.add_months("month", 1), last, step)).alias("as_of"))
    just_loaded = loads.select("month", F.add_months("loaded", 1).alias("as_of"), "kwh")
    by_age = Window.partitionBy("month").orderBy("as_of")
    known = starts.join(just_loaded, ["month", "as_of"], "left").select(
        "as_of",
        "month",
        F.months_between("as_of", "month").cast("int").alias("age"),
        F.count("kwh").over(by_age).alias("loads"),
        F.coalesce(F.sum("kwh").over(by_age), F.lit(0.0)).alias("known_kwh"),
    )
    seen = Window.partitionBy("age").orderBy("as_of")
    younger = F.when(F.col("age") > 1, F.coalesce(F.lag("known_kwh").over(by_age), F.lit(0.0)))
    grown = known.withColumn("younger_kwh", younger)
    before, after = F.sum("younger_kwh").over(seen), F.sum("known_kwh").over(seen)
    grown = grown.withColumn("growth", F.when(before > 0, after / before).otherwise(1.0))
    ahead = Window.partitionBy("as_of").orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, -1)
    estimated = grown.withColumn("estimated_kwh", F.col("known_kwh") * F.coalesce(F.product("growth").over(ahead), F.lit(1.0)))
    final = loads.groupBy("month").agg(F.sum("kwh").alias("final_kwh"))
    return estimated.where("loads > 0").join(final, "month").select("as_of", "month", "known_kwh", "estimated_kwh", "final_kwh")
