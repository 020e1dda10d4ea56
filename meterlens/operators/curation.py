"""One clean row per reading, under the registered meter it belongs to.

Every stored row ends up in one of two places: it is a copy of a clean reading, or it is
rejected with a reason. So the copies and the rejected rows add up to the stored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.functions.calendar import METER, TIME, USAGE, ntz_literal
from meterlens.functions.joins import size_checked_join
from meterlens.operators.quality import LOADED_COLUMNS, SENTINEL_TIME, matched_names

# More energy than this in one reading is a register that rolled over.
MAX_KWH = 10_000.0
CURATED = [TIME, METER, USAGE, "site_name", "loaded_at", "copies"]


def rejection(registered: Column, max_kwh: float = MAX_KWH) -> Column:
    """Why a stored row is no usable reading, or NULL if it is one. The first reason counts."""
    ts, usage = F.col(TIME), F.col(USAGE)
    return (
        F.when(registered.isNull(), "unregistered_meter")
        .when(ts.isNull(), "missing_time")
        .when(ts == ntz_literal(SENTINEL_TIME), "sentinel_time")
        .when(ts > F.col("loaded_at"), "time_after_load")
        .when(usage.isNull(), "missing_usage")
        .when(F.isnan(usage) | (F.abs(usage) == float("inf")), "usage_not_finite")
        .when(usage > max_kwh, "usage_above_limit")
    )


def judged_rows(readings: DataFrame, registry: DataFrame, max_kwh: float = MAX_KWH) -> DataFrame:
    """Every stored row, unchanged, with ``registered``, ``site_name`` and its ``reason`` for rejection.

    Only the distinct stored names are matched with the registry. The matches are few, so they
    are joined to the rows by a broadcast of checked size.
    """
    names = readings.where(F.col(METER).isNotNull()).select(METER).distinct()
    sites = registry.select(F.col(METER).alias("registered"), "site_name")
    meant = matched_names(names, registry).join(sites, "registered")
    rows = size_checked_join(readings.select(*LOADED_COLUMNS), meant, [METER], spread_by=[TIME, USAGE, "loaded_at"], how="left")
    return rows.select(*LOADED_COLUMNS, "registered", "site_name", rejection(F.col("registered"), max_kwh).alias("reason"))


def curated_readings(judged: DataFrame) -> DataFrame:
    """The usable rows of ``judged_rows``, one per reading with its first load and number of copies.

    Copies are counted before the shuffle, so a batch that was sent again and again costs
    one row per task.
    """
    usable = judged.where(F.col("reason").isNull())
    readings = usable.groupBy(TIME, F.col("registered").alias(METER), USAGE, "site_name").agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("copies")
    )
    return readings.select(*CURATED)


def rejected_rows(judged: DataFrame) -> DataFrame:
    """The other rows, as stored, with their reason."""
    return judged.where(F.col("reason").isNotNull()).select(*LOADED_COLUMNS, "reason")
