"""Data-quality views over the stored readings.

Readings arrive in load batches. Some batches repeat rows or are re-sent, some rows
arrive long after they ended, and some carry missing or sentinel values or meter
names that are respellings of registered ones. These operators tag, count, remove
or explain such rows so that the summaries can be trusted.

"Same reading" means equal end time, meter name and usage, with NULL equal to NULL
and NaN equal to NaN; Spark's grouping already treats keys that way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlens.functions import pandas_steps
from meterlens.functions.calendar import METER, TIME, USAGE, month_start, ntz_literal

LOADED_COLUMNS = [TIME, METER, USAGE, "loaded_at", "batch_id"]

# The value some meters write when their clock was never set.
SENTINEL_TIME = dt.datetime(1970, 1, 1, 0, 0, 0)

# Reading problems in the order they are reported; a reading gets the first that applies.
ISSUES = [
    "missing_time",
    "missing_meter",
    "missing_usage",
    "nan_usage",
    "time_after_load",
    "sentinel_time",
]


def issue_of(ts: Column, meter: Column, usage: Column, loaded_at: Column) -> Column:
    """The first problem of a reading, or NULL when it has none."""
    return (
        F.when(ts.isNull(), "missing_time")
        .when(meter.isNull() | (F.length(F.regexp_replace(meter, r"^\s+|\s+$", "")) == 0), "missing_meter")
        .when(usage.isNull(), "missing_usage")
        .when(F.isnan(usage), "nan_usage")
        .when(ts > loaded_at, "time_after_load")
        .when(ts == ntz_literal(SENTINEL_TIME), "sentinel_time")
    )


def tag_issues(readings: DataFrame) -> DataFrame:
    """Every stored row, unchanged, plus ``issue``."""
    return readings.select(
        *LOADED_COLUMNS,
        issue_of(F.col(TIME), F.col(METER), F.col(USAGE), F.col("loaded_at")).alias("issue"),
    )


def issue_counts(tagged: DataFrame) -> DataFrame:
    """Number of rows per issue (NULL issue = valid rows)."""
    return tagged.groupBy("issue").agg(F.count(F.lit(1)).alias("rows"))


def lag_exceeds(ts: Column, loaded_at: Column, lag: dt.timedelta) -> Column:
    """Whether a row landed more than ``lag`` after its end time."""
    return ts.isNotNull() & ((loaded_at - ts) > F.lit(lag))


def lag_seconds(ts: Column, loaded_at: Column) -> Column:
    """Whole seconds from end time to landing (truncated; lags here are positive)."""
    return F.timestamp_diff("SECOND", ts, loaded_at).cast("long")


def quality_report(readings: DataFrame, lag: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Per stored meter name: counts of the problems that affect the summaries.

    Repeats are counted exactly with a two-level aggregation: first per distinct
    (meter, end time, usage) reading, then per meter. Both levels aggregate map-side,
    and the first level's key includes the end time, so a meter holding a large share
    of the rows is spread over many tasks.
    """
    ts, usage = F.col(TIME), F.col(USAGE)
    per_reading = readings.groupBy(METER, TIME, USAGE).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(lag_exceeds(ts, F.col("loaded_at"), lag), 1).otherwise(0)).alias("late"),
    )
    n = F.col("n")
    return per_reading.groupBy(METER).agg(
        F.sum(n).cast("long").alias("rows"),
        F.sum(F.when(ts.isNull(), n).otherwise(0)).cast("long").alias("null_time"),
        F.sum(F.when(usage.isNull(), n).otherwise(0)).cast("long").alias("null_usage"),
        F.sum(F.when(F.isnan(usage), n).otherwise(0)).cast("long").alias("nan_usage"),
        F.sum(F.when(usage < 0, n).otherwise(0)).cast("long").alias("negative_usage"),
        F.sum(F.when(usage == 0, n).otherwise(0)).cast("long").alias("zero_usage"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.sum("late").cast("long").alias("late_rows"),
    )


def dedupe(readings: DataFrame) -> DataFrame:
    """One row per distinct reading, keeping the earliest load and counting copies.

    ``batch_id`` is that of a copy with the earliest ``loaded_at``, the smallest if
    several copies share it. One shuffle on the reading itself.
    """
    first = F.min(F.struct(F.col("loaded_at").alias("l"), F.col("batch_id").alias("b")))
    return readings.groupBy(TIME, METER, USAGE).agg(
        first.alias("_first"), F.count(F.lit(1)).alias("copies")
    ).select(
        TIME,
        METER,
        USAGE,
        F.col("_first.l").alias("loaded_at"),
        F.col("_first.b").alias("batch_id"),
        F.col("copies").cast("long").alias("copies"),
    )


def late_readings_by_month(readings: DataFrame, lag: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Per month and meter: rows that landed more than ``lag`` after they ended."""
    ts, loaded = F.col(TIME), F.col("loaded_at")
    late = readings.where(lag_exceeds(ts, loaded, lag))
    return late.groupBy(month_start(TIME).alias("month"), F.col(METER)).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.sum(USAGE).alias("late_usage_kwh"),
        F.max(F.timestamp_diff("DAY", ts, loaded)).cast("long").alias("max_lag_days"),
    )


def late_reading_log(readings: DataFrame, lag: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Each late row unchanged, with its month and lag in whole seconds."""
    ts, loaded = F.col(TIME), F.col("loaded_at")
    return readings.where(lag_exceeds(ts, loaded, lag)).select(
        *LOADED_COLUMNS,
        month_start(TIME).alias("month"),
        lag_seconds(ts, loaded).alias("lag_seconds"),
    )


def batch_affected_months(readings: DataFrame) -> DataFrame:
    """Per load batch: the months its rows fall in, with row counts."""
    return readings.groupBy("batch_id", month_start(TIME).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("loaded_at")
    )


# Matching key of a meter name: trimmed, NFC-normalised and fully case-folded.
name_key = F.pandas_udf(pandas_steps.name_keys, T.StringType())


def _name_matches(names: DataFrame, registry: DataFrame) -> DataFrame:
    """``names`` with the one registered meter whose matching key is equal, or NULL.

    A key shared by two registered names matches neither.
    """
    keys = (
        registry.select(METER).distinct().withColumn("_key", name_key(F.col(METER)))
        .groupBy("_key")
        .agg(F.min(METER).alias("_match"), F.count(F.lit(1)).alias("_n"))
    )
    joined = names.withColumn("_key", name_key(F.col(METER))).join(keys, "_key", "left")
    return joined.withColumn("matched_meter", F.when(F.col("_n") == 1, F.col("_match"))).drop("_key", "_match", "_n")


def matched_names(names: DataFrame, registry: DataFrame) -> DataFrame:
    """Each distinct stored name with the ``registered`` meter it means, NULL if none.

    A registered name means itself, a respelling the one meter it matches.
    """
    exact = registry.select(METER).distinct().withColumn("_exact", F.col(METER))
    matched = _name_matches(names, registry).join(exact, METER, "left")
    return matched.select(METER, F.coalesce("_exact", "matched_meter").alias("registered"))


def registered_names(names: DataFrame, registry: DataFrame) -> DataFrame:
    """The same, but a name that matches no registered one stands for itself."""
    return matched_names(names, registry).select(METER, F.coalesce("registered", METER).alias("registered"))


def unregistered_names(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Stored meter names that are not exactly registered, with the meter they probably mean.

    Counting is a map-side aggregation per name; only the distinct unregistered names
    (a short list) pass through the Python matching key.
    """
    counts = readings.where(F.col(METER).isNotNull()).groupBy(METER).agg(
        F.count(F.lit(1)).alias("rows")
    )
    registered = registry.select(METER).distinct()
    unknown = counts.join(registered, METER, "left_anti")
    return _name_matches(unknown, registry).select(METER, F.col("rows").cast("long").alias("rows"), "matched_meter")
