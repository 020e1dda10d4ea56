"""Structured Streaming versions of the summaries and loaders.

Readings are read as a stream of Parquet files appended to a folder, one or more
files per load batch. Aggregations keep their state in the query's checkpoint and
run in update mode, publishing changed groups through an exactly-once changelog
(:mod:`meterlens.streaming.changelog`). There is no watermark: a row is never
dropped for arriving late, however old its month, because the summaries must equal
their batch versions over the whole table. State size is bounded by the number of
groups (months x meters, days x meters), not by the number of readings.

Each ``start_*`` function returns the running ``StreamingQuery``; each ``read_*``
function returns the published table as it stands.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlens.functions.calendar import (
    METER,
    TIME,
    USAGE,
    charging_day_mask,
    days_in_mask,
    month_start,
    ntz_literal,
    zero_if_missing,
)
from meterlens.operators import quality, summaries
from meterlens.sources import exports as export_lines
from meterlens.sources.readings import LOADED_READING_SCHEMA
from meterlens.streaming.changelog import ChangelogSink, latest_rows, read_changes

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# State lives on the executors' disks, so their memory does not grow with the number of groups.
# Counting its rows would cost a second look-up for each update.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def readings_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stored readings (all five columns) as a stream of appended Parquet files."""
    reader = spark.readStream.schema(LOADED_READING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def export_lines_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Gateway export lines, all text, as a stream of appended Parquet files."""
    reader = spark.readStream.schema(export_lines.EXPORT_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _query_name(name: str) -> str:
    """A query name unique among the session's active streams."""
    return f"{name}-{uuid.uuid4().hex[:8]}"


def _start(
    df: DataFrame, sink: ChangelogSink, checkpoint: str, name: str, available_now: bool, mode: str = "update"
) -> StreamingQuery:
    """Start a stream that keeps state on disk, in one partition for each core.

    Every micro-batch opens and commits files for each partition of the state, however few
    rows it has. A new checkpoint keeps the number and the kind of store it starts with; an
    older one keeps its own.
    """
    spark = df.sparkSession
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(sink).queryName(_query_name(name))
    if available_now:
        writer = writer.trigger(availableNow=True)
    partitions = min(int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism)
    settings = STATE_STORE | {SHUFFLE_PARTITIONS: str(partitions)}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        # The stream takes a copy of the session's settings as it starts.
        return writer.start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Monthly summary -----------------------------------------------------------------


def start_monthly_summary(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Maintain mergeable monthly state (day mask, energy) per month and meter."""
    return _start(summaries.monthly_state(stream), ChangelogSink(output), checkpoint, "monthly_summary", available_now)


def read_monthly_summary(spark: SparkSession, output: str) -> DataFrame:
    changes = read_changes(spark, output)
    if changes is None:
        return spark.createDataFrame([], "month date, year_no bigint, month_no bigint, meter_name string, charging_events bigint, total_usage_kwh double")
    return summaries.order_monthly(summaries.monthly_from_state(latest_rows(changes, ["month", METER])))


# Weekday profile -----------------------------------------------------------------


def start_weekday_usage(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    return _start(summaries.weekday_state(stream), ChangelogSink(output), checkpoint, "weekday_usage", available_now)


def read_weekday_usage(spark: SparkSession, output: str) -> DataFrame:
    changes = read_changes(spark, output)
    if changes is None:
        return spark.createDataFrame([], "year string, day_name string, meter_name string, total_usage_kwh double, day_no bigint")
    return summaries.weekday_from_state(latest_rows(changes, ["year_num", "day_no", METER]))


# Running meter totals ------------------------------------------------------------


def start_meter_totals(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Running per-month state per meter; totals are summed over months on read.

    Charging days need distinct days per meter over all history; keeping a day mask
    per (month, meter) makes that exact with bounded state, since a meter's days are
    the sum of its months' days.
    """
    rows = stream.where(F.col(TIME).isNotNull() & F.col(METER).isNotNull())
    state = rows.groupBy(month_start(TIME).alias("month"), F.col(METER)).agg(
        charging_day_mask(TIME, USAGE).alias("day_mask"),
        F.sum(zero_if_missing(USAGE)).alias(USAGE),
    )
    return _start(state, ChangelogSink(output), checkpoint, "meter_totals", available_now)


def read_meter_totals(spark: SparkSession, output: str) -> DataFrame:
    changes = read_changes(spark, output)
    if changes is None:
        return spark.createDataFrame([], "meter_name string, charging_events bigint, total_usage_kwh double")
    monthly = latest_rows(changes, ["month", METER])
    return monthly.groupBy(METER).agg(
        F.sum(days_in_mask("day_mask")).cast("long").alias("charging_events"),
        F.sum(USAGE).alias(USAGE),
    )


# Daily meter usage ---------------------------------------------------------------


def start_daily_meter_usage(
    stream: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    return _start(summaries.daily_meter_usage(stream), ChangelogSink(output), checkpoint, "daily_meter_usage", available_now)


def read_daily_meter_usage(spark: SparkSession, output: str) -> DataFrame:
    changes = read_changes(spark, output)
    if changes is None:
        return spark.createDataFrame([], "day date, meter_name string, readings bigint, total_usage_kwh double, charged boolean")
    latest = latest_rows(changes, ["day", METER])
    return latest.select("day", METER, F.col("readings").cast("long").alias("readings"), USAGE, "charged")


# Late-reading log ----------------------------------------------------------------


def start_late_reading_log(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    lag: dt.timedelta = dt.timedelta(hours=24),
    available_now: bool = False,
) -> StreamingQuery:
    """Append each row landing more than ``lag`` after it ended to a Parquet log.

    The file sink records committed files in its own log, so each row is appended
    once, also across restarts.
    """
    log = quality.late_reading_log(stream, lag)
    writer = log.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append").queryName(_query_name("late_reading_log"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(output)


def read_late_reading_log(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)


# Gateway exports -----------------------------------------------------------------


def start_load_exports(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Parse arriving export lines once per (file, line): accepted and quarantined parts.

    Accepted lines are stored as readings with their landing time and load batch, beside
    a record of the files they came from.

    The de-duplication state lives in the checkpoint, so a re-delivered file or a
    restart after a stop loads nothing twice. Every (file, line) key is kept for good,
    so old files count whenever they arrive.
    """
    parsed = export_lines.parse_lines(lines.dropDuplicates(["export_file", "line_no"]))

    def landed(batch: DataFrame) -> DataFrame:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        number = F.lit(uuid.uuid4().int >> 65).cast("long")
        return export_lines.accepted(batch).withColumns({"loaded_at": ntz_literal(now), "batch_id": number})

    def files(batch: DataFrame) -> DataFrame:
        return batch.select("export_file").distinct()

    sink = ChangelogSink(output, {"readings": landed, "quarantine": export_lines.rejected, "files": files})
    return _start(parsed, sink, checkpoint, "load_exports", available_now, mode="append")


def read_loaded_exports(spark: SparkSession, output: str, part: str = "readings") -> DataFrame:
    changes = read_changes(spark, output, part)
    if changes is None:
        return spark.createDataFrame([], "export_file string, line_no bigint, end_date_time timestamp_ntz, meter_name string, total_usage_kwh double")
    return changes.drop("_epoch")
