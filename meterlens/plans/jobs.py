"""Batch jobs that publish tables: summaries, validated and deduplicated readings,
loaded gateway exports and the downloadable totals CSV.

Every job checks its input schema before computing anything, so a wrong table
fails without writing, and publishes through :mod:`meterlens.plans.storage`, so
readers see either the previous or the new version, never a partial one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.functions.calendar import METER, USAGE, ntz_literal
from meterlens.functions.joins import size_checked_join
from meterlens.operators import curation, quality, summaries
from meterlens.operators.pivot import MonthByMeterTable
from meterlens.plans import storage
from meterlens.sources import exports as export_lines
from meterlens.sources.readings import check_schema, read_loaded_readings, read_readings


def build_monthly_summary(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> str:
    """Read readings, check the schema, publish the monthly summary; return the version."""
    readings = read_readings(spark, source, fmt)
    return storage.publish(summaries.monthly_summary(readings), target)


def build_weekday_usage(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> str:
    """Read readings, check the schema, publish positive usage per year, weekday and meter."""
    readings = read_readings(spark, source, fmt)
    return storage.publish(summaries.weekday_order(readings), target)


def read_monthly_summary(spark: SparkSession, target: str) -> DataFrame:
    return summaries.order_monthly(storage.read_latest(spark, target))


def read_weekday_usage(spark: SparkSession, target: str) -> DataFrame:
    return summaries.order_weekday(storage.read_latest(spark, target))


@dataclass(frozen=True)
class ValidationResult:
    version: str
    validated: DataFrame
    quarantined: DataFrame
    counts: DataFrame


def validate_readings(spark: SparkSession, source: str, target: str) -> ValidationResult:
    """Tag every stored reading with its first problem and publish both halves.

    The rows are written once, in a folder per issue, so both halves are read as whole
    folders of ``readings``; ``counts`` has the number of rows per issue.
    """
    tagged = quality.tag_issues(read_loaded_readings(spark, source))
    version = storage.new_version(target)
    tagged.write.partitionBy("issue").parquet(f"{version}/readings")
    # An empty input writes no partition folders, so the schema is given, not inferred.
    stored = spark.read.schema(tagged.schema).parquet(f"{version}/readings")
    quality.issue_counts(stored).write.parquet(f"{version}/counts")
    storage.commit(spark, version)
    return ValidationResult(
        version,
        stored.where(F.col("issue").isNull()).select(*quality.LOADED_COLUMNS),
        stored.where(F.col("issue").isNotNull()).select(*quality.LOADED_COLUMNS, "issue"),
        spark.read.parquet(f"{version}/counts"),
    )


def dedupe_readings(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish one row per distinct reading with its first load and copy count."""
    version = storage.publish(quality.dedupe(read_loaded_readings(spark, source)), target)
    return spark.read.parquet(f"{version}/data")


@dataclass(frozen=True)
class CurationResult:
    version: str
    readings: DataFrame
    quarantined: DataFrame


def curate_readings(
    spark: SparkSession, source: str, registry: DataFrame, target: str, max_kwh: float = curation.MAX_KWH
) -> CurationResult:
    """Publish the clean readings, and every rejected row with its reason, as one new version.

    Readers see the previous version of both tables until both new ones are complete.
    """
    judged = curation.judged_rows(read_loaded_readings(spark, source), registry, max_kwh)
    version = storage.new_version(target)
    curation.curated_readings(judged).write.parquet(f"{version}/data")
    curation.rejected_rows(judged).write.parquet(f"{version}/quarantine")
    storage.commit(spark, version)
    return CurationResult(version, storage.read_latest(spark, target), storage.read_latest(spark, target, "quarantine"))


# Gateway exports -------------------------------------------------------------------


def loaded_export_files(spark: SparkSession, readings_root: str) -> DataFrame:
    """Export files already appended to the readings table by committed loads."""
    versions = storage.numbered_versions(spark, readings_root)
    if not versions:
        return spark.createDataFrame([], "export_file string")
    return spark.read.parquet(*[f"{v}/files" for v in versions]).select("export_file").distinct()


def load_reading_exports(
    spark: SparkSession,
    lines: DataFrame,
    readings_root: str,
    loaded_at: dt.datetime | None = None,
    before_commit: Callable[[str], None] | None = None,
) -> str:
    """Parse export lines, quarantine failures and append accepted readings.

    Lines of files already loaded by a committed run are skipped, so a rerun or a
    re-delivered file appends nothing twice. One run's accepted readings
    (``readings``), rejected lines with their reason (``quarantine``) and the list of
    files it loaded (``files``) are committed together as one version. Of two runs that
    overlap, the later one starts again and skips what the first has loaded.
    ``before_commit`` is called with the written, not yet committed version folder.
    """
    number = len(storage.numbered_versions(spark, readings_root)) + 1
    lines = check_schema(lines, export_lines.EXPORT_LINE_SCHEMA)
    loaded = loaded_export_files(spark, readings_root)
    # One export file may hold a large share of the lines: the file list is counted
    # and broadcast when small, else salted, so no task receives a whole file.
    fresh = size_checked_join(
        lines, loaded, ["export_file"], spread_by=["export_file", "line_no"], how="left_anti"
    )
    parsed = export_lines.parse_lines(export_lines.unique_lines(fresh))
    version = storage.new_version(readings_root)
    landed = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # Unique however close together loads run.
    batch = uuid.uuid4().int >> 65
    parsed.write.parquet(f"{version}/parsed")
    stored = spark.read.parquet(f"{version}/parsed")
    export_lines.accepted(stored).select(
        *export_lines.ACCEPTED_COLUMNS,
        ntz_literal(landed).alias("loaded_at"),
        F.lit(batch).cast("long").alias("batch_id"),
    ).write.parquet(f"{version}/readings")
    export_lines.rejected(stored).write.parquet(f"{version}/quarantine")
    fresh.select("export_file").distinct().write.parquet(f"{version}/files")
    if before_commit is not None:
        before_commit(version)
    if not storage.commit_numbered(spark, readings_root, number, version):
        return load_reading_exports(spark, lines, readings_root, loaded_at, before_commit)
    return version


def appended_readings(spark: SparkSession, readings_root: str, part: str = "readings") -> DataFrame:
    """All readings (or, with ``part="quarantine"``, rejected lines) of committed loads."""
    versions = storage.numbered_versions(spark, readings_root)
    return spark.read.parquet(*[f"{v}/{part}" for v in versions])


# Totals CSV ----------------------------------------------------------------------------


def _csv_field(c) -> F.Column:
    """A CSV field: quoted, with quotes doubled, when it holds a comma, quote or line break."""
    text = c.cast("string")
    return F.when(
        text.rlike('[",\r\n]'), F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    ).otherwise(text)


def totals_csv_lines(table: MonthByMeterTable) -> DataFrame:
    """``row_no, line`` for the wide totals table: header (row 0), months, total row.

    Each wide line is assembled from that row's cells sorted by column position; a
    line holds one row's cells, so its size is bounded by the fleet's width.
    """
    cells = table.with_totals()
    pair = F.concat_ws(",", F.col("charging_events").cast("string"), F.col(USAGE).cast("string"))
    lines = cells.groupBy("row_no", "year_no", "month_no").agg(
        F.array_sort(F.collect_list(F.struct("meter_pos", pair.alias("text")))).alias("cells")
    ).select(
        "row_no",
        F.concat_ws(
            ",", _csv_field(F.col("year_no")), _csv_field(F.col("month_no")),
            F.concat_ws(",", F.transform("cells", lambda c: c["text"])),
        ).alias("line"),
    )
    names = table.meters.select(
        "meter_pos",
        F.concat_ws(
            ",",
            _csv_field(F.concat(F.col(METER), F.lit(":charging_events"))),
            _csv_field(F.concat(F.col(METER), F.lit(":total_usage_kwh"))),
        ).alias("text"),
    )
    header = names.agg(
        F.array_sort(F.collect_list(F.struct("meter_pos", "text"))).alias("cells")
    ).select(
        F.lit(0).cast("long").alias("row_no"),
        F.concat_ws(
            ",",
            F.lit("year_no,month_no"),
            F.when(F.size("cells") > 0, F.array_join(F.transform("cells", lambda c: c["text"]), ",")),
            F.lit("Total:Charging Events,Total:Total Usage (kWh)"),
        ).alias("line"),
    )
    return header.unionByName(lines)


def export_summary_csv(table: MonthByMeterTable, path: str) -> str:
    """Write the wide totals table as one CSV file (header first, total line last).

    Returns the path of the written CSV part file inside ``path``.
    """
    lines = totals_csv_lines(table).repartition(1).sortWithinPartitions("row_no").select("line")
    lines.write.mode("errorifexists").text(path)
    spark = table.cells.sparkSession
    p, fs = storage._fs(spark, path)
    parts = [str(s.getPath().toString()) for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")]
    return parts[0] if parts else ""
