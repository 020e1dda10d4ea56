"""Runnable queries: each takes a Spark session and a data folder and returns a DataFrame.

These are the dashboard's questions answered over whole tables, one function per
question. Functions that need a dashboard view (date range, "now", a dragged
interval, legend picks, a pointer date) use the view below unless given one.
Nothing is collected except the few scalars a pivot needs (its column count).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.functions.calendar import add_months
from meterlens.operators import approx, arrivals, curation, patterns, pivot, quality, ranges, service, sessions, summaries, totals
from meterlens.sources import exports, tables

# The dashboard view the parameterised queries answer: a range whose ends fall
# mid-month (so the month-start rule matters), a "now" inside it, a dragged interval
# given end first, legend picks with a repeat and a case variant, and a pointer date.
RANGE_START = dt.date(2021, 3, 15)
RANGE_END = dt.date(2023, 6, 10)
AS_OF = dt.datetime(2023, 5, 20, 12, 30, 0)
ZOOM_FROM = dt.date(2022, 9, 30)
ZOOM_TO = dt.date(2022, 2, 1)
CHOSEN_METERS = ["DEPOT-NORTH-01", "HARBOUR-SOUTH-02", "DEPOT-NORTH-01", "total"]
PROBE_DATE = dt.date(2022, 7, 16)


def _monthly_in_range(spark, data_dir, start, end) -> DataFrame:
    return ranges.monthly_summary_for_range(tables.readings(spark, data_dir), start, end, ordered=False)


def _weekday_in_range(spark, data_dir, start, end) -> DataFrame:
    return ranges.weekday_order_for_range(tables.readings(spark, data_dir), start, end, ordered=False)


# Readings and the two summaries -------------------------------------------------


def scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reading columns of every stored row, schema-checked."""
    return tables.readings(spark, data_dir)


def filter_positive_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with usage above zero (NaN kept), as often as stored."""
    return summaries.positive_readings(tables.readings(spark, data_dir))


def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_usage(tables.readings(spark, data_dir))


def monthly_charging_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_charging_days(tables.readings(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship summary: charging days and energy per month and meter."""
    return summaries.monthly_summary(tables.readings(spark, data_dir))


def weekday_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.weekday_usage(tables.readings(spark, data_dir))


def weekday_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.weekday_order(tables.readings(spark, data_dir))


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.calendar_columns(tables.readings(spark, data_dir))


def daily_meter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.daily_meter_usage(tables.readings(spark, data_dir))


# Date ranges ---------------------------------------------------------------------


def filter_month_range(
    spark: SparkSession, data_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    return ranges.monthly_summary_for_range(tables.readings(spark, data_dir), start, end)


def filter_year_range(
    spark: SparkSession, data_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    return ranges.weekday_order_for_range(tables.readings(spark, data_dir), start, end)


def filter_inverted_range(
    spark: SparkSession, data_dir: str, start: dt.date = RANGE_END, end: dt.date = RANGE_START
) -> DataFrame:
    """Rows each range filter keeps; the default view here is the inverted range."""
    readings = tables.readings(spark, data_dir)
    return ranges.range_report(
        summaries.monthly_summary(readings, ordered=False),
        summaries.weekday_order(readings, ordered=False),
        start,
        end,
    )


def filter_default_range(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    return ranges.monthly_summary_for_default_range(tables.readings(spark, data_dir), as_of)


def has_data(
    spark: SparkSession, data_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    return ranges.sections_with_data(tables.readings(spark, data_dir), start, end)


# Totals and the month-by-meter table ----------------------------------------------


def distinct_meters(
    spark: SparkSession, data_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    return totals.distinct_meters(_monthly_in_range(spark, data_dir, start, end))


def meter_totals(
    spark: SparkSession, data_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    return totals.meter_totals(_monthly_in_range(spark, data_dir, start, end))


def meter_kpis(
    spark: SparkSession, data_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    return totals.meter_kpis(_monthly_in_range(spark, data_dir, start, end))


def summary_total_columns(
    spark: SparkSession, data_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    return totals.summary_total_columns(_monthly_in_range(spark, data_dir, start, end))


def _table(spark, data_dir, start, end) -> pivot.MonthByMeterTable:
    return pivot.MonthByMeterTable(_monthly_in_range(spark, data_dir, start, end))


def pivot_monthly_summary(
    spark: SparkSession, data_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    return _table(spark, data_dir, start, end).cells_with_gaps().select(*pivot.CELL_COLUMNS)


def pivot_zero_fill(
    spark: SparkSession, data_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    return _table(spark, data_dir, start, end).zero_filled().select(*pivot.CELL_COLUMNS)


def pivot_meter_major(
    spark: SparkSession, data_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    return (
        _table(spark, data_dir, start, end)
        .zero_filled()
        .orderBy("row_no", "meter_pos")
        .select(*pivot.CELL_COLUMNS)
    )


def summary_total_row(
    spark: SparkSession, data_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    return _table(spark, data_dir, start, end).total_row().drop("row_no")


def append_total_row(
    spark: SparkSession, data_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    return _table(spark, data_dir, start, end).with_total_row().select(*pivot.TEXT_ROW_COLUMNS)


def attach_row_totals(
    spark: SparkSession, data_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    return _table(spark, data_dir, start, end).with_row_totals()


def summary_with_totals(
    spark: SparkSession, data_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    return _table(spark, data_dir, start, end).with_totals()


def summary_totals_long(
    spark: SparkSession, data_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    return pivot.totals_long(_monthly_in_range(spark, data_dir, start, end))


def pivot_registered_meters(
    spark: SparkSession, data_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    table = pivot.MonthByMeterTable(
        _monthly_in_range(spark, data_dir, start, end), meters=tables.registry(spark, data_dir)
    )
    return table.zero_filled().select(*pivot.CELL_COLUMNS)


def weekday_facets(
    spark: SparkSession, data_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    return pivot.weekday_facets(_weekday_in_range(spark, data_dir, start, end))


# The monthly chart ---------------------------------------------------------------


# Every dashboard request ----------------------------------------------------------


def _request_views(spark: SparkSession, data_dir: str):
    from meterlens.operators.requests import RequestViews

    readings = tables.readings(spark, data_dir)
    return RequestViews(
        tables.requests(spark, data_dir),
        summaries.monthly_summary(readings, ordered=False),
        summaries.weekday_order(readings, ordered=False),
    )


def answer_dashboard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request and meter: the usage cards over the request's resolved range."""
    return _request_views(spark, data_dir).usage_cards()


def request_trailing_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _request_views(spark, data_dir).trailing_series()


def request_zoomed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _request_views(spark, data_dir).zoomed_series()


def request_nearest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _request_views(spark, data_dir).nearest_month()


def request_weekday_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _request_views(spark, data_dir).weekday_profiles()


def request_has_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return _request_views(spark, data_dir).has_data()


# Data quality -----------------------------------------------------------------------


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored reading with its first problem; both halves are published."""
    from meterlens.plans import jobs, storage

    result = jobs.validate_readings(
        spark, tables.table_path(data_dir, tables.READINGS), storage.scratch_root(spark, "validated_readings")
    )
    columns = [*quality.LOADED_COLUMNS, "issue"]
    return result.validated.withColumn("issue", F.lit(None).cast("string")).select(*columns).unionByName(
        result.quarantined.select(*columns)
    )


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(tables.loaded_readings(spark, data_dir))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings with their first load, published as a table."""
    from meterlens.plans import jobs, storage

    return jobs.dedupe_readings(
        spark, tables.table_path(data_dir, tables.READINGS), storage.scratch_root(spark, "deduped_readings")
    )


def unregistered_meter_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unregistered_names(tables.readings(spark, data_dir), tables.registry(spark, data_dir))


def late_readings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_readings_by_month(tables.loaded_readings(spark, data_dir))


def batch_affected_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.batch_affected_months(tables.loaded_readings(spark, data_dir))


def monthly_summary_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly summary over distinct readings, so re-sent batches add nothing."""
    distinct = quality.dedupe(tables.loaded_readings(spark, data_dir)).select(
        "end_date_time", "meter_name", "total_usage_kwh"
    )
    return summaries.monthly_summary(distinct)


# Fleet distributions ----------------------------------------------------------------


def approx_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.usage_percentiles(tables.readings(spark, data_dir))


def approx_active_meters_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.active_meters_by_month(tables.readings(spark, data_dir))


def approx_daily_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.daily_usage_quantiles(tables.readings(spark, data_dir))


# Learned views ----------------------------------------------------------------------


def weekday_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterlens.operators import models

    return models.weekday_profile_clusters(tables.loaded_readings(spark, data_dir), tables.registry(spark, data_dir))


def forecast_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterlens.operators import models

    registry = tables.registry(spark, data_dir)
    history = models.monthly_history(tables.loaded_readings(spark, data_dir), registry)
    return models.forecast_monthly_usage(history, registry)


def detect_unusual_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterlens.operators import models

    return models.unusual_readings(tables.loaded_readings(spark, data_dir), tables.registry(spark, data_dir))


# Published tables and files ---------------------------------------------------------


def build_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly summary as a table and read the published version back."""
    from meterlens.plans import jobs, storage

    target = storage.scratch_root(spark, "monthly_summary")
    jobs.build_monthly_summary(spark, tables.table_path(data_dir, tables.READINGS), target)
    return jobs.read_monthly_summary(spark, target)


def build_weekday_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterlens.plans import jobs, storage

    target = storage.scratch_root(spark, "weekday_usage")
    jobs.build_weekday_usage(spark, tables.table_path(data_dir, tables.READINGS), target)
    return jobs.read_weekday_usage(spark, target)


def load_reading_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export lines into a readings table and return the accepted readings."""
    from meterlens.plans import jobs, storage

    root = storage.scratch_root(spark, "loaded_exports")
    jobs.load_reading_exports(spark, tables.exports(spark, data_dir), root)
    return jobs.appended_readings(spark, root).select(*exports.ACCEPTED_COLUMNS)


def export_summary_csv(
    spark: SparkSession, data_dir: str, start: dt.date = RANGE_START, end: dt.date = RANGE_END
) -> DataFrame:
    """Write the totals table CSV for the range and return the table's cells."""
    from meterlens.plans import jobs, storage

    table = _table(spark, data_dir, start, end)
    jobs.export_summary_csv(table, storage.scratch_root(spark, "summary_csv"))
    return table.with_totals()


def dashboard_page_run(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One page run with the default range and legend picks; returns its sections."""
    from meterlens.plans import page, storage

    request = page.PageRequest(as_of=as_of, chosen=tuple(CHOSEN_METERS))
    return page.dashboard_page_run(
        spark, tables.readings(spark, data_dir), request, storage.scratch_root(spark, "page_run")
    )


def monthly_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and registered meter: energy against rated capacity, charging-day share."""
    from meterlens.operators import fleet

    monthly = summaries.monthly_summary(tables.readings(spark, data_dir), ordered=False)
    return fleet.monthly_utilisation(monthly, tables.registry(spark, data_dir))


def site_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and site: meters with data, meter-days charged and energy."""
    from meterlens.operators import fleet

    monthly = summaries.monthly_summary(tables.readings(spark, data_dir), ordered=False)
    return fleet.site_monthly_summary(monthly, tables.registry(spark, data_dir))


def readings_outside_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered meter: readings dated outside its service dates."""
    from meterlens.operators import fleet

    return fleet.readings_outside_service(tables.readings(spark, data_dir), tables.registry(spark, data_dir))


# Clean readings ---------------------------------------------------------------------


def curate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean readings and the rejected rows, and read the clean ones back."""
    from meterlens.plans import jobs, storage

    source, registry = tables.table_path(data_dir, tables.READINGS), tables.registry(spark, data_dir)
    return jobs.curate_readings(spark, source, registry, storage.scratch_root(spark, "curated_readings")).readings


def _curated(spark: SparkSession, data_dir: str) -> DataFrame:
    registry = tables.registry(spark, data_dir)
    return curation.curated_readings(curation.judged_rows(tables.loaded_readings(spark, data_dir), registry))


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each meter was in continuous use, and the energy it gave."""
    return sessions.charging_sessions(_curated(spark, data_dir))


def peak_site_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and month, the most chargers in use at once."""
    return sessions.peak_site_load(charging_sessions(spark, data_dir), tables.registry(spark, data_dir))


def audit_shown_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's usage cards as shown then and as they are now."""
    return arrivals.audit_shown_totals(tables.loaded_readings(spark, data_dir), tables.requests(spark, data_dir))


def silent_meter_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of three service days or more without a usable reading."""
    return service.silent_periods(service.daily_energy(_curated(spark, data_dir)), tables.registry(spark, data_dir))


def complete_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly energy per meter, with estimates for silent days."""
    return service.complete_monthly_usage(service.daily_energy(_curated(spark, data_dir)), tables.registry(spark, data_dir))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's monthly energy beside a year earlier, over meters in service throughout."""
    return service.like_for_like_growth(service.daily_energy(_curated(spark, data_dir)), tables.registry(spark, data_dir))


def estimate_final_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """What months' energy was known, estimated and in the end, at every past month start."""
    return arrivals.estimate_final_usage(_curated(spark, data_dir))


def usage_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods over which each meter's monthly energy kept its level."""
    return patterns.usage_change_points(service.daily_energy(_curated(spark, data_dir)), tables.registry(spark, data_dir))


def similar_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each meter, the five that are charged most alike over the day."""
    return patterns.similar_meters(_curated(spark, data_dir))
