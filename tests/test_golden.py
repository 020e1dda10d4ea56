"""Hand-built readings with known answers for the dashboard's rules.

The readings below are made up for the test; each row exercises one rule (midnight,
zero and negative usage, two meters on one date, leap day, an all-NULL sum, an idle
month, a NULL meter).
"""

import datetime as dt
import warnings

import pytest
from pyspark.sql import functions as F

from meterlens.operators import pivot, ranges, summaries, totals
from meterlens.operators.ranges import InvertedRangeWarning
from meterlens.sources.readings import READING_SCHEMA

T = dt.datetime

GOLDEN = [
    (T(2023, 12, 31, 23, 59, 59), "A", 4.0),
    (T(2024, 1, 1, 0, 0, 0), "A", 1.5),
    (T(2024, 1, 1, 8, 0, 0), "A", 2.5),
    (T(2024, 1, 2, 8, 0, 0), "A", 0.0),
    (T(2024, 1, 3, 8, 0, 0), "A", -1.0),
    (T(2024, 1, 8, 8, 0, 0), "A", 3.0),
    (T(2024, 1, 1, 9, 0, 0), "B", 5.0),
    (T(2024, 1, 1, 10, 0, 0), "B", -6.0),
    (T(2024, 2, 29, 12, 0, 0), "B", 2.25),
    (T(2024, 2, 10, 12, 0, 0), "C", None),
    (T(2024, 4, 7, 12, 0, 0), "A", 0.0),
    (T(2024, 4, 7, 13, 0, 0), None, 7.0),
]


@pytest.fixture(scope="module")
def readings(spark):
    return spark.createDataFrame(GOLDEN, READING_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_summary_rules(readings):
    got = rows(summaries.monthly_summary(readings))
    D = dt.date
    assert got == [
        (D(2023, 12, 1), 2023, 12, "A", 1, 4.0),
        (D(2024, 1, 1), 2024, 1, "A", 2, 6.0),
        (D(2024, 1, 1), 2024, 1, "B", 1, -1.0),
        (D(2024, 2, 1), 2024, 2, "B", 1, 2.25),
        (D(2024, 2, 1), 2024, 2, "C", 0, None),
        (D(2024, 4, 1), 2024, 4, "A", 0, 0.0),
        (D(2024, 4, 1), 2024, 4, None, 1, 7.0),
    ]


def test_weekday_usage_drops_non_positive(readings):
    got = sorted(rows(summaries.weekday_order(readings)), key=repr)
    assert got == sorted(
        [
            ("2023", "Sunday", "A", 4.0, 1),
            ("2024", "Monday", "A", 7.0, 2),
            ("2024", "Monday", "B", 5.0, 2),
            ("2024", "Thursday", "B", 2.25, 5),
            ("2024", "Sunday", None, 7.0, 1),
        ],
        key=repr,
    )


def test_totals_table(readings):
    table = pivot.MonthByMeterTable(summaries.monthly_summary(readings, ordered=False))
    cells = {(r.year_no, r.month_no, r.col_kind, r.meter_name): (r.charging_events, r.total_usage_kwh)
             for r in table.with_totals().collect()}
    assert cells[("2024", "1", "meter", "A")] == (2, 6.0)
    assert cells[("2024", "1", "meter", "C")] == (0, 0.0)
    assert cells[("2024", "1", "total", None)] == (3, 5.0)
    assert cells[("2024", "4", "total", None)] == (0, 0.0)
    assert cells[("Total", "", "meter", "A")] == (3, 10.0)
    assert cells[("Total", "", "meter", "B")] == (2, 1.25)
    assert cells[("Total", "", "meter", "C")] == (0, 0.0)
    assert cells[("Total", "", "total", None)] == (5, 11.25)
    assert len(cells) == 5 * 4


def test_meter_kpis_display(readings):
    kpis = {(r.meter_name, r.metric): r.display_value
            for r in totals.meter_kpis(summaries.monthly_summary(readings)).collect()}
    assert kpis[("A", "Charging Events")] == "3"
    assert kpis[("A", "Total Usage (kWh)")] == "10.00"
    assert ("None", "Charging Events") not in kpis


@pytest.mark.parametrize(
    "start,end,monthly_rows,weekday_rows",
    [
        (dt.date(2024, 1, 1), dt.date(2024, 2, 1), 4, 4),
        (dt.date(2024, 1, 2), dt.date(2024, 2, 5), 2, 4),
        (dt.date(2024, 3, 1), dt.date(2024, 3, 31), 0, 4),
        (dt.date(2024, 4, 1), dt.date(2024, 1, 1), 7, 5),
    ],
)
def test_ranges(readings, start, end, monthly_rows, weekday_rows):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", InvertedRangeWarning)
        assert ranges.monthly_summary_for_range(readings, start, end).count() == monthly_rows
        assert ranges.weekday_order_for_range(readings, start, end).count() == weekday_rows
        monthly = summaries.monthly_summary(readings)
        assert ranges.filter_month_range(monthly, start, end).count() == monthly_rows


def test_inverted_range_warns(readings):
    with pytest.warns(InvertedRangeWarning):
        ranges.filter_month_range(summaries.monthly_summary(readings), dt.date(2024, 4, 1), dt.date(2024, 1, 1))


def test_default_range_hides_future_months(readings):
    monthly = summaries.monthly_summary(readings)
    assert ranges.filter_default_range(monthly, T(2024, 2, 15, 9, 0)).count() == 5


@pytest.mark.parametrize("value,expected", [(0.125, 0.12), (1.005, 1.0), (1.015, 1.01), (2.665, 2.66)])
def test_half_even_cents(spark, value, expected):
    from meterlens.functions.calendar import round_half_even_2

    got = spark.range(1).select(round_half_even_2(F.lit(value)).alias("r")).first().r
    assert got == expected


def test_names_differing_in_case_dots_and_total(spark):
    # Made-up meter names: a dotted name, a lower-case twin and meters called Total/total.
    data = [
        (T(2024, 2, 1, 1), "A", 1.0),
        (T(2024, 2, 1, 2), "a", 2.0),
        (T(2024, 10, 3, 3), "A.1", 3.0),
        (T(2024, 10, 3, 4), "Total", 4.0),
        (T(2024, 10, 3, 5), "total", 5.0),
    ]
    readings = spark.createDataFrame(data, READING_SCHEMA)
    table = pivot.MonthByMeterTable(summaries.monthly_summary(readings, ordered=False))
    meters = [(r.meter_name, r.meter_pos) for r in table.meters.orderBy("meter_pos").collect()]
    assert meters == [("A", 1), ("A.1", 2), ("Total", 3), ("a", 4), ("total", 5)]
    rows_ = table.with_total_row().select("year_no", "month_no", "row_no").distinct().orderBy("row_no").collect()
    assert [(r.year_no, r.month_no, r.row_no) for r in rows_] == [("2024", "2", 1), ("2024", "10", 2), ("Total", "", 3)]
    kinds = {r.col_kind for r in table.with_totals().where(F.col("meter_name") == "Total").collect()}
    assert kinds == {"meter"}


def test_empty_input(spark):
    empty = spark.createDataFrame([], READING_SCHEMA)
    monthly = summaries.monthly_summary(empty)
    assert monthly.count() == 0
    assert pivot.MonthByMeterTable(monthly).with_totals().count() == 0
    assert pivot.totals_long(monthly).count() == 0
    assert totals.meter_totals(monthly).count() == 0
    has = {r.summary: r.has_data for r in ranges.has_data({"monthly": monthly}).collect()}
    assert has == {"monthly": False}


def test_nan_and_null_time(spark):
    # Made-up odd readings: a NaN reading on its own day and a reading without a time.
    data = [
        (T(2024, 5, 1, 1), "A", float("nan")),
        (T(2024, 5, 2, 1), "A", -1.0),
        (None, "A", 3.0),
    ]
    readings = spark.createDataFrame(data, READING_SCHEMA)
    got = {r.month: r for r in summaries.monthly_summary(readings).collect()}
    may = got[dt.date(2024, 5, 1)]
    assert may.charging_events == 1
    assert may.total_usage_kwh != may.total_usage_kwh
    assert got[None].charging_events == 0 and got[None].total_usage_kwh == 3.0
    assert summaries.positive_readings(readings).count() == 2


@pytest.mark.parametrize(
    "start,end",
    [(dt.date(2024, 1, 1), dt.date(2024, 2, 1)), (dt.date(2024, 3, 1), dt.date(2024, 3, 31)),
     (dt.date(2024, 4, 1), dt.date(2024, 1, 1)), (dt.date(2030, 1, 1), dt.date(2030, 2, 1))],
)
def test_probe_equals_summary_emptiness(readings, start, end):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", InvertedRangeWarning)
        probe = {r.summary: r.has_data for r in ranges.sections_with_data(readings, start, end).collect()}
        monthly = ranges.filter_month_range(summaries.monthly_summary(readings), start, end)
        weekday = ranges.filter_year_range(summaries.weekday_order(readings), start, end)
    assert probe == {"monthly": not monthly.isEmpty(), "weekday": not weekday.isEmpty()}
