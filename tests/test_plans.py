"""Physical plans: the shapes that keep the summaries cheap at scale."""

import contextlib
import datetime as dt
import io
import os
import re
import warnings

import pytest

from meterlens.operators import ranges, summaries
from meterlens.plans import queries
from meterlens.sources import tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def readings(spark, data_root):
    return tables.readings(spark, os.path.join(data_root, "sf0.01"))


def test_monthly_summary_shuffles_once_before_its_sort(readings):
    plan = plan_text(summaries.monthly_summary(readings, ordered=False))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert "partial_bit_or" in plan and "partial_sum" in plan
    assert "Expand" not in plan


def test_scan_reads_only_reading_columns(readings):
    plan = plan_text(summaries.monthly_summary(readings))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas == ["struct<end_date_time:timestamp_ntz,meter_name:string,total_usage_kwh:double>"]


def test_month_range_bounds_reach_the_scan(readings):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        plan = plan_text(ranges.monthly_summary_for_range(readings, dt.date(2021, 3, 15), dt.date(2023, 6, 10)))
    pushed = re.search(r"PushedFilters: \[([^\n]*)\]", plan).group(1)
    assert "GreaterThanOrEqual(end_date_time,2021-04-01T00:00)" in pushed
    assert "LessThan(end_date_time,2023-07-01T00:00)" in pushed


def test_year_range_bounds_reach_the_scan(readings):
    plan = plan_text(ranges.weekday_order_for_range(readings, dt.date(2021, 3, 15), dt.date(2023, 6, 10)))
    pushed = re.search(r"PushedFilters: \[([^\n]*)\]", plan).group(1)
    assert "GreaterThanOrEqual(end_date_time,2021-01-01T00:00)" in pushed
    assert "LessThan(end_date_time,2024-01-01T00:00)" in pushed


def test_positive_rule_is_not_pushed_to_parquet(readings):
    plan = plan_text(summaries.positive_readings(readings))
    pushed = re.search(r"PushedFilters: \[([^\n]*)\]", plan)
    assert pushed is None or "total_usage_kwh" not in pushed.group(1)


@pytest.mark.parametrize(
    "name",
    ["monthly_summary", "weekday_order", "daily_meter_usage", "meter_totals", "summary_totals_long",
     "reading_quality_report", "late_readings_by_month"],
)
def test_core_queries_have_no_python_step(spark, data_root, name):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        plan = plan_text(getattr(queries, name)(spark, os.path.join(data_root, "sf0.01")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_requests_join_is_size_checked(spark, data_root):
    plan = plan_text(queries.answer_dashboard_requests(spark, os.path.join(data_root, "sf0.01")))
    assert "BroadcastHashJoin" in plan or "_salt" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "name, bounds",
    [
     ("filter_default_range", ("1970-01-01", "2023-06-01"))],
)
def test_chart_views_read_only_their_months(spark, data_root, name, bounds):
    plan = plan_text(getattr(queries, name)(spark, os.path.join(data_root, "sf0.01")))
    pushed = re.search(r"PushedFilters: \[([^\n]*)\]", plan).group(1)
    assert f"GreaterThanOrEqual(end_date_time,{bounds[0]}T00:00" in pushed
    assert f"LessThan(end_date_time,{bounds[1]}T00:00" in pushed
