"""Properties over generated readings: day counts against a direct count, bounds,
margins that add up, and results that do not depend on partitioning."""

import calendar
import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterlens.operators import pivot, summaries
from meterlens.sources.readings import READING_SCHEMA

# Generated readings: times across a few months, a few meter names (one NULL), and
# usage as multiples of 0.25 so every sum is exact; NULL and NaN usage included.
times = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(2023, 11, 1), max_value=dt.datetime(2024, 3, 31, 23, 59, 59)),
)
meters = st.sampled_from(["A", "B", "b", None])
usage = st.one_of(st.none(), st.just(float("nan")), st.integers(-8, 40).map(lambda i: i / 4))
rows = st.lists(st.tuples(times, meters, usage), min_size=0, max_size=60)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _positive(v):
    return v is not None and (math.isnan(v) or v > 0)


@SETTINGS
@given(rows)
def test_charging_days_equal_a_direct_count(spark, data):
    readings = spark.createDataFrame(data, READING_SCHEMA)
    got = {(r.month, r.meter_name): r.charging_events for r in summaries.monthly_summary(readings).collect()}
    want = {}
    for ts, meter, v in data:
        month = ts.date().replace(day=1) if ts else None
        days = want.setdefault((month, meter), set())
        if ts and _positive(v):
            days.add(ts.date())
    assert got == {k: len(v) for k, v in want.items()}
    for (month, _), n in got.items():
        limit = calendar.monthrange(month.year, month.month)[1] if month else 0
        assert 0 <= n <= limit


@SETTINGS
@given(rows)
def test_margins_add_up(spark, data):
    readings = spark.createDataFrame(data, READING_SCHEMA)
    table = pivot.MonthByMeterTable(summaries.monthly_summary(readings, ordered=False))
    cells = table.with_totals().collect()
    if not cells:
        return
    month_rows = [c for c in cells if c.col_kind == "meter" and c.year_no != "Total"]
    total_row = [c for c in cells if c.col_kind == "meter" and c.year_no == "Total"]
    corner = [c for c in cells if c.col_kind == "total" and c.year_no == "Total"]
    assert len(corner) == 1
    assert corner[0].charging_events == sum(c.charging_events for c in month_rows)
    assert corner[0].total_usage_kwh == sum(c.total_usage_kwh for c in total_row)
    for t in total_row:
        assert t.charging_events == sum(c.charging_events for c in month_rows if c.meter_name == t.meter_name)
    assert len(month_rows) == table.n_months * table.n_meters


@SETTINGS
@given(rows)
def test_partitioning_changes_nothing(spark, data):
    readings = spark.createDataFrame(data, READING_SCHEMA)
    one = sorted(map(repr, map(tuple, summaries.monthly_summary(readings.coalesce(1)).collect())))
    many = sorted(map(repr, map(tuple, summaries.monthly_summary(readings.repartition(7)).collect())))
    assert one == many
    w1 = sorted(map(repr, map(tuple, summaries.weekday_order(readings.coalesce(1)).collect())))
    w7 = sorted(map(repr, map(tuple, summaries.weekday_order(readings.repartition(7)).collect())))
    assert w1 == w7


@SETTINGS
@given(rows)
def test_weekday_energy_is_positive_and_covers_positive_readings(spark, data):
    readings = spark.createDataFrame(data, READING_SCHEMA)
    out = summaries.weekday_order(readings).collect()
    for r in out:
        assert math.isnan(r.total_usage_kwh) or r.total_usage_kwh > 0
        assert (r.day_no is None) == (r.day_name is None)
    positive = [v for _, _, v in data if _positive(v) and not math.isnan(v)]
    finite = [r.total_usage_kwh for r in out if not math.isnan(r.total_usage_kwh)]
    if not any(_positive(v) and math.isnan(v) for _, _, v in data):
        assert sum(finite) == sum(positive)
