"""Sketch-based percentiles against exact ranks, name matching against a direct
Python check, and the learned views on inputs with a known answer."""

import datetime as dt
import math
import os
import random
import unicodedata
import warnings

import pytest
from pyspark.sql import functions as F

from meterlens.operators import approx, models, quality
from meterlens.sources import tables
from meterlens.sources.readings import LOADED_READING_SCHEMA

T = dt.datetime


def _nan_safe(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def _rank_ok(values, got, q, tol=0.01):
    """Whether ``got`` sits within ``tol * n`` ranks of the exact rank ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    eps = 1e-9 * max(1.0, abs(got))
    lo = sum(1 for v in values if v < got - eps) + 1
    hi = sum(1 for v in values if v <= got + eps)
    return lo - tol * n <= target <= hi + tol * n


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_usage_percentiles_within_rank_tolerance(spark, sf):
    readings = tables.readings(spark, sf)
    got = {r.meter_name: r for r in approx.usage_percentiles(readings).collect()}
    by_meter = {}
    for r in readings.collect():
        v = r.total_usage_kwh
        if v is not None and not math.isnan(v) and v > 0:
            by_meter.setdefault(r.meter_name, []).append(v)
    assert set(got) == set(by_meter)
    for meter, values in by_meter.items():
        row = got[meter]
        assert row.n == len(values)
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, v, q), (meter, q)


def test_daily_quantiles_within_rank_tolerance(spark, sf):
    readings = tables.readings(spark, sf)
    got = {r.month: r for r in approx.daily_usage_quantiles(readings).collect()}
    days = {}
    for r in readings.where(F.col("end_date_time").isNotNull() & F.col("meter_name").isNotNull()).collect():
        days.setdefault((r.end_date_time.date(), r.meter_name), []).append(r.total_usage_kwh)
    per_month = {}
    for (day, _), values in days.items():
        charged = any(v is not None and (math.isnan(v) or v > 0) for v in values)
        present = [v for v in values if v is not None]
        total = sum(present) if present else None
        if charged and total is not None and not math.isnan(total):
            per_month.setdefault(day.replace(day=1), []).append(total)
    assert set(got) == set(per_month)
    for month, values in per_month.items():
        assert got[month].meter_days == len(values)
        assert _rank_ok(values, got[month].p50, 0.5)
        assert _rank_ok(values, got[month].p90, 0.9)


def test_unregistered_names_match_python_rule(spark, sf):
    readings = tables.readings(spark, sf)
    registry = [r.meter_name for r in tables.registry(spark, sf).collect()]
    got = {r.meter_name: (r.rows, r.matched_meter) for r in quality.unregistered_names(readings, tables.registry(spark, sf)).collect()}
    key = lambda s: unicodedata.normalize("NFC", s.strip()).casefold()
    counts = {}
    for r in readings.collect():
        if r.meter_name is not None and r.meter_name not in registry:
            counts[r.meter_name] = counts.get(r.meter_name, 0) + 1
    want = {}
    for name, n in counts.items():
        matches = [m for m in registry if key(m) == key(name)]
        want[name] = (n, matches[0] if len(matches) == 1 else None)
    assert got == want
    assert any(m is not None for _, m in got.values())


def fleet(spark, names, retired=()):
    rows = [(n, 22.0, dt.date(2024, 6, 30) if n in retired else None) for n in names]
    return spark.createDataFrame(rows, "meter_name string, rated_power_kw double, retired_on date")


def loaded(spark, readings):
    """Readings of (end time, meter, energy), each in a load batch of its own an hour later."""
    rows = [(ts, meter, kwh, ts + dt.timedelta(hours=1), i) for i, (ts, meter, kwh) in enumerate(readings)]
    return spark.createDataFrame(rows, LOADED_READING_SCHEMA)


def test_forecast_beats_same_month_of_last_year_on_held_out_months(spark, sf):
    readings, registry = tables.loaded_readings(spark, sf), tables.registry(spark, sf)
    cutoff = T(2025, 7, 1)
    known = {(r.meter_name, r.month): r.total_usage_kwh for r in models.monthly_history(readings, registry).collect()}
    train = models.monthly_history(readings.where(F.col("end_date_time") < cutoff), registry)
    forecast = models.forecast_monthly_usage(train, registry).collect()
    assert {r.month for r in forecast} == {dt.date(2025, m, 1) for m in range(7, 13)}
    model_err = naive_err = 0.0
    for r in forecast:
        actual = known.get((r.meter_name, r.month), 0.0)
        model_err += abs(r.forecast_kwh - actual)
        naive_err += abs(known.get((r.meter_name, r.month.replace(year=2024)), 0.0) - actual)
    assert model_err < 0.7 * naive_err


def test_forecast_starts_in_one_month_and_counts_absent_months(spark):
    # Made-up meters: one steady, one that stopped sending, one retired, one not registered.
    months = [T(2022 + i // 12, i % 12 + 1, 28, 9) for i in range(36)]
    readings = [(ts, "steady", 10.0) for ts in months] + [(T(2024, 12, 31, 9), "steady", 0.0)]
    readings += [(ts, "silent", 10.0) for ts in months[:12]]
    readings += [(ts, "retired", 10.0) for ts in months[:30]] + [(ts, "Total", 10.0) for ts in months]
    registry = fleet(spark, ["steady", "silent", "retired", "never used"], retired=["retired"])
    got = models.forecast_monthly_usage(models.monthly_history(loaded(spark, readings), registry), registry, 3).collect()
    assert {(r.meter_name, r.month.month) for r in got} == {(n, m) for n in ("steady", "silent") for m in (1, 2, 3)}
    assert {r.month.year for r in got} == {2025} and {r.history_months for r in got} == {36}
    assert all(abs(r.forecast_kwh - 10) < 1.5 for r in got if r.meter_name == "steady")
    assert all(r.forecast_kwh < 1 for r in got if r.meter_name == "silent")


def test_clusters_separate_weekday_and_weekend_chargers(spark):
    # Made-up chargers: five charge only on working days, five mostly at weekends. A tenth of
    # the readings carry a respelled name, and one register wraps around on a Sunday.
    rng = random.Random(3)
    readings = [(T(2024, 1, 7, 8), "M0", 99_999.9)]
    for m in range(10):
        for d in range(120):
            day = T(2024, 1, 1, 8) + dt.timedelta(days=d)
            weekday = day.isoweekday() <= 5
            if (m < 5 and weekday) or (m >= 5 and (not weekday or rng.random() < 0.2)):
                readings.append((day, f" m{m}" if rng.random() < 0.1 else f"M{m}", 10 + rng.random()))
    registry = fleet(spark, [f"M{m}" for m in range(10)])
    got = {r.meter_name: r.profile_kind for r in models.weekday_profile_clusters(loaded(spark, readings), registry).collect()}
    assert got == {f"M{m}": "depot-like" if m < 5 else "public-like" for m in range(10)}


def test_unusual_readings_flag_injected_problems(spark):
    # Made-up history: a steady and a heavy-tailed meter, plus an injected spike under a
    # respelled name, a rollover value and a stuck register whose readings were sent twice.
    rng = random.Random(5)
    start = T(2024, 1, 1, 9)
    readings = [(start + dt.timedelta(days=d), "M", 5.0 + (d % 5) * 0.1) for d in range(140)]
    readings += [(start + dt.timedelta(hours=h), "heavy", min(rng.lognormvariate(1, 1), 500.0)) for h in range(3000)]
    spike, roll = start + dt.timedelta(days=70, minutes=5), start + dt.timedelta(days=71, minutes=5)
    stuck = [(T(2024, 3, 3, 13 + i), "M", 5.27) for i in range(4)]
    readings += [(spike, "m ", 80.0), (roll, "M", 99_999.5), *stuck, *stuck]
    flagged = models.unusual_readings(loaded(spark, readings), fleet(spark, ["M", "heavy"])).collect()
    want = [(spike, "spike"), (roll, "rollover"), *((ts, "stuck") for ts, _, _ in stuck)]
    assert sorted((r.end_date_time, r.reason) for r in flagged) == sorted(want)


def test_usual_energies_are_never_broadcast(spark):
    # Made-up readings; with many meters the table of usual energies is too large for the driver.
    readings = [(T(2024, 1, 1, 9) + dt.timedelta(hours=h), "M", 5.0 + h % 7) for h in range(200)]
    flagged = models.unusual_readings(loaded(spark, readings), fleet(spark, ["M"]))
    flagged.collect()
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_learned_views_on_tiny_and_empty_input(spark):
    for registry in (fleet(spark, ["M"]), fleet(spark, ["M"]).limit(0)):
        empty = loaded(spark, [(T(2024, 1, 1), "M", 1.0)]).limit(0)
        assert models.weekday_profile_clusters(empty, registry).count() == 0
        assert models.forecast_monthly_usage(models.monthly_history(empty, registry), registry).count() == 0
        assert models.unusual_readings(empty, registry).count() == 0
    # One made-up meter with two readings: fewer meters than clusters.
    one, registry = loaded(spark, [(T(2024, 1, 1, 9), "M", 3.0), (T(2024, 1, 6, 9), "M", 2.0)]), fleet(spark, ["M"])
    assert [r.profile_kind for r in models.weekday_profile_clusters(one, registry).collect()] == ["depot-like"]
    # January 2024 is not over, so there is no history yet.
    assert models.forecast_monthly_usage(models.monthly_history(one, registry), registry).count() == 0
    assert models.unusual_readings(one, registry).count() == 0


def test_request_cards_equal_single_range_totals(spark, sf):
    from meterlens.operators import ranges, summaries, totals
    from meterlens.operators.requests import RequestViews

    readings = tables.readings(spark, sf)
    monthly = summaries.monthly_summary(readings, ordered=False)
    views = RequestViews(tables.requests(spark, sf), monthly, summaries.weekday_order(readings, ordered=False))
    cards = {}
    for r in views.usage_cards().collect():
        cards.setdefault(r.request_id, set()).add((r.meter_name, r.charging_events, r.total_usage_kwh))
    first = ranges.earliest_month(monthly)
    for req in tables.requests(spark, sf).collect():
        start = req.start_date or first
        end = req.end_date or req.requested_at.date()
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            want = {(t.meter_name, t.charging_events, t.total_usage_kwh)
                    for t in totals.meter_totals(ranges.filter_month_range(monthly, start, end)).collect()}
        assert cards.get(req.request_id, set()) == want, req.request_id


def test_request_totals_over_default_inverted_and_empty_ranges(spark):
    from meterlens.operators import summaries
    from meterlens.operators.requests import RequestViews

    # Made-up readings of two meters; B pauses in February and has an unknown energy in March.
    readings = spark.createDataFrame(
        [(T(2023, 12, 3), "A", 1.0), (T(2024, 1, 5), "A", 2.005), (T(2024, 2, 5), "A", 4.0), (T(2024, 1, 6), "B", 8.0),
         (T(2024, 3, 6), "B", None), (T(2024, 3, 7), None, 16.0), (None, "A", 32.0)],
        "end_date_time timestamp_ntz, meter_name string, total_usage_kwh double",
    )
    day = dt.date
    now = T(2024, 2, 10)
    requests = spark.createDataFrame(
        [(1, now, None, None), (2, now, day(2024, 1, 1), day(2024, 1, 31)), (3, now, day(2024, 1, 2), day(2024, 2, 1)),
         (4, now, day(2024, 3, 1), day(2024, 1, 1)), (5, now, day(2025, 1, 1), day(2025, 2, 1)),
         (6, T(2024, 3, 9), day(2024, 3, 1), None)],
        "request_id long, requested_at timestamp_ntz, start_date date, end_date date",
    )
    views = RequestViews(
        requests, summaries.monthly_summary(readings, ordered=False), summaries.weekday_order(readings, ordered=False)
    )
    assert sorted(map(tuple, views.usage_cards().collect())) == [
        (1, "A", 3, 7.0), (1, "B", 1, 8.0),
        (2, "A", 1, 2.0), (2, "B", 1, 8.0),
        (3, "A", 1, 4.0),
        (4, "A", 3, 7.0), (4, "B", 1, 8.0),
        (6, "B", 0, 0.0),
    ]
    assert {r.request_id: r.monthly_has_data for r in views.has_data().collect()} == {i: i != 5 for i in range(1, 7)}
    fridays = {r.request_id: r.total_usage_kwh for r in views.weekday_profiles().where("meter_name = 'A' and day_no = 6").collect()}
    assert fridays == {i: 2.005 for i in (1, 2, 3, 4, 6)}
