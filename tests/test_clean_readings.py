"""Clean readings and the views built on them, against direct counts in plain Python.

The direct counts go through all rows for every question asked, so they run over the
smallest sample and over a small table with NULLs, NaN, repeated rows and repeated keys.
"""

import datetime as dt
import itertools
import math
import os
import random
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterlens.operators import arrivals, curation, patterns, service, sessions
from meterlens.plans import jobs, queries
from meterlens.sources import tables

DAY = dt.timedelta(days=1)
FOLDERS = ["sf0.001", "odd"]


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_rows(df, want, keys):
    """The rows of ``df`` are those of ``want``, a dict from key columns to the other values."""
    names = [c for c in df.columns if c not in keys]
    got = {tuple(r[k] for k in keys): tuple(r[n] for n in names) for r in df.collect()}
    assert len(got) == df.count() and got.keys() == want.keys()
    for key, values in got.items():
        assert all(map(close, values, want[key])), (key, values, want[key])


def month_of(day):
    return dt.date(day.year, day.month, 1)


def months_after(month, n):
    index = month.year * 12 + month.month - 1 + n
    return dt.date(index // 12, index % 12 + 1, 1)


def last_day(month):
    return months_after(month, 1) - DAY


def key_of(name):
    return unicodedata.normalize("NFC", name.strip()).casefold()


class Sample:
    """A folder's tables as Python rows, with its clean readings picked row by row."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.rows = tables.loaded_readings(spark, folder).collect()
        self.meters = {r.meter_name: r for r in tables.registry(spark, folder).collect()}
        self.requests = tables.requests(spark, folder).collect()
        alike = Counter(map(key_of, self.meters))
        by_key = {key_of(name): name for name in self.meters if alike[key_of(name)] == 1}
        self.clean, self.rejected = defaultdict(list), 0
        for r in self.rows:
            name = r.meter_name if r.meter_name in self.meters else by_key.get(key_of(r.meter_name)) if r.meter_name else None
            kwh, at = r.total_usage_kwh, r.end_date_time
            if name and at and at != dt.datetime(1970, 1, 1) and at <= r.loaded_at and kwh is not None and math.isfinite(kwh) and kwh <= 10_000:
                self.clean[at, name, kwh].append(r.loaded_at)
            else:
                self.rejected += 1
        self.days = defaultdict(lambda: defaultdict(float))
        for at, name, kwh in self.clean:
            self.days[name][at.date()] += kwh
        covered = [day for days in self.days.values() for day in days]
        self.first, self.last = min(covered), max(covered)

    def served(self, name):
        meter = self.meters[name]
        day, end = max(meter.commissioned_on, self.first), min(meter.retired_on or self.last, self.last)
        return [day + i * DAY for i in range((end - day).days + 1)]

    def whole_months(self, name):
        days = set(self.served(name))
        return sorted(m for m in {month_of(d) for d in days} if m in days and last_day(m) in days)

    def month_kwh(self, name, month):
        return sum(kwh for day, kwh in self.days[name].items() if month_of(day) == month)

    def silent(self, name, least=3):
        runs, run = [], []
        for day in [*self.served(name), None]:
            if day and day not in self.days[name]:
                run.append(day)
            else:
                runs += [run] if len(run) >= least else []
                run = []
        return runs


@pytest.fixture(scope="module", params=FOLDERS)
def sample(spark, data_root, request):
    return Sample(spark, os.path.join(data_root, request.param))


def test_every_stored_row_is_a_copy_or_rejected(spark, sample, tmp_path):
    registry = tables.registry(spark, sample.folder)
    done = jobs.curate_readings(spark, tables.table_path(sample.folder, tables.READINGS), registry, str(tmp_path / "clean"))
    want = {k: (sample.meters[k[1]].site_name, min(loads), len(loads)) for k, loads in sample.clean.items()}
    assert_rows(done.readings, want, ["end_date_time", "meter_name", "total_usage_kwh"])
    assert done.quarantined.count() == sample.rejected
    assert sample.rejected + sum(r.copies for r in done.readings.collect()) == len(sample.rows)
    assert done.quarantined.where("reason is null").isEmpty()


def test_a_new_version_replaces_the_old_one(spark, sample, tmp_path):
    registry, source = tables.registry(spark, sample.folder), tables.table_path(sample.folder, tables.READINGS)
    whole = jobs.curate_readings(spark, source, registry, str(tmp_path / "clean"))
    strict = jobs.curate_readings(spark, source, registry, str(tmp_path / "clean"), max_kwh=1.0)
    assert 0 < strict.readings.count() < whole.readings.count()
    assert strict.readings.agg({"total_usage_kwh": "max"}).first()[0] <= 1.0


def sessions_of(sample, gap):
    found = {}
    by_meter = defaultdict(list)
    for at, name, kwh in sample.clean:
        if kwh > 0:
            by_meter[name].append((at, kwh))
    for name, readings in by_meter.items():
        session = []
        for at, kwh in [*sorted(readings), (dt.datetime.max, 0)]:
            if session and at - session[-1][0] > gap:
                found[name, session[0][0]] = (session[-1][0], len(session), sum(k for _, k in session))
                session = []
            session.append((at, kwh))
    return found


@pytest.mark.parametrize("minutes", [0, 7, 60, 60 * 24 * 40])
def test_sessions_follow_the_readings_in_order(spark, sample, minutes):
    gap = dt.timedelta(minutes=minutes)
    curated = curation.curated_readings(curation.judged_rows(tables.loaded_readings(spark, sample.folder), tables.registry(spark, sample.folder)))
    assert_rows(sessions.charging_sessions(curated, gap), sessions_of(sample, gap), ["meter_name", "first_reading_at"])


def test_peak_load_equals_a_count_at_every_start(spark, sample):
    gap = dt.timedelta(minutes=60)
    uses = defaultdict(list)
    for (name, first), (last, *_) in sessions_of(sample, gap).items():
        uses[sample.meters[name].site_name].append((first - gap, last))
    want = {}
    for site, spans in uses.items():
        turns = sorted({t for span in spans for t in span} | {dt.datetime(y, m, 1) for y in range(2019, 2027) for m in range(1, 13)})
        levels = defaultdict(lambda: defaultdict(list))
        for a, b in itertools.pairwise(turns):
            count = sum(start <= a < end for start, end in spans)
            if count:
                levels[month_of(a)][count].append((a, b))
        for month, counts in levels.items():
            parts = counts[max(counts)]
            want[site, month] = (max(counts), parts[0][0], sum((b - a).total_seconds() for a, b in parts) / 60)
    assert_rows(queries.peak_site_load(spark, sample.folder), want, ["site_name", "month"])


def test_silent_periods_are_the_uncovered_service_days(spark, sample):
    want = {
        (name, run[0]): (sample.meters[name].site_name, run[-1], len(run), run[-1] == sample.last)
        for name in sample.meters
        for run in sample.silent(name)
    }
    assert want
    assert_rows(queries.silent_meter_periods(spark, sample.folder), want, ["meter_name", "silent_from"])


def test_silent_days_are_estimated_from_the_nearest_like_days(spark, sample):
    want = {}
    for name in sample.meters:
        silent = {day for run in sample.silent(name) for day in run}
        served = sample.served(name)
        normal = [day for day in served if day not in silent]
        for month, days in itertools.groupby(served, month_of):
            measured, estimates = 0.0, []
            for day in days:
                if day in silent:
                    like = sorted((abs(d - day), d) for d in normal if d.weekday() == day.weekday())[:4]
                    estimates.append(sum(sample.days[name].get(d, 0.0) for _, d in like) / len(like) if like else None)
                else:
                    measured += sample.days[name].get(day, 0.0)
            want[name, month] = (measured, len(estimates), None if None in estimates else float(sum(estimates)))
    assert_rows(queries.complete_monthly_usage(spark, sample.folder), want, ["meter_name", "month"])


def test_growth_compares_the_same_meters(spark, sample):
    panels = defaultdict(list)
    for name, meter in sample.meters.items():
        whole = set(sample.whole_months(name))
        for month in whole:
            earlier = months_after(month, -12)
            if earlier in whole:
                panels[meter.site_name, month].append((sample.month_kwh(name, month), sample.month_kwh(name, earlier)))
    want = {}
    for key, pairs in panels.items():
        now, then = (float(sum(x)) for x in zip(*pairs))
        want[key] = (len(pairs), now, then, now / then if then > 0 else None)
    assert want
    assert_rows(queries.like_for_like_growth(spark, sample.folder), want, ["site_name", "month"])


def test_final_usage_is_estimated_from_what_was_known_then(spark, sample):
    loads = defaultdict(float)
    for (at, _, kwh), loaded in sample.clean.items():
        loads[month_of(at), month_of(min(loaded))] += kwh
    first, latest = min(m for m, _ in loads), max(m for _, m in loads)

    def known(month, as_of):
        return sum(kwh for (m, loaded), kwh in loads.items() if m == month and loaded < as_of)

    months = [months_after(first, i) for i in range(200) if months_after(first, i) <= latest]
    table = {(m, n): known(m, n) for m, n in itertools.product(months, months)}
    want = {}
    for j, as_of in enumerate(months):
        for i in range(j):
            month, estimate = months[i], table[months[i], as_of]
            if not any(m == month and loaded < as_of for m, loaded in loads):
                continue
            for age in range(j - i, j):
                grown = sum(table[months[x], months[x + age + 1]] for x in range(j - age))
                before = sum(table[months[x], months[x + age]] for x in range(j - age))
                estimate *= grown / before if before > 0 else 1
            want[as_of, month] = (table[month, as_of], estimate, sum(k for (m, _), k in loads.items() if m == month))
    assert_rows(queries.estimate_final_usage(spark, sample.folder), want, ["as_of", "month"])


def test_similar_meters_equal_those_of_all_pairs(spark, sample, monkeypatch):
    monkeypatch.setattr(patterns, "METER_BLOCK", 7)
    curves = defaultdict(lambda: np.zeros(24))
    for at, name, kwh in sample.clean:
        if kwh > 0:
            curves[name][at.hour] += kwh
    want = {}
    for name, curve in curves.items():
        near = sorted((round(float(np.linalg.norm(curve / curve.sum() - c / c.sum())), 6), n) for n, c in curves.items() if n != name)
        want |= {(name, i + 1): (other, distance) for i, (distance, other) in enumerate(near[:5])}
    assert_rows(queries.similar_meters(spark, sample.folder), want, ["meter_name", "rank"])


def test_change_points_are_those_of_the_cheapest_division():
    made = random.Random(5)
    for _ in range(150):
        size = made.randrange(1, 11)
        series = np.array([made.choice([0.0, 1.0, 5.0, 5.0]) for _ in range(size)])
        least = made.randrange(1, 4)
        penalty = 3 * math.log(size) * (np.mean(np.diff(series) ** 2) / 2 if size > 1 else 0)
        ways = []
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, size), n) for n in range(size)):
            parts = np.split(series, cuts)
            if not cuts or min(map(len, parts)) >= least:
                ways.append((round(sum(((p - p.mean()) ** 2).sum() + penalty for p in parts), 9), len(parts), [0, *cuts]))
        assert patterns.best_periods(series, least, 3.0) == min(ways)[2], series


def test_change_points_cover_the_months_in_service(spark, sample):
    rows = defaultdict(list)
    for r in queries.usage_change_points(spark, sample.folder).orderBy("from_month").collect():
        rows[r.meter_name].append(r)
    assert rows.keys() == {name for name in sample.meters if sample.whole_months(name)}
    for name, periods in rows.items():
        months = sample.whole_months(name)
        assert periods[0].from_month == months[0] and periods[-1].to_month == months[-1] and periods[0].change_kwh is None
        for before, after in itertools.pairwise(periods):
            assert after.from_month == months_after(before.to_month, 1) and close(after.change_kwh, after.mean_kwh - before.mean_kwh)
        for p in periods:
            inside = [sample.month_kwh(name, m) for m in months if p.from_month <= m <= p.to_month]
            assert close(p.mean_kwh, float(np.mean(inside)))


def card(rows, request):
    """A request's usage cards from some stored rows, month by month."""
    months = {month_of(r.end_date_time) for r in rows if r.end_date_time}
    start = request.start_date or min(months, default=None)
    end = request.end_date or request.requested_at.date()
    cells = defaultdict(list)
    for r in rows:
        if r.end_date_time and r.meter_name is not None:
            month = month_of(r.end_date_time)
            if start > end or start <= month <= end:
                cells[r.meter_name, month].append(r)
    found = defaultdict(lambda: [0, 0.0])
    for (name, _), some in cells.items():
        usage = [r.total_usage_kwh for r in some if r.total_usage_kwh is not None]
        found[name][0] += len({r.end_date_time.date() for r in some if r.total_usage_kwh is not None and not r.total_usage_kwh <= 0})
        found[name][1] += 0.0 if any(map(math.isnan, usage)) else sum(usage)
    return found


def test_shown_totals_equal_the_cards_of_that_time(spark, sample, monkeypatch):
    monkeypatch.setattr(arrivals, "REQUEST_BLOCK", 9)
    monkeypatch.setattr(arrivals, "METER_BLOCK", 5)
    requests = random.Random(6).sample(sample.requests, min(40, len(sample.requests)))
    want = {}
    for request in requests:
        shown, current = card([r for r in sample.rows if r.loaded_at <= request.requested_at], request), card(sample.rows, request)
        for name in shown.keys() | current.keys():
            want[request.request_id, name] = (*shown.get(name, (None, None)), *current.get(name, (None, None)))
    asked = tables.requests(spark, sample.folder).where(f"request_id in ({', '.join(str(r.request_id) for r in requests)})")
    assert_rows(arrivals.audit_shown_totals(tables.loaded_readings(spark, sample.folder), asked), want, ["request_id", "meter_name"])


def test_current_totals_equal_the_answered_requests(spark, sample):
    cards = {(r.request_id, r.meter_name): (r.charging_events, r.total_usage_kwh) for r in queries.answer_dashboard_requests(spark, sample.folder).collect()}
    audit = queries.audit_shown_totals(spark, sample.folder).where("current_usage_kwh is not null").collect()
    assert {(r.request_id, r.meter_name): (r.current_charging_events, float(np.rint(r.current_usage_kwh * 100) / 100)) for r in audit} == cards


def test_a_meter_without_readings_is_silent_throughout(spark):
    curated = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 5), "A", 1.0), (dt.datetime(2024, 1, 10), "A", 0.0)],
        "end_date_time timestamp_ntz, meter_name string, total_usage_kwh double",
    )
    meters = [("A", "S", dt.date(2020, 1, 1), None), ("B", "S", dt.date(2024, 1, 3), dt.date(2024, 1, 5)), ("C", "S", dt.date(2024, 1, 9), None)]
    registry = spark.createDataFrame(meters, "meter_name string, site_name string, commissioned_on date, retired_on date")
    got = service.silent_periods(service.daily_energy(curated), registry).collect()
    assert sorted((r.meter_name, r.silent_from.day, r.silent_to.day, r.silent_days, r.ongoing) for r in got) == [("A", 2, 9, 8, False), ("B", 3, 5, 3, False)]
