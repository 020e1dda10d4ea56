"""Publishing jobs: schema checks, atomic versions, CSV round trip, export parsing,
incremental refresh across a stopped run, and a stream restarted from its checkpoint."""

import csv
import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from meterlens.operators import pivot, summaries
from meterlens.operators.pivot import MonthByMeterTable
from meterlens.plans import jobs, storage
from meterlens.plans.incremental import MONTHLY, WEEKDAY, IncrementalSummary
from meterlens.sources import exports
from meterlens.sources.readings import LOADED_READING_SCHEMA, READING_SCHEMA, SchemaMismatch
from meterlens.streaming import jobs as streams

T = dt.datetime


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_schema_mismatch_fails_before_writing(spark):
    # A made-up table whose columns have the right names but wrong types.
    folder = scratch()
    spark.createDataFrame([(1, "A", "x")], "end_date_time int, meter_name string, total_usage_kwh string").write.parquet(
        f"{folder}/bad"
    )
    with pytest.raises(SchemaMismatch):
        jobs.build_monthly_summary(spark, f"{folder}/bad", f"{folder}/out")
    assert not os.path.exists(f"{folder}/out")


def test_missing_column_is_reported(spark):
    df = spark.createDataFrame([(T(2024, 1, 1), "A")], "end_date_time timestamp_ntz, meter_name string")
    with pytest.raises(SchemaMismatch, match="total_usage_kwh"):
        from meterlens.sources.readings import check_schema

        check_schema(df, READING_SCHEMA)


def test_publish_keeps_previous_version_until_commit(spark):
    root = f"{scratch()}/table"
    first = storage.publish(spark.range(3).toDF("x"), root)
    half = storage.new_version(root)
    spark.range(10).toDF("x").write.parquet(f"{half}/data")
    assert storage.latest_version(spark, root).endswith(first.rsplit("/", 1)[-1])
    assert storage.read_latest(spark, root).count() == 3


def test_totals_csv_round_trip(spark, tmp_path):
    # Made-up readings; one meter name holds a comma and a quote to exercise quoting.
    data = [
        (T(2024, 2, 1, 1), 'Bay "1", north', 1.5),
        (T(2024, 2, 2, 1), "B", 2.25),
        (T(2024, 10, 3, 1), "B", 3.0),
    ]
    readings = spark.createDataFrame(data, READING_SCHEMA)
    table = pivot.MonthByMeterTable(summaries.monthly_summary(readings, ordered=False))
    path = jobs.export_summary_csv(table, str(tmp_path / "csv"))
    with open(path.replace("file:", ""), newline="") as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == [
        "year_no", "month_no",
        "B:charging_events", "B:total_usage_kwh",
        'Bay "1", north:charging_events', 'Bay "1", north:total_usage_kwh',
        "Total:Charging Events", "Total:Total Usage (kWh)",
    ]
    assert [l[:2] for l in lines[1:]] == [["2024", "2"], ["2024", "10"], ["Total", ""]]
    assert [float(v) for v in lines[-1][2:]] == [2, 5.25, 1, 1.5, 3, 6.75]
    assert [float(v) for v in lines[1][2:]] == [1, 2.25, 1, 1.5, 2, 3.75]


@pytest.mark.parametrize(
    "time_text,usage_text,meter,accepted",
    [
        ("2024-03-01 10:00:00", "1.25", "A", True),
        ("2024-03-01T10:00:00.5", "-2e-1", " A ", True),
        ("  2024-03-01 10:00:00.123456 ", " 7 ", "A", True),
        ("2024-02-30 10:00:00", "1", "A", False),
        ("01/03/2024 10:00", "1", "A", False),
        ("N/A", "1", "A", False),
        ("2024-03-01 10:00:00", "1,5", "A", False),
        ("2024-03-01 10:00:00", "NaN", "A", False),
        ("2024-03-01 10:00:00", "n/a", "A", False),
        ("2024-03-01 10:00:00", "1", "  ", False),
        ("2024-03-01 10:00:00", None, "A", False),
        (None, "1", "A", False),
    ],
)
def test_export_line_rules(spark, time_text, usage_text, meter, accepted):
    # Made-up export lines covering accepted and rejected text forms.
    lines = spark.createDataFrame(
        [("f.csv", 1, time_text, meter, usage_text, T(2024, 3, 2))], exports.EXPORT_LINE_SCHEMA
    )
    parsed = exports.parse_lines(lines)
    assert exports.accepted(parsed).count() == (1 if accepted else 0)
    assert exports.rejected(parsed).count() == (0 if accepted else 1)


def test_export_loader_skips_headers_copies_and_loaded_files(spark):
    # Made-up export files: a header line, a file delivered twice, a bad line.
    rows = [
        ("g/1.csv", 1, "end_date_time", "meter_name", "total_usage_kwh", T(2024, 3, 2)),
        ("g/1.csv", 2, "2024-03-01 10:00:00", "A", "1.5", T(2024, 3, 2)),
        ("g/1.csv", 2, "2024-03-01 10:00:00", "A", "1.5", T(2024, 3, 2)),
        ("g/1.csv", 3, "bad", "A", "1.5", T(2024, 3, 2)),
    ]
    lines = spark.createDataFrame(rows, exports.EXPORT_LINE_SCHEMA)
    root = f"{scratch()}/readings"
    jobs.load_reading_exports(spark, lines, root)
    jobs.load_reading_exports(spark, lines, root)
    assert jobs.appended_readings(spark, root).count() == 1
    quarantined = jobs.appended_readings(spark, root, "quarantine").collect()
    assert [(r.line_no, r.reason) for r in quarantined] == [(3, "bad_end_date_time")]


def _loaded(spark, rows):
    return spark.createDataFrame(rows, LOADED_READING_SCHEMA)


# Made-up load batches: batch 3 holds a late row for January and a repeated row.
BATCHES = [
    (T(2024, 1, 5, 8), "A", 2.0, T(2024, 1, 5, 9), 1),
    (T(2024, 1, 6, 8), "A", -1.0, T(2024, 1, 6, 9), 1),
    (T(2024, 2, 1, 0), "B", 4.0, T(2024, 2, 1, 1), 2),
    (T(2024, 1, 9, 8), "A", 3.0, T(2024, 3, 1, 9), 3),
    (T(2024, 1, 9, 8), "A", 3.0, T(2024, 3, 1, 9), 3),
    (None, "A", 1.0, T(2024, 3, 1, 9), 3),
    (T(2024, 2, 3, 0), "B", float("nan"), T(2024, 3, 2, 9), 4),
]


class Stop(RuntimeError):
    pass


def _stop(_):
    raise Stop()


@pytest.mark.parametrize("kind", [MONTHLY, WEEKDAY])
def test_incremental_refresh_survives_a_stopped_run(spark, kind):
    loaded = _loaded(spark, BATCHES)
    summary = IncrementalSummary(spark, f"{scratch()}/summary", kind)
    summary.refresh(loaded.where(F.col("batch_id") <= 2))
    with pytest.raises(Stop):
        summary.refresh(loaded, before_commit=_stop)
    summary.refresh(loaded, max_batches=1)
    summary.refresh(loaded)
    assert summary.refresh(loaded) is None
    readings = loaded.select("end_date_time", "meter_name", "total_usage_kwh")
    if kind is MONTHLY:
        want = summaries.monthly_summary(readings)
    else:
        want = summaries.weekday_order(readings)
    assert sorted(map(repr, map(tuple, summary.published().collect()))) == sorted(
        map(repr, map(tuple, want.collect()))
    )


def test_overlapping_refreshes_lose_no_batch(spark):
    loaded = _loaded(spark, BATCHES)
    root = f"{scratch()}/summary"
    other = IncrementalSummary(spark, root, MONTHLY)
    summary = IncrementalSummary(spark, root, MONTHLY)
    runs = []

    def overtake(_):
        if not runs:
            runs.append(other.refresh(loaded.where(F.col("batch_id") <= 1)))

    summary.refresh(loaded, before_commit=overtake)
    want = summaries.monthly_summary(loaded.select("end_date_time", "meter_name", "total_usage_kwh"))
    assert runs[0] is not None
    assert sorted(map(repr, map(tuple, summary.published().collect()))) == sorted(map(repr, map(tuple, want.collect())))


def test_a_run_stopped_while_it_commits_leaves_nothing_behind(spark, monkeypatch):
    loaded = _loaded(spark, BATCHES)
    summary = IncrementalSummary(spark, f"{scratch()}/summary", MONTHLY)
    with monkeypatch.context() as stopped:
        stopped.setattr(storage, "move_once", lambda *_: _stop(None))
        with pytest.raises(Stop):
            summary.refresh(loaded)
    assert summary.published().isEmpty()
    summary.refresh(loaded)
    want = summaries.monthly_summary(loaded.select("end_date_time", "meter_name", "total_usage_kwh"))
    assert summary.published().count() == want.count()


@pytest.mark.parametrize("scheme", ["file", "other"])
def test_a_name_is_given_once(spark, monkeypatch, scheme):
    folder = scratch()
    for name in ("a", "b"):
        with open(f"{folder}/{name}", "w") as file:
            file.write(name)
    if scheme == "other":
        # The rename that other storage kinds get works on local files too.
        monkeypatch.setattr(storage, "HARD_LINKS", "none")
    assert storage.move_once(spark, f"{folder}/a", f"{folder}/1")
    assert not storage.move_once(spark, f"{folder}/b", f"{folder}/1")
    with open(f"{folder}/1") as file:
        assert file.read() == "a"


def test_overlapping_loads_append_a_file_once(spark):
    # Made-up export lines of two files; the second load begins while the first one runs.
    rows = [(f"g/{i}.csv", 1, "2024-03-01 10:00:00", "A", f"{i}.5", T(2024, 3, 2)) for i in (1, 2)]
    lines = spark.createDataFrame(rows, exports.EXPORT_LINE_SCHEMA)
    root = f"{scratch()}/readings"
    runs = []

    def overtake(_):
        if not runs:
            runs.append(jobs.load_reading_exports(spark, lines.where("export_file = 'g/1.csv'"), root))

    jobs.load_reading_exports(spark, lines, root, before_commit=overtake)
    assert sorted(r.total_usage_kwh for r in jobs.appended_readings(spark, root).collect()) == [1.5, 2.5]


def test_refresh_reads_all_rows_west_of_the_session_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        loaded = _loaded(spark, BATCHES)
        summary = IncrementalSummary(spark, f"{scratch()}/summary", MONTHLY)
        summary.refresh(loaded)
        want = summaries.monthly_summary(loaded.select("end_date_time", "meter_name", "total_usage_kwh"))
        assert summary.published().count() == want.count() > 0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_pivot_sees_readings_that_land_between_two_runs(spark):
    folder = f"{scratch()}/readings"
    row = (dt.datetime(2024, 3, 1, 10), "A", 10.0)
    schema = "end_date_time timestamp_ntz, meter_name string, total_usage_kwh double"
    totals = []
    for _ in range(2):
        spark.createDataFrame([row], schema).write.mode("append").parquet(folder)
        monthly = summaries.monthly_summary(spark.read.parquet(folder))
        totals.append(MonthByMeterTable(monthly).total_row().first().total_usage_kwh)
    assert totals == [10.0, 20.0]


def test_stream_restart_counts_each_row_once(spark):
    folder, out, ckpt = scratch(), scratch(), scratch()
    loaded = _loaded(spark, BATCHES)
    for b in (1, 2):
        loaded.where(F.col("batch_id") == b).coalesce(1).write.parquet(f"{folder}/chunk-{b}")
    q = streams.start_monthly_summary(streams.readings_stream(spark, f"{folder}/chunk-*", 1), out, ckpt, available_now=True)
    q.awaitTermination()
    for b in (3, 4):
        loaded.where(F.col("batch_id") == b).coalesce(1).write.parquet(f"{folder}/chunk-{b}")
    q = streams.start_monthly_summary(streams.readings_stream(spark, f"{folder}/chunk-*", 1), out, ckpt, available_now=True)
    q.awaitTermination()
    got = streams.read_monthly_summary(spark, out)
    want = summaries.monthly_summary(loaded.select("end_date_time", "meter_name", "total_usage_kwh"))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, map(tuple, want.collect())))
    jan = got.where(F.col("month") == dt.date(2024, 1, 1)).first()
    assert (jan.charging_events, jan.total_usage_kwh) == (2, 7.0)


def test_salted_join_equals_plain_join(spark):
    from meterlens.functions.joins import size_checked_join

    # Made-up rows: one hot key holds most of the big side.
    big = spark.createDataFrame([(1 if i % 4 else i % 7, i) for i in range(400)], "k int, v int")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, name string")
    for how in ("inner", "left_semi", "left_anti"):
        plain = sorted(map(tuple, big.join(small, "k", how).collect()))
        salted = sorted(map(tuple, size_checked_join(big, small, ["k"], ["v"], how, max_bytes=0, salts=8).collect()))
        assert salted == plain


def test_changelog_compaction_keeps_the_table(spark):
    from meterlens.streaming import changelog

    folder, out, ckpt = scratch(), scratch(), scratch()
    loaded = _loaded(spark, BATCHES)
    q = None
    for b in (1, 2, 3, 4):
        loaded.where(F.col("batch_id") == b).coalesce(1).write.parquet(f"{folder}/chunk-{b}")
        q = streams.start_monthly_summary(streams.readings_stream(spark, f"{folder}/chunk-*", 1), out, ckpt, available_now=True)
        q.awaitTermination()
        if b == 2:
            assert changelog.compact(spark, out, ["month", "meter_name"]) is not None
    before = sorted(map(repr, map(tuple, streams.read_monthly_summary(spark, out).collect())))
    changelog.compact(spark, out, ["month", "meter_name"])
    after = sorted(map(repr, map(tuple, streams.read_monthly_summary(spark, out).collect())))
    want = summaries.monthly_summary(loaded.select("end_date_time", "meter_name", "total_usage_kwh"))
    assert before == after == sorted(map(repr, map(tuple, want.collect())))
    assert len(changelog.committed_parts(spark, out)) == 1


def _rows_of(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_validation_publishes_both_halves_and_counts(spark):
    # The made-up batches plus a sentinel-time row and a blank meter name.
    folder = scratch()
    _loaded(spark, BATCHES + [(T(1970, 1, 1), "A", 1.0, T(2024, 1, 1), 9), (T(2030, 1, 1), " ", 1.0, T(2024, 1, 1), 9)]).write.parquet(
        f"{folder}/readings"
    )
    result = jobs.validate_readings(spark, f"{folder}/readings", f"{folder}/validated")
    counts = {r.issue: r.rows for r in result.counts.collect()}
    assert counts == {None: 5, "missing_time": 1, "nan_usage": 1, "sentinel_time": 1, "missing_meter": 1}
    assert result.validated.count() == 5
    assert result.quarantined.where(F.col("issue").isNull()).count() == 0
    assert storage.is_committed(spark, result.version)


def test_stream_export_loader_loads_redelivered_files_once(spark):
    # Made-up export files: file 2 is delivered twice, in a later arrival.
    rows = [
        ("g/1.csv", 1, "2024-03-01 10:00:00", "A", "1.5", T(2024, 3, 2)),
        ("g/2.csv", 1, "2024-03-02 10:00:00", "B", "2", T(2024, 3, 3)),
        ("g/2.csv", 2, "bad", "B", "2", T(2024, 3, 3)),
    ]
    lines = spark.createDataFrame(rows, exports.EXPORT_LINE_SCHEMA)
    folder, out, ckpt = scratch(), scratch(), scratch()
    lines.coalesce(1).write.parquet(f"{folder}/chunk-1")
    lines.where(F.col("export_file") == "g/2.csv").coalesce(1).write.parquet(f"{folder}/chunk-2")
    q = streams.start_load_exports(
        streams.export_lines_stream(spark, f"{folder}/chunk-*", 1), out, ckpt, True
    )
    q.awaitTermination()
    accepted = streams.read_loaded_exports(spark, out).collect()
    assert sorted((r.export_file, r.line_no) for r in accepted) == [("g/1.csv", 1), ("g/2.csv", 1)]
    quarantined = streams.read_loaded_exports(spark, out, "quarantine").collect()
    assert [(r.export_file, r.line_no) for r in quarantined] == [("g/2.csv", 2)]


def test_streams_keep_no_more_state_partitions_than_cores(spark):
    # Made-up export lines. Each partition of the state costs files in every micro-batch.
    folder, partitions = scratch(), spark.conf.get("spark.sql.shuffle.partitions")
    lines = [("a.csv", i, f"2024-01-01 00:00:0{i}", "A", "1.5", T(2024, 1, 1)) for i in range(5)]
    spark.createDataFrame(lines, exports.EXPORT_LINE_SCHEMA).write.parquet(f"{folder}/in")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        lines = streams.export_lines_stream(spark, f"{folder}/in")
        streams.start_load_exports(lines, f"{folder}/out", f"{folder}/checkpoint", available_now=True).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert streams.read_loaded_exports(spark, f"{folder}/out").count() == 5
    kept = [name for name in os.listdir(f"{folder}/checkpoint/state/0") if name.isdigit()]
    assert len(kept) == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("first", ["on disk", "in memory"])
def test_stream_state_stays_on_disk_and_old_checkpoints_go_on(spark, monkeypatch, first):
    folder, out, ckpt = scratch(), scratch(), scratch()
    loaded, kept, before = _loaded(spark, BATCHES), [], [spark.conf.get(name, None) for name in streams.STATE_STORE]
    for b in (1, 2, 3, 4):
        loaded.where(F.col("batch_id") == b).coalesce(1).write.parquet(f"{folder}/chunk-{b}")
        with monkeypatch.context() as m:
            if first == "in memory" and b == 1:
                m.setattr(streams, "STATE_STORE", {})
            q = streams.start_daily_meter_usage(streams.readings_stream(spark, f"{folder}/chunk-*"), out, ckpt, available_now=True)
        q.awaitTermination()
        kept.append(any(name.startswith("rocksdb") for name in q.lastProgress.stateOperators[0].customMetrics))
    assert kept == [first == "on disk"] * 4
    assert [spark.conf.get(name, None) for name in streams.STATE_STORE] == before
    want = summaries.daily_meter_usage(loaded.select("end_date_time", "meter_name", "total_usage_kwh"))
    got = streams.read_daily_meter_usage(spark, out).select(want.columns)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, map(tuple, want.collect())))
