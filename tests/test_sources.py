"""Readers: the declared schema is enforced, and database slices cover every row once."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from meterlens.sources import jdbc, tables
from meterlens.sources.readings import SchemaMismatch, check_schema, LOADED_READING_SCHEMA


def test_scan_keeps_every_row_and_value(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    df = tables.readings(spark, data_dir)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["timestamp_ntz", "string", "double"]
    con = duckdb.connect()
    n, = con.execute(f"SELECT count(*) FROM '{data_dir}/meter_readings.parquet'").fetchone()
    assert df.count() == n


def test_widening_and_rejection(spark):
    # A made-up stored row with a DECIMAL usage and an INT batch id.
    ok = spark.createDataFrame([(dt.datetime(2024, 1, 1), "A", Decimal("1.5"), dt.datetime(2024, 1, 1), 3)],
                               "end_date_time timestamp_ntz, meter_name string, total_usage_kwh decimal(10,3), "
                               "loaded_at timestamp_ntz, batch_id int")
    assert check_schema(ok, LOADED_READING_SCHEMA).schema == LOADED_READING_SCHEMA
    bad = ok.withColumn("meter_name", ok.batch_id)
    with pytest.raises(SchemaMismatch):
        check_schema(bad, LOADED_READING_SCHEMA)


def test_identifiers_are_quoted():
    assert jdbc.qualified_table('my"schema', "fact_meter_readings") == '"my""schema"."fact_meter_readings"'


@pytest.mark.parametrize("slices", [1, 2, 7, 40])
def test_slices_cover_each_row_once(data_root, slices):
    path = os.path.join(data_root, "odd", "meter_readings.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW readings AS SELECT * FROM '{path}'")
    months = con.execute(
        "SELECT year(end_date_time), month(end_date_time), count(*) FROM readings GROUP BY ALL"
    ).fetchall()
    total = sum(n for _, _, n in months)
    dated = {(y, m): n for y, m, n in months if y is not None}
    preds = jdbc.slice_predicates("end_date_time", jdbc.balanced_bounds(dated, slices))
    counts = [con.execute(f"SELECT count(*) FROM readings WHERE {p}").fetchone()[0] for p in preds]
    assert sum(counts) == total
    assert preds[-1] == '"end_date_time" IS NULL'
    assert counts[-1] > 0
    if slices > 1:
        assert len(preds) <= slices + 1
        assert max(counts[:-1]) <= sum(dated.values()) / slices + max(dated.values())
