"""Row comparison of a Spark result with a DuckDB statement over the same files."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["meter_readings", "reading_exports", "charger_meters", "dashboard_requests"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


class Rows:
    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows

    def __len__(self):
        return len(self.rows)


def duckdb_rows(sql: str, data_dir: str) -> Rows:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Rows(columns, cur.fetchall())


def _norm(value):
    if value is None:
        return ("null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 6))
    if isinstance(value, bool):
        return ("v", value)
    if isinstance(value, int):
        return ("num", value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return ("v", value)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same_rows(spark_df, expected: Rows, ordered: bool = False):
    """Same columns in order and the same multiset (or sequence) of rows."""
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, expected.columns)
    got = spark_rows(spark_df)
    want = [tuple(_norm(v) for v in r) for r in expected.rows]
    if not ordered:
        got = sorted(got, key=repr)
        want = sorted(want, key=repr)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
