"""Every runnable query over empty tables: no failure, and the empty answers the
summaries promise (no rows, or has-data flags that are false)."""

import os
import warnings

import pyarrow.parquet as pq
import pytest

from meterlens.plans import queries

TABLES = ["meter_readings", "reading_exports", "charger_meters", "dashboard_requests"]
NAMES = [n for n in dir(queries) if not n.startswith("_") and callable(getattr(queries, n))
         and getattr(getattr(queries, n), "__module__", "") == queries.__name__]


@pytest.fixture(scope="module")
def empty_dir(data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for t in TABLES:
        schema = pq.read_schema(os.path.join(data_root, "odd", f"{t}.parquet"))
        pq.write_table(schema.empty_table(), str(folder / f"{t}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_on_empty_tables(spark, empty_dir, name):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        rows = getattr(queries, name)(spark, empty_dir).collect()
    if name in ("has_data",):
        assert all(not r.has_data for r in rows)
    elif name == "filter_inverted_range":
        assert all(r.rows == 0 for r in rows)
    elif name == "dashboard_page_run":
        assert all(r.rows == 0 for r in rows)
    else:
        assert rows == []
