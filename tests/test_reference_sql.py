"""Each query with a reference statement returns the statement's rows.

Runs over the sf0.01 tables and the small table copy with NULLs, NaN, repeated rows
and repeated keys.
"""

import os
import warnings

import pytest

from meterlens.plans import queries, reference_sql
from tests.compare import assert_same_rows, duckdb_rows

ORDERED = {"monthly_summary", "weekday_order", "filter_month_range",
           "filter_year_range", "filter_default_range", "distinct_meters", "weekday_facets"}

NAMES = [n for n in reference_sql.available() if hasattr(queries, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        got = getattr(queries, name)(spark, data_dir)
    want = duckdb_rows(reference_sql.statement(name), data_dir)
    assert_same_rows(got, want, ordered=name in ORDERED)
