"""Keeping a small intermediate result that several jobs read.

A summary that feeds several eager steps (position numbering, counts, the final
plan) would otherwise be recomputed from the readings by each of them. It is written to
a new folder and read from there. Nothing is kept in the session's cache, so the next
query over the same table sees the readings that have landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterlens.plans import storage


def materialize(df: DataFrame) -> DataFrame:
    path = storage.scratch_root(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
