"""Locating the project's tables in a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files): ``meter_readings``, ``reading_exports``,
``charger_meters`` and ``dashboard_requests``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterlens.sources.readings import check_schema, read_loaded_readings, read_readings

READINGS = "meter_readings"
EXPORTS = "reading_exports"
REGISTRY = "charger_meters"
REQUESTS = "dashboard_requests"

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("meter_name", T.StringType(), False),
        T.StructField("site_name", T.StringType(), True),
        T.StructField("time_zone", T.StringType(), True),
        T.StructField("rated_power_kw", T.DoubleType(), True),
        T.StructField("commissioned_on", T.DateType(), True),
        T.StructField("retired_on", T.DateType(), True),
        T.StructField("location_note", T.StringType(), True),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("requested_at", T.TimestampNTZType(), False),
        T.StructField("start_date", T.DateType(), True),
        T.StructField("end_date", T.DateType(), True),
        T.StructField("chosen_meters", T.ArrayType(T.StringType(), True), True),
        T.StructField("zoom_from", T.DateType(), True),
        T.StructField("zoom_to", T.DateType(), True),
        T.StructField("probe_date", T.DateType(), True),
    ]
)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reading columns of ``meter_readings``."""
    return read_readings(spark, table_path(data_dir, READINGS))


def loaded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five stored columns of ``meter_readings``."""
    return read_loaded_readings(spark, table_path(data_dir, READINGS))


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet registry ``charger_meters``."""
    df = spark.read.parquet(table_path(data_dir, REGISTRY))
    return check_schema(df, _nullable(REGISTRY_SCHEMA))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard page requests with the parameters users picked."""
    df = spark.read.parquet(table_path(data_dir, REQUESTS))
    return check_schema(df, _nullable(REQUEST_SCHEMA))


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw gateway export lines ``reading_exports``, all text columns as written."""
    from meterlens.sources.exports import EXPORT_LINE_SCHEMA

    return check_schema(spark.read.parquet(table_path(data_dir, EXPORTS)), EXPORT_LINE_SCHEMA)


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
