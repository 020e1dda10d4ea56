"""Reading the meter readings fact table.

The table has no key: one row per reading as stored, possibly repeated. Only three
columns feed the summaries; the load columns (``loaded_at``, ``batch_id``) feed the
data-quality and incremental jobs. Every reader checks names and types against the
declared schema before any row is read, so a wrong table fails fast instead of
producing a plausible-looking summary.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meterlens.functions.calendar import METER, TIME, USAGE

READING_SCHEMA = T.StructType(
    [
        T.StructField(TIME, T.TimestampNTZType(), True),
        T.StructField(METER, T.StringType(), True),
        T.StructField(USAGE, T.DoubleType(), True),
    ]
)

LOADED_READING_SCHEMA = T.StructType(
    READING_SCHEMA.fields
    + [
        T.StructField("loaded_at", T.TimestampNTZType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)

# Types accepted for a declared type: a DECIMAL or FLOAT usage column is widened to
# DOUBLE, an INT batch id to BIGINT. Anything else is rejected.
_WIDENINGS = {
    T.DoubleType(): (T.FloatType, T.DecimalType, T.IntegerType, T.LongType),
    T.LongType(): (T.IntegerType, T.ShortType),
}


class SchemaMismatch(ValueError):
    """Raised when a table lacks a declared column or has an incompatible type."""


def check_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Validate ``df`` against ``schema`` and project it to exactly those columns.

    Columns are matched by exact name. Compatible numeric types are cast to the
    declared type; any other difference raises :class:`SchemaMismatch`. Only the
    schema is inspected, so no Spark job runs.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    projection = []
    for field in schema.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name!r}")
            continue
        actual = present[field.name]
        if actual == field.dataType:
            projection.append(df[field.name])
        elif isinstance(actual, _WIDENINGS.get(field.dataType, ())):
            projection.append(df[field.name].cast(field.dataType).alias(field.name))
        else:
            problems.append(
                f"column {field.name!r} has type {actual.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*projection)


def _load(spark: SparkSession, source: str, fmt: str) -> DataFrame:
    if fmt == "table":
        return spark.table(source)
    return spark.read.format(fmt).load(source)


def read_readings(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """The three reading columns of a readings table, schema-checked.

    ``source`` is a file folder (``fmt`` = ``parquet``, ``orc`` ...) or, with
    ``fmt="table"``, a catalog table name. The scan reads only the three columns.
    """
    df = check_schema(_load(spark, source, fmt), READING_SCHEMA)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_loaded_readings(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """All five stored columns, including the load batch and its landing time."""
    return check_schema(_load(spark, source, fmt), LOADED_READING_SCHEMA)


def to_readings(df: DataFrame, time: str, meter: str, usage: str) -> DataFrame:
    """Recast another table's columns as readings, checking the result's schema."""
    projected = df.select(
        df[time].alias(TIME), df[meter].alias(METER), df[usage].alias(USAGE)
    )
    return check_schema(projected, READING_SCHEMA)
