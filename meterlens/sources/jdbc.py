"""Reading the readings table from an external SQL database in parallel slices.

Spark's JDBC source reads one partition per predicate. The predicates here cut the
end-time axis into half-open slices ``[b_i, b_i+1)``, open at both ends, plus one
slice for rows whose end time is NULL, so every stored row is read exactly once
whatever the number of slices. Schema and table names are quoted as identifiers,
never pasted into SQL text as they are, and credentials come from the caller at
run time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterlens.functions.calendar import METER, TIME, USAGE
from meterlens.sources.readings import READING_SCHEMA, check_schema


def quote_identifier(name: str, quote: str = '"') -> str:
    """A SQL identifier in quotes, with embedded quote characters doubled."""
    return quote + name.replace(quote, quote * 2) + quote


def qualified_table(schema: str | None, table: str, quote: str = '"') -> str:
    parts = ([schema] if schema else []) + [table]
    return ".".join(quote_identifier(p, quote) for p in parts)


def _literal(ts: dt.datetime) -> str:
    return f"TIMESTAMP '{ts.isoformat(sep=' ')}'"


def balanced_bounds(month_rows: Mapping[tuple[int, int], int], slices: int) -> list[dt.datetime]:
    """Month starts that cut the rows per (year, month) into at most ``slices`` like shares.

    No slice holds more than an equal share and one month.
    """
    share = sum(month_rows.values()) / max(slices, 1)
    bounds, held = [], 0
    for (year, month), rows in sorted(month_rows.items()):
        if held and held >= share:
            bounds.append(dt.datetime(year, month, 1))
            held = 0
        held += rows
    return bounds


def slice_predicates(column: str, bounds: Sequence[dt.datetime], quote: str = '"') -> list[str]:
    """Predicates covering every row once: open-ended time slices and the NULL slice."""
    c = quote_identifier(column, quote)
    if not bounds:
        return [f"{c} IS NOT NULL", f"{c} IS NULL"]
    preds = [f"{c} < {_literal(bounds[0])}"]
    preds += [f"{c} >= {_literal(a)} AND {c} < {_literal(b)}" for a, b in zip(bounds, bounds[1:])]
    preds.append(f"{c} >= {_literal(bounds[-1])}")
    preds.append(f"{c} IS NULL")
    return preds


def read_readings_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    schema: str | None = None,
    slices: int = 16,
    quote: str = '"',
) -> DataFrame:
    """The three reading columns of ``schema.table`` read in ``slices`` parallel slices.

    ``properties`` carries the driver class and credentials (``user``, ``password``)
    supplied at run time. The slices follow the rows per month, which one aggregate query
    counts first, so that a few misdated readings do not leave most slices empty.
    """
    source = qualified_table(schema, table, quote)
    props = {"preferTimestampNTZ": "true", **properties}
    ts = quote_identifier(TIME, quote)
    year, month = f"EXTRACT(YEAR FROM {ts})", f"EXTRACT(MONTH FROM {ts})"
    counts = f"(SELECT {year} AS y, {month} AS m, COUNT(*) AS n FROM {source} WHERE {ts} IS NOT NULL GROUP BY {year}, {month}) months"
    rows = spark.read.jdbc(url, counts, properties=props).collect()
    bounds = balanced_bounds({(int(y), int(m)): int(n) for y, m, n in rows}, slices)
    cols = ", ".join(quote_identifier(c, quote) for c in (TIME, METER, USAGE))
    df = spark.read.jdbc(
        url,
        f"(SELECT {cols} FROM {source}) readings",
        predicates=slice_predicates(TIME, bounds, quote),
        properties=props,
    )
    return check_schema(df, READING_SCHEMA)
