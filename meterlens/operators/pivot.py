"""The month-by-meter table with its row, column and grand totals.

The dashboard pivots the cleaned monthly summary so that each meter becomes a pair
of columns (charging days, energy), fills empty cells with zero, appends a total
row and two total columns. Here the table is kept in **long form**: one row per
cell, with ``meter_pos`` giving the column pair's position (meters in ascending
code-point order of their exact names, so ``'Total'`` and ``'total'`` are two
meters) and ``row_no`` the row's position. Totals are told apart by ``col_kind`` or
``row_kind``, never by NULLs or names, so a meter called ``Total`` cannot collide
with the totals.

The grid of every month with every meter is the table's own shape. It is generated
by exploding row numbers per meter and joining the month list on them, an
equi-join whose work is linear in the number of cells; no cartesian product is
planned. Zero fill is not gap fill: a month with no readings has no row, and a
meter with none in the range has no columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.functions.calendar import METER, USAGE
from meterlens.functions.materialize import materialize
from meterlens.functions.ranking import sequential_positions
from meterlens.operators.totals import cleaned_monthly

CELL_COLUMNS = ["year_no", "month_no", METER, "meter_pos", "charging_events", USAGE]
TEXT_ROW_COLUMNS = ["year_no", "month_no", "row_no", METER, "meter_pos", "charging_events", USAGE]
WITH_TOTALS_COLUMNS = [
    "year_no", "month_no", "row_no", "col_kind", METER, "meter_pos", "charging_events", USAGE,
]
TOTAL_ROW_KEYS = ("Total", "")


class MonthByMeterTable:
    """The month-by-meter table of a range-filtered monthly summary.

    ``monthly`` is a monthly summary already restricted to the chosen range. The
    meter list defaults to the meters present; ``meters`` may instead give a fixed
    column list (for example every registered meter), in which case only those
    meters' rows are used. The cleaned cells and the small key lists are written once,
    because every part of the table joins against them.
    """

    def __init__(self, monthly: DataFrame, meters: DataFrame | None = None):
        cells = cleaned_monthly(monthly)
        if meters is not None:
            names = meters.select(METER).where(F.col(METER).isNotNull()).distinct()
            cells = cells.join(names, METER, "left_semi")
        else:
            names = None
        self.cells = materialize(cells)
        self._names = self.cells.select(METER).distinct() if meters is None else names

    @cached_property
    def _keys(self) -> DataFrame:
        """Meter names and month keys numbered in one sorted pass.

        Meters (kind 0) sort before months (kind 1), so a meter's position is its
        rank among meters and a month's row number is its rank minus the number of
        meters. One range sort and one ``zipWithIndex`` serve both lists.
        """
        meters = self._names.select(
            F.lit(0).alias("_kind"), METER,
            F.lit(None).cast("long").alias("year_no"), F.lit(None).cast("long").alias("month_no"),
        )
        months = self.cells.select("year_no", "month_no").distinct().select(
            F.lit(1).alias("_kind"), F.lit(None).cast("string").alias(METER), "year_no", "month_no",
        )
        order = ["_kind", METER, "year_no", "month_no"]
        return materialize(sequential_positions(meters.unionByName(months), order, "_pos"))

    @cached_property
    def _counts(self) -> dict[int, int]:
        return {r["_kind"]: r["n"] for r in self._keys.groupBy("_kind").agg(F.count(F.lit(1)).alias("n")).collect()}

    @cached_property
    def n_meters(self) -> int:
        return self._counts.get(0, 0)

    @cached_property
    def n_months(self) -> int:
        return self._counts.get(1, 0)

    @property
    def meters(self) -> DataFrame:
        """``meter_name, meter_pos`` for every column pair."""
        return self._keys.where(F.col("_kind") == 0).select(METER, F.col("_pos").alias("meter_pos"))

    @property
    def months(self) -> DataFrame:
        """``year_no, month_no, row_no`` for every month row, months ascending."""
        return self._keys.where(F.col("_kind") == 1).select(
            "year_no", "month_no", (F.col("_pos") - F.lit(self.n_meters)).alias("row_no")
        )

    def grid(self) -> DataFrame:
        """Every month row with every meter column pair."""
        if self.n_meters == 0:
            return self.months.select(
                "year_no",
                "month_no",
                "row_no",
                F.lit(None).cast("string").alias(METER),
                F.lit(0).cast("long").alias("meter_pos"),
            ).limit(0)
        # Months are expanded per meter, with meters dealt over a fixed number of tasks:
        # there are few months, and one task would otherwise make the whole grid.
        tasks = int(self.cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        exploded = self.meters.repartition(min(tasks, self.n_meters), "meter_pos").select(
            METER,
            "meter_pos",
            F.explode(F.sequence(F.lit(1).cast("long"), F.lit(self.n_months).cast("long"))).alias("row_no"),
        )
        return exploded.join(self.months, "row_no").select("year_no", "month_no", "row_no", METER, "meter_pos")

    def cells_with_gaps(self) -> DataFrame:
        """One row per grid cell; both measures NULL where the meter has no row that month."""
        values = self.cells.select("year_no", "month_no", METER, "charging_events", USAGE)
        return self.grid().join(values, ["year_no", "month_no", METER], "left")

    def zero_filled(self) -> DataFrame:
        """Grid cells with empty cells as 0 and 0.0, plus their ``row_no``."""
        return self.cells_with_gaps().select(
            "year_no",
            "month_no",
            "row_no",
            METER,
            "meter_pos",
            F.coalesce("charging_events", F.lit(0).cast("long")).alias("charging_events"),
            F.coalesce(USAGE, F.lit(0.0)).alias(USAGE),
        )

    def total_row(self) -> DataFrame:
        """The total row: each meter's values summed over all month rows, unrounded."""
        sums = self.cells.groupBy(METER).agg(
            F.sum("charging_events").cast("long").alias("charging_events"),
            F.sum(USAGE).alias(USAGE),
        )
        return self.meters.join(sums, METER, "left").select(
            F.lit(TOTAL_ROW_KEYS[0]).alias("year_no"),
            F.lit(TOTAL_ROW_KEYS[1]).alias("month_no"),
            F.lit(self.n_months + 1).cast("long").alias("row_no"),
            METER,
            "meter_pos",
            F.coalesce("charging_events", F.lit(0).cast("long")).alias("charging_events"),
            F.coalesce(USAGE, F.lit(0.0)).alias(USAGE),
        )

    def month_rows_as_text(self) -> DataFrame:
        """Zero-filled month rows with their keys as unpadded decimal text."""
        return self.zero_filled().select(
            F.col("year_no").cast("string").alias("year_no"),
            F.col("month_no").cast("string").alias("month_no"),
            "row_no",
            METER,
            "meter_pos",
            "charging_events",
            USAGE,
        )

    def with_total_row(self) -> DataFrame:
        """Month rows (text keys) followed by the total row ``('Total', '')``."""
        return self.month_rows_as_text().unionByName(self.total_row())

    def month_totals(self) -> DataFrame:
        """Per month: both measures summed across the meters of the table."""
        return self.cells.groupBy("year_no", "month_no").agg(
            F.sum("charging_events").cast("long").alias("charging_events"),
            F.sum(USAGE).alias(USAGE),
        )

    def with_row_totals(self) -> DataFrame:
        """Month rows with a trailing ``total`` column pair holding each month's totals."""
        meter_cells = self.zero_filled().select(
            "year_no", "month_no", F.lit("meter").alias("col_kind"), METER, "meter_pos",
            "charging_events", USAGE,
        )
        totals = self.months.join(self.month_totals(), ["year_no", "month_no"]).select(
            "year_no",
            "month_no",
            F.lit("total").alias("col_kind"),
            F.lit(None).cast("string").alias(METER),
            F.lit(self.n_meters + 1).cast("long").alias("meter_pos"),
            "charging_events",
            USAGE,
        )
        return meter_cells.unionByName(totals)

    def with_totals(self) -> DataFrame:
        """Month rows and the total row, each with a trailing total pair; the corner
        is the grand total of the cleaned range."""
        meter_cells = self.with_total_row().withColumn("col_kind", F.lit("meter"))
        month_totals = self.months.join(self.month_totals(), ["year_no", "month_no"]).select(
            F.col("year_no").cast("string").alias("year_no"),
            F.col("month_no").cast("string").alias("month_no"),
            "row_no",
            "charging_events",
            USAGE,
        )
        grand = self.cells.agg(
            F.sum("charging_events").cast("long").alias("charging_events"),
            F.sum(USAGE).alias(USAGE),
            F.count(F.lit(1)).alias("_n"),
        ).where(F.col("_n") > 0).select(
            F.lit(TOTAL_ROW_KEYS[0]).alias("year_no"),
            F.lit(TOTAL_ROW_KEYS[1]).alias("month_no"),
            F.lit(self.n_months + 1).cast("long").alias("row_no"),
            "charging_events",
            USAGE,
        )
        totals = month_totals.unionByName(grand).select(
            "year_no",
            "month_no",
            "row_no",
            F.lit("total").alias("col_kind"),
            F.lit(None).cast("string").alias(METER),
            F.lit(self.n_meters + 1).cast("long").alias("meter_pos"),
            "charging_events",
            USAGE,
        )
        return meter_cells.select(*WITH_TOTALS_COLUMNS).unionByName(totals)


def totals_long(monthly: DataFrame) -> DataFrame:
    """Cells plus month, meter and grand totals as flagged rows, for very wide fleets.

    One ``cube`` over (month, meter) yields every level in a single aggregation;
    ``grouping_id`` tells the levels apart, so NULLs never stand for totals.
    """
    cells = cleaned_monthly(monthly)
    cubed = cells.cube("month", METER).agg(
        F.grouping_id().alias("_level"),
        F.sum("charging_events").cast("long").alias("charging_events"),
        F.sum(USAGE).alias(USAGE),
    )
    kind = (
        F.when(F.col("_level") == 0, "cell")
        .when(F.col("_level") == 1, "month_total")
        .when(F.col("_level") == 2, "meter_total")
        .otherwise("grand_total")
    )
    return cubed.select(
        kind.alias("row_kind"),
        F.year("month").cast("long").alias("year_no"),
        F.month("month").cast("long").alias("month_no"),
        METER,
        "charging_events",
        USAGE,
    )


def weekday_facets(weekday: DataFrame) -> DataFrame:
    """Weekday energy per meter with the years side by side, as crosstab cells.

    ``weekday`` is a year-range-filtered weekday profile. Each (meter, weekday) row
    group gets one cell per distinct year present; a NULL meter is its own row group
    and cells without energy stay NULL.
    """
    # The years, the row groups and the values all come from this small profile.
    rows = materialize(weekday.where(F.col("year").isNotNull()))
    groups = rows.select(METER, "day_name", "day_no").distinct()
    years = materialize(sequential_positions(rows.select("year").distinct(), ["year"], "year_pos"))
    n_years = years.count()
    if n_years == 0:
        return rows.select(METER, "day_no", "day_name", "year", USAGE).limit(0)
    grid = groups.select(
        METER,
        "day_name",
        "day_no",
        F.explode(F.sequence(F.lit(1).cast("long"), F.lit(n_years).cast("long"))).alias("year_pos"),
    ).join(years, "year_pos")
    values = rows.select(
        F.col(METER).alias("_meter"), F.col("day_name").alias("_day"), F.col("year").alias("_year"), USAGE
    )
    joined = grid.join(
        values,
        (grid[METER].eqNullSafe(values["_meter"]))
        & (grid["day_name"] == values["_day"])
        & (grid["year"] == values["_year"]),
        "left",
    )
    return joined.select(METER, "day_no", "day_name", "year", USAGE).orderBy(
        F.asc_nulls_last(METER), F.asc_nulls_last("day_no"), F.asc_nulls_last("year")
    )
