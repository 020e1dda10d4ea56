"""Learned views of meter behaviour: profile clusters, forecasts and unusual readings.

All three learn from readings without data problems (see
:func:`meterlens.operators.quality.issue_of`). Readings under a respelled name count for
the registered meter they mean. A reading larger than the fleet's strongest charger can
deliver in a day is a register that wrapped around, not energy: ``unusual_readings``
reports every one of them, and the other two leave them out.

* ``weekday_profile_clusters``: each meter's share of positive energy per weekday,
  clustered with Spark ML's k-means and weighted by energy.
* ``forecast_monthly_usage``: per meter a level and a trend that recent months weigh most
  in, times a month-of-year pattern learned from the whole fleet.
* ``unusual_readings``: readings far above what is usual for their meter, hour and
  weekday, measured in ratios, so that meters with widely spread energies are not flagged
  for being so; and registers stuck on one value.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.functions.calendar import METER, TIME, USAGE, WEEKDAY_NAMES, day_no, month_start, reading_date
from meterlens.functions.materialize import materialize
from meterlens.operators.quality import issue_of, registered_names
from meterlens.operators.summaries import weekday_state

SHARE_COLUMNS = [f"share_{d.lower()}" for d in WEEKDAY_NAMES]


def clean_readings(loaded: DataFrame) -> DataFrame:
    """Readings (five stored columns) that carry none of the tagged problems."""
    issue = issue_of(F.col(TIME), F.col(METER), F.col(USAGE), F.col("loaded_at"))
    return loaded.where(issue.isNull())


def daily_limit_kwh(registry: DataFrame) -> float:
    """What the fleet's strongest charger delivers in 24 hours; no limit if no power is known."""
    strongest = registry.where(F.col("rated_power_kw") > 0).agg(F.max("rated_power_kw")).first()[0]
    return float("inf") if strongest is None else 24.0 * strongest


def _merged(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """A join that shuffles both tables and never sends one to every process.

    Tables per meter and hour grow with the fleet. Their files are so well compressed that
    Spark would take them for small, and the driver would have to hold them.
    """
    return left.join(right.hint("merge"), on, how)


def _by_registered_meter(per_name: DataFrame, registry: DataFrame) -> DataFrame:
    """``per_name`` with the registered name in place of respellings of it."""
    names = registered_names(per_name.select(METER).distinct(), registry)
    return _merged(per_name, names, [METER]).drop(METER).withColumnRenamed("registered", METER)


# Weekday profile clusters ----------------------------------------------------------


def weekday_shares(loaded: DataFrame, registry: DataFrame) -> DataFrame:
    """Per meter: its positive energy and the share of it that falls on each weekday."""
    energy = clean_readings(loaded).where(F.col(USAGE) <= daily_limit_kwh(registry))
    per_day = weekday_state(energy).groupBy(METER, "day_no").agg(F.sum(USAGE).alias(USAGE))
    total = F.sum(USAGE)
    shares = [
        (F.sum(F.when(F.col("day_no") == i, F.col(USAGE)).otherwise(0.0)) / total).alias(name)
        for i, name in enumerate(SHARE_COLUMNS, 1)
    ]
    return _by_registered_meter(per_day, registry).groupBy(METER).agg(total.alias(USAGE), *shares)


def weekday_profile_clusters(loaded: DataFrame, registry: DataFrame, k: int = 2, starts: int = 5) -> DataFrame:
    """Meters grouped by weekday-profile shape with k-means.

    Output: meter, cluster, profile kind (``depot-like`` for the cluster with the
    largest Monday-to-Friday share, ``public-like`` otherwise), the weekday share of
    its energy, the seven per-weekday shares and the energy. Fewer different profiles
    than ``k`` give fewer clusters. The tightest of ``starts`` clusterings is taken.
    """
    shares = materialize(weekday_shares(loaded, registry))
    weekday_share = sum([F.col(c) for c in SHARE_COLUMNS[2:6]], F.col(SHARE_COLUMNS[1])).alias("weekday_share")
    columns = [METER, "cluster", "profile_kind", weekday_share, *SHARE_COLUMNS, USAGE]
    k = min(k, shares.select(*SHARE_COLUMNS).distinct().count())
    if k < 2:  # No meters, or all alike: one cluster holds them all.
        return shares.withColumns({"cluster": F.lit(0), "profile_kind": F.lit("depot-like")}).select(*columns)
    features = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features").transform(shares)
    means = KMeans(k=k, featuresCol="features", predictionCol="cluster", weightCol=USAGE)
    model = min((means.setSeed(seed).fit(features) for seed in range(starts)), key=lambda m: m.summary.trainingCost)
    depot = max(range(len(model.clusterCenters())), key=lambda i: model.clusterCenters()[i][1:6].sum())
    kind = F.when(F.col("cluster") == depot, "depot-like").otherwise("public-like")
    return model.transform(features).withColumn("profile_kind", kind).select(*columns)


# Monthly forecast ------------------------------------------------------------------

# Each month weighs this much of the next one in a meter's level and trend.
MONTH_WEIGHT = 0.8
# Pulls the trend of a short history towards none.
TREND_PRIOR = 50.0


def monthly_history(loaded: DataFrame, registry: DataFrame) -> DataFrame:
    """Energy per registered meter and month, with the last day that has a reading."""
    energy = clean_readings(loaded).where(F.col(USAGE) <= daily_limit_kwh(registry))
    per_name = energy.groupBy(month_start(TIME).alias("month"), METER).agg(
        F.sum(USAGE).alias(USAGE), F.max(reading_date(TIME)).alias("last_day")
    )
    folded = _by_registered_meter(per_name, registry).join(registry.select(METER).distinct(), METER, "left_semi")
    return folded.groupBy("month", METER).agg(F.sum(USAGE).alias(USAGE), F.max("last_day").alias("last_day"))


def _months_between(earlier: Column, later: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def _month_pattern(months: DataFrame) -> DataFrame:
    """Per month of the year: the fleet's energy against the twelve months around it.

    Only months amid a year of charging count, so that a meter's start or end is no pattern.
    """
    by_month = Window.partitionBy(METER).orderBy("month")
    around = [by_month.rowsBetween(-6, 5), by_month.rowsBetween(-5, 6)]
    charged = F.when(F.col(USAGE) > 0, 1)
    full = (F.count(charged).over(around[0]) == 12) & (F.count(charged).over(around[1]) == 12)
    centred = (F.avg(USAGE).over(around[0]) + F.avg(USAGE).over(around[1])) / 2
    ratios = months.select(F.month("month").alias("month_no"), USAGE, F.when(full, centred).alias("centred"))
    ratios = ratios.where("centred is not null").groupBy("month_no")
    return ratios.agg((F.sum(USAGE) / F.sum("centred")).alias("pattern")).where("pattern > 0")


def forecast_monthly_usage(history: DataFrame, registry: DataFrame, horizon: int = 6) -> DataFrame:
    """Per meter in service: forecast energy of the next ``horizon`` months.

    All forecasts start in the same month, that of the day after the last reading; months
    before it are history, and a month without readings counts as no energy. Months after
    a meter's retirement have no forecast, nor have meters without history.
    """
    history = materialize(history)
    last_day = history.agg(F.max("last_day")).first()[0]
    following = F.trunc(F.date_add(F.lit(last_day).cast("date"), 1), "month")
    one_month = F.expr("INTERVAL 1 MONTH")
    past = history.where(F.col("month") < following)
    spans = past.groupBy(METER).agg(F.min("month").alias("first"))
    spans = spans.select(METER, F.explode(F.sequence("first", F.add_months(following, -1), one_month)).alias("month"))
    months = spans.join(past.select(METER, "month", USAGE), [METER, "month"], "left").fillna(0.0, [USAGE])
    pattern = _month_pattern(months)

    def with_pattern(df: DataFrame) -> DataFrame:
        joined = df.withColumn("month_no", F.month("month")).join(F.broadcast(pattern), "month_no", "left")
        return joined.fillna(1.0, ["pattern"])

    # Weighted least squares of the energy without its pattern on the month number (0: the last one).
    x = -_months_between(F.col("month"), F.add_months(following, -1)).cast("double")
    points = with_pattern(months).select(METER, x.alias("x"), (F.col(USAGE) / F.col("pattern")).alias("y"))
    w, x, y = F.pow(F.lit(MONTH_WEIGHT), -F.col("x")), F.col("x"), F.col("y")
    sums = {"w": w, "wx": w * x, "wy": w * y, "wxx": w * x * x, "wxy": w * x * y}
    fitted = points.groupBy(METER).agg(F.count("*").cast("int").alias("history_months"), *[F.sum(v).alias(k) for k, v in sums.items()])
    slope = F.expr(f"(wxy - wx * wy / w) / (wxx - wx * wx / w + {TREND_PRIOR})")
    fitted = fitted.withColumn("slope", slope).withColumn("level", F.expr("(wy - slope * wx) / w"))

    ahead = fitted.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    ahead = with_pattern(ahead.withColumn("month", F.add_months(following, F.col("step") - 1)))
    service = registry.groupBy(METER).agg(F.max(F.coalesce("retired_on", F.lit("9999-12-31").cast("date"))).alias("until"))
    forecast = F.greatest((F.col("level") + F.col("slope") * F.col("step")) * F.col("pattern"), F.lit(0.0))
    return ahead.join(service, METER).where(F.col("month") <= F.col("until")).select(
        METER, "month", forecast.alias("forecast_kwh"), "history_months"
    )


# Unusual readings ------------------------------------------------------------------

# Energies are counted on a scale of ratios, in steps of 2%.
RATIO_STEP = 0.02
# So many readings weigh as much as the wider group's value: the meter's for an hour and
# weekday, the fleet's for a meter.
PRIOR_READINGS = 10
# Smallest spread, so that a very steady meter may still vary by some percent.
LEAST_SPREAD = 0.1


def _blended(own: str, count: str, wider: str) -> Column:
    n = F.col(count)
    return (n * F.col(own) + PRIOR_READINGS * F.col(wider)) / (n + PRIOR_READINGS)


def usual_energy(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per stored name, hour and weekday: the usual energy's logarithm and its spread.

    The medians and the spread (from the median to the 90th percentile) come from counts
    per 2% step, a table that does not grow with the number of readings. Few readings
    lean on the values of their meter and of the fleet.
    """
    step = F.round(F.log(USAGE) / RATIO_STEP).cast("int").alias("step")
    per_name = materialize(readings.groupBy(METER, "hour", "day_no", step).agg(F.count("*").alias("n")))
    cell = [METER, "hour", "day_no"]
    counts = _by_registered_meter(per_name, registry).withColumn("log", F.col("step") * RATIO_STEP)
    median = F.percentile("log", F.lit(0.5), F.col("n"))
    meters = counts.groupBy(METER).agg(median.alias("meter_log"), F.sum("n").alias("meter_n"))
    cells = _merged(counts.groupBy(*cell).agg(median.alias("cell_log"), F.sum("n").alias("cell_n")), meters, [METER])
    cells = materialize(cells.select(*cell, "meter_n", _blended("cell_log", "cell_n", "meter_log").alias("usual_log")))
    above = F.round((F.col("log") - F.col("usual_log")) / RATIO_STEP) * RATIO_STEP
    above = _merged(counts, cells, cell).select(METER, "n", "meter_n", above.alias("above"))
    width = F.percentile("above", F.lit(0.9), F.col("n")) - F.percentile("above", F.lit(0.5), F.col("n"))
    fleet_width = F.lit(above.agg(width).first()[0])
    widths = above.groupBy(METER, "meter_n").agg(width.alias("meter_width")).withColumn("fleet_width", fleet_width)
    spread = F.greatest(_blended("meter_width", "meter_n", "fleet_width"), F.lit(LEAST_SPREAD))
    usual = _merged(cells, widths.select(METER, spread.alias("spread")), [METER]).withColumnRenamed(METER, "registered")
    names = registered_names(per_name.select(METER).distinct(), registry)
    return _merged(usual, names, ["registered"]).select(*cell, "usual_log", "spread")


def unusual_readings(loaded: DataFrame, registry: DataFrame, threshold: float = 5.0, stuck_repeats: int = 4) -> DataFrame:
    """Readings far above their meter's usual energy for that hour and weekday.

    ``reason`` is ``rollover`` (more than any charger delivers in a day), ``spike`` (more
    than ``threshold`` spreads above the usual energy) or ``stuck`` (the same energy at
    least ``stuck_repeats`` times on one day of a meter). Readings sent again count once.
    """
    day = reading_date(TIME)
    charging = clean_readings(loaded).where(F.col(USAGE) > 0).select(TIME, METER, USAGE).distinct()
    charging = materialize(charging.withColumns({"hour": F.hour(TIME), "day_no": day_no(day).cast("long"), "day": day}))
    limit = daily_limit_kwh(registry)
    plausible = charging.where(F.col(USAGE) <= limit)
    usual = materialize(usual_energy(plausible, registry))
    repeated = plausible.groupBy(METER, "day", USAGE).agg(F.count("*").alias("repeats"))
    repeated = materialize(repeated.where(F.col("repeats") >= stuck_repeats))
    # An hour of one weekday, or a value on one day, is a small part of even the busiest meter's readings.
    scored = _merged(charging, usual, [METER, "hour", "day_no"], "left")
    scored = _merged(scored, repeated, [METER, "day", USAGE], "left")
    score = (F.log(USAGE) - F.col("usual_log")) / F.col("spread")
    reason = (
        F.when(F.col(USAGE) > limit, "rollover")
        .when(score > threshold, "spike")
        .when(F.col("repeats").isNotNull(), "stuck")
    )
    return scored.select(
        TIME, METER, USAGE, "hour", "day_no", F.exp("usual_log").alias("usual_kwh"), score.alias("score"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())
