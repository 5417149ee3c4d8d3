"""Forecasts of used space and fill dates.

The inputs are usage histories: one row per group and capture with ``name``,
``snap_id``, ``snap_timestamp``, ``total_mb``, ``usable_file_mb`` and
``space_used``.  Every per-group figure is one ``groupBy("name")`` aggregate
(partial aggregation before the shuffle, so a group with many captures never
gathers its rows in one place); global bounds are scalar subqueries that
Catalyst runs once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spacetrack.functions.dates import (
    add_months_keeping_month_end, add_years_clamped, date_of_epoch_second,
    date_plus_fractional_days, epoch_day_number, epoch_days, epoch_seconds, format_day)
from spacetrack.functions.numeric import truncate_rounded
from spacetrack.operators.history import top_k

HORIZONS = (3, 6, 12)
MILLENNIUM = 946_684_800  # 2000-01-01 in epoch seconds; times are counted from here where squares are summed


def _xy(history: DataFrame) -> DataFrame:
    return history.withColumn("x", epoch_seconds("snap_timestamp").cast("double")) \
                  .withColumn("y", F.col("space_used").cast("double"))


def project_usage(history: DataFrame, months: Sequence[int] = HORIZONS) -> DataFrame:
    """Per-group least-squares line of used space on epoch seconds, evaluated
    at each horizon: the latest capture time moved ``h`` months.

    The horizon is the maximum of the shifted times, which near month ends can
    differ from the shifted maximum.  Projections are rounded to 4 decimals and
    truncated toward zero; a group whose times are all equal gets NULL.
    """
    h = _xy(history)
    aggs = [F.regr_slope("y", "x").alias("m"), F.regr_intercept("y", "x").alias("b")]
    aggs += [F.max(add_months_keeping_month_end("snap_timestamp", n)).alias(f"t{n}") for n in months]
    fit = h.groupBy("name").agg(*aggs)
    horizons = F.array(*[F.struct(F.lit(n).cast("int").alias("horizon_months"),
                                  F.col(f"t{n}").alias("forecast_timestamp")) for n in months])
    out = fit.select("name", "m", "b", F.inline(horizons))
    value = F.col("m") * epoch_seconds("forecast_timestamp") + F.col("b")
    return out.select("name", "horizon_months", "forecast_timestamp",
                      truncate_rounded(value).alias("forecast_space"))


def project_one_year(history: DataFrame) -> DataFrame:
    """Earlier variant: one year past each group's latest capture, untruncated."""
    h = _xy(history)
    fit = h.groupBy("name").agg(F.regr_slope("y", "x").alias("m"),
                                F.regr_intercept("y", "x").alias("b"),
                                F.max("snap_timestamp").alias("latest"))
    year = add_years_clamped("latest", 1)
    return fit.select(
        "name", year.alias("forecast_year"),
        (F.col("m") * epoch_seconds(year) + F.col("b")).alias("forecasted_space"))


def backtest(history: DataFrame, horizon_months: int = 3) -> DataFrame:
    """Forecasts from the captures before each month's start, beside what was observed later.

    One row per group and ``cutoff`` (the first of a month) with captures at two times before
    it and one ``horizon_months`` after it or later.  The least-squares line of the
    earlier captures is read at the time of the earliest such capture (of equals, the highest id).

    History is summed up once per group and month.  A line over all earlier months comes
    from running sums, so no capture is read once for every cutoff.  The sums are exact
    integers, which keeps small slopes over large times precise.
    """
    x = (epoch_seconds("snap_timestamp") - MILLENNIUM).cast("decimal(20,0)")
    y, whole = F.col("space_used").cast("decimal(18,0)"), "decimal(38,0)"
    sums = {"n": F.lit(1), "sx": x, "sy": y, "sxx": x * x, "sxy": x * y}
    months = history.groupBy("name", F.trunc("snap_timestamp", "month").alias("month")).agg(
        *[F.sum(c).cast(whole).alias(k) for k, c in sums.items()], F.min(x).alias("low"), F.max(x).alias("high"),
        F.min(F.struct("snap_timestamp", (-F.col("snap_id")).alias("newest"), x.alias("x"), "space_used")).alias("first"))
    by_time = Window.partitionBy("name").orderBy("month")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)

    def month_starts(after: Column, until: Column) -> Column:
        return F.explode(F.sequence(F.add_months(after, 1), until, F.expr("INTERVAL 1 MONTH")))

    # A cutoff sees all months before it, up to the next month with captures ...
    seen = months.select(
        "name", "month", F.lead("month").over(by_time).alias("next"), *[F.sum(k).over(so_far).cast(whole).alias(k) for k in sums],
        (F.min("low").over(so_far) < F.max("high").over(so_far)).alias("has_line")).where("has_line AND next IS NOT NULL")
    seen = seen.withColumn("cutoff", month_starts(F.col("month"), F.col("next")))
    # ... and a target is the first capture of the first month that has any.
    targets = months.select(
        "name", "month", F.lag("month").over(by_time).alias("before"), F.col("first.snap_timestamp").alias("observed_at"),
        F.col("first.x").alias("x"), F.col("first.space_used").alias("actual_space")).where("before IS NOT NULL").withColumn(
        "due", month_starts(F.col("before"), F.col("month"))).drop("month", "before")
    rows = seen.withColumn("due", F.add_months("cutoff", horizon_months)).join(targets, ["name", "due"])
    n, sx, sy, sxx, sxy = (F.col(k) for k in sums)
    slope = (n * sxy - sx * sy).cast("double") / (n * sxx - sx * sx).cast("double")
    value = (sy.cast("double") + slope * (n * F.col("x") - sx).cast("double")) / n.cast("double")
    return rows.select(
        "name", "cutoff", n.cast("long").alias("trained_on"), "observed_at",
        truncate_rounded(value).alias("forecast_space"), "actual_space").withColumn(
        "error_mb", F.col("forecast_space") - F.col("actual_space")).withColumn(
        "error_pct", F.when(F.col("actual_space") != 0, 100 * F.abs("error_mb") / F.abs("actual_space")))


def _endpoint(cond, order) -> list:
    """max_by picks over rows matching ``cond``; other rows order as NULL and are skipped."""
    row = F.struct("snap_timestamp", "total_mb", "usable_file_mb", "space_used")
    return F.max_by(F.when(cond, row), F.when(cond, order))


def fill_dates(history: DataFrame, endpoints: str = "global", rate_offset: float = 1.0) -> DataFrame:
    """Date each group runs out of usable space, from two observations.

    ``endpoints="global"``: the group's rows at the earliest and latest time of
    the whole history; groups missing from either are left out.
    ``endpoints="per_group"``: each group's own earliest and latest rows, so
    every group has a row.  Ties at one time go to the highest ``snap_id``.

    The daily rate is the change in used space over the calendar days between
    the two dates; the fill date is the last date plus
    ``usable_file_mb / (rate + rate_offset)`` days.  The offset of 1 is the
    established formula: a flat group still "fills" at 1 MB a day.
    """
    ts = F.col("snap_timestamp")
    if endpoints == "global":
        bounds = history.agg(F.struct(F.min("snap_timestamp").alias("t0"),
                                      F.max("snap_timestamp").alias("t1"))).scalar()
        t0, t1 = bounds.getField("t0"), bounds.getField("t1")
        first = _endpoint(ts == t0, F.col("snap_id"))
        last = _endpoint(ts == t1, F.col("snap_id"))
    elif endpoints == "per_group":
        first = F.min_by(F.struct("snap_timestamp", "total_mb", "usable_file_mb", "space_used"),
                         F.struct(ts, -F.col("snap_id")))
        last = F.max_by(F.struct("snap_timestamp", "total_mb", "usable_file_mb", "space_used"),
                        F.struct(ts, F.col("snap_id")))
    else:
        raise ValueError("endpoints must be 'global' or 'per_group'")
    ends = (history.groupBy("name").agg(first.alias("first"), last.alias("last"))
            .where(F.col("first").isNotNull() & F.col("last").isNotNull()))
    days = F.datediff(F.to_date("last.snap_timestamp"), F.to_date("first.snap_timestamp"))
    ends = ends.withColumn("days_measured", days.cast("long"))
    rate = F.try_divide((F.col("last.space_used") - F.col("first.space_used")).cast("double"),
                        F.col("days_measured").cast("double"))
    ends = ends.withColumn("avg_per_day", F.when(F.col("days_measured") != 0, rate))
    offset = F.try_divide(F.col("last.usable_file_mb").cast("double"),
                          F.col("avg_per_day") + F.lit(rate_offset))
    filled = date_plus_fractional_days(F.to_date("last.snap_timestamp"), offset)
    return ends.select(
        "name", F.col("last.total_mb").alias("max_total_mb"),
        F.col("last.usable_file_mb").alias("usable_file_mb"), "days_measured", "avg_per_day",
        filled.alias("filled_date"))


def forecast_timeline(history: DataFrame, projections: DataFrame | None = None) -> DataFrame:
    """Observed rows plus each group's projected rows: name, s_timestamp, space_used."""
    projections = projections if projections is not None else project_usage(history)
    observed = history.select("name", F.col("snap_timestamp").alias("s_timestamp"), "space_used")
    projected = projections.select("name", F.col("forecast_timestamp").alias("s_timestamp"),
                                   F.col("forecast_space").alias("space_used"))
    return observed.unionByName(projected)


def forecast_report(history: DataFrame) -> DataFrame:
    """Observed and projected used space on one dated timeline per group.

    Each row carries the latest capacity, headroom against it, the timeline's
    overall bounds and the group's fill date (global endpoints: groups missing
    from the first or last capture are left out).  Times become
    ``yyyy-MM-dd`` text and repeated rows are removed afterwards, so same-day
    rows merge only when every column agrees.
    """
    fills = fill_dates(history, endpoints="global")
    timeline = forecast_timeline(history).join(
        fills.select("name", "max_total_mb", "filled_date"), "name")
    bounds = timeline.agg(F.struct(F.min("s_timestamp").alias("lo"),
                                   F.max("s_timestamp").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    return timeline.select(
        "name", format_day("s_timestamp").alias("s_timestamp"),
        format_day(lo).alias("min_timestamp"), format_day(hi).alias("max_timestamp"),
        "max_total_mb", (F.col("max_total_mb") - F.col("space_used")).alias("space_avail"),
        "space_used", F.col("filled_date").cast("string").alias("filled_date"),
    ).distinct()


def regression_fill_dates(history: DataFrame) -> DataFrame:
    """Fill date from the least-squares line: when it reaches the latest capacity."""
    h = _xy(history)
    fit = h.groupBy("name").agg(
        F.regr_slope("y", "x").alias("m"), F.regr_intercept("y", "x").alias("b"),
        F.max_by(F.struct("x", "total_mb"), F.struct("snap_timestamp", "snap_id")).alias("L"))
    m, b = F.col("m"), F.col("b")
    x_star = F.when(m > 0, (F.col("L.total_mb") - b) / m)
    fill = date_of_epoch_second(x_star)
    days_left = F.when(fill.isNotNull(), (x_star - F.col("L.x")) / 86400.0)
    return fit.select("name", (m * 86400.0).alias("mb_per_day"),
                      F.col("L.total_mb").alias("capacity_mb"),
                      days_left.alias("days_left"), fill.alias("fill_date"))


def fastest_growing_groups(history: DataFrame, k: int = 10) -> DataFrame:
    """Groups ranked by the slope of used space per day (fractional days)."""
    h = history.withColumn("d", epoch_days("snap_timestamp")) \
               .withColumn("y", F.col("space_used").cast("double"))
    fit = (h.groupBy("name")
           .agg(F.regr_slope("y", "d").alias("mb_per_day"), F.count(F.lit(1)).alias("observations"),
                F.min("d").alias("d0"), F.max("d").alias("d1"))
           .where(F.col("d0") < F.col("d1")))
    ranked = top_k(fit, [F.col("mb_per_day").desc(), F.col("name").asc()], k)
    return ranked.select("rank", "name", "mb_per_day", "observations")


def database_growth_forecast(daily_space: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Per-database least-squares trend of allocated MB per day, projected ahead.

    ``daily_space`` is the per-day, per-database result of the daily space job.
    """
    d = daily_space.where(F.col("db_name").isNotNull()).select(
        "db_name", epoch_day_number("day").cast("double").alias("d"),
        (F.col("space_allocated") / 1048576.0).alias("s"))
    fit = (d.groupBy("db_name")
           .agg(F.count(F.lit(1)).alias("days"), F.regr_slope("s", "d").alias("m"),
                F.regr_intercept("s", "d").alias("b"), F.max_by("s", "d").alias("latest_mb"),
                F.max("d").alias("latest_d"))
           .where(F.col("days") >= 2))
    return fit.select("db_name", "days", F.col("m").alias("mb_per_day"), "latest_mb",
                      (F.col("m") * (F.col("latest_d") + horizon_days) + F.col("b"))
                      .alias("projected_mb_90"))


def fill_outlook(history: DataFrame) -> DataFrame:
    """Both fill-date estimates per group side by side, with the latest usage.

    ``endpoint_fill_date`` uses the group's own first and last captures;
    ``trend_fill_date`` uses the least-squares line.  ``earliest_fill_date`` is
    the sooner of the two, the date to plan capacity against.  One row per
    group; every input is a per-group aggregate, so the joins are one row per
    group on each side.
    """
    ends = fill_dates(history, endpoints="per_group").select(
        "name", F.col("filled_date").alias("endpoint_fill_date"), "avg_per_day")
    trend = regression_fill_dates(history).select(
        "name", F.col("fill_date").alias("trend_fill_date"), "mb_per_day")
    latest = history.groupBy("name").agg(F.max_by(
        F.struct("total_mb", "usable_file_mb", "space_used"),
        F.struct("snap_timestamp", "snap_id")).alias("l"))
    out = latest.join(ends, "name").join(trend, "name")
    used_pct = F.when(F.col("l.total_mb") != 0,
                      F.col("l.space_used") * 100.0 / F.col("l.total_mb"))
    return out.select(
        "name", F.col("l.total_mb").alias("total_mb"), F.col("l.space_used").alias("space_used"),
        used_pct.alias("used_pct"), "avg_per_day", "mb_per_day", "endpoint_fill_date",
        "trend_fill_date",
        F.least("endpoint_fill_date", "trend_fill_date").alias("earliest_fill_date"))
