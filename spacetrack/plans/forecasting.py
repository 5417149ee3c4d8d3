"""Forecast jobs over a folder of storage tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame; the ``operators`` modules hold the logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetrack.operators import forecast as fc
from spacetrack.operators import history as hist
from spacetrack.sources.tables import Tables
from spacetrack.session import fresh_dir


def _history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hist.usage_history(t.dg_history, t.capture_log)


def usage_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per-group time series of capacity and used space, published captures only."""
    return _history(spark, folder)


def project_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Used space of each group 3, 6 and 12 months past its captures."""
    return fc.project_usage(_history(spark, folder))


def forecast_one_year(spark: SparkSession, folder: str) -> DataFrame:
    """Used space of each group one year after its latest capture."""
    return fc.project_one_year(_history(spark, folder))


def fill_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Fill date of each group from the first and last captures of the history."""
    return fc.fill_dates(_history(spark, folder), endpoints="global")


def fill_dates_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Fill date of each group from its own first and last captures."""
    return fc.fill_dates(_history(spark, folder), endpoints="per_group")


def regression_fill_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Fill date of each group from its least-squares trend line."""
    return fc.regression_fill_dates(_history(spark, folder))


def fastest_growing_groups(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top ``k`` groups by used-space growth per day."""
    return fc.fastest_growing_groups(_history(spark, folder), k)


def forecast_backtest(spark: SparkSession, folder: str, horizon_months: int = 3) -> DataFrame:
    """Forecasts from each month's earlier captures, compared with what was observed later."""
    return fc.backtest(_history(spark, folder), horizon_months)


def group_fill_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Endpoint and trend fill dates per group side by side, soonest first."""
    return fc.fill_outlook(_history(spark, folder)).orderBy(
        F.col("earliest_fill_date").asc_nulls_last(), "name")


def forecast_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The forecast timeline report, written as CSV and read back.

    The report goes to ``out_dir`` (a fresh folder under the session's work
    area when not given).
    """
    from spacetrack.sources.csv_files import write_csv_table
    report = fc.forecast_report(_history(spark, folder))
    out_dir = out_dir or fresh_dir(spark, "forecast_report")
    return write_csv_table(spark, report.orderBy("name", "s_timestamp"), out_dir, report.schema)


# DuckDB statements over the tables (registered as views under their names)
# stating what each job returns; the tests compare the jobs with them.

_H = """h AS (
  SELECT g.name, g.snap_id, c.snap_timestamp AS ts, g.total_mb, g.usable_file_mb,
         g.total_mb - g.usable_file_mb AS y, CAST(floor(epoch(c.snap_timestamp)) AS DOUBLE) AS x
  FROM dg_history g JOIN capture_log c ON g.snap_id = c.snap_id)"""

_SHIFT = """CAST(CASE WHEN CAST({ts} AS DATE) = last_day(CAST({ts} AS DATE))
             THEN last_day(CAST({ts} AS DATE) + to_months({h}))
             ELSE CAST(CAST({ts} AS DATE) + to_months({h}) AS DATE) END AS TIMESTAMP)
        + ({ts} - CAST(CAST({ts} AS DATE) AS TIMESTAMP))"""

USAGE_HISTORY_SQL = """
SELECT g.name, g.snap_id, c.snap_timestamp, g.total_mb, g.free_mb, g.required_mirror_free_mb,
       g.usable_file_mb, g.type AS redundancy, g.total_mb - g.usable_file_mb AS space_used
FROM dg_history g JOIN capture_log c ON g.snap_id = c.snap_id
"""

PROJECT_USAGE_SQL = f"""
WITH {_H},
s AS (SELECT h.name, h.x, h.y, hz.hm, {_SHIFT.format(ts="h.ts", h="hz.hm")} AS ft
      FROM h CROSS JOIN (VALUES (3), (6), (12)) hz(hm)),
fit AS (SELECT name, hm, regr_slope(y, x) AS m, regr_intercept(y, x) AS b, max(ft) AS ft
        FROM s GROUP BY name, hm)
SELECT name, CAST(hm AS INTEGER) AS horizon_months, ft AS forecast_timestamp,
       CASE WHEN m IS NULL OR isnan(m) THEN NULL
            ELSE CAST(trunc(round(m * floor(epoch(ft)) + b, 4)) AS BIGINT) END AS forecast_space
FROM fit
"""

FORECAST_ONE_YEAR_SQL = f"""
WITH {_H},
fit AS (SELECT name, regr_slope(y, x) AS m, regr_intercept(y, x) AS b, max(ts) AS latest
        FROM h GROUP BY name)
SELECT name, latest + INTERVAL 1 YEAR AS forecast_year,
       CASE WHEN m IS NULL OR isnan(m) THEN NULL
            ELSE m * floor(epoch(latest + INTERVAL 1 YEAR)) + b END AS forecasted_space
FROM fit
"""

_FILL_TAIL = """
a AS (SELECT *, CASE WHEN days <> 0 THEN CAST(dy AS DOUBLE) / days END AS avg_per_day FROM r),
o AS (SELECT *, CASE WHEN avg_per_day + 1 <> 0 THEN usable_file_mb / (avg_per_day + 1) END AS off
      FROM a),
s AS (SELECT *, CASE WHEN abs(off) <= 5e6
                     THEN date_diff('day', DATE '1970-01-01', d1) + floor(round(off * 86400) / 86400)
                END AS dn FROM o)
SELECT name, total_mb AS max_total_mb, usable_file_mb, CAST(days AS BIGINT) AS days_measured,
       avg_per_day,
       CASE WHEN dn BETWEEN -719162 AND 2932896 THEN DATE '1970-01-01' + CAST(dn AS INTEGER) END
         AS filled_date
FROM s
"""

FILL_DATES_SQL = f"""
WITH {_H},
b AS (SELECT min(ts) AS t0, max(ts) AS t1 FROM h),
f AS (SELECT name, arg_max(y, snap_id) AS y FROM h, b WHERE ts = t0 GROUP BY name),
l AS (SELECT name, arg_max(total_mb, snap_id) AS total_mb,
             arg_max(usable_file_mb, snap_id) AS usable_file_mb, arg_max(y, snap_id) AS y
      FROM h, b WHERE ts = t1 GROUP BY name),
r AS (SELECT l.name, l.total_mb, l.usable_file_mb, l.y - f.y AS dy,
             date_diff('day', CAST(b.t0 AS DATE), CAST(b.t1 AS DATE)) AS days,
             CAST(b.t1 AS DATE) AS d1
      FROM l JOIN f ON l.name = f.name CROSS JOIN b),
{_FILL_TAIL}
"""

FILL_DATES_PER_GROUP_SQL = f"""
WITH {_H},
o1 AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY ts, snap_id DESC) AS rf,
              row_number() OVER (PARTITION BY name ORDER BY ts DESC, snap_id DESC) AS rl FROM h),
f AS (SELECT name, y, ts FROM o1 WHERE rf = 1),
l AS (SELECT name, total_mb, usable_file_mb, y, ts FROM o1 WHERE rl = 1),
r AS (SELECT l.name, l.total_mb, l.usable_file_mb, l.y - f.y AS dy,
             date_diff('day', CAST(f.ts AS DATE), CAST(l.ts AS DATE)) AS days,
             CAST(l.ts AS DATE) AS d1
      FROM l JOIN f ON l.name = f.name),
{_FILL_TAIL}
"""

REGRESSION_FILL_DATES_SQL = f"""
WITH {_H},
o1 AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY ts DESC, snap_id DESC) AS rl FROM h),
fit AS (SELECT name, regr_slope(y, x) AS m, regr_intercept(y, x) AS b FROM h GROUP BY name),
z AS (SELECT fit.name, CASE WHEN isnan(m) THEN NULL ELSE m END AS m, b, o1.total_mb AS cap,
             o1.x AS lx
      FROM fit JOIN o1 ON fit.name = o1.name AND o1.rl = 1),
s AS (SELECT *, CASE WHEN m > 0 THEN (cap - b) / m END AS xs FROM z),
t AS (SELECT *, CASE WHEN xs BETWEEN -719162 * 86400.0 AND 2932897 * 86400.0
                     THEN floor(xs / 86400) END AS dn FROM s)
SELECT name, m * 86400.0 AS mb_per_day, cap AS capacity_mb,
       CASE WHEN dn BETWEEN -719162 AND 2932896 THEN (xs - lx) / 86400.0 END AS days_left,
       CASE WHEN dn BETWEEN -719162 AND 2932896 THEN DATE '1970-01-01' + CAST(dn AS INTEGER) END
         AS fill_date
FROM t
"""

FASTEST_GROWING_GROUPS_SQL = """
WITH h AS (
  SELECT g.name, CAST(g.total_mb - g.usable_file_mb AS DOUBLE) AS y,
         epoch_us(c.snap_timestamp) / 86400e6 AS d
  FROM dg_history g JOIN capture_log c ON g.snap_id = c.snap_id),
f AS (SELECT name, regr_slope(y, d) AS mb_per_day, count(*) AS observations
      FROM h GROUP BY name HAVING count(DISTINCT d) >= 2)
SELECT CAST(row_number() OVER (ORDER BY mb_per_day DESC, name) AS INTEGER) AS rank, name,
       mb_per_day, observations
FROM f ORDER BY rank LIMIT 10
"""

FORECAST_REPORT_SQL = f"""
WITH {_H},
b AS (SELECT min(ts) AS t0, max(ts) AS t1 FROM h),
f AS (SELECT name, arg_max(y, snap_id) AS y FROM h, b WHERE ts = t0 GROUP BY name),
l AS (SELECT name, arg_max(total_mb, snap_id) AS total_mb,
             arg_max(usable_file_mb, snap_id) AS usable_file_mb, arg_max(y, snap_id) AS y
      FROM h, b WHERE ts = t1 GROUP BY name),
r AS (SELECT l.name, l.total_mb, l.usable_file_mb, l.y - f.y AS dy,
             date_diff('day', CAST(b.t0 AS DATE), CAST(b.t1 AS DATE)) AS days,
             CAST(b.t1 AS DATE) AS d1
      FROM l JOIN f ON l.name = f.name CROSS JOIN b),
a AS (SELECT *, CASE WHEN days <> 0 THEN CAST(dy AS DOUBLE) / days END AS avg_per_day FROM r),
o AS (SELECT *, CASE WHEN avg_per_day + 1 <> 0 THEN usable_file_mb / (avg_per_day + 1) END AS off
      FROM a),
fd AS (SELECT name, total_mb AS max_total_mb,
              CASE WHEN abs(off) <= 5e6 THEN
                date_diff('day', DATE '1970-01-01', d1) + floor(round(off * 86400) / 86400) END AS dn
       FROM o),
fills AS (SELECT name, max_total_mb,
                 CASE WHEN dn BETWEEN -719162 AND 2932896
                      THEN DATE '1970-01-01' + CAST(dn AS INTEGER) END AS filled_date FROM fd),
s AS (SELECT h.name, h.x, h.y, hz.hm, {_SHIFT.format(ts="h.ts", h="hz.hm")} AS ft
      FROM h CROSS JOIN (VALUES (3), (6), (12)) hz(hm)),
fit AS (SELECT name, hm, regr_slope(y, x) AS m, regr_intercept(y, x) AS b, max(ft) AS ft
        FROM s GROUP BY name, hm),
proj AS (SELECT name, ft AS ts,
                CASE WHEN m IS NULL OR isnan(m) THEN NULL
                     ELSE CAST(trunc(round(m * floor(epoch(ft)) + b, 4)) AS BIGINT) END AS y
         FROM fit),
tl AS (SELECT name, ts, y FROM h UNION ALL SELECT name, ts, y FROM proj),
kept AS (SELECT tl.*, fills.max_total_mb, fills.filled_date FROM tl JOIN fills ON tl.name = fills.name),
bounds AS (SELECT min(ts) AS lo, max(ts) AS hi FROM kept)
SELECT DISTINCT name, strftime(ts, '%Y-%m-%d') AS s_timestamp, strftime(lo, '%Y-%m-%d') AS min_timestamp,
       strftime(hi, '%Y-%m-%d') AS max_timestamp, max_total_mb, max_total_mb - y AS space_avail,
       y AS space_used, strftime(filled_date, '%Y-%m-%d') AS filled_date
FROM kept CROSS JOIN bounds
"""

FORECAST_BACKTEST_SQL = """
WITH h AS (SELECT g.name, g.snap_id, c.snap_timestamp AS ts, epoch(c.snap_timestamp)::BIGINT AS x,
                  g.total_mb - g.usable_file_mb AS y
           FROM dg_history g JOIN capture_log c ON g.snap_id = c.snap_id),
cutoffs AS (SELECT unnest(generate_series(date_trunc('month', min(ts)), max(ts), INTERVAL 1 MONTH)) AS cutoff FROM h),
fits AS (SELECT name, cutoff, count(*) AS trained_on, regr_slope(y, x) AS m, avg(y) AS ybar, avg(x) AS xbar
         FROM h JOIN cutoffs ON ts < cutoff GROUP BY name, cutoff HAVING count(DISTINCT x) > 1),
targets AS (SELECT h.name, cutoff, arg_min(h, (ts, -snap_id)) AS r
            FROM h JOIN cutoffs ON ts >= cutoff + INTERVAL 3 MONTH GROUP BY h.name, cutoff),
f AS (SELECT name, CAST(cutoff AS DATE) AS cutoff, trained_on, r.ts AS observed_at,
             CAST(trunc(round(ybar + m * (r.x - xbar), 4)) AS BIGINT) AS forecast_space, r.y AS actual_space
      FROM fits JOIN targets USING (name, cutoff))
SELECT *, forecast_space - actual_space AS error_mb,
       100.0 * abs(forecast_space - actual_space) / nullif(abs(actual_space), 0) AS error_pct
FROM f
"""
