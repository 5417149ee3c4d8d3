"""Disk-group jobs over a folder of storage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spacetrack.operators import groups as gr
from spacetrack.operators import history as hist
from spacetrack.sources.tables import Tables


def _history(t: Tables) -> DataFrame:
    """Published group rows with their capture time and used space."""
    return hist.published(t.dg_history, t.capture_log).withColumn("space_used", hist.used_space())


def latest_group_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's most recent capacity, used space and utilisation."""
    return gr.latest_group_usage(_history(Tables(spark, folder)))


def lowest_headroom_groups(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Groups with the least usable space at their latest capture."""
    return gr.lowest_headroom_groups(gr.latest_group_usage(_history(Tables(spark, folder))), k)


def fleet_capacity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet capacity per day and redundancy type."""
    t = Tables(spark, folder)
    return gr.fleet_capacity_daily(t.capture_log, t.dg_history)


def capacity_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Captures at which a group's raw capacity changed."""
    return gr.capacity_change_events(_history(Tables(spark, folder)))


def dismounted_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of captures in which a group reported no capacity."""
    return gr.dismounted_periods(_history(Tables(spark, folder)))


def redundancy_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a group could not restore full redundancy."""
    t = Tables(spark, folder)
    return gr.redundancy_risk(t.capture_log, t.dg_history)


def monthly_group_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's month-end usage and month-over-month growth."""
    return gr.monthly_group_usage(_history(Tables(spark, folder)))


def usage_jump_alerts(spark: SparkSession, folder: str, threshold_pct: float = 5) -> DataFrame:
    """Day-over-day used-space jumps larger than a share of capacity."""
    t = Tables(spark, folder)
    return gr.usage_jump_alerts(t.capture_log, t.dg_history, threshold_pct)


def group_vs_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reported used space against the space of the captured files."""
    t = Tables(spark, folder)
    return gr.group_vs_file_reconciliation(t.capture_log, t.dg_history, t.file_history)


def fleet_utilization_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Daily spread of group utilisation across the fleet."""
    t = Tables(spark, folder)
    return gr.fleet_utilization_quantiles(t.capture_log, t.dg_history)


def capture_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Captures recorded earlier than a capture with a lower id."""
    return gr.capture_clock_skew(Tables(spark, folder).capture_log)


def capture_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches without a capture longer than 26 hours."""
    return gr.capture_gaps(Tables(spark, folder).capture_log)


def missed_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Daily capture slots in which a group has no observation."""
    t = Tables(spark, folder)
    return gr.missed_snapshots(hist.usage_history(t.dg_history, t.capture_log))


def month_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Capture times moved 3, 6 and 12 months ahead."""
    return gr.month_shift(Tables(spark, folder).capture_log)


def daily_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The capture standing for each calendar day."""
    return hist.daily_snapshots(Tables(spark, folder).capture_log)



# DuckDB statements over the tables stating what each job returns.

_PUB = """h AS (SELECT g.*, c.snap_timestamp FROM dg_history g JOIN capture_log c
               ON g.snap_id = c.snap_id)"""
_DAILY = """d AS (SELECT CAST(snap_timestamp AS DATE) AS day, max(snap_id) AS snap_id,
                     arg_max(snap_timestamp, snap_id) AS snap_timestamp
              FROM capture_log GROUP BY 1)"""

DAILY_SNAPSHOTS_SQL = f"WITH {_DAILY} SELECT day, snap_id, snap_timestamp FROM d"

LATEST_GROUP_USAGE_SQL = f"""
WITH {_PUB},
r AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY snap_timestamp DESC, snap_id DESC) AS rn
      FROM h)
SELECT name, group_number, type, snap_id, snap_timestamp, total_mb, usable_file_mb,
       total_mb - usable_file_mb AS space_used,
       CASE WHEN total_mb <> 0 THEN (total_mb - usable_file_mb) * 100.0 / total_mb END AS used_pct
FROM r WHERE rn = 1
"""

LOWEST_HEADROOM_GROUPS_SQL = f"""
WITH {_PUB},
r AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY snap_timestamp DESC, snap_id DESC) AS rn
      FROM h),
c AS (SELECT * FROM r WHERE rn = 1 AND total_mb > 0)
SELECT CAST(row_number() OVER (ORDER BY usable_file_mb, name) AS INTEGER) AS rank, name,
       snap_timestamp, total_mb, usable_file_mb,
       (total_mb - usable_file_mb) * 100.0 / total_mb AS used_pct
FROM c ORDER BY rank LIMIT 10
"""

FLEET_CAPACITY_DAILY_SQL = f"""
WITH {_DAILY}
SELECT d.day, g.type, count(*) AS groups, CAST(sum(g.total_mb) AS BIGINT) AS total_mb,
       CAST(sum(g.free_mb) AS BIGINT) AS free_mb, CAST(sum(g.usable_file_mb) AS BIGINT) AS usable_file_mb,
       CAST(sum(g.total_mb - g.usable_file_mb) AS BIGINT) AS space_used
FROM dg_history g JOIN d ON g.snap_id = d.snap_id GROUP BY d.day, g.type
"""

CAPACITY_CHANGE_EVENTS_SQL = f"""
WITH {_PUB},
l AS (SELECT name, snap_id, snap_timestamp, total_mb,
             lag(total_mb) OVER (PARTITION BY name ORDER BY snap_timestamp, snap_id) AS previous_total_mb
      FROM h WHERE total_mb <> 0)
SELECT name, snap_id, snap_timestamp, previous_total_mb, total_mb, total_mb - previous_total_mb AS change_mb
FROM l WHERE previous_total_mb IS NOT NULL AND previous_total_mb <> total_mb
"""

DISMOUNTED_PERIODS_SQL = f"""
WITH {_PUB},
k AS (SELECT *, (total_mb = 0 AND free_mb = 0) AS dark,
             sum(CASE WHEN NOT (total_mb = 0 AND free_mb = 0) THEN 1 ELSE 0 END)
               OVER (PARTITION BY name ORDER BY snap_timestamp, snap_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM h)
SELECT name, arg_min(snap_id, (snap_timestamp, snap_id)) AS first_snap_id,
       arg_max(snap_id, (snap_timestamp, snap_id)) AS last_snap_id,
       min(snap_timestamp) AS period_start, max(snap_timestamp) AS period_end, count(*) AS captures
FROM k WHERE dark GROUP BY name, run
"""

REDUNDANCY_RISK_SQL = f"""
WITH {_DAILY}
SELECT d.day, g.name, g.type, g.free_mb, g.required_mirror_free_mb, g.usable_file_mb,
       g.required_mirror_free_mb - g.free_mb AS shortfall_mb
FROM dg_history g JOIN d ON g.snap_id = d.snap_id
WHERE g.total_mb > 0 AND g.free_mb < g.required_mirror_free_mb
"""

MONTHLY_GROUP_USAGE_SQL = f"""
WITH {_PUB},
r AS (SELECT *, CAST(date_trunc('month', snap_timestamp) AS DATE) AS month,
             row_number() OVER (PARTITION BY name, date_trunc('month', snap_timestamp)
                                ORDER BY snap_timestamp DESC, snap_id DESC) AS rn
      FROM h),
m AS (SELECT month, name, snap_id, total_mb, usable_file_mb, total_mb - usable_file_mb AS space_used
      FROM r WHERE rn = 1)
SELECT *, space_used - lag(space_used) OVER (PARTITION BY name ORDER BY month) AS growth_mb FROM m
"""

USAGE_JUMP_ALERTS_SQL = f"""
WITH {_DAILY},
r AS (SELECT g.name, d.day, g.total_mb, g.total_mb - g.usable_file_mb AS space_used
      FROM dg_history g JOIN d ON g.snap_id = d.snap_id WHERE g.total_mb > 0),
l AS (SELECT *, lag(day) OVER (PARTITION BY name ORDER BY day) AS previous_day,
             lag(space_used) OVER (PARTITION BY name ORDER BY day) AS previous_space_used FROM r)
SELECT name, day, previous_day, previous_space_used, space_used,
       space_used - previous_space_used AS change_mb
FROM l WHERE previous_day IS NOT NULL AND abs(space_used - previous_space_used) * 100 > 5 * total_mb
"""

GROUP_VS_FILE_RECONCILIATION_SQL = """
WITH f1 AS (SELECT snap_id, group_number, file_number, incarnation, max(space_allocated) AS s
            FROM file_history WHERE group_number IS NOT NULL GROUP BY ALL),
f AS (SELECT snap_id, group_number, sum(s) AS s FROM f1 GROUP BY ALL)
SELECT g.snap_id, g.group_number, g.name, g.total_mb - g.free_mb AS raw_used_mb,
       coalesce(f.s / 1048576.0, 0.0) AS file_mb,
       (g.total_mb - g.free_mb) - coalesce(f.s / 1048576.0, 0.0) AS gap_mb
FROM dg_history g LEFT JOIN f ON g.snap_id = f.snap_id AND g.group_number = f.group_number
WHERE g.snap_id IN (SELECT snap_id FROM capture_log)
"""

CAPTURE_CLOCK_SKEW_SQL = """
WITH w AS (SELECT snap_id, snap_timestamp,
                  max(snap_timestamp) OVER (ORDER BY snap_id ROWS BETWEEN UNBOUNDED PRECEDING
                                                                  AND 1 PRECEDING) AS m
           FROM capture_log)
SELECT snap_id, snap_timestamp, m AS latest_earlier_id_time,
       CAST(floor((epoch_us(m) - epoch_us(snap_timestamp)) / 1000000) AS BIGINT) AS skew_seconds
FROM w WHERE snap_timestamp < m
"""

CAPTURE_GAPS_SQL = """
WITH w AS (SELECT snap_id AS before_snap_id, snap_timestamp AS gap_start,
                  lead(snap_id) OVER (ORDER BY snap_timestamp, snap_id) AS after_snap_id,
                  lead(snap_timestamp) OVER (ORDER BY snap_timestamp, snap_id) AS gap_end
           FROM capture_log)
SELECT before_snap_id, after_snap_id, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM w WHERE epoch_us(gap_end) - epoch_us(gap_start) > CAST(26 AS BIGINT) * 3600 * 1000000
"""

MISSED_SNAPSHOTS_SQL = f"""
WITH {_PUB},
s AS (SELECT DISTINCT name, CAST(floor(epoch_us(snap_timestamp) / 86400000000) AS BIGINT) AS slot FROM h),
b AS (SELECT name, min(slot) AS lo, max(slot) AS hi FROM s GROUP BY name),
e AS (SELECT name, unnest(generate_series(lo, hi)) AS slot FROM b)
SELECT e.name, make_timestamp(e.slot * 86400000000) AS slot_start,
       make_timestamp((e.slot + 1) * 86400000000) AS slot_end
FROM e ANTI JOIN s ON e.name = s.name AND e.slot = s.slot
"""

MONTH_SHIFT_SQL = "SELECT snap_id, snap_timestamp, " + ", ".join(
    _shift.format(ts="snap_timestamp", h=n) + f" AS plus_{n}"
    for _shift, n in ((
        """CAST(CASE WHEN CAST({ts} AS DATE) = last_day(CAST({ts} AS DATE))
             THEN last_day(CAST({ts} AS DATE) + to_months({h}))
             ELSE CAST(CAST({ts} AS DATE) + to_months({h}) AS DATE) END AS TIMESTAMP)
        + ({ts} - CAST(CAST({ts} AS DATE) AS TIMESTAMP))""", n) for n in (3, 6, 12))
) + " FROM capture_log"
