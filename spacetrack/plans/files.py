"""File-history jobs over a folder of storage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spacetrack.operators import files as fl
from spacetrack.operators import forecast as fc
from spacetrack.sources.tables import Tables


def capture_summary(spark: SparkSession, folder: str) -> DataFrame:
    """What each published capture holds."""
    t = Tables(spark, folder)
    return fl.capture_summary(t.capture_log, t.dg_history, t.file_history)


def database_daily_space(spark: SparkSession, folder: str) -> DataFrame:
    """Each database's daily file count, bytes and allocated space."""
    t = Tables(spark, folder)
    return fl.database_daily_space(t.capture_log, t.file_history)


def database_growth_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each database's allocated-space trend projected 90 days ahead."""
    t = Tables(spark, folder)
    return fc.database_growth_forecast(fl.database_daily_space(t.capture_log, t.file_history))


def database_group_spread_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each database's allocated space by disk group at the latest capture."""
    t = Tables(spark, folder)
    return fl.database_group_spread_latest(t.capture_log, t.file_history)


def file_type_mix_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's allocated space by file type at the latest capture."""
    t = Tables(spark, folder)
    return fl.file_type_mix_latest(t.capture_log, t.file_history)


def largest_files_latest(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The files taking the most space at the latest capture."""
    t = Tables(spark, folder)
    return fl.largest_files_latest(t.capture_log, t.file_history, k)


def file_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's first and last sighting and size range."""
    t = Tables(spark, folder)
    return fl.file_lifetimes(t.capture_log, t.file_history)


def archivelog_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Archived-log volume per day and database."""
    t = Tables(spark, folder)
    return fl.archivelog_daily_volume(t.capture_log, t.file_history)


def backup_retention_overdue(spark: SparkSession, folder: str, days: float = 7) -> DataFrame:
    """Backup pieces older than the retention period still present."""
    t = Tables(spark, folder)
    return fl.backup_retention_overdue(t.capture_log, t.file_history, days)


def inventory_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Files added, removed or resized between consecutive daily captures."""
    t = Tables(spark, folder)
    return fl.inventory_diff(t.capture_log, t.file_history)


def file_churn_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Files created and removed per day and file type."""
    t = Tables(spark, folder)
    return fl.file_churn_daily(fl.inventory_diff(t.capture_log, t.file_history))


def growth_by_file_type(spark: SparkSession, folder: str) -> DataFrame:
    """Daily allocated space and change per database for the growth file types."""
    t = Tables(spark, folder)
    return fl.growth_by_file_type(t.capture_log, t.file_history)


def fastest_growing_datafiles(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Data files ranked by growth per day."""
    t = Tables(spark, folder)
    return fl.fastest_growing_datafiles(t.capture_log, t.file_history, k)


def group_growth_by_database(spark: SparkSession, folder: str) -> DataFrame:
    """Each database's share of each disk group's net allocated-space change."""
    t = Tables(spark, folder)
    return fl.group_growth_by_database(t.capture_log, t.file_history)


def approx_distinct_files_by_db(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct files per database over the whole history."""
    return fl.approx_distinct_files_by_db(Tables(spark, folder).file_history)


def approx_file_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """File-size percentiles per type at the latest capture."""
    t = Tables(spark, folder)
    return fl.approx_file_size_quantiles(t.capture_log, t.file_history)


def repeated_file_identities(spark: SparkSession, folder: str) -> DataFrame:
    """File identities held by more than one row within one capture."""
    return fl.repeated_file_identities(Tables(spark, folder).file_history)


# DuckDB statements over the tables stating what each job returns.

_IDN = "group_number IS NOT NULL AND file_number IS NOT NULL AND incarnation IS NOT NULL"
_DAILY = """d AS (SELECT CAST(snap_timestamp AS DATE) AS day, max(snap_id) AS snap_id
              FROM capture_log GROUP BY 1)"""
_LATEST = """lc AS (SELECT max(snap_id) AS snap_id FROM capture_log
               WHERE snap_id IN (SELECT snap_id FROM file_history))"""
_TIE = ("db_name", "block_size", "blocks", "bytes", "space_allocated", "file_type")


def _pick(keys: str, columns: tuple[str, ...]) -> str:
    """Row number of the longest path (ties: smallest, then the output columns)."""
    ties = "".join(f", {c} NULLS FIRST" for c in _TIE if c in columns)
    return (f"row_number() OVER (PARTITION BY {keys} ORDER BY length(full_path) DESC, "
            f"full_path{ties})")

_ID = "group_number, file_number, incarnation"

_DAILY_IDS = f"""{_DAILY},
r AS (SELECT d.day, f.*, {_pick("f.snap_id, " + _ID, ("db_name", "bytes", "space_allocated"))} AS rn
      FROM file_history f JOIN d ON f.snap_id = d.snap_id WHERE {_IDN})"""

CAPTURE_SUMMARY_SQL = f"""
WITH g AS (SELECT snap_id, count(*) AS groups,
                  count(*) FILTER (WHERE total_mb = 0 AND free_mb = 0) AS dark_groups
           FROM dg_history GROUP BY snap_id),
f AS (SELECT snap_id, count(*) AS file_rows,
             count(*) FILTER (WHERE group_number IS NULL) AS unmatched_rows
      FROM file_history GROUP BY snap_id),
i AS (SELECT snap_id, {_ID}, max(space_allocated) AS s FROM file_history WHERE {_IDN} GROUP BY ALL),
iv AS (SELECT snap_id, count(*) AS files, sum(s) AS s FROM i GROUP BY snap_id)
SELECT c.snap_id, c.snap_timestamp, coalesce(g.groups, 0) AS groups,
       coalesce(g.dark_groups, 0) AS dark_groups, coalesce(f.file_rows, 0) AS file_rows,
       coalesce(iv.files, 0) AS files, coalesce(f.unmatched_rows, 0) AS unmatched_rows,
       CAST(coalesce(iv.s, 0) AS BIGINT) AS space_allocated
FROM capture_log c LEFT JOIN g ON c.snap_id = g.snap_id LEFT JOIN f ON c.snap_id = f.snap_id
     LEFT JOIN iv ON c.snap_id = iv.snap_id
"""

DATABASE_DAILY_SPACE_SQL = f"""
WITH {_DAILY_IDS}
SELECT day, db_name, count(*) AS files, CAST(sum(bytes) AS BIGINT) AS bytes,
       CAST(sum(space_allocated) AS BIGINT) AS space_allocated
FROM r WHERE rn = 1 GROUP BY day, db_name
"""

DATABASE_GROWTH_FORECAST_SQL = f"""
WITH {_DAILY_IDS},
dds AS (SELECT day, db_name, sum(space_allocated) AS space_allocated FROM r WHERE rn = 1
        GROUP BY day, db_name),
p AS (SELECT db_name, CAST(date_diff('day', DATE '1970-01-01', day) AS DOUBLE) AS d,
             space_allocated / 1048576.0 AS s FROM dds WHERE db_name IS NOT NULL),
f AS (SELECT db_name, count(*) AS days, regr_slope(s, d) AS m, regr_intercept(s, d) AS b,
             arg_max(s, d) AS latest_mb, max(d) AS ld
      FROM p GROUP BY db_name HAVING count(*) >= 2)
SELECT db_name, days, m AS mb_per_day, latest_mb, m * (ld + 90) + b AS projected_mb_90 FROM f
"""



def _latest_ids(columns: tuple[str, ...]) -> str:
    return f"""{_LATEST},
r AS (SELECT f.*, {_pick(_ID, columns)} AS rn FROM file_history f
      WHERE f.snap_id = (SELECT snap_id FROM lc) AND {_IDN})"""

DATABASE_GROUP_SPREAD_LATEST_SQL = f"""
WITH {_latest_ids(("db_name", "space_allocated"))},
p AS (SELECT db_name, group_number, count(*) AS files, CAST(sum(space_allocated) AS BIGINT) AS space_allocated
      FROM r WHERE rn = 1 GROUP BY ALL)
SELECT db_name, group_number, files, space_allocated,
       CASE WHEN sum(space_allocated) OVER (PARTITION BY db_name) <> 0
            THEN space_allocated / sum(space_allocated) OVER (PARTITION BY db_name) END AS share_of_db
FROM p
"""

FILE_TYPE_MIX_LATEST_SQL = f"""
WITH {_latest_ids(("file_type", "space_allocated"))},
p AS (SELECT group_number, file_type, count(*) AS files, CAST(sum(space_allocated) AS BIGINT) AS space_allocated
      FROM r WHERE rn = 1 GROUP BY ALL)
SELECT group_number, file_type, files, space_allocated,
       CASE WHEN sum(space_allocated) OVER (PARTITION BY group_number) <> 0
            THEN space_allocated / sum(space_allocated) OVER (PARTITION BY group_number) END AS share
FROM p
"""

LARGEST_FILES_LATEST_SQL = f"""
WITH {_latest_ids(("db_name", "file_type", "bytes", "space_allocated"))}
SELECT CAST(row_number() OVER (ORDER BY space_allocated DESC NULLS LAST, {_ID}) AS INTEGER) AS rank,
       {_ID}, full_path, db_name, file_type, bytes, space_allocated
FROM r WHERE rn = 1 ORDER BY rank LIMIT 20
"""

FILE_LIFETIMES_SQL = f"""
WITH r AS (SELECT f.*, c.snap_timestamp AS ts FROM file_history f JOIN capture_log c
           ON f.snap_id = c.snap_id WHERE {_IDN}),
a AS (SELECT {_ID}, min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT snap_id) AS captures,
             min(bytes) AS min_bytes, max(bytes) AS max_bytes FROM r GROUP BY ALL),
l AS (SELECT *, row_number() OVER (PARTITION BY {_ID} ORDER BY ts DESC, length(full_path) DESC, full_path) AS rn
      FROM r)
SELECT a.group_number, a.file_number, a.incarnation, first_seen, last_seen, captures, min_bytes,
       max_bytes, l.file_type, l.db_name, l.full_path
FROM a JOIN l ON a.group_number = l.group_number AND a.file_number = l.file_number
     AND a.incarnation = l.incarnation AND l.rn = 1
"""

ARCHIVELOG_DAILY_VOLUME_SQL = f"""
WITH r AS (SELECT f.*, c.snap_timestamp AS ts FROM file_history f JOIN capture_log c
           ON f.snap_id = c.snap_id WHERE {_IDN} AND f.file_type = 'ARCHIVELOG'),
e AS (SELECT *, row_number() OVER (PARTITION BY {_ID} ORDER BY ts, length(full_path) DESC, full_path) AS rn
      FROM r)
SELECT CAST(ts AS DATE) AS day, db_name, count(*) AS logs, CAST(sum(bytes) AS BIGINT) AS bytes
FROM e WHERE rn = 1 GROUP BY ALL
"""

BACKUP_RETENTION_OVERDUE_SQL = f"""
WITH {_LATEST},
L AS (SELECT f.*, {_pick(_ID, ("db_name", "file_type", "space_allocated"))} AS rn FROM file_history f
      WHERE f.snap_id = (SELECT snap_id FROM lc) AND {_IDN}
        AND f.file_type IN ('BACKUPSET', 'AUTOBACKUP')),
T AS (SELECT snap_timestamp AS t FROM capture_log WHERE snap_id = (SELECT snap_id FROM lc)),
fs AS (SELECT f.group_number, f.file_number, f.incarnation, min(c.snap_timestamp) AS first_seen
       FROM file_history f JOIN capture_log c ON f.snap_id = c.snap_id GROUP BY ALL),
o AS (SELECT L.group_number, L.file_number, L.incarnation, L.full_path, L.db_name, L.file_type,
             fs.first_seen, (epoch_us(T.t) - epoch_us(fs.first_seen)) / 86400e6 AS age_days,
             L.space_allocated
      FROM L JOIN fs ON L.group_number = fs.group_number AND L.file_number = fs.file_number
           AND L.incarnation = fs.incarnation CROSS JOIN T WHERE L.rn = 1)
SELECT * FROM o WHERE age_days > 7
"""

_DIFF = f"""{_DAILY},
s AS (SELECT day AS previous_day, lead(day) OVER (ORDER BY day) AS day FROM d),
i AS (SELECT d.day, f.group_number, f.file_number, f.incarnation, f.file_type, f.bytes,
             {_pick("d.day, f.group_number, f.file_number, f.incarnation", ("file_type", "bytes"))} AS rn
      FROM file_history f JOIN d ON f.snap_id = d.snap_id WHERE {_IDN}),
u AS (SELECT * FROM i WHERE rn = 1),
cur AS (SELECT s.day, s.previous_day, u.group_number, u.file_number, u.incarnation, u.file_type, u.bytes
        FROM u JOIN s ON u.day = s.day WHERE s.day IS NOT NULL),
prev AS (SELECT s.day, s.previous_day, u.group_number, u.file_number, u.incarnation, u.file_type, u.bytes
         FROM u JOIN s ON u.day = s.previous_day WHERE s.day IS NOT NULL),
diff AS (
  SELECT coalesce(cur.day, prev.day) AS day, coalesce(cur.previous_day, prev.previous_day) AS previous_day,
         coalesce(cur.group_number, prev.group_number) AS group_number,
         coalesce(cur.file_number, prev.file_number) AS file_number,
         coalesce(cur.incarnation, prev.incarnation) AS incarnation,
         coalesce(cur.file_type, prev.file_type) AS file_type,
         CASE WHEN prev.group_number IS NULL THEN 'added' WHEN cur.group_number IS NULL THEN 'removed'
              ELSE 'resized' END AS change,
         prev.bytes AS bytes_before, cur.bytes AS bytes_after
  FROM cur FULL JOIN prev ON cur.day = prev.day AND cur.group_number = prev.group_number
       AND cur.file_number = prev.file_number AND cur.incarnation = prev.incarnation
  WHERE prev.group_number IS NULL OR cur.group_number IS NULL OR cur.bytes IS DISTINCT FROM prev.bytes)"""

INVENTORY_DIFF_SQL = f"WITH {_DIFF} SELECT * FROM diff"

FILE_CHURN_DAILY_SQL = f"""
WITH {_DIFF}
SELECT day, file_type, count(*) FILTER (WHERE change = 'added') AS added,
       count(*) FILTER (WHERE change = 'removed') AS removed,
       CAST(coalesce(sum(bytes_after) FILTER (WHERE change = 'added'), 0) AS BIGINT) AS added_bytes,
       CAST(coalesce(sum(bytes_before) FILTER (WHERE change = 'removed'), 0) AS BIGINT) AS removed_bytes
FROM diff WHERE change IN ('added', 'removed') GROUP BY day, file_type
"""

GROWTH_BY_FILE_TYPE_SQL = f"""
WITH {_DAILY},
r AS (SELECT d.day, f.*, {_pick("f.snap_id, " + _ID, ("db_name", "file_type", "space_allocated"))} AS rn
      FROM file_history f JOIN d ON f.snap_id = d.snap_id
      WHERE {_IDN} AND f.file_type IN ('ARCHIVELOG', 'BACKUPSET', 'DATAFILE', 'FLASHBACK', 'TEMPFILE')),
p AS (SELECT day, db_name, file_type, count(*) AS files, CAST(sum(space_allocated) AS BIGINT) AS space_allocated
      FROM r WHERE rn = 1 GROUP BY ALL)
SELECT *, space_allocated - lag(space_allocated) OVER (PARTITION BY db_name, file_type ORDER BY day) AS change
FROM p
"""

FASTEST_GROWING_DATAFILES_SQL = f"""
WITH r AS (SELECT f.*, c.snap_timestamp AS ts FROM file_history f JOIN capture_log c
           ON f.snap_id = c.snap_id WHERE {_IDN} AND f.file_type = 'DATAFILE'),
pc AS (SELECT {_ID}, snap_id, any_value(ts) AS ts, max(bytes) AS b FROM r GROUP BY ALL),
fl AS (SELECT *, row_number() OVER (PARTITION BY {_ID} ORDER BY ts, snap_id DESC) AS rf,
              row_number() OVER (PARTITION BY {_ID} ORDER BY ts DESC, snap_id DESC) AS rl FROM pc),
fi AS (SELECT {_ID}, max(CASE WHEN rf = 1 THEN b END) AS first_bytes,
              max(CASE WHEN rl = 1 THEN b END) AS last_bytes,
              max(CASE WHEN rl = 1 THEN snap_id END) AS last_snap, min(ts) AS t0, max(ts) AS t1
       FROM fl GROUP BY ALL HAVING min(ts) < max(ts)),
lp AS (SELECT r.group_number, r.file_number, r.incarnation, r.db_name, r.full_path,
              row_number() OVER (PARTITION BY r.group_number, r.file_number, r.incarnation
                                 ORDER BY length(r.full_path) DESC, r.full_path) AS rn
       FROM r JOIN fi ON r.group_number = fi.group_number AND r.file_number = fi.file_number
            AND r.incarnation = fi.incarnation AND r.snap_id = fi.last_snap),
sc AS (SELECT fi.group_number, fi.file_number, fi.incarnation, lp.db_name, lp.full_path, first_bytes,
              last_bytes, (last_bytes - first_bytes) / ((epoch_us(t1) - epoch_us(t0)) / 86400e6) AS bytes_per_day
       FROM fi JOIN lp ON fi.group_number = lp.group_number AND fi.file_number = lp.file_number
            AND fi.incarnation = lp.incarnation AND lp.rn = 1)
SELECT CAST(row_number() OVER (ORDER BY bytes_per_day DESC NULLS LAST, {_ID}) AS INTEGER) AS rank,
       {_ID}, db_name, full_path, first_bytes, last_bytes, bytes_per_day
FROM sc ORDER BY rank LIMIT 20
"""

REPEATED_FILE_IDENTITIES_SQL = f"""
WITH w AS (SELECT group_number, file_number, incarnation, snap_id, db_name, full_path, block_size,
                  blocks, bytes, space_allocated, file_type, count(*) AS n
           FROM file_history WHERE snap_id IS NOT NULL AND {_IDN} GROUP BY ALL)
SELECT snap_id, {_ID}, CAST(sum(n) AS BIGINT) AS "rows", count(DISTINCT full_path) AS paths,
       CAST(sum(n) - count(*) AS BIGINT) AS exact_repeats
FROM w GROUP BY snap_id, {_ID} HAVING sum(n) > 1
"""

GROUP_GROWTH_BY_DATABASE_SQL = f"""
WITH {_DAILY},
r AS (SELECT d.day, f.*, {_pick("f.snap_id, " + _ID, ("db_name", "space_allocated"))} AS rn
      FROM file_history f JOIN d ON f.snap_id = d.snap_id WHERE {_IDN}),
per AS (SELECT day, group_number, db_name, sum(space_allocated) AS s FROM r WHERE rn = 1 GROUP BY ALL),
span AS (SELECT group_number, min(day) AS first_day, max(day) AS last_day FROM per GROUP BY group_number),
o AS (SELECT per.group_number, per.db_name, span.first_day, span.last_day,
             CAST(coalesce(sum(s) FILTER (WHERE day = span.first_day), 0) AS BIGINT) AS first_space,
             CAST(coalesce(sum(s) FILTER (WHERE day = span.last_day), 0) AS BIGINT) AS last_space
      FROM per JOIN span ON per.group_number = span.group_number
      WHERE day = span.first_day OR day = span.last_day
      GROUP BY per.group_number, per.db_name, span.first_day, span.last_day)
SELECT *, last_space - first_space AS change,
       CASE WHEN sum(last_space - first_space) OVER (PARTITION BY group_number) <> 0
            THEN (last_space - first_space) / sum(last_space - first_space) OVER (PARTITION BY group_number)
       END AS share_of_change
FROM o
"""
