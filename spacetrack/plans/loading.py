"""Jobs that load daily group-report CSV text back into usage histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetrack.operators import forecast as fc
from spacetrack.operators import loader as ld
from spacetrack.schemas import MERGED_USAGE_HISTORY, USAGE_HISTORY
from spacetrack.session import fresh_dir
from spacetrack.sources.store import path_exists
from spacetrack.sources.tables import Tables
from spacetrack.sources.versioned import VersionedTable


REJECTS_SCHEMA = "report_file string, line_no bigint, line string, reason string"


def quarantine(spark: SparkSession, lines: DataFrame, folder: str) -> None:
    """Append the rejected lines, with file, line number and reason, to ``folder``.

    Lines already quarantined (same file and line number) are not added again,
    so loading the same files twice leaves the quarantine unchanged.
    """
    rejects = ld.report_csv_rejects(lines)
    if path_exists(spark, folder):
        known = spark.read.schema(REJECTS_SCHEMA).parquet(folder).select("report_file", "line_no")
        rejects = rejects.join(known, ["report_file", "line_no"], "left_anti")
    rejects.write.mode("append").parquet(folder)


def append_history(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Append loaded rows not already in the usage history table at ``table``."""
    rows = rows.select(*USAGE_HISTORY.fieldNames())
    if path_exists(spark, table):
        rows = rows.join(spark.read.schema(USAGE_HISTORY).parquet(table),
                         USAGE_HISTORY.fieldNames(), "left_anti")
    rows.write.mode("append").parquet(table)
    return spark.read.schema(USAGE_HISTORY).parquet(table)


def load_report_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load every report line that parses into a usage history table.

    Rejected lines go to ``<out>/rejects``; loaded rows are appended to
    ``<out>/usage_history`` without repeats.  Returns the table.
    """
    lines = Tables(spark, folder).report_lines
    out_dir = out_dir or fresh_dir(spark, "load_report_csv")
    quarantine(spark, lines, f"{out_dir}/rejects")
    return append_history(spark, ld.load_report_csv(lines), f"{out_dir}/usage_history")


def load_report_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load report CSV files at ``path`` into the usage history table under ``out_dir``.

    Same rules as ``load_report_csv``: rejects go to ``<out>/rejects``, new rows
    are appended to ``<out>/usage_history`` without repeats.
    """
    from spacetrack.sources.report_files import read_report_files
    lines = read_report_files(spark, path)
    quarantine(spark, lines, f"{out_dir}/rejects")
    return append_history(spark, ld.load_report_csv(lines), f"{out_dir}/usage_history")


def report_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines that cannot be loaded, with the reason."""
    return ld.report_csv_rejects(Tables(spark, folder).report_lines)


def report_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per report file: line classes, groups and period covered."""
    return ld.report_load_summary(Tables(spark, folder).report_lines)


def forecast_loaded_history(spark: SparkSession, folder: str) -> DataFrame:
    """3-, 6- and 12-month projections for groups known only from report files."""
    rows = ld.load_report_csv(Tables(spark, folder).report_lines)
    history = rows.withColumn("space_used", F.col("total_mb") - F.col("usable_file_mb"))
    return fc.project_usage(history)


def merge_usage_history(table: VersionedTable, report_lines: DataFrame) -> DataFrame:
    """Upsert loaded lines into ``table`` keyed by (name, snap_timestamp).

    The kept values come from the greatest report file, then line number, so
    merging the same files again, in any order or split into several runs,
    gives the same table.
    """
    new = ld.loaded_lines(report_lines)
    merged = ld.latest_per_key(table.read().unionByName(new))
    table.commit(merged)
    return table.read()


def usage_history_merge(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge all report files' loaded lines into a keyed usage history table."""
    lines = Tables(spark, folder).report_lines
    out_dir = out_dir or fresh_dir(spark, "usage_history_merge")
    quarantine(spark, lines, f"{out_dir}/rejects")
    table = VersionedTable(spark, f"{out_dir}/usage_history", MERGED_USAGE_HISTORY)
    return merge_usage_history(table, lines).select(*USAGE_HISTORY.fieldNames())


# DuckDB statements over the tables stating what each job returns.

_CLASSIFY = r"""c AS (
  SELECT report_file, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS cl FROM report_lines),
p AS (SELECT *, string_split(cl, ',') AS f FROM c),
k AS (
  SELECT *, (cl = '' OR starts_with(cl, 'DISKGROUP,') OR regexp_matches(cl, '^-?[0-9]+ rows selected\.$'))
              AS skipped,
         CASE WHEN len(f) = 6 AND regexp_matches(f[2], '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
              THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN len(f) = 6 AND regexp_matches(f[3], '^-?[0-9]+$') THEN TRY_CAST(f[3] AS BIGINT) END AS n1,
         CASE WHEN len(f) = 6 AND regexp_matches(f[4], '^-?[0-9]+$') THEN TRY_CAST(f[4] AS BIGINT) END AS n2,
         CASE WHEN len(f) = 6 AND regexp_matches(f[5], '^-?[0-9]+$') THEN TRY_CAST(f[5] AS BIGINT) END AS n3,
         CASE WHEN len(f) = 6 AND regexp_matches(f[6], '^-?[0-9]+$') THEN TRY_CAST(f[6] AS BIGINT) END AS n4
  FROM p),
cls AS (
  SELECT *, CASE WHEN skipped THEN NULL WHEN len(f) <> 6 THEN 'field_count'
                 WHEN ts IS NULL THEN 'bad_time'
                 WHEN n1 IS NULL OR n2 IS NULL OR n3 IS NULL OR n4 IS NULL THEN 'bad_number' END AS reason,
            regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS name
  FROM k),
ld AS (SELECT report_file, line_no, name, ts AS snap_timestamp, n1 AS total_mb, n2 AS free_mb,
              n3 AS required_mirror_free_mb, n4 AS usable_file_mb
       FROM cls WHERE NOT skipped AND reason IS NULL)"""

LOAD_REPORT_CSV_SQL = f"""
WITH {_CLASSIFY}
SELECT DISTINCT name, snap_timestamp, total_mb, free_mb, required_mirror_free_mb, usable_file_mb FROM ld
"""

REPORT_CSV_REJECTS_SQL = f"""
WITH {_CLASSIFY}
SELECT report_file, line_no, line, reason FROM cls WHERE NOT skipped AND reason IS NOT NULL
"""

REPORT_LOAD_SUMMARY_SQL = f"""
WITH {_CLASSIFY}
SELECT report_file, count(*) AS lines,
       count(*) FILTER (WHERE NOT skipped AND reason IS NULL) AS loaded,
       count(*) FILTER (WHERE skipped) AS skipped,
       count(*) FILTER (WHERE NOT skipped AND reason IS NOT NULL) AS rejected,
       count(DISTINCT name) FILTER (WHERE NOT skipped AND reason IS NULL) AS groups,
       min(ts) FILTER (WHERE NOT skipped AND reason IS NULL) AS first_time,
       max(ts) FILTER (WHERE NOT skipped AND reason IS NULL) AS last_time
FROM cls GROUP BY report_file
"""

USAGE_HISTORY_MERGE_SQL = f"""
WITH {_CLASSIFY},
r AS (SELECT *, row_number() OVER (PARTITION BY name, snap_timestamp
                                   ORDER BY report_file DESC, line_no DESC) AS rn FROM ld)
SELECT name, snap_timestamp, total_mb, free_mb, required_mirror_free_mb, usable_file_mb
FROM r WHERE rn = 1
"""

FORECAST_LOADED_HISTORY_SQL = f"""
WITH {_CLASSIFY},
u AS (SELECT DISTINCT name, snap_timestamp, total_mb, free_mb, required_mirror_free_mb, usable_file_mb
      FROM ld),
h AS (SELECT name, snap_timestamp AS ts, CAST(total_mb - usable_file_mb AS DOUBLE) AS y,
             CAST(floor(epoch(snap_timestamp)) AS DOUBLE) AS x FROM u),
s AS (SELECT h.name, h.x, h.y, hz.hm,
             CAST(CASE WHEN CAST(h.ts AS DATE) = last_day(CAST(h.ts AS DATE))
                       THEN last_day(CAST(h.ts AS DATE) + to_months(hz.hm))
                       ELSE CAST(CAST(h.ts AS DATE) + to_months(hz.hm) AS DATE) END AS TIMESTAMP)
             + (h.ts - CAST(CAST(h.ts AS DATE) AS TIMESTAMP)) AS ft
      FROM h CROSS JOIN (VALUES (3), (6), (12)) hz(hm)),
fit AS (SELECT name, hm, regr_slope(y, x) AS m, regr_intercept(y, x) AS b, max(ft) AS ft
        FROM s GROUP BY name, hm)
SELECT name, CAST(hm AS INTEGER) AS horizon_months, ft AS forecast_timestamp,
       CASE WHEN m IS NULL OR isnan(m) THEN NULL
            ELSE CAST(trunc(round(m * floor(epoch(ft)) + b, 4)) AS BIGINT) END AS forecast_space
FROM fit
"""
