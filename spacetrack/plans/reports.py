"""Report and export jobs: tables, CSV files and text lines.

Jobs that write take an optional output folder; without one they write to a
fresh folder under the session's work area.  Each returns what it wrote, read
back: the file's lines numbered from 1, or the typed rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetrack.operators import files as fl
from spacetrack.operators import reports as rp
from spacetrack.session import fresh_dir
from spacetrack.sources.csv_files import read_numbered_lines, write_text_file
from spacetrack.sources.tables import Tables


def daily_group_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's capacity figures at each day's chosen capture."""
    t = Tables(spark, folder)
    return rp.daily_group_report(t.capture_log, t.dg_history)


def daily_group_report_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The daily group report as one CSV file, lines sorted as text after the header."""
    t = Tables(spark, folder)
    lines = rp.daily_group_report_lines(rp.daily_group_report(t.capture_log, t.dg_history))
    out_dir = out_dir or fresh_dir(spark, "daily_group_report_csv")
    write_text_file(lines, ["line"], out_dir, header=rp.GROUP_REPORT_HEADER)
    return read_numbered_lines(spark, out_dir)


def daily_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each captured file's size at each day's chosen capture."""
    t = Tables(spark, folder)
    return rp.daily_file_report(t.capture_log, t.file_history)


def daily_file_report_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The daily file report as one CSV file in report order."""
    t = Tables(spark, folder)
    report = rp.daily_file_report(t.capture_log, t.file_history, keep_order_key=True)
    lines = rp.daily_file_report_lines(report)
    out_dir = out_dir or fresh_dir(spark, "daily_file_report_csv")
    write_text_file(lines, ["_db asc_nulls_last", "file_number asc_nulls_last", "snap_id", "line"],
                    out_dir, header=rp.FILE_REPORT_HEADER, parts=rp.FILE_LINE_PARTS)
    return read_numbered_lines(spark, out_dir)


def usage_export_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every capture of every group as one CSV file."""
    t = Tables(spark, folder)
    lines = rp.usage_export_lines(rp.usage_export(t.capture_log, t.dg_history))
    out_dir = out_dir or fresh_dir(spark, "usage_export_csv")
    write_text_file(lines, ["name", "snap_timestamp", "snap_id"], out_dir,
                    header=rp.USAGE_EXPORT_HEADER)
    return read_numbered_lines(spark, out_dir)


def group_series_csv(spark: SparkSession, folder: str, name: str = "DATA",
                     out_dir: str | None = None) -> DataFrame:
    """One group's used space over time, also written as headerless CSV lines.

    The lines carry the time to the second; the returned rows keep it whole.
    """
    t = Tables(spark, folder)
    series = rp.group_series(t.capture_log, t.dg_history, name)
    lines = series.select("snap_timestamp", "snap_id",
                          rp.csv_line("name", F.substring(F.col("snap_timestamp").cast("string"), 1, 19),
                                      "space_used").alias("line"))
    out_dir = out_dir or fresh_dir(spark, "group_series_csv")
    write_text_file(lines, ["snap_timestamp", "snap_id"], out_dir)
    return series.orderBy("snap_timestamp", "snap_id").select("name", "snap_timestamp", "space_used")


def _capture_overview(t: Tables) -> DataFrame:
    """The default user report: what each capture holds."""
    return fl.capture_summary(t.capture_log, t.dg_history, t.file_history)


def custom_report_lines(spark: SparkSession, folder: str,
                        report: Callable[[Tables], DataFrame] | None = None,
                        order: list[str] | None = None, sep: str = ",",
                        out_dir: str | None = None) -> DataFrame:
    """Run a user-supplied report over the history and write it as delimited lines.

    ``report`` receives the folder's tables and returns any DataFrame; its
    columns become the header and the fields.  The default report is the
    per-capture overview, ordered by capture id.
    """
    t = Tables(spark, folder)
    df = (report or _capture_overview)(t)
    order = order or [df.columns[0]]
    lines = rp.report_lines(df, sep=sep)
    out_dir = out_dir or fresh_dir(spark, "custom_report_lines")
    write_text_file(lines, order, out_dir, header=sep.join(df.columns))
    return read_numbered_lines(spark, out_dir)


# DuckDB statements over the tables stating what each job returns.

_DAILY = """d AS (SELECT CAST(snap_timestamp AS DATE) AS day, max(snap_id) AS snap_id,
                     arg_max(snap_timestamp, snap_id) AS snap_timestamp
              FROM capture_log GROUP BY 1)"""
_S = "coalesce(CAST({c} AS VARCHAR), '')"
_TS = "strftime({c}, '%Y-%m-%d %H:%M:%S')"

DAILY_GROUP_REPORT_SQL = f"""
WITH {_DAILY}
SELECT g.name AS diskgroup, {_TS.format(c="d.snap_timestamp")} AS snaptime, g.total_mb, g.free_mb,
       g.required_mirror_free_mb, g.usable_file_mb
FROM dg_history g JOIN d ON g.snap_id = d.snap_id ORDER BY g.name, g.snap_id
"""

DAILY_GROUP_REPORT_CSV_SQL = f"""
WITH {_DAILY},
r AS (SELECT concat_ws(',', g.name, {_TS.format(c="d.snap_timestamp")}, CAST(g.total_mb AS VARCHAR),
                       CAST(g.free_mb AS VARCHAR), CAST(g.required_mirror_free_mb AS VARCHAR),
                       CAST(g.usable_file_mb AS VARCHAR)) AS line
      FROM dg_history g JOIN d ON g.snap_id = d.snap_id)
SELECT CAST(1 AS BIGINT) AS line_no,
       'DISKGROUP,SnapTime,Total MB,Free MB,Required Mirror Free MB,Usable File MB' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY line) + 1, line FROM r
"""

DAILY_FILE_REPORT_SQL = f"""
WITH {_DAILY}
SELECT coalesce(f.db_name, 'Unknown') AS db_name, f.file_number, f.full_path,
       {_TS.format(c="d.snap_timestamp")} AS snaptime, f.file_type, f.block_size, f.blocks, f.bytes,
       f.space_allocated
FROM file_history f JOIN d ON f.snap_id = d.snap_id
ORDER BY f.db_name NULLS LAST, f.file_number NULLS LAST, f.snap_id
"""

DAILY_FILE_REPORT_CSV_SQL = f"""
WITH {_DAILY},
r AS (SELECT f.db_name AS sort_db, f.file_number AS sort_file, f.snap_id,
             concat_ws(',', coalesce(f.db_name, 'Unknown'), {_S.format(c="f.file_number")},
                       '"' || regexp_replace(f.full_path, '^\\+', '') || '"',
                       {_TS.format(c="d.snap_timestamp")}, {_S.format(c="f.file_type")},
                       {_S.format(c="f.block_size")}, {_S.format(c="f.blocks")},
                       {_S.format(c="f.bytes")}, {_S.format(c="f.space_allocated")}) AS line
      FROM file_history f JOIN d ON f.snap_id = d.snap_id)
SELECT CAST(1 AS BIGINT) AS line_no,
       'DB Name,File#,FullPath,SnapTime,File Type,Block Size,Blocks,Bytes,Space Allocated' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY sort_db NULLS LAST, sort_file NULLS LAST, snap_id, line) + 1, line
FROM r
"""

USAGE_EXPORT_CSV_SQL = f"""
WITH r AS (SELECT g.name, c.snap_timestamp, g.snap_id,
                  concat_ws(',', g.name, {_TS.format(c="c.snap_timestamp")}, g.type,
                            CAST(g.total_mb AS VARCHAR), CAST(g.total_mb - g.usable_file_mb AS VARCHAR),
                            CAST(g.usable_file_mb AS VARCHAR)) AS line
           FROM dg_history g JOIN capture_log c ON g.snap_id = c.snap_id)
SELECT CAST(1 AS BIGINT) AS line_no,
       'diskgroup,timestamp,redundancy,total_mb,space_used,usable_file_mb' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY name, snap_timestamp, snap_id) + 1, line FROM r
"""

GROUP_SERIES_CSV_SQL = """
SELECT g.name, c.snap_timestamp, g.total_mb - g.usable_file_mb AS space_used
FROM dg_history g JOIN capture_log c ON g.snap_id = c.snap_id
WHERE g.name = 'DATA' ORDER BY c.snap_timestamp, g.snap_id
"""
