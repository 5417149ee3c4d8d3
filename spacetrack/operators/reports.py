"""Daily reports and CSV exports.

Reports are DataFrames; turning one into CSV lines is a separate step
(``*_lines``) so the same report can go to a table, a typed CSV or a text
file.  Lines are built with built-in string functions, so NULLs become empty
fields and every line keeps its field count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spacetrack.functions.dates import format_second
from spacetrack.functions.paths import csv_path_field
from spacetrack.operators.history import daily_rows, published, used_space

GROUP_REPORT_HEADER = "DISKGROUP,SnapTime,Total MB,Free MB,Required Mirror Free MB,Usable File MB"
FILE_REPORT_HEADER = ("DB Name,File#,FullPath,SnapTime,File Type,Block Size,Blocks,Bytes,"
                      "Space Allocated")
USAGE_EXPORT_HEADER = "diskgroup,timestamp,redundancy,total_mb,space_used,usable_file_mb"

GROUP_FIGURES = ("total_mb", "free_mb", "required_mirror_free_mb", "usable_file_mb")
FILE_LINE_PARTS = ("line_file", "line_time", "line_sizes")


def csv_line(*fields: Column | str, sep: str = ",") -> Column:
    """Fields joined by ``sep``; a NULL field is empty, never dropped."""
    cols = [F.coalesce((F.col(f) if isinstance(f, str) else f).cast("string"), F.lit(""))
            for f in fields]
    return F.concat_ws(sep, *cols)


def daily_group_report(capture_log: DataFrame, dg_history: DataFrame, keep_order_key: bool = False) -> DataFrame:
    """Each group's four capacity figures at each day's chosen capture.

    Sorted by group, then capture id.
    """
    rows = daily_rows(dg_history, capture_log)
    out = rows.select(F.col("name").alias("diskgroup"),
                      format_second("snap_timestamp").alias("snaptime"), *GROUP_FIGURES, "snap_id")
    out = out.orderBy("diskgroup", "snap_id")
    return out if keep_order_key else out.drop("snap_id")


def daily_group_report_lines(report: DataFrame) -> DataFrame:
    """Report rows as CSV data lines (without header), column ``line``."""
    return report.select(csv_line("diskgroup", "snaptime", *GROUP_FIGURES).alias("line"))


def daily_file_report(capture_log: DataFrame, file_history: DataFrame,
                      keep_order_key: bool = False) -> DataFrame:
    """Each captured file's size at each day's chosen capture.

    A file without a database is reported under ``Unknown``; the sort uses the
    stored name, so those rows come last.
    """
    rows = daily_rows(file_history, capture_log)
    out = rows.select(
        F.coalesce("db_name", F.lit("Unknown")).alias("report_db_name"), "file_number",
        "full_path", format_second("snap_timestamp").alias("snaptime"), "file_type",
        "block_size", "blocks", "bytes", "space_allocated",
        F.col("db_name").alias("_db"), "snap_id")
    out = out.orderBy(F.col("_db").asc_nulls_last(), F.col("file_number").asc_nulls_last(),
                      "snap_id")
    out = out.withColumnRenamed("report_db_name", "db_name")
    return out if keep_order_key else out.drop("_db", "snap_id")


def daily_file_report_lines(report: DataFrame) -> DataFrame:
    """File report rows as CSV lines with the path quoted and its ``+`` removed.

    The columns ``FILE_LINE_PARTS`` hold each line in three pieces: file, time and sizes.
    """
    pieces = (csv_line("db_name", "file_number", csv_path_field("full_path"), F.lit("")),
              csv_line("snaptime"),
              csv_line(F.lit(""), "file_type", "block_size", "blocks", "bytes", "space_allocated"))
    return report.select("*", *[piece.alias(name) for name, piece in zip(FILE_LINE_PARTS, pieces)],
                         F.concat(*pieces).alias("line"))


def usage_export(capture_log: DataFrame, dg_history: DataFrame) -> DataFrame:
    """Every published capture of every group with redundancy and used space."""
    rows = published(dg_history, capture_log)
    return rows.select("name", "snap_timestamp", "snap_id", "type", "total_mb",
                       used_space().alias("space_used"), "usable_file_mb")


def usage_export_lines(export: DataFrame) -> DataFrame:
    return export.select(
        "name", "snap_timestamp", "snap_id",
        csv_line("name", format_second("snap_timestamp"), "type", "total_mb", "space_used",
                 "usable_file_mb").alias("line"))


def group_series(capture_log: DataFrame, dg_history: DataFrame, name: str = "DATA") -> DataFrame:
    """One group's used space over time (exact, case-sensitive name)."""
    rows = published(dg_history.where(F.col("name") == name), capture_log)
    return rows.select("name", "snap_timestamp", used_space().alias("space_used"), "snap_id")


def report_lines(report: DataFrame, columns: Sequence[str] | None = None, sep: str = ",") -> DataFrame:
    """Any report as delimited text lines, column ``line``; other columns kept."""
    columns = list(columns or report.columns)
    return report.select("*", csv_line(*columns, sep=sep).alias("line"))
