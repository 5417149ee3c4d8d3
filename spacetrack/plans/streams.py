"""Streaming jobs over a folder of storage tables, each drained once.

Every job reads the folder's tables as file streams, writes its state,
checkpoints and output to a fresh folder under the session's work area (or
``out_dir``), and returns its final result.  Calling a job again with the same
``out_dir`` resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spacetrack.session import fresh_dir
from spacetrack.streaming import alerts, daily, ingest, new_files, upsert


def capture_snapshot_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Streamed captures appended to a history store exactly once; its capture_log."""
    return ingest.ingest_snapshots(spark, folder, out_dir or fresh_dir(spark, "capture_stream"))


def daily_snapshots_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-day representative capture kept up to date over the capture stream."""
    return daily.daily_snapshots_stream(spark, folder, out_dir or fresh_dir(spark, "daily_stream"))


def low_space_alerts_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One alert per episode of a group's usable space under 10% of capacity."""
    return alerts.low_space_alerts_stream(spark, folder, out_dir or fresh_dir(spark, "alerts_stream"))


def new_files_daily_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """New files per day and type, counted once, over the file stream."""
    return new_files.new_files_daily_stream(spark, folder, out_dir or fresh_dir(spark, "new_files"))


def latest_group_state_upsert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Current-state table of each group's latest row, upserted per micro-batch."""
    return upsert.latest_group_state_upsert(spark, folder, out_dir or fresh_dir(spark, "group_state"))


# DuckDB statements over the tables stating each job's final result once the
# whole tables have streamed through.

CAPTURE_SNAPSHOT_STREAM_SQL = "SELECT DISTINCT snap_id, snap_timestamp FROM capture_log"

DAILY_SNAPSHOTS_STREAM_SQL = """
SELECT CAST(snap_timestamp AS DATE) AS day, max(snap_id) AS snap_id FROM capture_log GROUP BY 1
"""

LATEST_GROUP_STATE_UPSERT_SQL = """
WITH h AS (SELECT g.*, c.snap_timestamp,
                  row_number() OVER (PARTITION BY g.group_number ORDER BY g.snap_id DESC) AS rn
           FROM dg_history g JOIN capture_log c ON g.snap_id = c.snap_id)
SELECT group_number, name, snap_id, snap_timestamp, type, total_mb, free_mb, required_mirror_free_mb,
       usable_file_mb
FROM h WHERE rn = 1
"""

NEW_FILES_DAILY_STREAM_SQL = """
WITH r AS (SELECT f.*, c.snap_timestamp AS ts,
                  row_number() OVER (PARTITION BY f.group_number, f.file_number, f.incarnation
                                     ORDER BY c.snap_timestamp, length(f.full_path) DESC, f.full_path,
                                              f.file_type NULLS FIRST, f.bytes NULLS FIRST) AS rn
           FROM file_history f JOIN capture_log c ON f.snap_id = c.snap_id
           WHERE f.group_number IS NOT NULL AND f.file_number IS NOT NULL AND f.incarnation IS NOT NULL)
SELECT CAST(ts AS DATE) AS day, file_type, count(*) AS new_files, CAST(sum(bytes) AS BIGINT) AS new_bytes
FROM r WHERE rn = 1 GROUP BY ALL
"""

LOW_SPACE_ALERTS_STREAM_SQL = """
WITH h AS (SELECT g.name, g.snap_id, c.snap_timestamp, g.total_mb, g.usable_file_mb,
                  g.usable_file_mb * 100 < 10 * g.total_mb AS low
           FROM dg_history g JOIN capture_log c ON g.snap_id = c.snap_id WHERE g.total_mb <> 0),
l AS (SELECT *, lag(low) OVER (PARTITION BY name ORDER BY snap_id) AS prev_low FROM h)
SELECT name, snap_id, snap_timestamp, total_mb, usable_file_mb FROM l
WHERE low AND (prev_low IS NULL OR NOT prev_low)
"""
