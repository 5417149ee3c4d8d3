"""Capture jobs: allocating ids, stamping rows, appending captures, cleaning."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spacetrack.operators import capture as cp
from spacetrack.operators import upkeep
from spacetrack.operators.file_versions import FileVersionStore
from spacetrack.session import fresh_dir
from spacetrack.sources.store import HistoryStore
from spacetrack.sources.tables import Tables


def next_snapshot_id(spark: SparkSession, folder: str) -> DataFrame:
    """The id the next capture gets."""
    return cp.next_snapshot_id(Tables(spark, folder).capture_log)


def _next_id(t: Tables) -> int:
    return cp.next_snapshot_id(t.capture_log).first()[0]


def capture_group_rows(spark: SparkSession, folder: str, snap_id: int | None = None) -> DataFrame:
    """Current groups as history rows under ``snap_id`` (default: the next id)."""
    t = Tables(spark, folder)
    return cp.capture_group_rows(t.dg_current, snap_id if snap_id is not None else _next_id(t))


def capture_file_rows(spark: SparkSession, folder: str, snap_id: int | None = None) -> DataFrame:
    """The current inventory as history rows under ``snap_id`` (default: the next id)."""
    t = Tables(spark, folder)
    n = snap_id if snap_id is not None else _next_id(t)
    return cp.capture_file_rows(t.dg_aliases, t.dg_current, t.dg_files, n)


def capture_into(spark: SparkSession, current_folder: str, store_root: str,
                 at: datetime | None = None) -> DataFrame:
    """Append the current state in ``current_folder`` to the store at ``store_root``."""
    t = Tables(spark, current_folder)
    at = at or datetime.now().replace(microsecond=0)
    return cp.capture_snapshot(HistoryStore(spark, store_root), t.dg_current, t.dg_aliases,
                               t.dg_files, at)


def file_history_dedupe(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The file history of ``folder`` without exact repeats and unpublished captures.

    The cleaned table becomes the file history of the store at ``store_root`` (a new one by
    default; ``folder`` itself cleans it in place), which switches to it once it is complete.
    """
    t = Tables(spark, folder)
    store = HistoryStore(spark, store_root or fresh_dir(spark, "file_history_dedupe"))
    return upkeep.dedupe(store, t.capture_log, t.file_history)


def rebuild_history_store(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Reset the store at ``store_root`` to the valid rows of ``folder``'s history; row counts by outcome."""
    t = Tables(spark, folder)
    store = HistoryStore(spark, store_root or fresh_dir(spark, "rebuilt_store"))
    return upkeep.rebuild(store, t.capture_log, t.dg_history, t.file_history)


def file_history_versions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The file history as stretches of captures with unchanged rows, written as a table that can grow."""
    t = Tables(spark, folder)
    versions = FileVersionStore(spark, out_dir or fresh_dir(spark, "file_versions"))
    versions.load(t.file_history, t.capture_log)
    return versions.read()


def thin_history(spark: SparkSession, store_root: str, keep_days: int = 30) -> DataFrame:
    """Keep one capture a day of those older than ``keep_days``; the captures that stay."""
    return upkeep.thin(HistoryStore(spark, store_root), keep_days)


def compact_history(spark: SparkSession, store_root: str) -> DataFrame:
    """Merge the store's captures into few files a month; rows and captures per table and month."""
    return upkeep.compact(HistoryStore(spark, store_root))


# DuckDB statements over the tables stating what each job returns.

_NEXT = "(SELECT coalesce(max(snap_id), 0) + 1 FROM capture_log)"

NEXT_SNAPSHOT_ID_SQL = f"SELECT CAST({_NEXT} AS BIGINT) AS next_snap_id"

CAPTURE_GROUP_ROWS_SQL = f"""
SELECT group_number, name, sector_size, CAST({_NEXT} AS BIGINT) AS snap_id, block_size,
       allocation_unit_size, type, total_mb, free_mb, required_mirror_free_mb, usable_file_mb
FROM dg_current
"""

FILE_HISTORY_DEDUPE_SQL = """
SELECT DISTINCT * FROM file_history WHERE snap_id IN (SELECT snap_id FROM capture_log)
"""

REBUILD_HISTORY_STORE_SQL = """
WITH g AS (SELECT *, count(*) OVER (PARTITION BY group_number, snap_id) AS same_number,
                  count(*) OVER (PARTITION BY name, snap_id) AS same_name FROM dg_history),
go AS (SELECT *, CASE WHEN snap_id IS NULL OR snap_id NOT IN (SELECT snap_id FROM capture_log) THEN 'no_capture'
                      WHEN same_number > 1 OR same_name > 1 THEN 'repeated_key' ELSE 'loaded' END AS outcome FROM g),
fo AS (SELECT CASE WHEN snap_id NOT IN (SELECT snap_id FROM capture_log) THEN 'no_capture'
                   WHEN group_number IS NOT NULL AND NOT EXISTS (
                        SELECT 1 FROM go WHERE outcome = 'loaded' AND go.group_number = f.group_number
                                               AND go.snap_id = f.snap_id) THEN 'no_group'
                   ELSE 'loaded' END AS outcome FROM file_history f)
SELECT 'capture_log' AS table_name, 'loaded' AS outcome, count(*) AS rows FROM capture_log
UNION ALL SELECT 'dg_history', outcome, count(*) FROM go GROUP BY outcome
UNION ALL SELECT 'file_history', outcome, count(*) FROM fo GROUP BY outcome
"""

FILE_HISTORY_VERSIONS_SQL = """
WITH n AS (SELECT snap_id, row_number() OVER (ORDER BY snap_id) AS number FROM capture_log),
d AS (SELECT DISTINCT f.*, number FROM file_history f JOIN n ON f.snap_id = n.snap_id),
r AS (SELECT *, number - row_number() OVER (PARTITION BY group_number, file_number, incarnation, db_name, full_path,
                 block_size, blocks, bytes, space_allocated, file_type ORDER BY number) AS run FROM d)
SELECT group_number, file_number, incarnation, db_name, full_path, block_size, blocks, bytes, space_allocated,
       file_type, min(snap_id) AS first_snap_id, max(snap_id) AS last_snap_id, count(*) AS captures
FROM r GROUP BY group_number, file_number, incarnation, db_name, full_path, block_size, blocks, bytes, space_allocated,
         file_type, run
"""


def _capture_file_rows_sql() -> str:
    from spacetrack.plans.tree import _INV, _WALK
    return f"""
WITH {_WALK}, {_INV}
SELECT f_group_number AS group_number, f_file_number AS file_number, f_incarnation AS incarnation,
       CAST({_NEXT} AS BIGINT) AS snap_id,
       nullif(lower(regexp_extract(full_path, '^[^/]*/([^/]*)/', 1)), '') AS db_name, full_path,
       f_block_size AS block_size, f_blocks AS blocks, f_bytes AS bytes, f_space AS space_allocated,
       f_type AS file_type
FROM inv
"""


CAPTURE_FILE_ROWS_SQL = _capture_file_rows_sql()
