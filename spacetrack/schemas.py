"""Declared schemas of the stored and current-state tables.

Columns keep the names of the capture history; every integer is a 64-bit
long and every time a wall-clock timestamp without zone.
"""

from pyspark.sql import types as T

L, S, TS = T.LongType(), T.StringType(), T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


CAPTURE_LOG = _struct(("snap_id", L), ("snap_timestamp", TS))

DG_HISTORY = _struct(
    ("group_number", L), ("name", S), ("sector_size", L), ("snap_id", L), ("block_size", L),
    ("allocation_unit_size", L), ("type", S), ("total_mb", L), ("free_mb", L),
    ("required_mirror_free_mb", L), ("usable_file_mb", L))

FILE_HISTORY = _struct(
    ("group_number", L), ("file_number", L), ("incarnation", L), ("snap_id", L), ("db_name", S),
    ("full_path", S), ("block_size", L), ("blocks", L), ("bytes", L), ("space_allocated", L),
    ("file_type", S))

DG_CURRENT = _struct(
    ("group_number", L), ("name", S), ("sector_size", L), ("block_size", L),
    ("allocation_unit_size", L), ("type", S), ("total_mb", L), ("free_mb", L),
    ("required_mirror_free_mb", L), ("usable_file_mb", L))

DG_ALIASES = _struct(
    ("group_number", L), ("name", S), ("parent_index", L), ("reference_index", L),
    ("alias_directory", S), ("system_created", S), ("file_number", L), ("file_incarnation", L))

DG_FILES = _struct(
    ("group_number", L), ("file_number", L), ("incarnation", L), ("block_size", L),
    ("blocks", L), ("bytes", L), ("space", L), ("type", S), ("creation_date", TS))

REPORT_LINES = _struct(("report_file", S), ("line_no", L), ("line", S))

USAGE_HISTORY = _struct(
    ("name", S), ("snap_timestamp", TS), ("total_mb", L), ("free_mb", L),
    ("required_mirror_free_mb", L), ("usable_file_mb", L))

# A merged usage history keeps the origin of each row, so later merges can
# tell which report line is newer.
MERGED_USAGE_HISTORY = _struct(
    ("name", S), ("snap_timestamp", TS), ("total_mb", L), ("free_mb", L),
    ("required_mirror_free_mb", L), ("usable_file_mb", L), ("report_file", S), ("line_no", L))

TABLES = {
    "capture_log": CAPTURE_LOG,
    "dg_history": DG_HISTORY,
    "file_history": FILE_HISTORY,
    "dg_current": DG_CURRENT,
    "dg_aliases": DG_ALIASES,
    "dg_files": DG_FILES,
    "report_lines": REPORT_LINES,
}

# The sixteen file types a disk group can hold.
FILE_TYPES = (
    "ARCHIVELOG", "ASMPARAMETERFILE", "ASMVOL", "AUTOBACKUP", "BACKUPSET", "CHANGETRACKING",
    "CONTROLFILE", "DATAFILE", "DATAGUARDCONFIG", "DUMPSET", "FLASHBACK", "OCRFILE",
    "ONLINELOG", "PARAMETERFILE", "TEMPFILE", "XTRANSPORT")

# The five file types that drive space growth.
GROWTH_FILE_TYPES = ("ARCHIVELOG", "BACKUPSET", "DATAFILE", "FLASHBACK", "TEMPFILE")

# Identity of a file within the history.
FILE_ID = ("group_number", "file_number", "incarnation")
