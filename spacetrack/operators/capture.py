"""Turning the current disk-group and file state into one history capture."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetrack.operators.inventory import file_rows, resolve_paths
from spacetrack.schemas import DG_HISTORY
from spacetrack.sources.store import HistoryStore


class EmptySourceError(RuntimeError):
    """A capture input is empty, which would publish a capture with no groups."""


def next_snapshot_id(capture_log: DataFrame) -> DataFrame:
    """One row: the highest published id plus one, 1 for an empty log."""
    return capture_log.agg((F.coalesce(F.max("snap_id"), F.lit(0)) + 1).cast("long")
                           .alias("next_snap_id"))


def _require_rows(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise EmptySourceError(f"{what} is empty; nothing is captured")


def capture_group_rows(dg_current: DataFrame, snap_id: int) -> DataFrame:
    """Current groups as history rows stamped with ``snap_id``."""
    _require_rows(dg_current, "dg_current")
    return dg_current.withColumn("snap_id", F.lit(snap_id).cast("long")) \
                     .select(*DG_HISTORY.fieldNames())


def capture_file_rows(dg_aliases: DataFrame, dg_current: DataFrame, dg_files: DataFrame,
                      snap_id: int) -> DataFrame:
    """The current inventory as history rows stamped with ``snap_id``."""
    _require_rows(dg_aliases, "dg_aliases")
    _require_rows(dg_current, "dg_current")
    return file_rows(dg_aliases, dg_current, dg_files, snap_id)


def capture_snapshot(store: HistoryStore, dg_current: DataFrame, dg_aliases: DataFrame,
                     dg_files: DataFrame, at: datetime) -> DataFrame:
    """Append one capture to the store, all or nothing; returns its capture_log row.

    Order: check the inputs, create missing tables, take the next id, write
    the group rows, write the file rows, publish the header.  A run stopped
    before the header leaves only invisible fact rows under the id, and the
    next run takes the same id and replaces them.
    """
    _require_rows(dg_current, "dg_current")
    _require_rows(dg_aliases, "dg_aliases")
    store.create_missing()
    n = store.next_snapshot_id()
    store.replace_capture("dg_history", capture_group_rows(dg_current, n), n)
    paths = resolve_paths(dg_aliases, dg_current)
    store.replace_capture("file_history", file_rows(dg_aliases, dg_current, dg_files, n, paths), n)
    header = store.spark.createDataFrame([(n, at)], "snap_id bigint, snap_timestamp timestamp_ntz")
    store.publish(header)
    return store.read("capture_log").where(F.col("snap_id") == n)


def dedupe_file_history(file_history: DataFrame, capture_log: DataFrame) -> DataFrame:
    """Distinct rows of published captures, laid out for a write by capture.

    Range partitioning on (snap_id, full_path) spreads even a very large
    capture over several tasks while keeping each task's captures few, and
    it already clusters identical rows, so the distinct needs no second
    shuffle.
    """
    rows = file_history.join(capture_log.select("snap_id").distinct(), "snap_id", "left_semi")
    return rows.repartitionByRange("snap_id", "full_path").distinct()
