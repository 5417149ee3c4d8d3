"""A current-state table of each disk group's latest captured row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spacetrack.operators.history import published
from spacetrack.sources.tables import read_stream, read_table
from spacetrack.sources.versioned import VersionedTable
from spacetrack.streaming.common import landed

STATE_COLUMNS = ("group_number", "name", "snap_id", "snap_timestamp", "type", "total_mb",
                 "free_mb", "required_mirror_free_mb", "usable_file_mb")
L, S = T.LongType(), T.StringType()
GROUP_STATE = T.StructType([T.StructField(n, t) for n, t in (
    ("group_number", L), ("name", S), ("snap_id", L), ("snap_timestamp", T.TimestampNTZType()),
    ("type", S), ("total_mb", L), ("free_mb", L), ("required_mirror_free_mb", L),
    ("usable_file_mb", L))])


def merge_latest(current: DataFrame, rows: DataFrame) -> DataFrame:
    """Per group, the row with the highest capture id among both inputs."""
    both = current.select(*STATE_COLUMNS).unionByName(rows.select(*STATE_COLUMNS))
    best = both.groupBy("group_number").agg(
        F.max_by(F.struct(*STATE_COLUMNS[1:]), "snap_id").alias("r"))
    return best.select("group_number", *[F.col(f"r.{c}").alias(c) for c in STATE_COLUMNS[1:]])


def latest_group_state_upsert(spark: SparkSession, source: str, out_dir: str,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Upsert newly published group rows into the current-state table.

    Rows land exactly once and wait for their capture's header.  Only rows newer than
    their group's current one are merged, so late and replayed rows change nothing,
    and a run without news writes no version.  Dropped groups keep their last row.  The
    table has one row per group.
    """
    rows = read_stream(spark, source, "dg_history", files_per_trigger).drop(
        "sector_size", "block_size", "allocation_unit_size")
    known = published(landed(rows, out_dir, "groups"), read_table(spark, source, "capture_log"))
    table = VersionedTable(spark, f"{out_dir}/group_state", GROUP_STATE)
    current = table.read()
    held = current.select("group_number", F.col("snap_id").alias("held"))
    news = known.join(held, "group_number", "left").where("held IS NULL OR snap_id > held")
    if not news.isEmpty():
        table.commit(merge_latest(current, news))
    return table.read()
