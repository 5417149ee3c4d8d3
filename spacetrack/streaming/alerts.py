"""Low-space alerts raised once per episode as captures stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spacetrack.operators.history import published
from spacetrack.sources.tables import read_stream, read_table
from spacetrack.streaming.common import landed


def low_space_alerts_stream(spark: SparkSession, source: str, out_dir: str,
                            threshold_pct: float = 10, files_per_trigger: int | None = None) -> DataFrame:
    """One alert when a group's usable space first drops below ``threshold_pct`` of capacity.

    Each group's captures are kept as they land and judged in the order of their ids,
    so a run of low captures alerts once, a recovery re-arms it, and captures may
    arrive late or before their header.  Rows with no capacity (dismounted) are
    ignored.  Returns all alerts that hold after this run.
    """
    history = read_stream(spark, source, "dg_history", files_per_trigger).where("total_mb <> 0").select(
        "name", "snap_id", "total_mb", "usable_file_mb")
    kept = landed(history, out_dir, "group_space").distinct()
    rows = published(kept, read_table(spark, source, "capture_log"))
    low = F.col("usable_file_mb") * 100 < threshold_pct * F.col("total_mb")
    before = F.lag("low", 1, False).over(Window.partitionBy("name").orderBy("snap_id"))
    return rows.withColumn("low", low).withColumn("before", before).where("low AND NOT before").select(
        "name", "snap_id", "snap_timestamp", "total_mb", "usable_file_mb")
