"""New files per day and type, counted once per file as captures stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetrack.operators.history import identified, longest_path_key, published
from spacetrack.schemas import FILE_ID
from spacetrack.sources.tables import read_stream, read_table
from spacetrack.streaming.common import landed


def new_files_daily_stream(spark: SparkSession, source: str, out_dir: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Files counted on the day they first appear, by file type.

    Rows land on disk exactly once, so no state is held in memory and a file counts
    as soon as a capture with it is published, in whatever order both arrive.  The
    report takes every file's earliest row (time, then longest path, then smallest
    path) and counts per day and file type.
    """
    rows = identified(read_stream(spark, source, "file_history", files_per_trigger)).select(
        *FILE_ID, "snap_id", "full_path", "file_type", "bytes")
    known = published(landed(rows, out_dir, "files"), read_table(spark, source, "capture_log"))
    seen = known.groupBy(*FILE_ID).agg(
        F.min(F.struct("snap_timestamp", longest_path_key().alias("k"), "file_type", "bytes")).alias("first"))
    return (seen.groupBy(F.to_date("first.snap_timestamp").alias("day"),
                         F.col("first.file_type").alias("file_type"))
            .agg(F.count(F.lit(1)).alias("new_files"), F.sum("first.bytes").alias("new_bytes")))
