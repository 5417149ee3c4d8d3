"""The per-day representative capture, kept up to date over a capture stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spacetrack.sources.tables import read_stream
from spacetrack.sources.versioned import VersionedTable
from spacetrack.streaming.common import day_of_event_time, drain, event_time

DAILY = T.StructType([T.StructField("day", T.DateType()), T.StructField("snap_id", T.LongType())])


def daily_snapshots_stream(spark: SparkSession, source: str, out_dir: str,
                           lateness: str = "2 days", files_per_trigger: int | None = None) -> DataFrame:
    """Highest capture id per calendar day, maintained from ``source``'s capture_log stream.

    Days are tumbling one-day windows on the capture time with a watermark of
    ``lateness``: captures arriving for a day the watermark has passed are
    dropped, and that day's state is released.  Each micro-batch's updated
    days are merged into a small versioned table (one row per day), keyed by
    the batch id, so replaying a batch changes nothing.  Returns the table.
    """
    stream = read_stream(spark, source, "capture_log", files_per_trigger)
    per_day = (stream.withColumn("et", event_time()).withWatermark("et", lateness)
               .groupBy(F.window("et", "1 day").alias("w"))
               .agg(F.max("snap_id").alias("snap_id")))
    table = VersionedTable(spark, f"{out_dir}/daily_snapshots", DAILY)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(day_of_event_time(F.col("w.start")).alias("day"), "snap_id")
        merged = table.read().unionByName(rows).groupBy("day").agg(F.max("snap_id").alias("snap_id"))
        table.commit(merged, version=batch_id + 1)

    query = (per_day.writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation", f"{out_dir}/_checkpoints/daily_snapshots")
             .trigger(availableNow=True).start())
    drain(query)
    return table.read()
