"""Shared pieces of the streaming jobs: event time and draining a query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spacetrack.functions.dates import epoch_ntz


def event_time(ts: str = "snap_timestamp") -> Column:
    """A zoned timestamp for watermarks whose instant reads, in UTC, as the wall
    clock of ``ts``; independent of the session time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch_ntz(), F.col(ts)))


def day_of_event_time(et: Column) -> Column:
    """The calendar day of an ``event_time`` instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(et) / 86_400_000_000).cast("int"))


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def landed(stream: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Drain ``stream`` into a table under ``out_dir``; returns all rows landed so far.

    The file sink commits every micro-batch exactly once.  Rows land whether or not
    their capture is published yet, so a header may arrive before or after its facts.
    """
    spark, folder = stream.sparkSession, f"{out_dir}/landed/{name}"
    drain(stream.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
          .trigger(availableNow=True).start(folder))
    return spark.read.schema(stream.schema).parquet(folder)
