"""Appending streamed captures to the history store exactly once.

Fact rows stream into a staging area through the file sink, which commits
each micro-batch exactly once.  The capture_log stream then publishes: for
the ids of each header batch it copies the staged facts into the store
(replacing those ids' partitions, so a replayed batch rewrites the same
rows) and appends the headers that are not published yet.  Facts that arrive
after their header are added by the next run.  Facts whose id never gets a
header stay in staging, invisible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spacetrack.schemas import TABLES
from spacetrack.sources.store import FACT_TABLES, HistoryStore, by_capture, path_exists
from spacetrack.sources.tables import read_stream
from spacetrack.streaming.common import drain


def _staging(store: HistoryStore, name: str) -> str:
    return f"{store.root}/_staging/{name}"


def stage_facts(spark: SparkSession, source: str, store: HistoryStore, checkpoints: str,
                files_per_trigger: int | None = None) -> None:
    """Drain the fact streams of ``source`` into the store's staging area."""
    for name in FACT_TABLES:
        q = (by_capture(name, read_stream(spark, source, name, files_per_trigger)).writeStream.format("parquet")
             .partitionBy("snap_id").option("checkpointLocation", f"{checkpoints}/{name}")
             .trigger(availableNow=True).start(_staging(store, name)))
        drain(q)


def _copy_staged(store: HistoryStore, ids: DataFrame) -> None:
    """Replace the store's fact rows of ``ids`` by everything staged for them."""
    for name in FACT_TABLES:
        if path_exists(store.spark, _staging(store, name)):
            staged = store.spark.read.schema(TABLES[name]).parquet(_staging(store, name))
            store.write_facts(name, staged.join(ids.select("snap_id"), "snap_id", "left_semi"))


def add_late_facts(spark: SparkSession, store: HistoryStore, checkpoints: str) -> None:
    """Copy facts that were staged after their capture had been published.

    Follows the staging area as a stream, so only captures with new rows are rewritten.
    """
    for name in FACT_TABLES:
        def refresh(batch: DataFrame, batch_id: int) -> None:
            touched = batch.select("snap_id").distinct()
            late = touched.join(store.read("capture_log"), "snap_id", "left_semi").persist()
            if not late.isEmpty():
                _copy_staged(store, late)
            late.unpersist()

        if path_exists(spark, _staging(store, name)):
            drain(spark.readStream.schema(TABLES[name]).parquet(_staging(store, name)).select("snap_id")
                  .writeStream.foreachBatch(refresh).option("checkpointLocation", f"{checkpoints}/late_{name}")
                  .trigger(availableNow=True).start())


def publish_headers(spark: SparkSession, source: str, store: HistoryStore, checkpoints: str,
                    files_per_trigger: int | None = None) -> None:
    """Drain the capture_log stream, publishing each capture facts-first."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        headers = batch.select("snap_id", "snap_timestamp").dropDuplicates(["snap_id"])
        if not headers.isEmpty():
            _copy_staged(store, headers)
            store.publish(headers)

    q = (read_stream(spark, source, "capture_log", files_per_trigger).writeStream
         .foreachBatch(publish).option("checkpointLocation", f"{checkpoints}/capture_log")
         .trigger(availableNow=True).start())
    drain(q)


def ingest_snapshots(spark: SparkSession, source: str, store_root: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Stage the fact streams, then publish the header stream; returns the store's log.

    Checkpoints live in the store, so calling this again resumes where the
    last run stopped and adds only what arrived since.
    """
    store = HistoryStore(spark, store_root)
    checkpoints = f"{store.root}/_checkpoints"
    store.create_missing()
    stage_facts(spark, source, store, checkpoints, files_per_trigger)
    add_late_facts(spark, store, checkpoints)
    publish_headers(spark, source, store, checkpoints, files_per_trigger)
    return store.read("capture_log").orderBy("snap_id")


def capture_snapshot_stream(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Ingest the capture tables of ``folder`` as streams into a history store."""
    from spacetrack.session import fresh_dir
    return ingest_snapshots(spark, folder, store_root or fresh_dir(spark, "capture_stream_store"))
