"""The file history as stretches of captures in which a file's row stayed the same.

A row that holds for a thousand captures is one row here, whatever the captures' number.
The stretches that reach the latest capture are *open*: the next capture extends them
or starts new ones, and never changes the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spacetrack.schemas import FILE_HISTORY
from spacetrack.sources.store import path_exists
from spacetrack.sources.versioned import VersionedTable

FILE = [c for c in FILE_HISTORY.fieldNames() if c != "snap_id"]
RUN = ["first_snap_id", "last_snap_id", "captures"]
VERSIONS = T.StructType([f for f in FILE_HISTORY.fields if f.name != "snap_id"]
                        + [T.StructField(name, T.LongType()) for name in RUN])


def capture_numbers(capture_log: DataFrame) -> DataFrame:
    """Published ids with their ``number`` in order, a table of one row per capture."""
    return capture_log.select("snap_id").distinct().select(
        "snap_id", F.row_number().over(Window.orderBy("snap_id")).alias("number"))


def file_versions(file_history: DataFrame, capture_log: DataFrame) -> DataFrame:
    """One row per longest run of consecutive captures that hold an equal row.

    Captures are consecutive when no published id lies between theirs.  Repeated rows count
    once, and rows of unpublished captures don't count.  A row's captures are collected
    as numbers, so one shuffle both removes repeats and finds the runs.
    """
    held = file_history.join(capture_numbers(capture_log), "snap_id").groupBy(*FILE).agg(
        F.array_sort(F.collect_set(F.struct("number", "snap_id"))).alias("held"))

    def apart(step: int):
        """Captures without a neighbour ``step`` places away in the array that is consecutive."""
        return F.filter("held", lambda c, i: F.coalesce(
            F.get("held", i + step)["number"] != c["number"] + step, F.lit(True)))

    runs = held.select(*FILE, F.explode(F.arrays_zip(apart(-1).alias("first"), apart(1).alias("last"))).alias("run"))
    return runs.select(*FILE, F.col("run.first.snap_id").alias("first_snap_id"),
                       F.col("run.last.snap_id").alias("last_snap_id"),
                       (F.col("run.last.number") - F.col("run.first.number") + 1).cast("long").alias("captures"))


def expanded(versions: DataFrame, capture_log: DataFrame) -> DataFrame:
    """The distinct file history that ``versions`` stand for."""
    numbers = capture_numbers(capture_log)
    first = numbers.select(F.col("snap_id").alias("first_snap_id"), F.col("number").alias("first"))
    return versions.join(first, "first_snap_id").withColumn("number", F.explode(F.sequence(
        "first", (F.col("first") + F.col("captures") - 1).cast("int")))).join(numbers, "number").select(
        *FILE_HISTORY.fieldNames())


def extended(still_open: DataFrame, capture: DataFrame, snap_id: int) -> DataFrame:
    """Open runs after the next capture: ``last_snap_id`` is ``snap_id`` where a run goes on or starts."""
    now = capture.select(*FILE).distinct().withColumn("now", F.lit(True)).alias("n")
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in FILE]
    both = still_open.alias("o").join(now, same, "full")
    goes_on = F.col("n.now").isNotNull()
    # Only full_path is never NULL, so it tells which side a row comes from.
    known = F.col("o.full_path").isNotNull()
    return both.select(
        *[F.when(known, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c) for c in FILE],
        F.when(known, F.col("first_snap_id")).otherwise(snap_id).alias("first_snap_id"),
        F.when(goes_on, snap_id).otherwise(F.col("last_snap_id")).alias("last_snap_id"),
        (F.coalesce("captures", F.lit(0)) + goes_on.cast("long")).alias("captures"))


class FileVersionStore:
    """File versions as a table that grows by one capture at a time.

    Ended runs are written once and never again.  Open runs are replaced by each capture, and
    committing them also makes that capture's ended runs visible, so a stopped run changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.ended = spark, f"{root.rstrip('/')}/ended"
        self.open = VersionedTable(spark, f"{root.rstrip('/')}/open", VERSIONS)

    def _commit(self, runs: DataFrame, latest: int) -> None:
        version = self.open.current_version() + 1
        goes_on = F.col("last_snap_id") == latest
        runs.where(~goes_on).write.mode("overwrite").parquet(f"{self.ended}/version={version}")
        self.open.commit(runs.where(goes_on), version)

    def load(self, file_history: DataFrame, capture_log: DataFrame) -> None:
        """Fill an empty store with a whole history."""
        latest = capture_log.agg(F.max("snap_id")).first()[0]
        self._commit(file_versions(file_history, capture_log), latest or 0)

    def append(self, capture: DataFrame, snap_id: int) -> None:
        """Add the file rows of the next published capture; earlier ids are refused."""
        still_open = self.open.read()
        latest = still_open.agg(F.max("last_snap_id")).first()[0]
        if latest is not None and snap_id <= latest:
            raise ValueError(f"capture {snap_id} is not newer than {latest}")
        self._commit(extended(still_open, capture, snap_id), snap_id)

    def read(self) -> DataFrame:
        runs, version = self.open.read(), self.open.current_version()
        if not path_exists(self.spark, self.ended):
            return runs
        schema = T.StructType([*VERSIONS.fields, T.StructField("version", T.LongType())])
        ended = self.spark.read.schema(schema).parquet(self.ended).where(F.col("version") <= version)
        return ended.select(*VERSIONS.fieldNames()).unionAll(runs)
