"""The history store: capture_log, dg_history and file_history in one folder.

Fact tables are partitioned by ``snap_id``.  A capture is written facts first
and header last; readers join facts to ``capture_log``, so a capture that
stopped midway stays invisible, and rewriting its id replaces the partial
partitions (dynamic partition overwrite) instead of adding to them.

Jobs that rewrite history write new folders and then publish a version that names
them, so all three tables switch at once (see :mod:`spacetrack.sources.manifest`).
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetrack.schemas import TABLES
from spacetrack.sources import manifest
from spacetrack.sources.tables import read_table

FACT_TABLES = ("dg_history", "file_history")
SPREAD = {"dg_history": "name", "file_history": "full_path"}  # splits a large capture over several files


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS, object store)."""
    hadoop_path, fs = manifest.file_system(spark, path)
    return fs.exists(hadoop_path)


def by_capture(name: str, rows: DataFrame) -> DataFrame:
    """Fact rows dealt out so that a task writes few captures, and a large capture has several tasks.

    A write by capture sorts each task's rows; this keeps them few however large the input's splits are.
    """
    return rows.repartitionByRange("snap_id", SPREAD[name])


class HistoryStore:
    """A folder holding the three history tables.

    An object reads and appends to one version; others may publish newer ones meanwhile.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.version = manifest.latest(spark, self.root)
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        """The folder that captures are appended to."""
        return f"{self.root}/{self.version.live[name]}"

    def create_missing(self) -> None:
        """Create any of the three tables that does not exist yet, empty."""
        for name in ("capture_log", *FACT_TABLES):
            if not path_exists(self.spark, self.path(name)):
                empty = self.spark.createDataFrame([], TABLES[name])
                writer = empty.write.mode("ignore")
                if name in FACT_TABLES:
                    writer = writer.partitionBy("snap_id")
                writer.parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name, self.version)

    def write_facts(self, name: str, rows: DataFrame) -> None:
        """Replace the partitions of the ids present in ``rows``; others stay."""
        (by_capture(name, rows.select(*TABLES[name].fieldNames())).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("snap_id")
         .parquet(self.path(name)))

    def replace_capture(self, name: str, rows: DataFrame, snap_id: int) -> None:
        """Replace all rows of one capture, also when there are no new ones."""
        columns = [c for c in TABLES[name].fieldNames() if c != "snap_id"]
        rows.select(*columns).write.mode("overwrite").parquet(f"{self.path(name)}/snap_id={snap_id}")

    def publish(self, headers: DataFrame) -> None:
        """Append capture_log rows whose id is not published yet."""
        if manifest.latest(self.spark, self.root).number != self.version.number:
            raise manifest.StoreChangedError(f"{self.root} was rewritten while captures were being written")
        new = headers.select("snap_id", "snap_timestamp").join(
            self.read("capture_log").select("snap_id"), "snap_id", "left_anti")
        new.write.mode("append").parquet(self.path("capture_log"))

    def next_snapshot_id(self) -> int:
        top = self.read("capture_log").agg(F.max("snap_id")).first()[0]
        return (top or 0) + 1

    def new_folder(self, name: str) -> str:
        """An unused folder for a table, relative to the store; invisible until published."""
        folder = f"versions/{self.version.number + 1}-{uuid.uuid4().hex[:12]}/{name}.parquet"
        self._made.add(folder)
        return folder

    def write_live(self, name: str, rows: DataFrame, arranged: bool = False) -> str:
        """Write ``rows`` as a table's next live folder, facts by capture; returns the folder.

        Facts are sorted into few files a capture, unless they are ``arranged`` that way already.
        """
        folder, rows = self.new_folder(name), rows.select(*TABLES[name].fieldNames())
        if name in FACT_TABLES:
            rows = rows if arranged else by_capture(name, rows)
            rows.write.partitionBy("snap_id").parquet(f"{self.root}/{folder}")
        else:
            rows.write.parquet(f"{self.root}/{folder}")
        return folder

    def switch(self, live: dict[str, str], settled: dict[str, dict[str, str]] | None = None) -> None:
        """Publish new folders for some or all tables together.

        A table with a new live folder loses its settled months unless ``settled`` names them.
        """
        kept = {name: months for name, months in self.version.settled.items() if name not in live}
        version = replace(self.version, number=self.version.number + 1, live=self.version.live | live,
                          settled=kept | (settled or {}))
        manifest.publish(self.spark, self.root, version)
        self.version = version

    def remove_replaced(self) -> int:
        """Delete folders that this object wrote and that the current version no longer names.

        Call it when no reader uses an older version.  Folders of earlier runs are left to
        the storage's own clean-up; :meth:`replaced_folders` lists them.
        """
        unused = {f for f in self._made if not any(used.startswith(f) for used in self.version.folders())}
        for folder in unused:
            path, fs = manifest.file_system(self.spark, f"{self.root}/{folder}")
            fs.delete(path, True)
        self._made -= unused
        return len(unused)

    def replaced_folders(self) -> list[str]:
        """Table folders in the store that the current version doesn't name, relative to it."""
        found = []
        for pattern in ("*.parquet", "versions/*/*.parquet"):
            path, fs = manifest.file_system(self.spark, f"{self.root}/{pattern}")
            depth = pattern.count("/") + 1
            found += ["/".join(s.getPath().toString().split("/")[-depth:]) for s in fs.globStatus(path)]
        return sorted(f for f in found if not any(used.startswith(f) for used in self.version.folders()))
