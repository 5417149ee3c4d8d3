"""Reading the storage tables with their declared schemas.

A table lives at ``<folder>/<name>.parquet``, either as one Parquet file or
as a folder of part files (partitioned by ``snap_id`` for the history
tables written by captures).  In a history store whose upkeep has moved captures, the
manifest names the folders instead.  Reads never infer schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spacetrack.schemas import TABLES
from spacetrack.sources import manifest


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               version: manifest.Version | None = None) -> DataFrame:
    """One table with its declared column order and types, of the current version by default."""
    schema, root = TABLES[name], folder.rstrip("/")
    if name in manifest.TABLES:
        version = version or manifest.latest(spark, root)
        parts = [f"{root}/{part}" for part in version.settled.get(name, {}).values()]
        live = spark.read.schema(schema).parquet(f"{root}/{version.live[name]}").select(*schema.fieldNames())
        if not parts:
            return live
        return live.unionAll(spark.read.schema(schema).parquet(*parts).select(*schema.fieldNames()))
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(*schema.fieldNames())


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a file stream: files arriving in it become micro-batches.

    The glob lets the same call follow a single Parquet file or a folder of
    part files.
    """
    reader = spark.readStream.format("parquet").schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(table_path(folder, name) + "*")


class Tables:
    """Lazy access to the tables of one folder, e.g. ``Tables(spark, f).dg_history``.

    All history tables are read from the version that was current at the start, so they match.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.version = manifest.latest(spark, folder.rstrip("/"))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name, self.version)
