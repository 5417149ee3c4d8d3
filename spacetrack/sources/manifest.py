"""Which folders hold the history tables now: a small file per version, switched atomically.

A folder without a manifest is version 0: each table is at ``<folder>/<name>.parquet``.
Later versions name, for each table, the live folder that captures are appended to
and one settled folder for every month that upkeep has merged.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

TABLES = ("capture_log", "dg_history", "file_history")


class StoreChangedError(RuntimeError):
    """Another job changed the store in the meantime; nothing of this one was published."""


@dataclass(frozen=True)
class Version:
    number: int = 0
    live: dict[str, str] = field(default_factory=lambda: {name: f"{name}.parquet" for name in TABLES})
    settled: dict[str, dict[str, str]] = field(default_factory=dict)  # by table, then by month

    def folders(self) -> set[str]:
        return {*self.live.values(), *(f for months in self.settled.values() for f in months.values())}


def file_system(spark: SparkSession, path: str):
    """A Hadoop path and its file system (local, HDFS, object store)."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest(spark: SparkSession, root: str) -> Version:
    """The version that readers see."""
    folder, fs = file_system(spark, f"{root}/_versions")
    if not fs.exists(folder):
        return Version()
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    numbers = [int(name.removesuffix(".json")) for name in names if name[:1].isdigit()]
    if not numbers:
        return Version()
    path, _ = file_system(spark, f"{root}/_versions/{max(numbers):010d}.json")
    stream = fs.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Version(max(numbers), **json.loads(text))


def publish(spark: SparkSession, root: str, version: Version) -> None:
    """Make ``version`` the current one, all at once.

    The finished file is renamed to its number without overwriting, so a stopped run
    changes nothing, and of two jobs that started from one version the second fails.
    """
    sc = spark.sparkContext
    draft, fs = file_system(spark, f"{root}/_versions/.draft-{uuid.uuid4().hex}")
    target, _ = file_system(spark, f"{root}/_versions/{version.number:010d}.json")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps({"live": version.live, "settled": version.settled}).encode()))
    stream.close()
    context = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), sc._jsc.hadoopConfiguration()) \
        if draft.toUri().getScheme() else sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            sc._jsc.hadoopConfiguration())
    if fs.exists(target):
        raise StoreChangedError(f"version {version.number} of {root} exists already")
    context.rename(draft, target, sc._gateway.new_array(sc._jvm.org.apache.hadoop.fs.Options.Rename, 0))
