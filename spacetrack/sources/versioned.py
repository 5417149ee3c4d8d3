"""Tables replaced whole on every change, with the switch made last.

Each version is a partition ``version=N`` of the data folder; a small log
table names the committed versions.  Readers take the highest committed
version, so a writer that stops midway leaves the previous version current,
and rewriting a version number replaces its partition instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spacetrack.sources.store import path_exists


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.data_path = f"{self.root}/data"
        self.log_path = f"{self.root}/versions"

    def committed(self) -> DataFrame:
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], "version bigint")
        return self.spark.read.schema("version bigint").parquet(self.log_path)

    def current_version(self) -> int:
        return self.committed().agg(F.max("version")).first()[0] or 0

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v == 0:
            return self.spark.createDataFrame([], self.schema)
        full = T.StructType(list(self.schema.fields) + [T.StructField("version", T.LongType())])
        df = self.spark.read.schema(full).parquet(self.data_path)
        return df.where(F.col("version") == v).select(*self.schema.fieldNames())

    def commit(self, rows: DataFrame, version: int | None = None) -> int:
        """Write ``rows`` as a version (next one by default) and then mark it committed."""
        v = version if version is not None else self.current_version() + 1
        (rows.select(*self.schema.fieldNames()).withColumn("version", F.lit(v).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version").parquet(self.data_path))
        mark = self.spark.createDataFrame([(v,)], "version bigint")
        mark.join(self.committed(), "version", "left_anti").write.mode("append").parquet(self.log_path)
        return v
