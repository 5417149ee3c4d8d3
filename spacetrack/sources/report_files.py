"""Reading daily group-report CSV files as numbered text lines.

The loader works on (report_file, line_no, line) rows.  This reader produces
them from files on any Hadoop file system: each line keeps the file it came
from and its 1-based position in that file, so the loader can quarantine bad
lines with their location and keep the newest line per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the report file(s) at ``path`` (a file, folder or glob).

    Spark reads a file's splits in offset order, each split within one task.
    Every row knows its task and its position there; a small table of row
    counts per (file, task) gives each split its offset within its file.  So
    line numbers are computed without gathering a file in one task, however
    large it is.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.input_file_name().alias("report_file"),
                   F.spark_partition_id().alias("_pid"),
                   F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line")))
    chunks = raw.groupBy("report_file", "_pid").agg(F.min("_pos").alias("_start"),
                                                    F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("report_file").orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = chunks.select("report_file", "_pid", "_start",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    numbered = raw.join(offsets, ["report_file", "_pid"])
    line_no = F.col("_off") + F.col("_pos") - F.col("_start") + 1
    return numbered.select("report_file", line_no.cast("long").alias("line_no"), "line")


def read_source(spark: SparkSession, fmt: str, schema, path: str | None = None, **options) -> DataFrame:
    """Current-state or history rows from any Spark source with a declared schema.

    ``fmt`` is a Spark data source name (``parquet``, ``csv``, ``json``,
    ``jdbc``...); ``options`` go to the reader (for CSV, ``header``; for JDBC,
    ``url`` and ``dbtable``).  Columns come back in the schema's order.
    """
    reader = spark.read.format(fmt).options(**options)
    if fmt != "jdbc":
        reader = reader.schema(schema)
    df = reader.load(path) if path else reader.load()
    return df.select(*schema.fieldNames())
