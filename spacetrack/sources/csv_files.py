"""CSV sinks: typed CSV tables and exact text-line files.

Report files are built as finished text lines (so their quoting and number
format are exactly the report's), sorted by Spark in parallel and written as one file.
Reading a file back numbers its lines without moving them into one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spacetrack.sources.manifest import file_system

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_csv_table(spark: SparkSession, df: DataFrame, out_dir: str, schema: T.StructType,
                    header: bool = True) -> DataFrame:
    """Write ``df`` as CSV part files with a header and read it back with ``schema``."""
    (df.write.mode("error").option("header", header)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", TS_FORMAT).csv(out_dir))
    return (spark.read.schema(schema).option("header", header)
            .option("timestampNTZFormat", TS_FORMAT).csv(out_dir))


def write_text_file(lines: DataFrame, order: Sequence[Column | str], out_dir: str,
                    header: str | None = None, single_file: bool = True,
                    parts: Sequence[str] = ("line",)) -> None:
    """Write the ``line`` column of ``lines`` sorted by ``order``.

    The lines are range-sorted in parallel.  With ``single_file`` one task then copies
    the sorted ranges into one file, since a report is one file.  Without it every task
    writes its range as a part file; the part names sort in line order (for
    exports too large for one writer).
    ``header``, when given, becomes the first line.

    ``parts`` names string columns that joined together give the line.  The one writer reads
    these instead of the lines: columns that seldom change in sorted order take far less space.
    """
    keys = [_sort_col(o) for o in order]
    if single_file:
        return _write_one_file(lines.orderBy(*keys).select(*parts), out_dir, header)
    key_names = [n for n in dict.fromkeys(_names(order)) if n != "line"]
    data = lines.select(F.lit(1).alias("_part"), *[F.col(n) for n in key_names], "line")
    if header is not None:
        head = lines.sparkSession.createDataFrame([(header,)], "line string")
        blanks = [F.lit(None).cast(data.schema[n].dataType).alias(n) for n in key_names]
        data = head.select(F.lit(0).alias("_part"), *blanks, "line").unionByName(data)
    data.orderBy("_part", *keys).select("line").write.mode("error").option("compression", "none").text(out_dir)


def _write_one_file(ordered: DataFrame, out_dir: str, header: str | None) -> None:
    """Write the rows of a sorted table, their columns joined, as one text file.

    Every sorted range is first written as a compressed file beside ``out_dir``.  One task
    then reads these files one after another, so it neither sorts nor holds the report.
    The files are deleted afterwards.
    """
    spark, parts = ordered.sparkSession, ordered.columns
    kept = f"{out_dir.rstrip('/')}-sorted-{uuid.uuid4().hex}"
    schema = T.StructType([T.StructField(c, T.StringType()) for c in parts])

    def read(path: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{kept}/{path}")

    head = [] if header is None else [(header, *[""] * (len(parts) - 1))]
    path, fs = file_system(spark, kept)
    try:
        spark.createDataFrame(head, schema).coalesce(1).write.parquet(f"{kept}/header")
        ordered.write.option("compression", "zstd").parquet(f"{kept}/lines")
        rows = dict(read("lines").groupBy("_metadata.file_name").count().collect())
        ranges, start = [read("header").withColumns({"_start": F.lit(0), "_end": F.lit(len(head))})], len(head)
        for name in sorted(rows):
            ranges.append(read(f"lines/{name}").withColumns(
                {"_start": F.lit(start), "_end": F.lit(start + rows[name])}))
            start += rows[name]
        # In a single partition this id counts the rows from 0, so it shows whether the ranges come in order.
        whole = reduce(DataFrame.unionAll, ranges).coalesce(1).withColumn("_place", F.monotonically_increasing_id())
        in_order = (F.col("_place") >= F.col("_start")) & (F.col("_place") < F.col("_end"))
        line = F.when(in_order, F.concat(*parts)).otherwise(F.raise_error(F.lit("sorted lines were read out of order")))
        whole.select(line.alias("line")).write.mode("error").option("compression", "none").text(out_dir)
    finally:
        fs.delete(path, True)


def _names(order):
    out = []
    for o in order:
        name = o if isinstance(o, str) else None
        if name is None:
            raise TypeError("order keys for text files are column names; use asc/desc suffixes")
        out.append(name.split(" ")[0])
    return out


def _sort_col(o: str) -> Column:
    """``"col"``, ``"col desc"`` or ``"col asc_nulls_last"`` to a sort column."""
    parts = o.split(" ")
    c = F.col(parts[0])
    how = parts[1] if len(parts) > 1 else "asc"
    return getattr(c, how)()


def number_rows(df: DataFrame, name: str = "line_no") -> DataFrame:
    """Number rows 1, 2, ... in partition order without a single-task window.

    Each row gets its position within its partition; a tiny per-partition
    count table (one row per partition) turns positions into global numbers.
    ``df`` must evaluate deterministically (a file scan, a sorted table).
    """
    base = df.withColumn("_pid", F.spark_partition_id()) \
             .withColumn("_mid", F.monotonically_increasing_id())
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row's position in the lower 33.
    base = base.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = base.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", F.coalesce(F.sum("_n").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_off"))
    out = base.join(F.broadcast(offsets), "_pid")
    return out.select((F.col("_off") + F.col("_pos") + 1).cast("long").alias(name),
                      *[c for c in df.columns])


def read_numbered_lines(spark: SparkSession, out_dir: str, single_file: bool = True) -> DataFrame:
    """The lines of the text file(s) in ``out_dir`` as (line_no, line).

    A single file's splits are read in offset order, so its rows are numbered
    in read order.  Part files are ordered by name and, within a file, by read
    position; that order is sorted once by Spark and checkpointed to the
    shared folder so both passes of the numbering see the same order.
    """
    raw = spark.read.text(out_dir).select(F.col("value").alias("line"))
    if single_file:
        return number_rows(raw)
    from spacetrack.session import work_area
    work_area(spark)  # the checkpoint goes to the session's shared folder
    keyed = raw.select(F.input_file_name().alias("_f"), F.monotonically_increasing_id().alias("_p"),
                       "line")
    ordered = keyed.orderBy("_f", "_p").checkpoint()
    return number_rows(ordered).select("line_no", "line")
