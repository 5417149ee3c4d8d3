"""Shared steps: tables written between stages, and global row numbers without one big task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spacetrack.session import fresh_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work area and read back.

    Cuts the lineage: later steps read files that every executor sees, so a
    lost executor costs only its own tasks.
    """
    folder = fresh_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def bucketed(df: DataFrame, key: str, label: str) -> DataFrame:
    """``df`` written to the shared work area in buckets of ``key`` and read back.

    Later groupings by ``key`` read their bucket instead of shuffling the rows.
    """
    spark, folder = df.sparkSession, fresh_dir(df.sparkSession, label)
    name = folder.rsplit("/", 1)[1].replace("-", "_")
    df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).option("path", folder).option(
        "compression", "zstd").format("parquet").saveAsTable(name)
    return spark.table(name)


def as_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so added columns can't clash with them."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns])


def spread(df: DataFrame, row: str, added: list[str]) -> DataFrame:
    """The columns of struct ``row``, then ``added``; an added column replaces a namesake."""
    taken = {c.lower() for c in added}
    kept = [F.col(f"{row}.`{c}`").alias(c) for c in df.schema[row].dataType.fieldNames()
            if c.lower() not in taken]
    return df.select(*kept, *added)


ARROW = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "string": pa.string(),
         "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def fields(schema: str) -> dict[str, pa.DataType]:
    """Names and Arrow types of a schema such as ``"id long, text string"``."""
    return {name: ARROW[kind] for name, kind in (field.split() for field in schema.split(", "))}


def mapped(df: DataFrame, schema: str, work: Callable[[Iterator[list[list]]], Iterator[list]],
           rows: int = 1000) -> DataFrame:
    """Runs ``work`` on every partition: from lists of ``df``'s columns, ``rows`` rows at a time,
    to lists of the columns that ``schema`` declares."""
    out = fields(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = ([c.to_pylist() for c in batch.slice(at, rows).columns]
                 for batch in batches for at in range(0, batch.num_rows, rows))
        for columns in work(given):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, out.values())], list(out))

    return df.mapInArrow(apply, schema)


def computed(df: DataFrame, inputs: dict[str, Column], added: str,
             start: Callable[[], Callable[..., list]], rows: int = 1000) -> DataFrame:
    """``df`` with columns computed in Python; its own columns pass through untouched.

    ``start`` runs once per task and returns a function that turns lists of the
    ``inputs`` into a list of columns, ``rows`` rows at a time.  ``added`` declares them.
    """
    out, wanted = fields(added), list(inputs)
    given = df.select(as_row(df).alias("row"), *[c.alias(name) for name, c in inputs.items()])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                columns = work(*[part.column(name).to_pylist() for name in wanted])
                made = [pa.array(c, kind) for c, kind in zip(columns, out.values())]
                yield pa.RecordBatch.from_arrays([part.column("row"), *made], ["row", *out])

    schema = f"row {given.schema['row'].dataType.simpleString()}, {added}"
    return spread(given.mapInArrow(apply, schema), "row", list(out))


def numbered(df: DataFrame, *order: Column, total: str | None = None,
             label: str = "numbered") -> DataFrame:
    """``df`` with ``position``, each row's 0-based place in the global order.

    Rows are range-sorted in parallel and written; a row's place is its place
    in its partition plus the counts of earlier partitions, a table with one
    row per partition.  With ``total``, ``before`` is the sum of that column
    over all earlier rows.
    """
    at = "_at"
    rows = saved(df.orderBy(*order).withColumn(at, F.monotonically_increasing_id()), label)
    rows = rows.withColumn("_part", F.shiftright(at, 33))
    sums = [F.count("*").alias("_rows")] + ([F.sum(total).alias("_sum")] if total else [])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_part").agg(*sums).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"),
        *([F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum")] if total else []))
    out = rows.join(F.broadcast(starts), "_part").withColumn(
        "position", F.col("_start") + F.col(at).bitwiseAND((1 << 33) - 1))
    if total:
        within = Window.partitionBy("_part").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn("before", F.col("_sum") + F.coalesce(F.sum(total).over(within), F.lit(0)))
    return out.drop("_part", "_start", "_sum", at)


def uniform(seed: int, *keys: str) -> Column:
    """A repeatable random number in (0, 1) drawn from a row's key columns."""
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12)
    return (drawn + F.lit(0.5)) / F.lit(float(1 << 52))
