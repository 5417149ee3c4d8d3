"""Sharding by proportional stratified interleaving.

Each source's rows are shuffled by a seeded draw and ranked; sorting all rows
by that rank as a fraction of the source's size spreads every source evenly,
so equal cuts of the order all match the whole mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetrack.llm.common import as_row, numbered, spread


def interleaved_shards(docs: DataFrame, shards: int, source: str = "source", key: str = "doc_id",
                       seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0).

    Shard sizes differ by one row at most, and a shard holds of each source its
    share of that source's rows, give or take one or two.

    Rows with a NULL source form a source of their own.  Rows with a NULL or
    repeated key are ordinary rows; rows equal in source and key may trade
    places between runs.  With fewer rows than shards, some shards are empty.
    An empty table gives an empty table.  Input columns named ``shard`` or
    ``slot`` are replaced.
    """
    rows = docs.select(as_row(docs).alias("row"), F.col(source).alias("stratum"),
                       F.xxhash64(F.lit(seed), F.col(key)).alias("draw"), F.col(key).alias("key"))
    shuffled = numbered(rows, F.col("stratum").asc_nulls_last(), F.col("draw"), F.col("key"),
                        label="source_order").withColumnRenamed("position", "place")
    strata = shuffled.groupBy(F.col("stratum").alias("of")).agg(
        F.min("place").alias("first"), F.count("*").alias("size"))
    ranked = shuffled.join(strata, F.col("stratum").eqNullSafe(F.col("of"))).withColumn(
        "fraction", (F.col("place") - F.col("first") + 0.5) / F.col("size"))
    mixed = numbered(ranked.select("row", "stratum", "draw", "key", "fraction"), F.col("fraction"),
                     F.col("draw"), F.col("key"), label="shard_order")
    count = F.lit(shuffled.count())
    cut = mixed.withColumn("shard", F.floor(F.col("position") * shards / count).cast("int"))
    start = F.ceil(F.col("shard") * count / shards)
    return spread(cut.withColumn("slot", F.col("position") - start), "row", ["shard", "slot"])
