"""The capture history: published rows, daily captures and file identities.

A capture is *published* once its ``capture_log`` row exists; fact rows of an
id without one (an interrupted capture) are invisible to every report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spacetrack.schemas import FILE_ID

ROWS_PER_TASK = 250_000  # of the file history, about 200 bytes each in memory while they are sorted


def published(facts: DataFrame, capture_log: DataFrame) -> DataFrame:
    """Fact rows of published captures, with the capture's time attached.

    ``capture_log`` holds one row per capture, so it is the small side of the
    join; Catalyst broadcasts it when its size is under the broadcast limit and
    shuffles both sides otherwise.
    """
    return facts.join(capture_log.select("snap_id", "snap_timestamp"), "snap_id")


def used_space(total_mb="total_mb", usable_file_mb="usable_file_mb") -> Column:
    """Used space of a disk group: raw capacity minus usable (not free) space."""
    return F.col(total_mb) - F.col(usable_file_mb)


def usage_history(dg_history: DataFrame, capture_log: DataFrame) -> DataFrame:
    """Per-group time series of capacity and used space read by every forecast."""
    return published(dg_history, capture_log).select(
        "name", "snap_id", "snap_timestamp", "total_mb", "free_mb", "required_mirror_free_mb",
        "usable_file_mb", F.col("type").alias("redundancy"),
        used_space().alias("space_used"))


def daily_snapshots(capture_log: DataFrame) -> DataFrame:
    """The capture standing for each calendar day: the day's highest id.

    The chosen capture need not be the day's latest in time (clock skew).
    Written as "the rows whose id is the day's maximum" (a window per day, so
    each day's captures are compared in one small partition): that filter lets
    Spark prune a capture-partitioned fact table to the chosen captures when
    it is joined to them (dynamic partition pruning).
    """
    top = F.max("snap_id").over(Window.partitionBy("day"))
    return (capture_log.withColumn("day", F.to_date("snap_timestamp"))
            .withColumn("_top", top).where(F.col("snap_id") == F.col("_top"))
            .select("day", "snap_id", "snap_timestamp"))


def daily_rows(facts: DataFrame, capture_log: DataFrame) -> DataFrame:
    """Fact rows of each day's chosen capture, with ``day`` and ``snap_timestamp``."""
    return facts.join(daily_snapshots(capture_log), "snap_id")


def latest_file_capture(capture_log: DataFrame, file_history: DataFrame) -> DataFrame:
    """One row: the highest published id that holds at least one file row.

    Published ids are looked up in the history from the newest down, in blocks
    that grow while nothing is found, so usually one capture's partition is
    opened and never the whole history.  The row is picked by an equality
    filter on the found id, which Spark carries over to file rows joined to it.
    """
    ids, block, top = capture_log.select("snap_id").where("snap_id IS NOT NULL").distinct(), 1, None
    while top is None:
        newest = [row.snap_id for row in ids.orderBy(F.desc("snap_id")).limit(block).collect()]
        if not newest:
            break
        top = file_history.where(F.col("snap_id").isin(newest)).agg(F.max("snap_id")).first()[0]
        ids, block = ids.where(F.col("snap_id") < newest[-1]), min(8 * block, 512)
    return capture_log.where(F.col("snap_id") == F.lit(top)).select("snap_timestamp", "snap_id")


def latest_file_rows(capture_log: DataFrame, file_history: DataFrame) -> DataFrame:
    """File rows of the latest capture holding file rows, with its ``snap_timestamp``."""
    return file_history.join(latest_file_capture(capture_log, file_history), "snap_id")


def longest_path_key() -> Column:
    """Sort key that puts the longest ``full_path`` first, ties by smallest path."""
    return F.struct((-F.length("full_path")).alias("neg_len"), F.col("full_path").alias("path"))


# Columns that break remaining ties, in this order, once the longest and then
# smallest path is chosen (rows can repeat a path with other values).
TIE_BREAK = ("db_name", "block_size", "blocks", "bytes", "space_allocated", "file_type")


def one_row_per_identity(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Collapse repeated rows and extra aliases: one row per ``keys``.

    The kept row is the one with the longest ``full_path`` (ties: smallest,
    then the smallest values of the ``TIE_BREAK`` columns among ``columns``,
    NULL first), so only the columns a job outputs are read.  ``rows`` must hold
    ``full_path``; the result has ``keys`` then ``columns``.  This is a plain
    aggregate, so it combines map-side before the shuffle and a hot identity
    never lands whole in one task.
    """
    payload = [c for c in TIE_BREAK if c in columns]
    payload += [c for c in columns if c != "full_path" and c not in payload]
    picked = F.min(F.struct(longest_path_key().alias("k"), *[F.col(c) for c in payload]))
    out = rows.groupBy(*keys).agg(picked.alias("_p"))
    cols = []
    for c in columns:
        cols.append(F.col("_p.k.path").alias(c) if c == "full_path" else F.col(f"_p.{c}").alias(c))
    return out.select(*keys, *cols)


def identified(rows: DataFrame) -> DataFrame:
    """Rows with a non-NULL file identity."""
    cond = None
    for c in FILE_ID:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return rows.where(cond)


def by_file(rows: DataFrame) -> DataFrame:
    """``rows`` shuffled by file, about ``ROWS_PER_TASK`` to a task.

    Left to Spark, the number of tasks stays near the number of cores, so the rows that
    one task sorts grow with the history.  Here the number of tasks grows instead.
    """
    return rows.repartition(2 + rows.count() // ROWS_PER_TASK, *FILE_ID)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1 in a ``rank`` column.

    ``orderBy().limit()`` plans as a top-k: a bounded heap per partition, then
    one merge of at most k rows per partition, so only the k kept rows are
    numbered together.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
