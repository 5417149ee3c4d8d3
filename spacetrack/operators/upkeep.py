"""Upkeep of the history store: merging, thinning, cleaning and reloading its tables.

Every job writes new folders beside the current ones and then switches all tables to
them in one step.  A stopped run leaves the store as it was, and a reader keeps the
version it started with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spacetrack.operators.capture import dedupe_file_history
from spacetrack.operators.history import daily_snapshots
from spacetrack.schemas import TABLES
from spacetrack.sources import manifest
from spacetrack.sources.store import FACT_TABLES, SPREAD, HistoryStore

ROWS_PER_FILE = 2_000_000  # one task sorts a file's rows, about 300 bytes each in memory


def write_by_month(store: HistoryStore, name: str, rows: DataFrame, months: DataFrame, files: int) -> dict[str, str]:
    """Write the rows of the captures in ``months`` into about ``files`` files; each month's folder."""
    order, folder = ["month", "snap_id", SPREAD[name]], store.new_folder(name)
    (rows.join(months, "snap_id").repartitionByRange(files, *order).sortWithinPartitions(*order)
     .write.partitionBy("month").parquet(f"{store.root}/{folder}"))
    path, fs = manifest.file_system(store.spark, f"{store.root}/{folder}")
    written = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    return {part.removeprefix("month="): f"{folder}/{part}" for part in written}


def month_of_capture(capture_log: DataFrame) -> DataFrame:
    return capture_log.groupBy("snap_id").agg(F.date_format(F.min("snap_timestamp"), "yyyy-MM").alias("month"))


def settle(store: HistoryStore, dropped: DataFrame | None = None) -> None:
    """Move published captures into one folder of few files per month, without the ``dropped`` ids.

    Only months with newly appended or dropped captures are written again.  Rows of
    unpublished captures stay where captures are appended, since one may still be running.
    """
    spark, version = store.spark, store.version
    log = store.read("capture_log")
    months = month_of_capture(log)
    if dropped is not None:
        log = log.join(dropped, "snap_id", "left_anti")
    kept = months.join(log.select("snap_id"), "snap_id", "left_semi")
    thinned = set() if dropped is None else {r.month for r in months.join(
        dropped, "snap_id", "left_semi").select("month").distinct().collect()}
    live, settled = {}, {}
    for name in FACT_TABLES:
        columns, old = TABLES[name].fieldNames(), version.settled.get(name, {})
        appended = spark.read.schema(TABLES[name]).parquet(store.path(name)).select(*columns)
        touched = thinned | {r.month for r in appended.select("snap_id").distinct().join(months, "snap_id")
                             .select("month").distinct().collect()}
        if not touched:
            continue
        sources = [old[month] for month in sorted(touched & set(old))]
        rows = appended
        if sources:
            rows = rows.unionAll(spark.read.schema(TABLES[name]).parquet(
                *[f"{store.root}/{f}" for f in sources]).select(*columns))
        files = len(touched) + rows.count() // ROWS_PER_FILE
        settled[name] = {m: f for m, f in old.items() if m not in touched} | write_by_month(
            store, name, rows, kept, files)
        live[name] = store.write_live(name, appended.join(months, "snap_id", "left_anti"))
    if live or thinned:
        live["capture_log"] = store.write_live("capture_log", log.repartition(1))
        store.switch(live, settled)


def compact(store: HistoryStore) -> DataFrame:
    """Merge the files of each month's captures; returns the rows and captures per table and month.

    The replaced folders that this store object wrote are deleted once the new ones are in use.
    """
    settle(store)
    store.remove_replaced()
    log = store.read("capture_log").select("snap_id", F.trunc("snap_timestamp", "month").alias("month"))
    counts = [store.read(name).groupBy("snap_id").agg(F.count("*").alias("rows")).join(log, "snap_id", "left")
              .groupBy("month").agg(F.count("*").alias("captures"), F.sum("rows").alias("rows"))
              .select(F.lit(name).alias("table_name"), "month", "captures", "rows") for name in FACT_TABLES]
    return counts[0].unionAll(counts[1])


def thin(store: HistoryStore, keep_days: int = 30) -> DataFrame:
    """Remove captures older than ``keep_days`` that no daily report uses; returns those that stay.

    The age counts back from the latest capture.  The result has each remaining capture
    with its numbers of group and file rows.
    """
    log = store.read("capture_log")
    latest = log.agg(F.max("snap_timestamp")).scalar()
    dropped = (log.where(F.col("snap_timestamp") <= latest - F.make_dt_interval(F.lit(keep_days)))
               .join(daily_snapshots(log), "snap_id", "left_anti").select("snap_id"))
    if not dropped.isEmpty():
        settle(store, dropped)
    left = store.read("capture_log")
    for name, count in (("dg_history", "group_rows"), ("file_history", "file_rows")):
        rows = store.read(name).groupBy("snap_id").agg(F.count("*").alias(count))
        left = left.join(rows, "snap_id", "left").fillna(0, count)
    return left


def dedupe(store: HistoryStore, capture_log: DataFrame, file_history: DataFrame) -> DataFrame:
    """Make the published, distinct rows of ``file_history`` the store's file history; returns them."""
    cleaned = dedupe_file_history(file_history, capture_log)
    store.switch({"file_history": store.write_live("file_history", cleaned, arranged=True)})
    return store.read("file_history")


def with_outcome(capture_log: DataFrame, dg_history: DataFrame, file_history: DataFrame) -> dict[str, DataFrame]:
    """All rows of both fact tables with ``outcome``: 'loaded' or the first rule that rejects them.

    A group row is rejected if its capture is unknown ('no_capture'), or if it has no group number or
    shares its number or name within a capture ('repeated_key').  A file row is rejected if
    its capture is unknown or its group has no loaded row ('no_group').
    """
    known = capture_log.select("snap_id", F.lit(True).alias("known")).distinct()
    groups = dg_history.join(known, "snap_id", "left")
    for key in ("group_number", "name"):
        repeated = dg_history.groupBy(key, "snap_id").agg(F.count("*").alias("n")).where("n > 1").select(
            key, "snap_id", F.lit(True).alias(f"same_{key}"))
        groups = groups.join(repeated, [key, "snap_id"], "left")
    groups = groups.withColumn("outcome", F.when(F.col("known").isNull(), "no_capture").when(
        F.col("group_number").isNull() | F.col("same_group_number").isNotNull() | F.col("same_name").isNotNull(),
        "repeated_key").otherwise("loaded"))
    loaded = groups.where("outcome = 'loaded'").select("group_number", "snap_id", F.lit(True).alias("grouped"))
    files = file_history.join(known, "snap_id", "left").join(loaded, ["group_number", "snap_id"], "left").withColumn(
        "outcome", F.when(F.col("known").isNull(), "no_capture").when(
            F.col("group_number").isNotNull() & F.col("grouped").isNull(), "no_group").otherwise("loaded"))
    return {name: df.select(*TABLES[name].fieldNames(), "outcome")
            for name, df in (("dg_history", groups), ("file_history", files))}


def rebuild(store: HistoryStore, capture_log: DataFrame, dg_history: DataFrame, file_history: DataFrame) -> DataFrame:
    """Replace all the store holds by the given tables' valid rows; returns row counts by outcome.

    Rejected rows go to ``quarantine/<version>-<run>/<table>`` in the store, with the rule as ``outcome``.
    """
    marked = with_outcome(capture_log, dg_history, file_history)
    quarantine = f"{store.root}/quarantine/{store.version.number + 1}-{uuid.uuid4().hex[:12]}"
    months = month_of_capture(capture_log)
    n_months = months.select("month").distinct().count()
    live, settled, counts = {"capture_log": store.write_live("capture_log", capture_log)}, {}, []
    for name, given in zip(FACT_TABLES, (dg_history, file_history)):
        rows, files = marked[name], n_months + 1 + given.count() // ROWS_PER_FILE
        settled[name] = write_by_month(store, name, rows.where("outcome = 'loaded'").drop("outcome"), months, files)
        live[name] = store.write_live(name, rows.limit(0))
        rejected = f"{quarantine}/{name}.parquet"
        rows.where("outcome <> 'loaded'").write.parquet(rejected)
        counts.append(store.spark.read.schema(rows.schema).parquet(rejected).groupBy("outcome").agg(
            F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "outcome", "rows"))
    store.switch(live, settled)
    for name in manifest.TABLES:
        counts.append(store.read(name).agg(F.count("*").alias("rows")).where("rows > 0").select(
            F.lit(name).alias("table_name"), F.lit("loaded").alias("outcome"), "rows"))
    out = counts[0]
    for more in counts[1:]:
        out = out.unionAll(more)
    return out
