"""File-history analytics: per-capture, per-day and per-file summaries.

``file_history`` is the largest table, so every job here aggregates with
plain ``groupBy`` (partial aggregation before each shuffle) and joins it only
to small capture tables.  Repeated rows and extra aliases of one file are
collapsed per capture by ``one_row_per_identity`` before anything is summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spacetrack.operators.history import (
    by_file, daily_rows, daily_snapshots, identified, latest_file_rows, longest_path_key,
    one_row_per_identity, published, top_k)
from spacetrack.schemas import FILE_ID, GROWTH_FILE_TYPES

ID = list(FILE_ID)


def _all_id_present():
    return F.col("group_number").isNotNull() & F.col("file_number").isNotNull() \
        & F.col("incarnation").isNotNull()


def capture_summary(capture_log: DataFrame, dg_history: DataFrame, file_history: DataFrame) -> DataFrame:
    """What each published capture holds: groups, dark groups, file rows and space."""
    groups = dg_history.groupBy("snap_id").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if((F.col("total_mb") == 0) & (F.col("free_mb") == 0)).alias("dark_groups"))
    per_id = (file_history.groupBy("snap_id", *ID)
              .agg(F.count(F.lit(1)).alias("n"), F.max("space_allocated").alias("space")))
    files = per_id.groupBy("snap_id").agg(
        F.sum("n").alias("file_rows"),
        F.count_if(_all_id_present()).alias("files"),
        F.sum(F.when(F.col("group_number").isNull(), F.col("n"))).alias("unmatched_rows"),
        F.sum(F.when(_all_id_present(), F.col("space"))).alias("space_allocated"))
    out = capture_log.join(groups, "snap_id", "left").join(files, "snap_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "snap_id", "snap_timestamp",
        *[F.coalesce(F.col(c), zero).cast("long").alias(c)
          for c in ("groups", "dark_groups", "file_rows", "files", "unmatched_rows",
                    "space_allocated")])


def _daily_identities(capture_log: DataFrame, file_history: DataFrame, columns) -> DataFrame:
    rows = identified(daily_rows(file_history, capture_log))
    return one_row_per_identity(rows, ["day", "snap_id", *ID], columns)


def database_daily_space(capture_log: DataFrame, file_history: DataFrame) -> DataFrame:
    """Each database's daily file count, bytes and allocated space over all groups."""
    ids = _daily_identities(capture_log, file_history,
                            ["db_name", "bytes", "space_allocated", "full_path"])
    return ids.groupBy("day", "db_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"),
        F.sum("space_allocated").alias("space_allocated"))


def _latest_identities(capture_log: DataFrame, file_history: DataFrame, columns,
                       where=None) -> DataFrame:
    """Identities of the latest capture holding file rows, one row each.

    ``where`` filters the rows after the latest capture is chosen from all rows.
    """
    rows = identified(latest_file_rows(capture_log, file_history))
    if where is not None:
        rows = rows.where(where)
    return one_row_per_identity(rows, ["snap_id", "snap_timestamp", *ID], columns)


def database_group_spread_latest(capture_log: DataFrame, file_history: DataFrame) -> DataFrame:
    """How each database's allocated space spreads over groups at the latest capture."""
    ids = _latest_identities(capture_log, file_history, ["db_name", "space_allocated", "full_path"])
    per = ids.groupBy("db_name", "group_number").agg(
        F.count(F.lit(1)).alias("files"), F.sum("space_allocated").alias("space_allocated"))
    total = F.sum("space_allocated").over(Window.partitionBy("db_name"))
    return per.select("db_name", "group_number", "files", "space_allocated",
                      F.when(total != 0, F.col("space_allocated") / total).alias("share_of_db"))


def file_type_mix_latest(capture_log: DataFrame, file_history: DataFrame) -> DataFrame:
    """Each group's allocated space by file type at the latest capture."""
    ids = _latest_identities(capture_log, file_history, ["file_type", "space_allocated", "full_path"])
    per = ids.groupBy("group_number", "file_type").agg(
        F.count(F.lit(1)).alias("files"), F.sum("space_allocated").alias("space_allocated"))
    total = F.sum("space_allocated").over(Window.partitionBy("group_number"))
    return per.select("group_number", "file_type", "files", "space_allocated",
                      F.when(total != 0, F.col("space_allocated") / total).alias("share"))


def largest_files_latest(capture_log: DataFrame, file_history: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` files taking the most allocated space at the latest capture."""
    ids = _latest_identities(capture_log, file_history,
                             ["full_path", "db_name", "file_type", "bytes", "space_allocated"])
    order = [F.col("space_allocated").desc_nulls_last(), *[F.col(c).asc() for c in ID]]
    return top_k(ids, order, k).select("rank", *ID, "full_path", "db_name", "file_type", "bytes",
                                      "space_allocated")


def _micros(ts):
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            F.col(ts))


def file_lifetimes(capture_log: DataFrame, file_history: DataFrame) -> DataFrame:
    """Each file's first and last sighting, capture count and size range.

    Rows are shuffled once, by file, so both aggregates and their sort work on small
    partitions; aggregating before the shuffle would sort whole input splits and merge
    hardly any rows, since a capture rarely holds a file twice.
    """
    rows = by_file(identified(published(file_history, capture_log)))
    per_capture = rows.groupBy(*ID, "snap_id").agg(
        F.first("snap_timestamp").alias("ts"), F.min("bytes").alias("min_b"),
        F.max("bytes").alias("max_b"),
        # Latest row first: latest time, then longest path, then smallest path.
        F.min(F.struct((-_micros("snap_timestamp")).alias("t"), longest_path_key().alias("k"),
                       "file_type", "db_name")).alias("pick"))
    out = per_capture.groupBy(*ID).agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("captures"), F.min("min_b").alias("min_bytes"),
        F.max("max_b").alias("max_bytes"), F.min("pick").alias("pick"))
    return out.select(*ID, "first_seen", "last_seen", "captures", "min_bytes", "max_bytes",
                      F.col("pick.file_type").alias("file_type"),
                      F.col("pick.db_name").alias("db_name"),
                      F.col("pick.k.path").alias("full_path"))


def _earliest_rows(rows: DataFrame, columns) -> DataFrame:
    """Per identity, its earliest row (ties: longest path, then smallest)."""
    pick = F.min(F.struct("snap_timestamp", longest_path_key().alias("k"), *columns))
    return rows.groupBy(*ID).agg(pick.alias("e"))


def archivelog_daily_volume(capture_log: DataFrame, file_history: DataFrame) -> DataFrame:
    """Archived-log volume per day and database, each log counted on its first day."""
    rows = identified(published(file_history.where(F.col("file_type") == "ARCHIVELOG"),
                                capture_log))
    first = _earliest_rows(rows, ["db_name", "bytes"])
    return (first.select(F.to_date("e.snap_timestamp").alias("day"),
                         F.col("e.db_name").alias("db_name"), F.col("e.bytes").alias("bytes"))
            .groupBy("day", "db_name")
            .agg(F.count(F.lit(1)).alias("logs"), F.sum("bytes").alias("bytes")))


def backup_retention_overdue(capture_log: DataFrame, file_history: DataFrame, days: float = 7) -> DataFrame:
    """Backup pieces still present at the latest capture though older than ``days``."""
    ids = _latest_identities(capture_log, file_history,
                             ["full_path", "db_name", "file_type", "space_allocated"],
                             where=F.col("file_type").isin("BACKUPSET", "AUTOBACKUP"))
    seen = (published(file_history.select(*ID, "snap_id").join(ids.select(*ID), ID, "left_semi"),
                      capture_log)
            .groupBy(*ID).agg(F.min("snap_timestamp").alias("first_seen")))
    out = ids.join(seen, ID)
    age = F.timestamp_diff("MICROSECOND", F.col("first_seen"), F.col("snap_timestamp")) / 86400e6
    return (out.withColumn("age_days", age).where(F.col("age_days") > days)
            .select(*ID, "full_path", "db_name", "file_type", "first_seen", "age_days",
                    "space_allocated"))


def inventory_diff(capture_log: DataFrame, file_history: DataFrame) -> DataFrame:
    """Files added, removed or resized between consecutive daily captures.

    Daily captures are numbered in order of day.  The history is scanned and shuffled
    once, by file; each file's rows (one per capture, that of the longest path) are then
    compared with its row in the capture before and after.
    """
    # One row per calendar day: the ordered windows over it are tiny.
    by_day = Window.orderBy("day")
    days = daily_snapshots(capture_log).select("day", "snap_id").distinct().select(
        "snap_id", "day", F.lag("day").over(by_day).alias("previous_day"),
        F.lead("day").over(by_day).alias("next_day"), F.row_number().over(by_day).alias("place"))
    rows = by_file(identified(file_history.join(days.where(F.col("day").isNotNull()), "snap_id")))
    seen = one_row_per_identity(rows, [*ID, "place", "day", "previous_day", "next_day"], ["bytes", "file_type"])
    by_place = Window.partitionBy(*ID).orderBy("place")
    pairs = seen.select(
        "*", F.lag(F.struct("place", "bytes", "file_type")).over(by_place).alias("p"),
        F.lead("place").over(by_place).alias("next_place"))
    in_prev = F.coalesce(F.col("p.place") == F.col("place") - 1, F.lit(False))
    in_next = F.coalesce(F.col("next_place") == F.col("place") + 1, F.lit(False))
    none = F.lit(None).cast("long")

    def row(day, previous_day, file_type, change, before, after):
        return F.struct(F.col(day).alias("day"), F.col(previous_day).alias("previous_day"),
                        file_type.alias("file_type"), F.lit(change).alias("change"),
                        before.alias("bytes_before"), after.alias("bytes_after"))

    size, kind = F.col("bytes"), F.col("file_type")
    changes = F.array(
        F.when(~in_prev & (F.col("place") > 1), row("day", "previous_day", kind, "added", none, size))
        .when(in_prev & ~F.col("p.bytes").eqNullSafe(size),
              row("day", "previous_day", F.coalesce(kind, "p.file_type"), "resized", F.col("p.bytes"), size)),
        F.when(~in_next & F.col("next_day").isNotNull(), row("next_day", "day", kind, "removed", size, none)))
    out = pairs.select(*ID, F.explode(F.array_compact(changes)).alias("c"))
    return out.select("c.day", "c.previous_day", *ID, "c.file_type", "c.change", "c.bytes_before", "c.bytes_after")


def file_churn_daily(diff: DataFrame) -> DataFrame:
    """Files created and removed per day and file type, with their bytes."""
    d = diff.where(F.col("change").isin("added", "removed"))
    added, removed = F.col("change") == "added", F.col("change") == "removed"
    out = d.groupBy("day", "file_type").agg(
        F.count_if(added).alias("added"), F.count_if(removed).alias("removed"),
        F.sum(F.when(added, F.col("bytes_after"))).alias("added_bytes"),
        F.sum(F.when(removed, F.col("bytes_before"))).alias("removed_bytes"))
    return out.select("day", "file_type", "added", "removed",
                      F.coalesce("added_bytes", F.lit(0)).cast("long").alias("added_bytes"),
                      F.coalesce("removed_bytes", F.lit(0)).cast("long").alias("removed_bytes"))


def growth_by_file_type(capture_log: DataFrame, file_history: DataFrame,
                        types=GROWTH_FILE_TYPES) -> DataFrame:
    """Daily allocated space and its change per database for the growth file types."""
    rows = file_history.where(F.col("file_type").isin(*types))
    ids = _daily_identities(capture_log, rows, ["db_name", "file_type", "space_allocated", "full_path"])
    per = ids.groupBy("day", "db_name", "file_type").agg(
        F.count(F.lit(1)).alias("files"), F.sum("space_allocated").alias("space_allocated"))
    w = Window.partitionBy("db_name", "file_type").orderBy("day")
    return per.withColumn("change", F.col("space_allocated") - F.lag("space_allocated").over(w))


def fastest_growing_datafiles(capture_log: DataFrame, file_history: DataFrame, k: int = 20) -> DataFrame:
    """Data files ranked by bytes gained per day between first and last capture."""
    rows = identified(published(file_history.where(F.col("file_type") == "DATAFILE"), capture_log))
    per_capture = rows.groupBy(*ID, "snap_id").agg(
        F.first("snap_timestamp").alias("ts"), F.max("bytes").alias("b"),
        F.min(F.struct(longest_path_key().alias("k"), "db_name")).alias("p"))
    per_file = per_capture.groupBy(*ID).agg(
        F.min("ts").alias("t0"), F.max("ts").alias("t1"),
        F.min_by("b", F.struct("ts", (-F.col("snap_id")).alias("s"))).alias("first_bytes"),
        F.max_by(F.struct(F.col("b"), F.col("p")), F.struct("ts", "snap_id")).alias("last"))
    per_file = per_file.where(F.col("t0") < F.col("t1"))
    days = F.timestamp_diff("MICROSECOND", F.col("t0"), F.col("t1")) / 86400e6
    scored = per_file.select(
        *ID, F.col("last.p.db_name").alias("db_name"), F.col("last.p.k.path").alias("full_path"),
        "first_bytes", F.col("last.b").alias("last_bytes"),
        ((F.col("last.b") - F.col("first_bytes")) / days).alias("bytes_per_day"))
    order = [F.col("bytes_per_day").desc_nulls_last(), *[F.col(c).asc() for c in ID]]
    return top_k(scored, order, k).select("rank", *ID, "db_name", "full_path", "first_bytes",
                                         "last_bytes", "bytes_per_day")


def approx_distinct_files_by_db(file_history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct files per database over the whole history (HyperLogLog++)."""
    rows = identified(file_history.where(F.col("db_name").isNotNull()))
    return rows.groupBy("db_name").agg(
        F.approx_count_distinct(F.xxhash64(*ID), rsd).cast("double").alias("distinct_files"))


def approx_file_size_quantiles(capture_log: DataFrame, file_history: DataFrame,
                               accuracy: int = 10000) -> DataFrame:
    """Median and upper percentiles of file sizes per type at the latest capture."""
    rows = identified(latest_file_rows(capture_log, file_history))
    per_id = rows.groupBy(*ID).agg(F.max(F.struct("bytes", "file_type")).alias("f")).select("f.*")
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    out = per_id.groupBy("file_type").agg(F.count(F.lit(1)).alias("files"), q.alias("q"))
    return out.select("file_type", "files", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def repeated_file_identities(file_history: DataFrame) -> DataFrame:
    """File identities held by more than one row within one capture.

    Repeated keys are found from the key columns alone; whole rows are compared for those only.
    """
    keys = ["snap_id", *ID]
    rows = file_history.where(F.col("snap_id").isNotNull() & _all_id_present())
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys)
    whole = rows.join(repeated, keys, "left_semi").groupBy(*file_history.columns).agg(F.count(F.lit(1)).alias("n"))
    per_path = whole.groupBy(*keys, "full_path").agg(F.sum("n").alias("n"),
                                                    F.count(F.lit(1)).alias("distinct_rows"))
    out = per_path.groupBy(*keys).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("paths"),
                                      F.sum("distinct_rows").alias("distinct_rows"))
    return out.select(*keys, F.col("rows").cast("long"), F.col("paths").cast("long"),
                      (F.col("rows") - F.col("distinct_rows")).cast("long").alias("exact_repeats"))


def group_growth_by_database(capture_log: DataFrame, file_history: DataFrame) -> DataFrame:
    """Which databases grew each disk group: allocated space per group and
    database at the group's first and last daily capture, and each database's
    share of the group's net change.

    Daily captures and one-row-per-identity rules are those of the daily
    space job; a database absent at one end counts as 0 there.
    """
    ids = _daily_identities(capture_log, file_history, ["db_name", "space_allocated", "full_path"])
    per = ids.groupBy("day", "group_number", "db_name").agg(F.sum("space_allocated").alias("s"))
    span = per.groupBy("group_number").agg(F.min("day").alias("first_day"),
                                           F.max("day").alias("last_day"))
    ends = per.join(span, "group_number").where(
        (F.col("day") == F.col("first_day")) | (F.col("day") == F.col("last_day")))
    out = ends.groupBy("group_number", "db_name", "first_day", "last_day").agg(
        F.coalesce(F.sum(F.when(F.col("day") == F.col("first_day"), F.col("s"))), F.lit(0))
        .cast("long").alias("first_space"),
        F.coalesce(F.sum(F.when(F.col("day") == F.col("last_day"), F.col("s"))), F.lit(0))
        .cast("long").alias("last_space"))
    change = F.col("last_space") - F.col("first_space")
    total = F.sum(change).over(Window.partitionBy("group_number"))
    return out.select("group_number", "db_name", "first_day", "last_day", "first_space",
                      "last_space", change.alias("change"),
                      F.when(total != 0, change / total).alias("share_of_change"))
