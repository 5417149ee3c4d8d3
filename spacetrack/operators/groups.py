"""Disk-group analytics over the usage history and the capture log.

The history has one row per group and capture, so windows partitioned by
group name hold one group's captures each; windows over the capture log
itself hold one row per capture, which stays small whatever the data volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spacetrack.functions.dates import add_months_keeping_month_end, epoch_ntz
from spacetrack.operators.history import daily_rows, top_k, used_space


def latest_group_usage(history: DataFrame) -> DataFrame:
    """Each group's latest row (ties: highest id), with used space and utilisation."""
    row = F.struct("group_number", "type", "snap_id", "snap_timestamp", "total_mb",
                   "usable_file_mb")
    latest = history.groupBy("name").agg(
        F.max_by(row, F.struct("snap_timestamp", "snap_id")).alias("r"))
    out = latest.select("name", "r.*")
    space = used_space()
    return out.select(
        "name", "group_number", "type", "snap_id", "snap_timestamp", "total_mb", "usable_file_mb",
        space.alias("space_used"),
        F.when(F.col("total_mb") != 0, space * 100.0 / F.col("total_mb")).alias("used_pct"))


def lowest_headroom_groups(latest: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` mounted groups with the least usable space at their latest capture."""
    cand = latest.where(F.col("total_mb") > 0)
    order = [F.col("usable_file_mb").asc(), F.col("name").asc()]
    return top_k(cand, order, k).select(
        "rank", "name",
        "snap_timestamp", "total_mb", "usable_file_mb",
        ((F.col("total_mb") - F.col("usable_file_mb")) * 100.0 / F.col("total_mb")).alias("used_pct"))


def fleet_capacity_daily(capture_log: DataFrame, dg_history: DataFrame) -> DataFrame:
    """Fleet capacity, free, usable and used space per day and redundancy type."""
    rows = daily_rows(dg_history, capture_log)
    return rows.groupBy("day", "type").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("total_mb").alias("total_mb"),
        F.sum("free_mb").alias("free_mb"), F.sum("usable_file_mb").alias("usable_file_mb"),
        F.sum(used_space()).alias("space_used"))


def _by_time(name="name"):
    return Window.partitionBy(name).orderBy("snap_timestamp", "snap_id")


def capacity_change_events(history: DataFrame) -> DataFrame:
    """Captures at which a group's raw capacity changed (dismounted rows ignored)."""
    h = history.where(F.col("total_mb") != 0)
    prev = F.lag("total_mb").over(_by_time())
    out = h.withColumn("previous_total_mb", prev)
    return (out.where(F.col("previous_total_mb").isNotNull()
                      & (F.col("previous_total_mb") != F.col("total_mb")))
            .select("name", "snap_id", "snap_timestamp", "previous_total_mb", "total_mb",
                    (F.col("total_mb") - F.col("previous_total_mb")).alias("change_mb")))


def dismounted_periods(history: DataFrame) -> DataFrame:
    """Runs of consecutive captures in which a group reported no capacity."""
    dark = (F.col("total_mb") == 0) & (F.col("free_mb") == 0)
    w = _by_time().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = history.withColumn("dark", dark) \
               .withColumn("run", F.sum(F.when(~F.col("dark"), 1).otherwise(0)).over(w))
    runs = h.where("dark").groupBy("name", "run").agg(
        F.min_by("snap_id", F.struct("snap_timestamp", "snap_id")).alias("first_snap_id"),
        F.max_by("snap_id", F.struct("snap_timestamp", "snap_id")).alias("last_snap_id"),
        F.min("snap_timestamp").alias("period_start"),
        F.max("snap_timestamp").alias("period_end"),
        F.count(F.lit(1)).alias("captures"))
    return runs.drop("run")


def redundancy_risk(capture_log: DataFrame, dg_history: DataFrame) -> DataFrame:
    """Days on which a group could not restore redundancy after a failure."""
    rows = daily_rows(dg_history, capture_log)
    risky = rows.where((F.col("total_mb") > 0)
                       & (F.col("free_mb") < F.col("required_mirror_free_mb")))
    return risky.select("day", "name", "type", "free_mb", "required_mirror_free_mb",
                        "usable_file_mb",
                        (F.col("required_mirror_free_mb") - F.col("free_mb")).alias("shortfall_mb"))


def monthly_group_usage(history: DataFrame) -> DataFrame:
    """Each group's month-end usage and growth over its previous month with data."""
    row = F.struct("snap_id", "total_mb", "usable_file_mb")
    month = F.trunc(F.col("snap_timestamp").cast("date"), "month")
    per = history.groupBy(month.alias("month"), "name").agg(
        F.max_by(row, F.struct("snap_timestamp", "snap_id")).alias("r"))
    out = per.select("month", "name", "r.snap_id", "r.total_mb", "r.usable_file_mb",
                     (F.col("r.total_mb") - F.col("r.usable_file_mb")).alias("space_used"))
    w = Window.partitionBy("name").orderBy("month")
    return out.withColumn("growth_mb", F.col("space_used") - F.lag("space_used").over(w))


def usage_jump_alerts(capture_log: DataFrame, dg_history: DataFrame, threshold_pct: float = 5) -> DataFrame:
    """Day-over-day changes in used space larger than a share of capacity."""
    rows = daily_rows(dg_history, capture_log).where(F.col("total_mb") > 0) \
        .withColumn("space_used", used_space())
    w = Window.partitionBy("name").orderBy("day")
    out = rows.select("name", "day", "space_used", "total_mb",
                      F.lag("day").over(w).alias("previous_day"),
                      F.lag("space_used").over(w).alias("previous_space_used"))
    change = F.col("space_used") - F.col("previous_space_used")
    return (out.where(F.col("previous_day").isNotNull()
                      & (F.abs(change) * 100 > F.lit(threshold_pct) * F.col("total_mb")))
            .select("name", "day", "previous_day", "previous_space_used", "space_used",
                    change.alias("change_mb")))


def group_vs_file_reconciliation(capture_log: DataFrame, dg_history: DataFrame,
                                 file_history: DataFrame) -> DataFrame:
    """Reported used space against the space of the files captured in the group."""
    groups = dg_history.join(capture_log.select("snap_id"), "snap_id", "left_semi")
    files = (file_history.where(F.col("group_number").isNotNull())
             .groupBy("snap_id", "group_number", "file_number", "incarnation")
             .agg(F.max("space_allocated").alias("space"))
             .groupBy("snap_id", "group_number").agg(F.sum("space").alias("space")))
    out = groups.join(files, ["snap_id", "group_number"], "left")
    file_mb = F.coalesce(F.col("space") / 1048576.0, F.lit(0.0))
    raw = F.col("total_mb") - F.col("free_mb")
    return out.select("snap_id", "group_number", "name", raw.alias("raw_used_mb"),
                      file_mb.alias("file_mb"), (raw - file_mb).alias("gap_mb"))


def fleet_utilization_quantiles(capture_log: DataFrame, dg_history: DataFrame,
                                accuracy: int = 10000) -> DataFrame:
    """Spread of group utilisation across the fleet per day (approximate percentiles)."""
    rows = daily_rows(dg_history, capture_log).where(F.col("total_mb") > 0)
    pct = (used_space() * 100.0 / F.col("total_mb"))
    q = F.percentile_approx(pct, [0.5, 0.95], accuracy)
    out = rows.groupBy("day").agg(F.count(F.lit(1)).alias("groups"), q.alias("q"),
                                  F.max(pct).alias("max_pct"))
    return out.select("day", "groups", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      "max_pct")


def capture_clock_skew(capture_log: DataFrame) -> DataFrame:
    """Captures whose time is earlier than that of some capture with a lower id."""
    w = Window.orderBy("snap_id").rowsBetween(Window.unboundedPreceding, -1)
    out = capture_log.withColumn("latest_earlier_id_time", F.max("snap_timestamp").over(w))
    return (out.where(F.col("snap_timestamp") < F.col("latest_earlier_id_time"))
            .select("snap_id", "snap_timestamp", "latest_earlier_id_time",
                    F.timestamp_diff("SECOND", F.col("snap_timestamp"),
                                     F.col("latest_earlier_id_time")).alias("skew_seconds")))


def capture_gaps(capture_log: DataFrame, max_gap: timedelta = timedelta(hours=26)) -> DataFrame:
    """Stretches between neighbouring captures longer than ``max_gap``."""
    w = Window.orderBy("snap_timestamp", "snap_id")
    out = capture_log.select(
        F.col("snap_id").alias("before_snap_id"), F.col("snap_timestamp").alias("gap_start"),
        F.lead("snap_id").over(w).alias("after_snap_id"),
        F.lead("snap_timestamp").over(w).alias("gap_end"))
    micros = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end"))
    limit = int(max_gap.total_seconds() * 1_000_000)
    return (out.where(micros > limit)
            .select("before_snap_id", "after_snap_id", "gap_start", "gap_end",
                    (micros / 3.6e9).alias("gap_hours")))


def missed_snapshots(history: DataFrame, every: timedelta = timedelta(days=1)) -> DataFrame:
    """Expected capture slots, counted from the epoch, in which a group has no row."""
    step = int(every.total_seconds() * 1_000_000)
    slot = F.floor(F.timestamp_diff("MICROSECOND", epoch_ntz(), F.col("snap_timestamp")) / step)
    h = history.select("name", slot.alias("slot"))
    bounds = h.groupBy("name").agg(F.min("slot").alias("lo"), F.max("slot").alias("hi"))
    expected = bounds.select("name", F.explode(F.sequence("lo", "hi")).alias("slot"))
    missing = expected.join(h.distinct(), ["name", "slot"], "left_anti")
    start = F.timestamp_add("MICROSECOND", F.col("slot") * step, epoch_ntz())
    end = F.timestamp_add("MICROSECOND", (F.col("slot") + 1) * step, epoch_ntz())
    return missing.select("name", start.alias("slot_start"), end.alias("slot_end"))


def month_shift(capture_log: DataFrame) -> DataFrame:
    """Capture times moved 3, 6 and 12 months, month ends kept at month ends."""
    return capture_log.select(
        "snap_id", "snap_timestamp",
        *[add_months_keeping_month_end("snap_timestamp", n).alias(f"plus_{n}") for n in (3, 6, 12)])
