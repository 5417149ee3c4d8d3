"""Key, reference and width rules of the history store, checked as queries.

Parquet tables enforce no constraints, so each rule becomes a count of the
rows breaking it.  Every count is an aggregate or an anti join; none moves a
table through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Widths of the stored text columns (bytes) and digit limits of the numeric
# columns, by table.
TEXT_WIDTHS = {"dg_history": {"name": 30, "type": 6},
               "file_history": {"db_name": 15, "full_path": 200, "file_type": 20}}
DIGIT_LIMITS = {"dg_history": {"block_size": 5},
                "file_history": {"block_size": 5, "blocks": 12, "bytes": 18, "space_allocated": 18}}

RULES = (
    ("I1", "snapshot_key", "error"),
    ("I2", "group_key", "error"),
    ("I3", "group_name", "error"),
    ("I4", "file_group", "error"),
    ("I5", "fact_snapshot", "error"),
    ("I6", "value_width", "warning"),
    ("I7", "repeated_file_identity", "info"),
)


def _too_wide(table: str):
    conds = [F.octet_length(c) > w for c, w in TEXT_WIDTHS[table].items()]
    conds += [(F.col(c) >= 10 ** d) | (F.col(c) <= -(10 ** d)) for c, d in DIGIT_LIMITS[table].items()]
    out = None
    for c in conds:
        c = F.coalesce(c, F.lit(False))
        out = c if out is None else out | c
    return out


def _any_null(keys):
    out = None
    for k in keys:
        out = F.col(k).isNull() if out is None else out | F.col(k).isNull()
    return out


def _rows(cond):
    return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")


def _as_rows(one_row: DataFrame, counts: dict[str, str]) -> DataFrame:
    """A one-row DataFrame of counts turned into (rule_id, v) rows."""
    pairs = F.array(*[F.struct(F.lit(rule).alias("rule_id"), F.col(col).alias("v"))
                      for rule, col in counts.items()])
    return one_row.select(F.inline(pairs))


def integrity_violations(capture_log: DataFrame, dg_history: DataFrame,
                         file_history: DataFrame) -> DataFrame:
    """Seven rows, one per rule, with the number of rows breaking it.

    Each fact table is scanned once for its per-row rules: a row is flagged
    for a missing capture (I5), a missing group (I4) and an over-wide value
    (I6) through left joins to the small key tables, and one aggregate per
    key then also counts repeated keys (I2, I7).  Only the group-name rule
    (I3) needs a second, differently keyed pass over the group table.
    """
    spark = capture_log.sparkSession
    published = capture_log.select("snap_id").where(F.col("snap_id").isNotNull()).distinct() \
        .withColumn("_pub", F.lit(True))
    group_keys = dg_history.select("group_number", "snap_id").distinct().withColumn("_grp", F.lit(True))

    log = capture_log.groupBy("snap_id").agg(F.count(F.lit(1)).alias("n"))
    i1 = _as_rows(log.agg(_rows((F.col("n") > 1) | F.col("snap_id").isNull()).alias("I1")),
                  {"I1": "I1"})

    g = dg_history.join(published, "snap_id", "left").select(
        "group_number", "snap_id", "name", F.col("_pub").isNull().alias("i5"),
        _too_wide("dg_history").alias("i6"))
    gk = ["group_number", "snap_id"]
    per_key = g.groupBy(*gk).agg(F.count(F.lit(1)).alias("n"),
                                 F.count_if("i5").alias("i5"), F.count_if("i6").alias("i6"))
    dg_rows = _as_rows(per_key.agg(
        _rows((F.col("n") > 1) | _any_null(gk)).alias("I2"),
        F.sum("i5").cast("long").alias("I5"), F.sum("i6").cast("long").alias("I6")),
        {"I2": "I2", "I5": "I5", "I6": "I6"})
    per_name = dg_history.groupBy("name", "snap_id").agg(F.count(F.lit(1)).alias("n"))
    i3 = _as_rows(per_name.agg(_rows((F.col("n") > 1) & ~_any_null(["name", "snap_id"])).alias("I3")),
                  {"I3": "I3"})

    fk = ["group_number", "file_number", "incarnation", "snap_id"]
    f = (file_history.join(published, "snap_id", "left").join(group_keys, gk, "left")
         .select(*fk, (F.col("_pub").isNull()).alias("i5"),
                 (F.col("group_number").isNotNull() & F.col("_grp").isNull()).alias("i4"),
                 _too_wide("file_history").alias("i6")))
    per_file = f.groupBy(*fk).agg(F.count(F.lit(1)).alias("n"), F.count_if("i4").alias("i4"),
                                  F.count_if("i5").alias("i5"), F.count_if("i6").alias("i6"))
    file_rows = _as_rows(per_file.agg(
        F.sum("i4").cast("long").alias("I4"), F.sum("i5").cast("long").alias("I5"),
        F.sum("i6").cast("long").alias("I6"),
        _rows((F.col("n") > 1) & ~_any_null(fk)).alias("I7")),
        {"I4": "I4", "I5": "I5", "I6": "I6", "I7": "I7"})

    counts = (i1.unionByName(dg_rows).unionByName(i3).unionByName(file_rows)
              .groupBy("rule_id").agg(F.sum("v").alias("v")))
    rules = spark.createDataFrame(list(RULES), "rule_id string, rule string, severity string")
    return (rules.join(counts, "rule_id", "left")
            .select("rule_id", "rule", "severity",
                    F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations")))


def orphan_fact_captures(capture_log: DataFrame, dg_history: DataFrame,
                         file_history: DataFrame) -> DataFrame:
    """Capture ids with history rows but no capture_log row.

    Published rows are dropped before anything is counted, so normally nothing is shuffled.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    facts = dg_history.select("snap_id", "group_number", one.alias("g"), none.alias("f")).unionAll(
        file_history.select("snap_id", "group_number", none.alias("g"), one.alias("f")))
    per_group = (facts.where(F.col("snap_id").isNotNull())
                 .join(capture_log.select("snap_id"), "snap_id", "left_anti")
                 .groupBy("snap_id", "group_number").agg(F.sum("g").alias("g"), F.sum("f").alias("f")))
    return per_group.groupBy("snap_id").agg(
        F.sum("g").alias("group_rows"), F.sum("f").alias("file_rows"),
        F.count("group_number").alias("groups"))
