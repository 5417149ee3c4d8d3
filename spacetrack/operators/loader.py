"""Loading daily group-report CSV text back into a typed usage history.

Each input row is one line of a report file.  A line is *skipped* (blank,
header, row-count trailer), *loaded* (six fields: name, time, four integers)
or *rejected* with a reason.  Unlike a loader that starts at a fixed group
name, every parseable line loads, whatever its position in the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_SHAPE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
INTEGER_SHAPE = r"^-?[0-9]+$"
TRAILER_SHAPE = r"^-?[0-9]+ rows selected\.$"
FIGURES = ("total_mb", "free_mb", "required_mirror_free_mb", "usable_file_mb")


def _strip(c: Column) -> Column:
    """Remove surrounding white space, a trailing carriage return included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _parse_time(text: Column) -> Column:
    parts = [F.regexp_extract(text, TIME_SHAPE, i).cast("int") for i in range(1, 7)]
    # make_timestamp reads second 60 as the next minute; a report time never has it.
    return F.when(text.rlike(TIME_SHAPE) & (parts[5] < 60), F.try_make_timestamp_ntz(*parts))


def _parse_long(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_SHAPE), text.try_cast("long"))


def classify(report_lines: DataFrame) -> DataFrame:
    """Every line with ``status`` (loaded/skipped/rejected), ``reason`` and parsed fields."""
    clean = _strip(F.col("line"))
    df = report_lines.withColumn("_clean", clean)
    fields = F.split(F.col("_clean"), ",", -1)
    df = df.withColumn("_f", fields)
    skipped = ((F.col("_clean") == "") | F.col("_clean").startswith("DISKGROUP,")
               | F.col("_clean").rlike(TRAILER_SHAPE))
    ts = _parse_time(F.col("_f")[1])
    numbers = [_parse_long(F.col("_f")[i]) for i in range(2, 6)]
    all_numbers = None
    for n in numbers:
        all_numbers = n.isNotNull() if all_numbers is None else all_numbers & n.isNotNull()
    reason = (F.when(skipped, F.lit(None))
              .when(F.size("_f") != 6, "field_count")
              .when(ts.isNull(), "bad_time")
              .when(~all_numbers, "bad_number"))
    status = F.when(skipped, "skipped").when(reason.isNotNull(), "rejected").otherwise("loaded")
    df = df.withColumn("status", status).withColumn("reason", reason)
    loaded = F.col("status") == "loaded"
    return df.select(
        "report_file", "line_no", "line", "status", "reason",
        F.when(loaded, _strip(F.col("_f")[0])).alias("name"),
        F.when(loaded, ts).alias("snap_timestamp"),
        *[F.when(loaded, n).alias(c) for n, c in zip(numbers, FIGURES)])


def loaded_lines(report_lines: DataFrame) -> DataFrame:
    """Loaded lines with their origin (report_file, line_no) kept."""
    return classify(report_lines).where(F.col("status") == "loaded") \
        .select("report_file", "line_no", "name", "snap_timestamp", *FIGURES)


def load_report_csv(report_lines: DataFrame) -> DataFrame:
    """The usage history rows of all report lines, each distinct row once."""
    return loaded_lines(report_lines).select("name", "snap_timestamp", *FIGURES).distinct()


def report_csv_rejects(report_lines: DataFrame) -> DataFrame:
    """Lines that neither load nor are skipped, with the reason."""
    return classify(report_lines).where(F.col("status") == "rejected") \
        .select("report_file", "line_no", "line", "reason")


def report_load_summary(report_lines: DataFrame) -> DataFrame:
    """Per report file: loaded, skipped and rejected line counts, groups and period."""
    c = classify(report_lines)
    loaded = F.col("status") == "loaded"
    per_name = c.groupBy("report_file", "name").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(loaded).alias("loaded"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.min("snap_timestamp").alias("t0"), F.max("snap_timestamp").alias("t1"))
    return per_name.groupBy("report_file").agg(
        F.sum("n").alias("lines"), F.sum("loaded").alias("loaded"),
        F.sum("skipped").alias("skipped"), F.sum("rejected").alias("rejected"),
        F.count_if(F.col("name").isNotNull()).alias("groups"),
        F.min("t0").alias("first_time"), F.max("t1").alias("last_time"))


def latest_per_key(loaded: DataFrame) -> DataFrame:
    """One row per (name, snap_timestamp): the line of the greatest file, then line.

    ``loaded`` has ``report_file`` and ``line_no``; the result keeps them so a
    later merge can compare against newer lines.
    """
    row = F.struct("report_file", "line_no", *FIGURES)
    best = loaded.groupBy("name", "snap_timestamp").agg(
        F.max_by(row, F.struct("report_file", "line_no")).alias("r"))
    return best.select("name", "snap_timestamp", *[F.col(f"r.{c}").alias(c) for c in FIGURES],
                       "r.report_file", "r.line_no")
