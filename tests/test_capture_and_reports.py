"""Captures, integrity rules, daily picks and the report CSV round trip.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spacetrack.operators import capture as cp
from spacetrack.operators import history as hist
from spacetrack.operators import integrity as ig
from spacetrack.operators import loader as ld
from spacetrack.operators import reports as rp
from spacetrack.operators import groups as gr
from spacetrack.schemas import CAPTURE_LOG, DG_HISTORY, FILE_HISTORY, REPORT_LINES
from spacetrack.sources.csv_files import read_numbered_lines, write_text_file
from spacetrack.sources.store import HistoryStore

D = dt.datetime


def test_capture_twice_then_integrity(spark, scratch, tables):
    aliases, groups, files = tables
    store = HistoryStore(spark, f"{scratch}/store")
    first = cp.capture_snapshot(store, groups, aliases, files, D(2024, 3, 1, 1)).collect()
    second = cp.capture_snapshot(store, groups, aliases, files, D(2024, 3, 2, 1)).collect()
    assert [r.snap_id for r in first + second] == [1, 2]
    assert store.read("dg_history").count() == 4
    assert store.read("file_history").count() == 10
    got = {r.rule_id: r.violations for r in ig.integrity_violations(
        store.read("capture_log"), store.read("dg_history"), store.read("file_history")).collect()}
    assert got == {"I1": 0, "I2": 0, "I3": 0, "I4": 0, "I5": 0, "I6": 0, "I7": 4}


def test_interrupted_capture_is_invisible_and_replaced(spark, scratch, tables):
    aliases, groups, files = tables
    store = HistoryStore(spark, f"{scratch}/store")
    store.create_missing()
    # Facts written for id 1 without a header, as a run stopped before publishing.
    store.write_facts("dg_history", cp.capture_group_rows(groups, 1))
    assert hist.usage_history(store.read("dg_history"), store.read("capture_log")).count() == 0
    cp.capture_snapshot(store, groups, aliases, files, D(2024, 3, 1, 1))
    assert store.read("dg_history").count() == 2
    assert [r.snap_id for r in store.read("capture_log").collect()] == [1]


def test_empty_source_fails_before_writing(spark, scratch, tables):
    aliases, groups, files = tables
    store = HistoryStore(spark, f"{scratch}/store")
    with pytest.raises(cp.EmptySourceError):
        cp.capture_snapshot(store, groups.limit(0), aliases, files, D(2024, 3, 1))
    with pytest.raises(cp.EmptySourceError):
        cp.capture_snapshot(store, groups, aliases.limit(0), files, D(2024, 3, 1))
    from spacetrack.sources.store import path_exists
    assert not path_exists(spark, store.path("capture_log"))


def test_integrity_rules_each_catch_a_seeded_row(spark):
    log = spark.createDataFrame([(1, D(2024, 1, 1)), (1, D(2024, 1, 2)), (2, D(2024, 1, 3))], CAPTURE_LOG)
    base = (1, "DATA", 512, 1, 4096, 1048576, "NORMAL", 100, 50, 10, 20)
    groups = spark.createDataFrame([
        base, base[:1] + ("DATA",) + base[2:],             # I2 twice and I3 twice
        (None, "FRA", 512, 2, 4096, 1048576, "EXTERN", 100, 50, 0, 50),   # I2 NULL key
        (3, "X" * 31, 512, 2, 4096, 1048576, "NORMAL", 100, 50, 0, 50),   # I6 wide name
        (4, "LOG", 512, 9, 4096, 1048576, "NORMAL", 100, 50, 0, 50),      # I5 no header
    ], DG_HISTORY)
    files = spark.createDataFrame([
        (7, 1, 1, 2, "db", "+X/db/f", 8192, 1, 1, 1, "DATAFILE"),         # I4 no group 7
        (None, None, None, 2, "db", "+X/db/g", None, None, None, None, None),  # NULL key: no I4
    ], FILE_HISTORY)
    got = {r.rule_id: r.violations for r in ig.integrity_violations(log, groups, files).collect()}
    assert got == {"I1": 2, "I2": 3, "I3": 2, "I4": 1, "I5": 1, "I6": 1, "I7": 0}


def test_daily_picks_highest_id_even_when_earlier(spark):
    log = spark.createDataFrame([(1, D(2024, 3, 1, 6)), (2, D(2024, 3, 1, 18)), (3, D(2024, 3, 2, 23)),
                                 (4, D(2024, 3, 2, 1)), (5, D(2024, 3, 4))], CAPTURE_LOG)
    got = {r.day: r.snap_id for r in hist.daily_snapshots(log).collect()}
    assert got == {dt.date(2024, 3, 1): 2, dt.date(2024, 3, 2): 4, dt.date(2024, 3, 4): 5}
    g = spark.createDataFrame([(1, "DATA", 512, s, 4096, 1, "NORMAL", 10, 5, 0, 5) for s in (2, 4, 5)]
                              + [(2, "ONCE", 512, 1, 4096, 1, "NORMAL", 10, 5, 0, 5)], DG_HISTORY)
    assert {r.diskgroup for r in rp.daily_group_report(log, g).collect()} == {"DATA"}
    h = hist.usage_history(g, log)
    slots = [r.slot_start for r in gr.missed_snapshots(h).collect()]
    assert slots == [D(2024, 3, 3)]


def test_file_report_line_keeps_nine_fields(spark):
    log = spark.createDataFrame([(1, D(2024, 3, 1, 18))], CAPTURE_LOG)
    files = spark.createDataFrame([
        (1, 257, 1, 1, None, "+DATA/init.cfg", 512, 1, 512, 1048576, "PARAMETERFILE"),
        (None, None, None, 1, "sales", "+DATA/SALES/DATAFILE/stale.258", None, None, None, None, None),
    ], FILE_HISTORY)
    lines = [r.line for r in rp.daily_file_report_lines(rp.daily_file_report(log, files)).collect()]
    assert lines[1].startswith('Unknown,257,"DATA/init.cfg",2024-03-01 18:00:00,')
    assert lines[0].count(",") == 8 and lines[0].endswith(",,,,,")


def test_report_loader_keeps_every_parseable_line(spark):
    text = ["", "DISKGROUP,SnapTime,Total MB,Free MB,Required Mirror Free MB,Usable File MB",
            "ARCH,2024-03-01 18:00:00,1000,800,0,800\r", "DATA,2024-03-01 18:00:00,9000,5000,1000,2000",
            "FRA,not-a-time,1,1,1,1", "RECO,2024-03-01 18:00:00,##########,1,1,1", "CUT,2024-03-01",
            "BAD,2024-02-30 01:00:00,1,1,1,1", "", "2 rows selected."]
    lines = spark.createDataFrame([("r.csv", i + 1, t) for i, t in enumerate(text)], REPORT_LINES)
    loaded = {r.name for r in ld.load_report_csv(lines).collect()}
    assert loaded == {"ARCH", "DATA"}
    rejects = {r.line_no: r.reason for r in ld.report_csv_rejects(lines).collect()}
    assert rejects == {5: "bad_time", 6: "bad_number", 7: "field_count", 8: "bad_time"}
    s = ld.report_load_summary(lines).first()
    assert (s.lines, s.loaded, s.skipped, s.rejected, s.groups) == (10, 2, 4, 4, 2)


def test_group_report_csv_round_trips_through_the_loader(spark, scratch):
    from tests.conftest import data_dir
    from spacetrack.sources.tables import Tables
    t = Tables(spark, data_dir("sf0.001"))
    report = rp.daily_group_report(t.capture_log, t.dg_history)
    write_text_file(rp.daily_group_report_lines(report), ["line"], f"{scratch}/csv",
                    header=rp.GROUP_REPORT_HEADER)
    lines = read_numbered_lines(spark, f"{scratch}/csv").select(
        F.lit("round.csv").alias("report_file"), "line_no", "line")
    back = ld.load_report_csv(lines).select(
        F.col("name").alias("diskgroup"),
        F.substring(F.col("snap_timestamp").cast("string"), 1, 19).alias("snaptime"),
        *rp.GROUP_FIGURES)
    assert back.exceptAll(report).count() == 0 and report.exceptAll(back).count() == 0
    numbers = [r.line_no for r in lines.collect()]
    assert numbers == list(range(1, len(numbers) + 1))


def test_report_files_load_from_disk(spark, scratch):
    from spacetrack.plans.loading import load_report_files
    from spacetrack.sources.report_files import read_report_files
    folder = f"{scratch}/reports"
    import os
    os.makedirs(folder)
    # Two made-up report files; the second repeats a day of the first.
    with open(f"{folder}/a.csv", "w") as fh:
        fh.write("\nDISKGROUP,SnapTime,Total MB,Free MB,Required Mirror Free MB,Usable File MB\n"
                 "ARCH,2024-03-01 18:00:00,1000,800,0,800\r\nFRA,not-a-time,1,1,1,1\n")
    with open(f"{folder}/b.csv", "w") as fh:
        fh.write("ARCH,2024-03-01 18:00:00,1000,800,0,800\nDATA,2024-03-02 18:00:00,9000,5000,1000,2000\n")
    lines = {(os.path.basename(r.report_file), r.line_no): r.line
             for r in read_report_files(spark, folder).collect()}
    assert lines[("a.csv", 4)] == "FRA,not-a-time,1,1,1,1" and lines[("b.csv", 2)].startswith("DATA")
    table = load_report_files(spark, folder, f"{scratch}/out")
    assert sorted(r.name for r in table.collect()) == ["ARCH", "DATA"]
    again = load_report_files(spark, folder, f"{scratch}/out")  # a rerun adds nothing
    assert again.count() == 2
    rejects = spark.read.parquet(f"{scratch}/out/rejects").collect()
    assert [(r.line_no, r.reason) for r in rejects] == [(4, "bad_time")]


def test_ordered_part_files_number_like_one_file(spark, scratch):
    from tests.conftest import data_dir
    from spacetrack.sources.tables import Tables
    t = Tables(spark, data_dir("sf0.01"))
    lines = rp.daily_file_report_lines(rp.daily_file_report(t.capture_log, t.file_history,
                                                            keep_order_key=True))
    order = ["_db asc_nulls_last", "file_number asc_nulls_last", "snap_id", "line"]
    write_text_file(lines, order, f"{scratch}/one", header=rp.FILE_REPORT_HEADER)
    # Keep the sort's partitions apart so several part files are written.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        write_text_file(lines, order, f"{scratch}/parts", header=rp.FILE_REPORT_HEADER,
                        single_file=False)
    finally:
        spark.conf.set(key, before)
    import glob
    assert len(glob.glob(f"{scratch}/parts/part-*")) > 1
    one = read_numbered_lines(spark, f"{scratch}/one")
    parts = read_numbered_lines(spark, f"{scratch}/parts", single_file=False)
    assert one.count() == parts.count()
    assert one.exceptAll(parts).count() == 0


def test_report_file_lines_numbered_across_splits(spark, scratch):
    from spacetrack.sources.report_files import read_report_files
    import os
    os.makedirs(f"{scratch}/big")
    # A made-up report file large enough to be read in several splits.
    body = [f"G{i % 7},2024-03-01 18:00:00,{i},{i},0,{i}" for i in range(40000)]
    with open(f"{scratch}/big/r.csv", "w") as fh:
        fh.write("\n".join(body) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, str(128 * 1024))
    try:
        got = {r.line_no: r.line for r in read_report_files(spark, f"{scratch}/big").collect()}
        parts = spark.read.text(f"{scratch}/big").rdd.getNumPartitions()
    finally:
        spark.conf.set(key, before)
    assert parts > 1
    assert got == {i + 1: line for i, line in enumerate(body)}


def test_sorted_ranges_are_joined_into_one_file(spark, scratch):
    import glob
    import os
    rows = spark.range(0, 3000, 1, 6).select((2999 - F.col("id")).alias("n"), F.lit("a,").alias("first"))
    lines = rows.withColumn("second", F.col("n").cast("string")).withColumn("line", F.concat("first", "second"))
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        write_text_file(lines, ["n"], f"{scratch}/out", header="h", parts=["first", "second"])
    finally:
        spark.conf.set(key, before)
    (file,) = glob.glob(f"{scratch}/out/part-*")
    with open(file) as fh:
        assert fh.read().split("\n") == ["h", *[f"a,{n}" for n in range(3000)], ""]
    assert os.listdir(scratch) == ["out"]
