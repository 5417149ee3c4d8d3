"""History-store jobs: rewrites, merges and user reports.

The store contents come from the small tables; the extra rows are made up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spacetrack.operators import capture as cp
from spacetrack.operators import upkeep
from spacetrack.plans import loading, reports
from spacetrack.schemas import MERGED_USAGE_HISTORY, REPORT_LINES, USAGE_HISTORY
from spacetrack.sources.report_files import read_source
from spacetrack.sources.store import HistoryStore
from spacetrack.sources.tables import Tables
from spacetrack.sources.versioned import VersionedTable
from tests.conftest import data_dir


def test_dedupe_is_idempotent_and_swaps_in_last(spark, scratch):
    t = Tables(spark, data_dir("odd"))
    once = cp.dedupe_file_history(t.file_history, t.capture_log)
    twice = cp.dedupe_file_history(once, t.capture_log)
    assert once.count() == twice.count() == once.distinct().count()
    assert once.join(t.capture_log, "snap_id", "left_anti").count() == 0
    store = HistoryStore(spark, f"{scratch}/store")
    t.file_history.limit(5).write.partitionBy("snap_id").parquet(store.path("file_history"))
    reader = HistoryStore(spark, store.root)
    upkeep.dedupe(store, t.capture_log, t.file_history)
    assert Tables(spark, store.root).file_history.count() == once.count()
    assert reader.read("file_history").count() == 5


def test_merge_gives_one_table_whatever_the_run_order(spark, scratch):
    lines = Tables(spark, data_dir("sf0.001")).report_lines
    files = sorted(r.report_file for r in lines.select("report_file").distinct().collect())
    a = VersionedTable(spark, f"{scratch}/a", MERGED_USAGE_HISTORY)
    loading.merge_usage_history(a, lines)
    b = VersionedTable(spark, f"{scratch}/b", MERGED_USAGE_HISTORY)
    for name in reversed(files):  # one run per file, newest first
        loading.merge_usage_history(b, lines.where(F.col("report_file") == name))
    loading.merge_usage_history(b, lines)  # and the whole set again
    left, right = a.read(), b.read()
    assert left.count() == right.count() > 0
    assert left.exceptAll(right).count() == 0
    keys = left.groupBy("name", "snap_timestamp").count().where("count > 1").count()
    assert keys == 0


def test_custom_report_lines(spark, scratch):
    folder = data_dir("sf0.001")

    def per_type(t):  # a user's own report over the history
        return t.dg_history.groupBy("type").agg(F.count(F.lit(1)).alias("rows"))

    lines = reports.custom_report_lines(spark, folder, report=per_type, order=["type"], sep=";",
                                        out_dir=f"{scratch}/rpt").collect()
    assert lines[0].line == "type;rows"
    body = [r.line.split(";") for r in lines[1:]]
    expected = {r.type: r["rows"] for r in per_type(Tables(spark, folder)).collect()}
    assert {k: int(v) for k, v in body} == expected
    assert [k for k, _ in body] == sorted(expected)


def test_read_source_takes_csv_exports(spark, scratch):
    path = f"{scratch}/hist.csv"
    with open(path, "w") as fh:  # a made-up export of a usage history
        fh.write("name,snap_timestamp,total_mb,free_mb,required_mirror_free_mb,usable_file_mb\n"
                 "DATA,2024-03-01 18:00:00,9000,5000,1000,2000\n")
    df = read_source(spark, "csv", USAGE_HISTORY, path, header="true",
                     timestampNTZFormat="yyyy-MM-dd HH:mm:ss")
    row = df.first()
    assert row.name == "DATA" and row.snap_timestamp == dt.datetime(2024, 3, 1, 18) and row.usable_file_mb == 2000


def test_report_lines_schema_is_the_loader_input(spark):
    lines = spark.createDataFrame([("x.csv", 1, "DATA,2024-03-01 18:00:00,1,1,0,1")], REPORT_LINES)
    assert loading.ld.load_report_csv(lines).count() == 1
