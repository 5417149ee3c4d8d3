"""Streaming jobs: results equal the batch answers, and restarts or replays
add nothing.  Sources are folders that receive part files over time; the rows
are made up for the tests or copied from the small tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spacetrack.operators import history as hist
from spacetrack.schemas import CAPTURE_LOG, DG_HISTORY, FILE_HISTORY
from spacetrack.sources.store import HistoryStore
from spacetrack.sources.tables import Tables, table_path
from spacetrack.streaming import alerts, daily, ingest, new_files, upsert
from tests.conftest import data_dir

D = dt.datetime


def _arrive(df, folder, name):
    """Add one part file to a source table folder, as an upstream writer would."""
    df.coalesce(1).write.mode("append").parquet(table_path(folder, name))


def test_capture_stream_publishes_once_across_restarts(spark, scratch):
    src, store_root = f"{scratch}/src", f"{scratch}/store"
    log1 = spark.createDataFrame([(1, D(2024, 1, 1, 1)), (2, D(2024, 1, 2, 1))], CAPTURE_LOG)
    g = [(1, "DATA", 512, s, 4096, 1, "NORMAL", 10, 5, 0, 5) for s in (1, 2, 3, 4)]
    f_rows = [(1, 256, 1, s, "db", "+DATA/db/f", 8192, 1, 1, 1, "DATAFILE") for s in (1, 2, 3, 4)]
    f_rows.append(f_rows[1])  # a repeated row must stay repeated
    _arrive(spark.createDataFrame(g[:3], DG_HISTORY), src, "dg_history")
    _arrive(spark.createDataFrame(f_rows[:3] + [f_rows[4]], FILE_HISTORY), src, "file_history")
    _arrive(log1, src, "capture_log")
    ingest.ingest_snapshots(spark, src, store_root)
    store = HistoryStore(spark, store_root)
    assert sorted(r.snap_id for r in store.read("capture_log").collect()) == [1, 2]
    # Id 3 has facts but no header yet: unpublished, invisible.
    assert hist.published(store.read("dg_history"), store.read("capture_log")).count() == 2
    # Second arrival: the header of 3, facts and header of 4.
    _arrive(spark.createDataFrame(g[3:], DG_HISTORY), src, "dg_history")
    _arrive(spark.createDataFrame(f_rows[3:4], FILE_HISTORY), src, "file_history")
    _arrive(spark.createDataFrame([(3, D(2024, 1, 3, 1)), (4, D(2024, 1, 4, 1))], CAPTURE_LOG),
            src, "capture_log")
    for _ in range(2):  # the second run finds nothing new
        ingest.ingest_snapshots(spark, src, store_root)
    assert sorted(r.snap_id for r in store.read("capture_log").collect()) == [1, 2, 3, 4]
    per_id = {r.snap_id: r["count"] for r in store.read("file_history").groupBy("snap_id").count().collect()}
    assert per_id == {1: 1, 2: 2, 3: 1, 4: 1}
    assert store.read("dg_history").count() == 4


def test_daily_stream_matches_batch(spark, scratch):
    folder = data_dir("sf0.001")
    got = daily.daily_snapshots_stream(spark, folder, f"{scratch}/out")
    expected = hist.daily_snapshots(Tables(spark, folder).capture_log).select("day", "snap_id")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_low_space_alerts_once_per_episode(spark, scratch):
    src = f"{scratch}/src"
    log = spark.createDataFrame([(i, D(2024, 1, i)) for i in range(1, 7)], CAPTURE_LOG)
    usable = {1: 50, 2: 5, 3: 4, 4: 50, 5: 0, 6: 3}   # low at 2-3, recovered at 4, low again at 6
    rows = [(1, "DATA", 512, i, 4096, 1, "EXTERN", 0 if i == 5 else 100, u, 0, u)
            for i, u in usable.items()]
    _arrive(log, src, "capture_log")
    _arrive(spark.createDataFrame(rows[:3], DG_HISTORY), src, "dg_history")
    out = f"{scratch}/out"
    alerts.low_space_alerts_stream(spark, src, out)
    _arrive(spark.createDataFrame(rows[3:], DG_HISTORY), src, "dg_history")
    got = alerts.low_space_alerts_stream(spark, src, out)
    assert sorted(r.snap_id for r in got.collect()) == [2, 6]


def test_new_files_and_group_state_survive_reruns(spark, scratch):
    folder = data_dir("sf0.001")
    first = new_files.new_files_daily_stream(spark, folder, f"{scratch}/nf").collect()
    again = new_files.new_files_daily_stream(spark, folder, f"{scratch}/nf").collect()
    assert sorted(first) == sorted(again) and first
    state = upsert.latest_group_state_upsert(spark, folder, f"{scratch}/gs").collect()
    replay = upsert.latest_group_state_upsert(spark, folder, f"{scratch}/gs").collect()
    assert sorted(state) == sorted(replay)
    t = Tables(spark, folder)
    top = hist.published(t.dg_history, t.capture_log).groupBy("group_number").agg(F.max("snap_id"))
    assert {(r[0], r[1]) for r in top.collect()} == {(r.group_number, r.snap_id) for r in state}


def test_results_do_not_depend_on_the_session_time_zone(spark, scratch):
    from spacetrack.plans import forecasting, groups, reports
    folder = data_dir("sf0.001")
    jobs = [groups.month_shift, forecasting.project_usage, forecasting.fill_dates,
            reports.daily_group_report, groups.missed_snapshots]
    key = "spark.sql.session.timeZone"
    before = spark.conf.get(key)
    results = []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set(key, zone)
            got = [sorted(map(tuple, job(spark, folder).collect()), key=repr) for job in jobs]
            got.append(sorted(daily.daily_snapshots_stream(spark, folder, f"{scratch}/{zone[:3]}").collect()))
            results.append(got)
    finally:
        spark.conf.set(key, before)
    assert results[0] == results[1]


def test_headers_and_facts_may_arrive_in_any_order(spark, scratch):
    """Made-up captures: facts first, header first, ids out of order, then a replay."""
    src, out = f"{scratch}/src", f"{scratch}/out"
    usable = {1: 50, 2: 5, 3: 50, 4: 5}
    groups = {i: (1, "DATA", 512, i, 4096, 1, "EXTERN", 100, u, 0, u) for i, u in usable.items()}
    files = {i: (1, 250 + i, 1, i, "db", f"+DATA/db/f{i}", 8192, 1, i, 1, "DATAFILE") for i in usable}
    times = {i: D(2024, 1, i) for i in usable}

    def arrive(facts=(), headers=()):
        if facts:
            _arrive(spark.createDataFrame([groups[i] for i in facts], DG_HISTORY), src, "dg_history")
            _arrive(spark.createDataFrame([files[i] for i in facts], FILE_HISTORY), src, "file_history")
        if headers:
            _arrive(spark.createDataFrame([(i, times[i]) for i in headers], CAPTURE_LOG), src, "capture_log")

    def answers():
        log = ingest.ingest_snapshots(spark, src, f"{out}/store")
        store = HistoryStore(spark, f"{out}/store")
        ids = {r.snap_id for r in log.collect()}
        facts = [{r.snap_id for r in hist.published(store.read(t), log).collect()}
                 for t in ("dg_history", "file_history")]
        state = upsert.latest_group_state_upsert(spark, src, f"{out}/state").collect()
        new = new_files.new_files_daily_stream(spark, src, f"{out}/new").collect()
        low = alerts.low_space_alerts_stream(spark, src, f"{out}/low").collect()
        return ids, facts, [r.snap_id for r in state], sorted(r.day.day for r in new), sorted(
            r.snap_id for r in low)

    arrive(facts=[1], headers=[1, 4])                     # the header of 4 comes before its facts
    assert answers() == ({1, 4}, [{1}, {1}], [1], [1], [])
    arrive(facts=[4, 2])                                  # the facts of 2 come before its header
    assert answers() == ({1, 4}, [{1, 4}, {1, 4}], [4], [1, 4], [4])
    arrive(facts=[3], headers=[2, 3])                     # lower ids come after a higher one
    for _ in range(2):
        assert answers() == ({1, 2, 3, 4}, [{1, 2, 3, 4}] * 2, [4], [1, 2, 3, 4], [2, 4])


def test_streamed_facts_are_staged_in_few_files(spark, scratch):
    import glob

    from pyspark.sql import functions as F

    from spacetrack.schemas import DG_HISTORY, FILE_HISTORY
    from spacetrack.sources.store import HistoryStore
    from spacetrack.streaming.ingest import stage_facts
    folder = f"{scratch}/arrived"
    # Made-up file rows of 20 captures, each capture spread over 8 files.
    given = {"group_number": F.lit(1), "file_number": F.col("id"), "snap_id": F.col("id") % 20,
             "full_path": F.concat(F.lit("+DATA/db/f."), "id")}
    rows = spark.range(0, 400, 1, 8).select(*[
        given.get(c.name, F.lit(None)).cast(c.dataType).alias(c.name) for c in FILE_HISTORY])
    rows.write.parquet(f"{folder}/file_history.parquet")
    spark.createDataFrame([], DG_HISTORY).write.parquet(f"{folder}/dg_history.parquet")
    stage_facts(spark, folder, HistoryStore(spark, f"{scratch}/store"), f"{scratch}/checkpoints")
    assert spark.read.parquet(f"{scratch}/store/_staging/file_history").count() == 400
    assert len(glob.glob(f"{scratch}/store/_staging/file_history/*/part-*")) < 40
