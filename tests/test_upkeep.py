"""Upkeep of the history store: nothing is lost, stopped runs change nothing, reports stay the same.

The captures are made up: several a day over two months, one of them unpublished.
"""

from __future__ import annotations

import datetime as dt

import pytest

from spacetrack.operators import reports as rp
from spacetrack.operators import upkeep
from spacetrack.operators.file_versions import FileVersionStore, expanded, file_versions
from spacetrack.operators.integrity import integrity_violations
from spacetrack.schemas import CAPTURE_LOG, DG_HISTORY, FILE_HISTORY
from spacetrack.sources import manifest
from spacetrack.sources.store import HistoryStore, path_exists
from spacetrack.sources.tables import Tables

DAYS = [dt.datetime(2024, 1, 30) + dt.timedelta(hours=8 * i) for i in range(12)]
FACTS = ("dg_history", "file_history")


def group_row(snap_id: int, number: int = 1, name: str = "DATA") -> tuple:
    return (number, name, 512, snap_id, 4096, 1, "EXTERN", 100, 50, 0, 50 - snap_id)


def file_row(snap_id: int, number: int, size: int, group: int | None = 1) -> tuple:
    return (group, number, 1, snap_id, "db", f"+DATA/db/f{number}", 8192, 1, size, size, "DATAFILE")


@pytest.fixture
def history(spark):
    log = spark.createDataFrame([(i + 1, t) for i, t in enumerate(DAYS)], CAPTURE_LOG)
    ids = range(1, 14)  # 13 is not published
    groups = spark.createDataFrame([group_row(i) for i in ids], DG_HISTORY)
    rows = [file_row(i, 256, 10) for i in ids] + [file_row(i, 257, i // 4) for i in ids if i != 6]
    return log, groups, spark.createDataFrame(rows + rows[2:3], FILE_HISTORY)


@pytest.fixture
def store(spark, scratch, history):
    found = HistoryStore(spark, f"{scratch}/store")
    found.switch({name: found.write_live(name, df) for name, df in zip(manifest.TABLES, history)})
    return found


def contents(spark, root: str) -> list[list]:
    t = Tables(spark, root)
    return [sorted(map(tuple, getattr(t, name).collect()), key=repr) for name in manifest.TABLES]


def daily_reports(spark, root: str) -> list[list]:
    t = Tables(spark, root)
    return [sorted(map(tuple, job(t.capture_log, facts).collect()), key=repr)
            for job, facts in ((rp.daily_group_report, t.dg_history), (rp.daily_file_report, t.file_history))]


def test_compacting_keeps_every_row_in_few_files(spark, store, history):
    before, folders = contents(spark, store.root), store.version.folders()
    counts = {(r.table_name, str(r.month)): (r.captures, r.rows) for r in upkeep.compact(store).collect()}
    assert counts[("file_history", "2024-01-01")] == (6, 12) and counts[("dg_history", "None")] == (1, 1)
    assert contents(spark, store.root) == before
    assert set(store.version.settled["file_history"]) == {"2024-01", "2024-02"}
    assert all(len(spark.read.parquet(f"{store.root}/{f}").inputFiles()) <= 3
               for months in store.version.settled.values() for f in months.values())
    assert not any(path_exists(spark, f"{store.root}/{f}") for f in folders)
    version = store.version
    upkeep.compact(HistoryStore(spark, store.root))
    assert manifest.latest(spark, store.root) == version
    # A further capture only rewrites its own month.
    store.write_facts("dg_history", spark.createDataFrame([group_row(14)], DG_HISTORY))
    store.publish(spark.createDataFrame([(14, DAYS[-1] + dt.timedelta(hours=1))], CAPTURE_LOG))
    upkeep.compact(store)
    assert store.version.settled["dg_history"]["2024-01"] == version.settled["dg_history"]["2024-01"]
    assert len(contents(spark, store.root)[1]) == len(before[1]) + 1


def test_thinning_changes_no_daily_report(spark, store):
    before, next_id = daily_reports(spark, store.root), store.next_snapshot_id()
    reader = HistoryStore(spark, store.root)
    left = upkeep.thin(store, keep_days=1)
    assert {r.snap_id: (r.group_rows, r.file_rows) for r in left.collect()} == {
        3: (1, 3), 6: (1, 1), **{i: (1, 2) for i in (9, 10, 11, 12)}}
    assert daily_reports(spark, store.root) == before and store.next_snapshot_id() == next_id
    assert store.read("file_history").where("snap_id = 13").count() == 2  # may still be written
    assert reader.read("capture_log").count() == 12  # keeps the version it started with
    version = store.version
    upkeep.thin(store, keep_days=1)
    assert store.version == version


@pytest.mark.parametrize("job", [upkeep.compact, lambda s: upkeep.thin(s, 0),
                                 lambda s: upkeep.rebuild(s, *(s.read(n) for n in manifest.TABLES))])
def test_a_run_stopped_before_the_switch_changes_nothing(spark, store, monkeypatch, job):
    before = contents(spark, store.root)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(manifest, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            job(HistoryStore(spark, store.root))
    assert contents(spark, store.root) == before
    job(HistoryStore(spark, store.root))  # and the next run is not in its way
    assert manifest.latest(spark, store.root).number == store.version.number + 1


def test_of_two_jobs_from_one_version_the_second_fails(spark, store):
    late = HistoryStore(spark, store.root)
    upkeep.settle(store)
    with pytest.raises(manifest.StoreChangedError):
        upkeep.compact(late)
    with pytest.raises(manifest.StoreChangedError):
        late.publish(spark.createDataFrame([(99, DAYS[0])], CAPTURE_LOG))


def test_rebuilding_quarantines_rows_by_rule(spark, store, history):
    log, groups, files = history
    groups = groups.unionAll(spark.createDataFrame(
        [group_row(2, 1, "OTHER"), group_row(3, 7), group_row(4, 8, "FRA")], DG_HISTORY))
    files = files.unionAll(spark.createDataFrame(
        [file_row(4, 1, 1, None), file_row(4, 1, 1, 8), file_row(5, 1, 1, 8)], FILE_HISTORY))
    got = {(r.table_name, r.outcome): r.rows for r in upkeep.rebuild(store, log, groups, files).collect()}
    assert got == {("capture_log", "loaded"): 12, ("dg_history", "loaded"): 11, ("dg_history", "no_capture"): 1,
                   ("dg_history", "repeated_key"): 4, ("file_history", "loaded"): 21,
                   ("file_history", "no_capture"): 2, ("file_history", "no_group"): 6}
    rules = integrity_violations(*(store.read(n) for n in manifest.TABLES)).collect()
    assert all(r.violations == 0 for r in rules if r.rule_id <= "I5")
    before = contents(spark, store.root)
    upkeep.rebuild(store, log, groups, files)
    assert contents(spark, store.root) == before


def test_versions_restore_the_history_and_grow_by_capture(spark, scratch, history):
    log, _, files = history
    published = files.join(log, "snap_id", "left_semi").select(*FILE_HISTORY.fieldNames()).distinct()
    whole = file_versions(files, log)
    runs = sorted((r.file_number, r.first_snap_id, r.last_snap_id, r.captures) for r in whole.collect())
    assert runs == [(256, 1, 12, 12), (257, 1, 3, 3), (257, 4, 5, 2), (257, 7, 7, 1), (257, 8, 11, 4), (257, 12, 12, 1)]
    back = expanded(whole, log)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, published.collect()))
    grown = FileVersionStore(spark, f"{scratch}/versions")
    grown.load(files, log.where("snap_id <= 5"))
    for snap_id in range(6, 13):
        grown.append(published.where(f"snap_id = {snap_id}"), snap_id)
    assert sorted(map(tuple, grown.read().collect())) == sorted(map(tuple, whole.collect()))
    with pytest.raises(ValueError):
        grown.append(published, 12)


def test_rebuilding_deals_more_rows_to_more_tasks(store, history, monkeypatch):
    files, write = {}, upkeep.write_by_month

    def noted(store, name, rows, months, n):
        files[name] = n
        return write(store, name, rows, months, n)

    monkeypatch.setattr(upkeep, "write_by_month", noted)
    monkeypatch.setattr(upkeep, "ROWS_PER_FILE", 2)
    upkeep.rebuild(store, *history)
    assert files["file_history"] > history[2].count() // 2
