"""Physical-plan properties of the batch jobs."""

from __future__ import annotations

import importlib
import re

import pytest

from tests.conftest import data_dir

BATCH = {
    "forecasting": ["usage_history", "project_usage", "fill_dates", "regression_fill_dates",
                    "group_fill_outlook"],
    "files": ["capture_summary", "database_daily_space", "file_lifetimes", "inventory_diff",
              "growth_by_file_type", "fastest_growing_datafiles", "group_growth_by_database"],
    "groups": ["latest_group_usage", "fleet_capacity_daily", "monthly_group_usage",
               "group_vs_file_reconciliation"],
    "reports": ["daily_group_report", "daily_file_report"],
    "loading": ["report_csv_rejects", "report_load_summary"],
    "tree": ["file_inventory", "directory_usage_rollup"],
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", [(m, n) for m, ns in BATCH.items() for n in ns])
def test_no_python_evaluation(spark, module, name):
    job = getattr(importlib.import_module(f"spacetrack.plans.{module}"), name)
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_file_report_reads_only_needed_columns_and_broadcasts_days(spark):
    from spacetrack.plans import files, reports
    plan = _plan(reports.daily_file_report(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    plan = _plan(files.archivelog_daily_volume(spark, data_dir("sf0.001")))
    assert "EqualTo(file_type,ARCHIVELOG)" in plan
    assert "block_size" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_daily_jobs_read_only_daily_partitions(spark, scratch):
    from spacetrack.operators import files as fl
    from spacetrack.operators import reports as rp
    from spacetrack.sources.store import HistoryStore
    from spacetrack.sources.tables import Tables
    t = Tables(spark, data_dir("sf0.001"))
    store = HistoryStore(spark, f"{scratch}/store")
    t.capture_log.write.parquet(store.path("capture_log"))
    t.file_history.write.partitionBy("snap_id").parquet(store.path("file_history"))
    for job in (rp.daily_file_report, fl.inventory_diff):
        df = job(store.read("capture_log"), store.read("file_history"))
        df.write.format("noop").mode("overwrite").save()
        assert "dynamicpruning" in _plan(df).lower()
        flat = job(t.capture_log, t.file_history)
        assert df.exceptAll(flat).count() == 0 and flat.exceptAll(df).count() == 0


@pytest.mark.parametrize("name", ["file_lifetimes", "inventory_diff", "file_churn_daily"])
def test_file_history_is_shuffled_before_it_is_sorted(spark, name):
    from spacetrack.plans import files
    plan = _plan(getattr(files, name)(spark, data_dir("sf0.001")))
    before_shuffle = plan.split("Exchange hashpartitioning(group_number")
    assert len(before_shuffle) == 2 and "SortAggregate" not in before_shuffle[1]


@pytest.mark.parametrize("name", ["file_lifetimes", "inventory_diff", "file_churn_daily"])
def test_more_file_rows_are_dealt_to_more_tasks(spark, monkeypatch, name):
    from spacetrack.operators import history
    from spacetrack.plans import files
    tasks = []
    for rows in (1000, 100):
        monkeypatch.setattr(history, "ROWS_PER_TASK", rows, raising=False)
        plan = _plan(getattr(files, name)(spark, data_dir("sf0.001")))
        tasks.append(int(re.search(r"hashpartitioning\(group_number.*?, (\d+)\), REPARTITION_BY_NUM", plan)[1]))
    assert tasks[1] > 5 * tasks[0]
