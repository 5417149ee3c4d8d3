"""Approximate jobs checked against exact answers computed by brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spacetrack.operators import files as fl
from spacetrack.operators import groups as gr
from spacetrack.operators import history as hist
from spacetrack.sources.tables import Tables
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_file_estimates_within_five_percent(spark, scale):
    t = Tables(spark, data_dir(scale))
    est = {r.db_name: r.distinct_files for r in fl.approx_distinct_files_by_db(t.file_history).collect()}
    exact = (hist.identified(t.file_history.where(F.col("db_name").isNotNull()))
             .select("db_name", "group_number", "file_number", "incarnation").distinct()
             .groupBy("db_name").count().collect())
    assert set(est) == {r.db_name for r in exact}
    for r in exact:
        assert abs(est[r.db_name] - r["count"]) <= 0.05 * r["count"], r.db_name


def _rank_ok(values, v, q):
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    # Some position of v in the sorted list lies within the allowed band of q*n.
    return v in values and lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_size_percentiles_within_rank_band(spark, scale):
    t = Tables(spark, data_dir(scale))
    latest = hist.latest_file_capture(t.capture_log, t.file_history).first().snap_id
    files = {}  # each file's largest size, and the type that goes with it
    for r in hist.identified(t.file_history.where(F.col("snap_id") == latest)).collect():
        own = (r.bytes is not None, r.bytes or 0, r.file_type is not None, r.file_type or "")
        key = (r.group_number, r.file_number, r.incarnation)
        files[key] = max(files.get(key, own), own)
    sizes = {}
    for sized, size, typed, kind in files.values():
        sizes.setdefault(kind if typed else None, []).append(size if sized else None)
    for r in fl.approx_file_size_quantiles(t.capture_log, t.file_history).collect():
        assert r.files == len(sizes[r.file_type])
        vals = sorted(v for v in sizes[r.file_type] if v is not None)  # NULL sizes have no rank
        for v, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert _rank_ok(vals, v, q), (r.file_type, q)


def test_utilisation_percentiles_within_rank_band(spark):
    t = Tables(spark, data_dir("sf0.01"))
    rows = hist.daily_rows(t.dg_history, t.capture_log).where(F.col("total_mb") > 0) \
        .select("day", ((F.col("total_mb") - F.col("usable_file_mb")) * 100.0 / F.col("total_mb")).alias("p"))
    per_day = {}
    for r in rows.collect():
        per_day.setdefault(r.day, []).append(r.p)
    for r in gr.fleet_utilization_quantiles(t.capture_log, t.dg_history).collect():
        vals = sorted(per_day[r.day])
        assert r.groups == len(vals) and r.max_pct == max(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p95, 0.95)
