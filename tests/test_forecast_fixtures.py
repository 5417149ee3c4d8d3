"""Forecast jobs on small hand-built histories with known answers.

The groups below are made up for the tests: three midnight captures ten
days apart, chosen so slopes, horizons and fill dates come out exact.
"""

from __future__ import annotations

import datetime as dt

import pytest

from spacetrack.operators import forecast as fc
from spacetrack.operators import groups as gr

D = dt.datetime
SNAPS = [(1, D(2023, 1, 1)), (2, D(2023, 1, 11)), (3, D(2023, 1, 21))]
GROUPS = {  # name: (total_mb, used at each capture)
    "DATA": (100000, (10000, 11000, 12000)),
    "BURST": (50000, (1000, 9000, 9500)),
    "FLAT": (5000, (4000, 4000, 4000)),
    "SHRINK": (10000, (3000, 2900, 2750)),
    "OVER": (1000, (900, 1000, 1100)),
    "MINUS1": (5000, (1020, 1010, 1000)),
    "HUGE": (10000000, (1000, 1000, 1000)),
}
PROJECTED = {  # name: (+3, +6, +12 months), filled_date
    "DATA": ((21000, 30100, 48500), dt.date(2025, 6, 10)),
    "BURST": ((49000, 87675, 165875), dt.date(2023, 4, 26)),
    "FLAT": ((4000, 4000, 4000), dt.date(2025, 10, 17)),
    "SHRINK": ((1633, 495, -1804), dt.date(2021, 4, 30)),
    "OVER": ((2000, 2910, 4750), dt.date(2023, 1, 11)),
    "MINUS1": ((910, 819, 635), None),
    "HUGE": ((1000, 1000, 1000), None),
}
SCHEMA = ("name string, snap_id bigint, snap_timestamp timestamp_ntz, total_mb bigint, "
          "usable_file_mb bigint, space_used bigint")


def _rows(groups, snaps):
    out = []
    for name, (total, used) in groups.items():
        for (sid, ts), u in zip(snaps, used):
            out.append((name, sid, ts, total, total - u, u))
    return out


@pytest.fixture
def history(spark):
    rows = _rows(GROUPS, SNAPS)
    # A group seen only at the last two captures: global endpoints leave it out.
    rows += [("LATE", 2, SNAPS[1][1], 1000, 900, 100), ("LATE", 3, SNAPS[2][1], 1000, 800, 200)]
    return spark.createDataFrame(rows, SCHEMA)


def test_projections_at_each_horizon(history):
    got = {(r.name, r.horizon_months): (r.forecast_timestamp, r.forecast_space)
           for r in fc.project_usage(history).collect()}
    horizons = {3: D(2023, 4, 21), 6: D(2023, 7, 21), 12: D(2024, 1, 21)}
    for name, (values, _) in PROJECTED.items():
        for h, v in zip((3, 6, 12), values):
            assert got[(name, h)] == (horizons[h], v), (name, h)


def test_fill_dates_with_global_endpoints(history):
    got = {r.name: r for r in fc.fill_dates(history).collect()}
    assert "LATE" not in got
    for name, (_, filled) in PROJECTED.items():
        assert got[name].filled_date == filled, name
    assert got["DATA"].days_measured == 20 and got["DATA"].avg_per_day == 100.0
    assert got["DATA"].max_total_mb == 100000


def test_fill_dates_per_group_keeps_late_groups(history):
    got = {r.name: r for r in fc.fill_dates(history, endpoints="per_group").collect()}
    assert got["LATE"].days_measured == 10 and got["LATE"].avg_per_day == 10.0


def test_forecast_report_rows_and_bounds(history):
    rows = fc.forecast_report(history).collect()
    assert len(rows) == 42
    assert {r.min_timestamp for r in rows} == {"2023-01-01"}
    assert {r.max_timestamp for r in rows} == {"2024-01-21"}
    data = [r for r in rows if r.name == "DATA" and r.s_timestamp == "2024-01-21"]
    assert data[0].space_used == 48500 and data[0].space_avail == 51500
    assert data[0].filled_date == "2025-06-10"


def test_regression_slope_differs_from_endpoint_rate(spark):
    snaps = SNAPS + [(4, D(2023, 1, 31))]
    df = spark.createDataFrame(_rows({"STEP": (10000, (0, 900, 900, 900))}, snaps), SCHEMA)
    got = {r.horizon_months: r.forecast_space for r in fc.project_usage(df).collect()}
    assert got == {3: 3483, 6: 5967, 12: 10935}
    assert fc.fill_dates(df).first().filled_date == dt.date(2023, 11, 20)
    one = spark.createDataFrame(_rows({"STEP": (10000, (0,))}, snaps[:1]), SCHEMA)
    assert {r.forecast_space for r in fc.project_usage(one).collect()} == {None}
    assert fc.fill_dates(one).first().filled_date is None


def test_month_shift_keeps_month_ends(spark):
    log = spark.createDataFrame(
        [(1, D(2023, 2, 28, 10)), (2, D(2023, 11, 29, 23)), (3, D(2023, 11, 30, 1)),
         (4, D(2024, 1, 31, 5, 6, 7, 123456))], "snap_id bigint, snap_timestamp timestamp_ntz")
    got = {r.snap_id: r.plus_3 for r in gr.month_shift(log).collect()}
    assert got == {1: D(2023, 5, 31, 10), 2: D(2024, 2, 29, 23), 3: D(2024, 2, 29, 1),
                   4: D(2024, 4, 30, 5, 6, 7, 123456)}


def test_horizon_is_max_of_shifted_times(spark):
    rows = [("G", 1, D(2023, 11, 29, 23), 100, 50, 50), ("G", 2, D(2023, 11, 30, 1), 100, 40, 60)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.horizon_months: r.forecast_timestamp for r in fc.project_usage(df).collect()}
    assert got[3] == D(2024, 2, 29, 23)


def test_fill_outlook_agrees_with_both_estimates(spark):
    from tests.conftest import data_dir
    from spacetrack.plans import forecasting
    folder = data_dir("sf0.01")
    outlook = {r.name: r for r in forecasting.group_fill_outlook(spark, folder).collect()}
    ends = {r.name: r.filled_date for r in forecasting.fill_dates_per_group(spark, folder).collect()}
    trend = {r.name: r.fill_date for r in forecasting.regression_fill_dates(spark, folder).collect()}
    assert set(outlook) == set(ends) == set(trend)
    for name, r in outlook.items():
        assert r.endpoint_fill_date == ends[name] and r.trend_fill_date == trend[name]
        present = [d for d in (ends[name], trend[name]) if d is not None]
        assert r.earliest_fill_date == (min(present) if present else None)
