"""Every job that has a DuckDB statement of its result matches it.

Each ``plans`` module pairs a job ``name`` with a constant ``NAME_SQL``; the
job runs on Spark and the statement on DuckDB over the same Parquet files,
at two scales and on the table copy with NULLs and repeated rows.
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_matches

MODULES = ("forecasting", "groups", "files", "tree", "reports", "loading", "integrity", "capture",
           "streams")


def _pairs():
    for mod_name in MODULES:
        mod = importlib.import_module(f"spacetrack.plans.{mod_name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                yield pytest.param(getattr(mod, name), getattr(mod, attr), id=name)


SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", list(_pairs()))
def test_job_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_matches(job(spark, folder), folder, sql)
