"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from spacetrack.schemas import DG_ALIASES, DG_CURRENT, DG_FILES
from spacetrack.session import build_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="spacetrack-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spacetrack-ckpt-"))
    yield session


@pytest.fixture
def scratch(tmp_path):
    """A fresh folder for one test's output."""
    return str(tmp_path)


DIR = 4294967295
G1, G2 = 1 << 24, 2 << 24
ALIASES = [  # group, name, parent_index, reference_index, directory, system, file, incarnation
    (1, "SALES", G1, G1 + 1, "Y", "Y", DIR, DIR),
    (1, "DATAFILE", G1 + 1, G1 + 2, "Y", "Y", DIR, DIR),
    (1, "users.256", G1 + 2, G2 - 1, "N", "Y", 256, 1),
    (1, "users.dbf", G1 + 1, G2 - 1, "N", "N", 256, 1),
    (1, "init.cfg", G1, G2 - 1, "N", "N", 257, 1),
    (1, "stale.258", G1 + 2, G2 - 1, "N", "Y", 258, 1),
    (1, "lost", G1 + 83, G2 - 1, "N", "N", 259, 1),
    (2, "HR", G2, G2 + 1, "Y", "Y", DIR, DIR),
    (2, "log.300", G2 + 1, (3 << 24) - 1, "N", "Y", 300, 1),
    (9, "ghost", 9 << 24, (10 << 24) - 1, "N", "Y", 1, 1),
]
GROUPS = [(1, "DATA", 512, 4096, 1048576, "NORMAL", 100, 50, 10, 20),
          (2, "FRA", 512, 4096, 1048576, "EXTERN", 100, 50, 0, 50)]
FILES = [(1, 256, 1, 8192, 10, 81920, 163840, "DATAFILE", None),
         (1, 257, 1, 512, 1, 512, 1048576, "PARAMETERFILE", None),
         (1, 258, 2, 8192, 5, 40960, 81920, "DATAFILE", None),
         (1, 259, 1, 8192, 5, 40960, 81920, "DATAFILE", None),
         (2, 300, 1, 512, 100, 51200, 1048576, "ONLINELOG", None)]


@pytest.fixture
def tables(spark):
    """A small made-up alias tree: two groups, an orphan, a stale alias, a ghost group."""
    import datetime as dt
    files = [f[:-1] + (dt.datetime(2024, 1, 1, 12, 0, 0),) for f in FILES]
    return (spark.createDataFrame(ALIASES, DG_ALIASES), spark.createDataFrame(GROUPS, DG_CURRENT),
            spark.createDataFrame(files, DG_FILES))
