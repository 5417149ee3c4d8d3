"""Alias-tree jobs on a small made-up tree with orphans, a missing group and a cycle."""

from __future__ import annotations

import pytest

from spacetrack.operators import inventory as inv
from spacetrack.schemas import DG_ALIASES
from tests.conftest import DIR, G1

def test_paths_match_a_plain_walk(tables):
    aliases, groups, _ = tables
    got = {r.full_path: r.depth for r in inv.resolve_paths(aliases, groups).collect()}
    assert got == {"+DATA/SALES": 1, "+DATA/SALES/DATAFILE": 2, "+DATA/SALES/DATAFILE/users.256": 3,
                   "+DATA/SALES/users.dbf": 2, "+DATA/init.cfg": 1,
                   "+DATA/SALES/DATAFILE/stale.258": 3, "+FRA/HR": 1, "+FRA/HR/log.300": 2}


def test_inventory_rows_and_null_rules(tables):
    rows = {r.full_path: r for r in inv.file_inventory(*tables).collect()}
    assert len(rows) == 5
    assert rows["+DATA/init.cfg"].db_name is None
    assert rows["+DATA/SALES/users.dbf"].db_name == "sales"
    stale = rows["+DATA/SALES/DATAFILE/stale.258"]
    assert stale.group_number is None and stale.bytes is None and stale.dg_name == "DATA"
    assert rows["+FRA/HR/log.300"].creation_date == "2024-01-01 12:00:00"


def test_diagnostics(tables):
    aliases, groups, files = tables
    orphans = {r.name: r.reason for r in inv.orphan_aliases(aliases, groups).collect()}
    assert orphans == {"lost": "no_parent", "ghost": "no_group"}
    unmatched = {r.full_path: r.reason for r in inv.unmatched_aliases(*tables).collect()}
    assert unmatched == {"+DATA/SALES/DATAFILE/stale.258": "incarnation_mismatch"}
    missing = {(r.file_number, r.incarnation) for r in inv.files_without_alias(*tables).collect()}
    assert missing == {(258, 2), (259, 1)}
    multi = inv.multi_alias_files(*tables).collect()
    assert [(r.file_number, r.aliases, r.system_aliases) for r in multi] == [(256, 2, 1)]
    assert multi[0].paths == ["+DATA/SALES/DATAFILE/users.256", "+DATA/SALES/users.dbf"]


def test_rollup_counts_a_file_once_per_directory(tables):
    got = {r.full_path: (r.files, r.bytes, r.unmatched) for r in inv.directory_usage_rollup(*tables).collect()}
    assert got["+DATA"] == (2, 81920 + 512, 1)
    assert got["+DATA/SALES"] == (1, 81920, 1)
    assert got["+FRA/HR"] == (1, 51200, 0)


def test_reachable_cycle_raises_and_is_reported(spark, tables):
    aliases, groups, _ = tables
    # A directory below DATAFILE that points back at SALES's index closes a loop.
    looped = aliases.unionByName(spark.createDataFrame(
        [(1, "loop", G1 + 2, G1 + 1, "Y", "N", DIR, DIR)], DG_ALIASES))
    with pytest.raises(inv.AliasCycleError):
        inv.resolve_paths(looped, groups).collect()
    cycles = {r.name: r.cycle_length for r in inv.alias_cycles(looped).collect()}
    assert cycles == {"loop": 2, "DATAFILE": 2}
    assert inv.alias_cycles(aliases).count() == 0
