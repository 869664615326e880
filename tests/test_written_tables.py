"""Tables written from a small sheet: children of existing parents, resumed runs, and checks of the files."""

from __future__ import annotations

import csv
import glob
import os

from rowsmith.plans import catalog
from rowsmith.sources.spec import spec_load

import sheets


def written(folder, run, table):
    """Header and sorted records of a table's files."""
    parts = sorted(glob.glob(f"{folder}/files/run_id={run}/table_name={table}/part-*"))
    rows = [list(csv.reader(open(p, encoding="utf-8"), delimiter="|", escapechar="\\")) for p in parts]
    return rows[0][0], sorted(r for part in rows for r in part[1:])


def test_relationships_of_the_sheet(spark):
    found = catalog.fk_relationships(spec_load(sheets.spec_columns(spark))).select("table_name", "parent_table", "child_columns").collect()
    assert sorted(map(tuple, found)) == [("Badge", "Site", ["site_id"]), ("Dept", "Site", ["site_id"]), ("Emp", "Dept", ["dept"])]
