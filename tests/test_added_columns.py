"""Columns appended to a frame by a made-up sheet: each value obeys the rule that comes first."""

from __future__ import annotations

import datetime

import pytest

from rowsmith import jobs
from rowsmith.plans.columns import add_columns
from rowsmith.sources.lists import lov_load
from rowsmith.sources.spec import SHEET_FIELDS, spec_load

import sheets

RANGED = {"is_should_be_in_range": "Y"}
LISTED = {"is_from_lov": "Yes", "lov_file_name": "colours"}
LINES = [
    ("id", {"data_type": "int", "is_primary_key": "Yes"}),
    ("colour", {"data_type": "string", **LISTED, "default_value": "none"}),
    ("no list", {"data_type": "int", "is_from_lov": "Yes", "lov_file_name": "absent"}),
    ("amount", {"data_type": "int", **RANGED, "range_start_value": "-2", "range_end_value": "3", "default_value": "9"}),
    ("price", {"data_type": "double", **RANGED, "range_start_value": "0.5", "range_end_value": "0.75"}),
    ("day", {"data_type": "date", **RANGED, "range_start_value": "2024-02-28", "range_end_value": "2024-03-02"}),
    ("at", {"data_type": "timestamp", **RANGED, "range_start_value": "2021-03-14 01:30:00", "range_end_value": "2021-03-14 03:30:00"}),
    ("fixed.day", {"data_type": "date", "default_value": "2020-02-29"}),
    ("grade", {"data_type": "int", "default_value": " 3 "}),
    ("note", {"data_type": "string", "length": "5"}),
    ("free", {"data_type": "boolean"}),
]


@pytest.fixture(scope="module")
def spec(spark):
    rows = [(i, 1, *({"serial_no": str(i), "file_name": "T", "column_name": name, **fields}.get(f) for f in SHEET_FIELDS))
            for i, (name, fields) in enumerate(LINES, 1)]
    return spec_load(spark.createDataFrame(
        rows, "spec_row_id bigint, sheet_id bigint, " + ", ".join(f"{f} string" for f in SHEET_FIELDS)))


def test_values_obey_the_first_rule(spark, spec):
    frame = spark.range(600).withColumnRenamed("id", "row")
    tokens = lov_load(sheets.lov_lines(spark))
    made = add_columns(frame, "row", spec, tokens, 7, "2024-01-01 00:00:00")
    assert made.columns == ["row"] + [name for name, _ in LINES[1:]]
    rows = made.collect()
    assert sorted(r.row for r in rows) == list(range(600))
    seen = {name: {r[name] for r in rows} for name in made.columns}
    assert {x.strip() for x in seen["colour"]} == {"red", "green", "blue"}
    assert seen["no list"] == {None} and seen["amount"] == set(range(-2, 4)) and seen["grade"] == {3}
    assert all(0.5 <= x <= 0.75 and round(x, 3) == x for x in seen["price"])
    assert seen["day"] == {datetime.date(2024, 2, 28), datetime.date(2024, 2, 29), datetime.date(2024, 3, 1)}
    assert all(datetime.datetime(2021, 3, 14, 1, 30) <= x < datetime.datetime(2021, 3, 14, 3, 30) for x in seen["at"])
    assert seen["fixed.day"] == {datetime.date(2020, 2, 29)} and seen["free"] == {True, False}
    assert all(r.note == f"note{r.row}"[:5] for r in rows)
    again = add_columns(frame.repartition(5), "row", spec, tokens, 7, "2024-01-01 00:00:00")
    assert {r.row: r for r in again.collect()} == {r.row: r for r in rows}


def test_names_must_not_repeat(spark, spec):
    with pytest.raises(ValueError, match="grade"):
        add_columns(spark.range(1).selectExpr("id AS row", "1 AS Grade"), "row", spec, lov_load(sheets.lov_lines(spark)), 7, "2024-01-01")


def test_every_employee_gets_a_row(spark, small):
    made = jobs.add_columns_job(spark, small)
    ids = spark.read.parquet(f"{small}/employees.parquet").select("emp_id").distinct()
    assert len(made.columns) > 1 and made.count() == ids.count()
