"""Jobs over the input tables: streaming equals batch, round trips, and generation laws."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rowsmith import jobs
from rowsmith.plans import generate as G
from rowsmith.sources.tables import read_table

from comparing import spark_rows


def test_stream_latest_equals_batch(spark, small):
    assert spark_rows(jobs.stream_employees_latest_job(spark, small)) == spark_rows(jobs.employees_latest_job(spark, small))


def test_stream_fk_validate_equals_batch(spark, small):
    assert spark_rows(jobs.stream_fk_validate_job(spark, small)) == spark_rows(jobs.validate_employee_keys_job(spark, small))


def test_stream_run_status_matches_settings(spark, small):
    status = {r["run_id"]: (r["attempt"], r["status"]) for r in jobs.stream_run_status_job(spark, small).collect()}
    cfg = {r["run_id"]: r["last_status"] for r in jobs.config_load_job(spark, small).collect()}
    assert {k: v[1] for k, v in status.items()} == cfg


def test_csv_round_trip_is_exact(spark, data_root):
    folder = os.path.join(data_root, "odd")
    back = jobs.csv_sink_dialect_job(spark, folder)
    assert spark_rows(back) == spark_rows(read_table(spark, folder, "employees"))


def test_validation_never_multiplies_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = jobs.validate_employee_keys_job(spark, folder)
    assert out.count() == read_table(spark, folder, "employees").count()


def test_generated_tables_keep_keys_and_references(spark, small, tmp_path):
    inputs = G.load_inputs(read_table(spark, small, "spec_columns"), read_table(spark, small, "lov_lines"),
                           read_table(spark, small, "run_settings"))
    desc, rows = G.generate_all(spark, inputs, str(tmp_path / "gen"))
    counts = {(r["run_id"], r["table_name"]): r["n"] for r in rows.groupBy("run_id", "table_name")
              .agg(F.count("*").alias("n")).collect()}
    for d in desc.collect():
        assert counts.get((d["run_id"], d["table_name"]), 0) == d["row_count"]
        names = [c["column_name"] for c in d["columns"]]
        keys = [i for i, c in enumerate(d["columns"]) if c["own_key"] or (c["rule"] == "fk" and c["group_no"] is not None
                                                                         and d[f"g{c['group_no']}_in_key"])]
        mine = rows.filter((F.col("run_id") == d["run_id"]) & (F.col("table_name") == d["table_name"]))
        if keys:
            tuples = mine.select(F.array(*[F.col("values")[i] for i in keys]).alias("k"))
            assert tuples.distinct().count() == tuples.count(), names
    layouts, groups, _ = G.table_layouts(inputs)
    for g in groups.collect():
        child = rows.filter(F.col("table_name") == g["table_name"])
        parent = rows.filter(F.col("table_name") == g["parent_table"])
        lay = {r["table_name"]: [c["column_name"] for c in r["columns"]]
               for r in layouts.filter(F.col("sheet_id") == g["sheet_id"]).collect()}
        cpos = [lay[g["table_name"]].index(c) for c in g["child_columns"]]
        ppos = [lay[g["parent_table"]].index(c) for c in g["parent_columns"]]
        c_t = child.select("run_id", F.array(*[F.col("values")[i] for i in cpos]).alias("t"))
        p_t = parent.select("run_id", F.array(*[F.col("values")[i] for i in ppos]).alias("t"))
        assert c_t.join(p_t, ["run_id", "t"], "left_anti").count() == 0


def test_external_parents_child(spark, small):
    import datetime
    child = jobs.external_parents_job(spark, small).collect()
    assert len(child) == 400
    assert len({(r["empid"], r["keyid"]) for r in child}) == 400
    depts = {r["dept_id"] for r in read_table(spark, small, "departments").collect()}
    tokens = {r["token"] for r in jobs.gender_list(spark, small).collect()}
    assert all(r["deptid"] in depts and r["Gender"] in tokens for r in child)
    assert all(datetime.date(2019, 10, 10) <= r["joindate"] <= datetime.date(2019, 12, 11) for r in child)
    assert [f.name for f in jobs.external_parents_job(spark, small).schema] == ["deptid", "empid", "keyid", "Gender",
                                                                                 "joindate"]
