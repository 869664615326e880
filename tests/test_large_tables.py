"""Jobs that must not cost more per row the larger the tables are, checked from their plans and from what they write."""

from __future__ import annotations

import glob
import re

import pytest
from pyspark.sql import functions as F

from rowsmith.operators import profiles
from rowsmith.plans import generate
from rowsmith.streaming import merges

import sheets
from comparing import plan_text


@pytest.fixture(scope="module")
def shuffling(spark):
    """The session as with tables that are too large for Spark to broadcast by itself."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {n: spark.conf.get(n, None) for n in names}
    for n in names:
        spark.conf.set(n, -1)
    yield spark
    for n, value in before.items():
        spark.conf.unset(n) if value is None else spark.conf.set(n, value)


@pytest.fixture(scope="module")
def small_database(shuffling, tmp_path_factory):
    """(inputs, descriptors, rows, the frames that made the rows, folder) of a small sheet."""
    folder, frames, level = str(tmp_path_factory.mktemp("database")), [], generate.generate_level
    settings = sheets.run_settings(shuffling, (1, "finished", 30, "10", "UTF-8", "Yes"), (2, "finished", 30, "10", "UTF-16", "Yes"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(generate, "generate_level", lambda *args: frames.append(level(*args)) or frames[-1])
        inputs = generate.load_inputs(sheets.spec_columns(shuffling), sheets.lov_lines(shuffling), settings)
        desc, rows = generate.generate_all(shuffling, inputs, folder)
    return inputs, desc, rows, frames, folder


def shuffled_columns(df) -> list[str]:
    """The columns of each shuffle in the plan of ``df``."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_text(df))


def test_column_specs_are_not_shuffled_with_the_rows(small_database):
    found = [c for frame in small_database[3] for c in shuffled_columns(frame)]
    assert any("_idx1#" in c for c in found) and not any(re.search(r"\bcolumns#", c) for c in found)


def test_sizes_need_only_what_children_refer_to(shuffling, small_database, tmp_path):
    inputs, desc, *_ = small_database
    same, rows = generate.generate_all(shuffling, inputs, str(tmp_path), referred_only=True)
    sizes = [sorted(map(tuple, d.select("run_id", "table_name", "row_count").collect())) for d in (desc, same)]
    assert sizes[0] == sizes[1] and len(sizes[0]) == 10
    held = rows.groupBy("table_name").agg(F.max(F.size("values"))).collect()
    assert sorted(map(tuple, held)) == [("Dept", 1), ("Site", 1)]


def test_profile_holds_one_column_at_a_time(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, "a", None), (None, "\U0001f600b", None)], "n int, `a.b` string, none string")
    profile = profiles.column_profile(rows, "t")
    assert "Expand" not in plan_text(profile)
    assert [tuple(r) for r in profile.collect()] == [
        ("t", "n", 2, True, None, None), ("t", "a.b", 2, False, 1, 2), ("t", "none", 0, True, None, None)]


def test_batches_write_their_own_counts_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merges, "BYTES_PER_BATCH", 1)
    for i in range(3):
        spark.createDataFrame([(1, 10 * i + k) for k in range(3)] + [(1, 0), (None, 5)], "dept_id int, emp_id bigint").coalesce(1) \
            .write.mode("append").parquet(f"{tmp_path}/in")
    stream = merges.file_stream(spark, f"{tmp_path}/in", "dept_id int, emp_id bigint")
    merges.keep_summaries(stream, merges.summarise_headcount, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    batches = glob.glob(f"{tmp_path}/out/batch_id=*")
    assert len(batches) == 3 and all(spark.read.parquet(b).count() <= 5 for b in batches)
    assert sorted(map(tuple, merges.read_headcount(spark, f"{tmp_path}/out").collect()), key=str) == [(1, 12, 9), (None, 3, 1)]


def test_late_submissions_replace_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merges, "BYTES_PER_BATCH", 1)
    schema = "run_id bigint, attempt int, status string, submitted_at timestamp_ntz"
    for attempt, status in ((2, "finished"), (1, "failed")):
        spark.createDataFrame([(7, attempt, status, None)], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    stream = merges.file_stream(spark, f"{tmp_path}/in", schema)
    merges.keep_summaries(stream, merges.summarise_submissions, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert [tuple(r) for r in merges.read_run_status(spark, f"{tmp_path}/out").collect()] == [(7, 2, "finished", None, 2)]


def test_small_files_are_checked_in_one_batch(spark, tmp_path):
    for i in range(3):
        spark.createDataFrame([(i,)], "dept_id int").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "dept_id int")
    stream = merges.file_stream(spark, f"{tmp_path}/in", "dept_id int")
    merges.route_by_reference(stream, "dept_id", parent, "dept_id", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert len(glob.glob(f"{tmp_path}/out/batch_id=*")) == 1
    found = spark.read.parquet(f"{tmp_path}/out").select("dept_id", "verdict").collect()
    assert sorted(map(tuple, found)) == [(0, "orphan"), (1, "valid"), (2, "orphan")]
