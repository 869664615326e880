"""Operators checked against brute force on small rows built here, odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowsmith.functions.draw import draw
from rowsmith.operators.indexing import dense_index, expand_ranges, group_dense_index
from rowsmith.operators.latest import latest_rows
from rowsmith.operators.violations import mark_quota
from rowsmith.sources.lists import lov_load


def test_draw_does_not_depend_on_partitioning(spark):
    one = spark.range(0, 5000, 1, 1).select("id", draw(7, F.col("id"), "t", "c").alias("h"))
    many = spark.range(0, 5000, 1, 13).select("id", draw(7, F.col("id"), "t", "c").alias("h"))
    assert sorted(one.collect()) == sorted(many.collect())
    other = spark.range(0, 5000, 1, 3).select("id", draw(8, F.col("id"), "t", "c").alias("h"))
    assert sorted(one.collect()) != sorted(other.collect())


def test_dense_index_matches_sorting(spark):
    rows = [(k % 7, None if k % 5 == 0 else f"s{k % 11}", k) for k in range(300)] + [(3, "s1", 3)] * 4
    df = spark.createDataFrame(rows, "a int, b string, c int")
    out = dense_index(df, ["a", "b", "c"], "rid", buckets=5).collect()
    assert sorted(r["rid"] for r in out) == list(range(len(rows)))
    by_rid = sorted(out, key=lambda r: r["rid"])
    keys = [(r["a"], (r["b"] is not None, r["b"] or ""), r["c"]) for r in by_rid]
    assert keys == sorted(keys)


def test_group_dense_index_restarts_per_group(spark):
    rows = [("g1" if k % 3 else None, k) for k in range(100)]
    df = spark.createDataFrame(rows, "g string, v int")
    out = group_dense_index(df, ["g"], ["v"], "n", buckets=4).collect()
    for g in ("g1", None):
        got = sorted((r["v"], r["n"]) for r in out if r["g"] == g)
        assert [n for _, n in got] == list(range(len(got)))


def test_expand_ranges_cuts_large_counts(spark):
    df = spark.createDataFrame([(1, 10, 2_500), (2, 0, 3), (3, 5, 0)], "k int, s bigint, n bigint")
    out = expand_ranges(df, "s", "n", "pos", chunk=1000).groupBy("k").agg(
        F.count("*").alias("c"), F.min("pos").alias("lo"), F.max("pos").alias("hi"), F.countDistinct("pos").alias("d"))
    got = {r["k"]: (r["c"], r["lo"], r["hi"], r["d"]) for r in out.collect()}
    assert got == {1: (2500, 10, 2509, 2500), 2: (3, 0, 2, 3)}


def test_latest_rows_breaks_ties_by_other_columns(spark):
    rows = [(1, 5, "a"), (1, 5, "b"), (1, 4, "z"), (2, None, "q"), (2, 1, None), (2, 1, None)]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    got = {r["k"]: (r["t"], r["v"]) for r in latest_rows(df, ["k"], "t").collect()}
    assert got == {1: (5, "b"), 2: (1, None)}


def test_quota_is_last_share_of_rows(spark):
    rows = [(k, f"x{k % 3}") for k in range(37)] + [(4, "x1")] * 3
    df = spark.createDataFrame(rows, "a int, b string")
    marked, start = mark_quota(df, ["a", "b"], 10)
    got = marked.collect()
    assert start == 40 - 4
    assert sorted(r["rid"] for r in got) == list(range(40))
    assert sorted(r["rid"] for r in got if r["bad"]) == [36, 37, 38, 39]
    assert [r["a"] for r in sorted(got, key=lambda r: r["rid"])] == sorted(r[0] for r in rows)


def test_lov_load_keeps_spaces_and_repeats(spark):
    # Made-up list lines for the test: spaces, repeats, empty tokens and an empty line.
    rows = [(0, 1, "g", 0, " M,F,,M"), (1, 1, "g", 1, ""), (2, 1, "g", 2, "X ,"), (3, 2, "h", 0, ",,")]
    lines = spark.createDataFrame(rows, "lov_line_id bigint, sheet_id bigint, list_name string, line_no int, line string")
    got = sorted((r["sheet_id"], r["list_name"], r["ordinal"], r["token"]) for r in lov_load(lines).collect())
    assert got == [(1, "g", 0, " M"), (1, "g", 1, "F"), (1, "g", 2, "M"), (1, "g", 3, "X ")]


def _walk(parents, start):
    seen, node, steps = {start}, start, 0
    while True:
        nxt = parents[node]
        if nxt is None:
            return "ok", steps
        if nxt not in parents:
            return "dangling", None
        if nxt in seen:
            return "cycle", None
        seen.add(nxt)
        node, steps = nxt, steps + 1


def test_chain_status_matches_walking(spark):
    from rowsmith.operators.hierarchy import chain_status
    parents = {1: None, 2: 1, 3: 2, 4: 3, 5: 99, 6: 5, 7: 8, 8: 9, 9: 7, 10: 7, 11: 11, 12: 4}
    df = spark.createDataFrame(list(parents.items()), "emp_id bigint, manager_id bigint")
    got = {r["emp_id"]: (r["status"], r["depth"]) for r in chain_status(df).collect()}
    assert got == {k: _walk(parents, k) for k in parents}
