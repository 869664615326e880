"""Key picking, range expansion and parent chains beyond small sizes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowsmith import jobs
from rowsmith.functions.draw import draw, uniform_int
from rowsmith.operators.graph import longest_path_levels, reachable
from rowsmith.operators.indexing import expand_ranges
from rowsmith.plans import generate
from rowsmith.sources.tables import read_table


def test_wide_ranges_are_reached_to_their_end(spark):
    size = 2 ** 62
    found = spark.range(2000).select(uniform_int(draw(F.lit(1), F.col("id")), size).alias("v")).agg(F.max("v"), F.min("v")).first()
    assert found[0] > 0.99 * size and 0 <= found[1] < 0.01 * size


@pytest.mark.parametrize("counts", [[8_000_000], [300] * 2000])
def test_expansion_fills_the_tasks_evenly(spark, counts):
    df = spark.createDataFrame([(n,) for n in counts], "n bigint")
    tasks = [r["count"] for r in expand_ranges(df, F.lit(0), "n", "pos").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == sum(counts) and len(tasks) == 8 and max(tasks) < 2 * min(tasks)


def test_long_chains_of_parents(spark):
    edges = spark.createDataFrame([(1, i, i + 1) for i in range(12)], "g int, a int, b int")
    nodes = edges.select("g", "a").union(edges.select("g", "b")).distinct()
    assert {r.a: r.level for r in longest_path_levels(nodes, edges, "g", "a", "b").collect()} == {i: 12 - i for i in range(13)}
    ring = spark.createDataFrame([(1, i, (i + 1) % 6) for i in range(6)], "g int, a int, b int")
    assert reachable(ring, "g", "a", "b").count() == 36


def test_samples_do_not_depend_on_files(spark, small, tmp_path):
    read_table(spark, small, "employees").repartition(3).write.parquet(str(tmp_path / "employees.parquet"))
    one, other = (sorted(map(repr, jobs.sample_rows_job(spark, f).collect())) for f in (small, str(tmp_path)))
    assert one == other and len(one) == read_table(spark, small, "employees").count() // 10


def test_references_of_tables_with_several_parents_exist(spark, medium, tmp_path):
    tables = [read_table(spark, medium, name) for name in ("spec_columns", "lov_lines", "run_settings")]
    inputs = generate.load_inputs(*tables)
    relations = generate.numbered_relationships(inputs.spec)
    several = relations.groupBy("sheet_id", "table_name").agg(F.count_distinct("parent_table").alias("n")).where("n > 1")
    run = inputs.runs.join(several, "sheet_id", "left_semi").orderBy("run_id").limit(1)
    sheet = run.select("sheet_id").first().sheet_id
    chosen = generate.Inputs(inputs.spec.where(F.col("sheet_id") == sheet), inputs.tokens.where(F.col("sheet_id") == sheet), run)
    desc, generated = generate.generate_all(spark, chosen, str(tmp_path))
    names = {r.table_name: [c.column_name for c in r.columns] for r in desc.collect()}
    rows = {name: [] for name in names}
    for r in generated.collect():
        rows[r.table_name].append(dict(zip(names[r.table_name], r["values"])))
    checked = 0
    for r in relations.where(F.col("sheet_id") == sheet).collect():
        parents = {tuple(row[c] for c in r.parent_columns) for row in rows[r.parent_table]}
        children = [tuple(row[c] for c in r.child_columns) for row in rows[r.table_name]]
        assert all(child in parents for child in children), (r.table_name, r.parent_table)
        checked += len(children)
    assert checked > 0
