"""Profiles and checks of existing tables, as input to writing a spec.

Every profile aggregates map-side first, so a column or key that holds most of
the rows does not concentrate work on one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


# Reference SQL (DuckDB): employee rows per missing department or manager id.
ORPHAN_SUMMARY_SQL = """
SELECT 'dept' AS kind, CAST(dept_id AS BIGINT) AS missing_id, count(*) AS rows
FROM employees
WHERE dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM departments WHERE dept_id IS NOT NULL)
GROUP BY dept_id
UNION ALL
SELECT 'manager' AS kind, manager_emp_id AS missing_id, count(*) AS rows
FROM employees
WHERE manager_emp_id IS NOT NULL AND manager_emp_id NOT IN (SELECT emp_id FROM employees)
GROUP BY manager_emp_id
"""

# Reference SQL (DuckDB): employee keys held by several rows and their distinct versions.
PK_DUPLICATE_REPORT_SQL = """
SELECT emp_id, key_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT emp_id, key_id, gender, join_date, dept_id, manager_emp_id, salary, email, status, notes, loaded_at,
             count(*) AS copies
      FROM employees GROUP BY ALL)
GROUP BY emp_id, key_id
HAVING sum(copies) >= 2
"""

# Reference SQL (DuckDB): employee rows and distinct employees per department, top ten.
DEPT_HEADCOUNT_TOPK_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY emp_id, key_id
      ORDER BY loaded_at DESC NULLS LAST, gender DESC NULLS LAST, join_date DESC NULLS LAST, dept_id DESC NULLS LAST,
               manager_emp_id DESC NULLS LAST, salary DESC NULLS LAST, email DESC NULLS LAST,
               status DESC NULLS LAST, notes DESC NULLS LAST) AS rn
    FROM employees) WHERE rn = 1),
counts AS (
  SELECT dept_id, count(DISTINCT emp_id) AS employees FROM latest WHERE dept_id IS NOT NULL GROUP BY dept_id)
SELECT CAST(row_number() OVER (ORDER BY employees DESC, dept_id) AS INTEGER) AS rank, dept_id, employees
FROM counts
ORDER BY employees DESC, dept_id
LIMIT 10
"""

# Characters that make a string blank when it holds nothing else.
BLANK_PATTERN = r"^[ \t\r\n]*$"
# log2 of the number of buckets of the distinct-count sketch.
HLL_LG_CONFIG_K = 16
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _unpivot(one_row: DataFrame, table_name: str, columns: list[str], fields: list[str]) -> DataFrame:
    """Turn a one-row frame with ``<column>__<field>`` cells into one row per column."""
    structs = [F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{f}").alias(f) for f in fields])
               for c in columns]
    return one_row.select(F.explode(F.array(*structs)).alias("p")).select(
        F.lit(table_name).alias("table_name"), "p.*")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, rows, nulls, blanks) for every column of ``df``."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        aggs.append(F.sum(F.when(c.isNull(), 1).otherwise(0)).cast("bigint").alias(f"{field.name}__nulls"))
        if isinstance(field.dataType, StringType):
            blank = F.sum(F.when(c.isNotNull() & c.rlike(BLANK_PATTERN), 1).otherwise(0)).cast("bigint")
        else:
            blank = F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"{field.name}__blanks"))
    one = df.agg(*aggs)
    for field in df.schema.fields:
        one = one.withColumn(f"{field.name}__rows", F.col("_rows"))
    return _unpivot(one, table_name, df.columns, ["rows", "nulls", "blanks"])


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, distinct, unique, min_length, max_length) for every column.

    ``distinct`` counts exact distinct non-null values; ``unique`` is true when
    no non-null value occurs twice; lengths are in code points, strings only.
    """
    columns = []
    for field in df.schema.fields:
        # Grouped column by column: one aggregate over all of them would hold a row for each value of each column.
        values = df.select(F.col(f"`{field.name}`").alias("value")).where("value is not null").groupBy("value").agg(F.count("*").alias("n"))
        length = (F.char_length("value") if isinstance(field.dataType, StringType) else F.lit(None)).cast("int")
        columns.append(values.agg(F.count("*").alias("distinct"), (F.coalesce(F.max("n"), F.lit(1)) == 1).alias("unique"),
                                  F.min(length).alias("min_length"), F.max(length).alias("max_length"))
                       .select(F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"), "*"))
    return reduce(DataFrame.unionAll, columns)


def approx_distinct_profile(df: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """(column_name, estimate): sketched distinct counts of non-null values, one pass.

    Values are compared by their text with a one-letter prefix, since the
    sketch skips empty strings; with 2^16 buckets the relative standard
    error is about 0.4%.
    """
    aggs = []
    for c in df.columns:
        text = F.concat(F.lit("v"), F.col(f"`{c}`").cast("string"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(text, lg_config_k)).cast("double").alias(f"{c}__estimate"))
    return _unpivot(df.agg(*aggs), "", df.columns, ["estimate"]).drop("table_name")


def salary_quantiles(employees: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(dept_id, n, p50, p90) of non-null salaries per department, null department its own group."""
    q = F.percentile_approx(F.col("salary"), [0.5, 0.9], accuracy)
    out = employees.groupBy("dept_id").agg(F.count("salary").alias("n"), q.alias("_q"))
    return out.filter(F.col("n") > 0).select(
        "dept_id", F.col("n").cast("bigint"), F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def headcount_topk(current: DataFrame, k: int = 10) -> DataFrame:
    """(rank, dept_id, employees): the k departments with most distinct employees, ties to the smaller id."""
    per_dept = (current.filter(F.col("dept_id").isNotNull()).select("dept_id", "emp_id").distinct()
                .groupBy("dept_id").agg(F.count(F.lit(1)).cast("bigint").alias("employees")))
    top = per_dept.orderBy(F.col("employees").desc(), F.col("dept_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("employees").desc(), F.col("dept_id")))
    return top.select(rank.cast("int").alias("rank"), "dept_id", "employees")


def date_format_verdicts(df: DataFrame, column: str, fmt: str = "dd/MM/yyyy",
                         shape: str = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$") -> DataFrame:
    """(verdict, rows): 'null', 'blank', 'ok' (exact shape and a real date) or 'bad'."""
    c = F.col(column)
    parsed = F.call_function("try_to_date", c, F.lit(fmt))
    verdict = (F.when(c.isNull(), "null")
               .when(c.rlike(r"^\s*$"), "blank")
               .when(c.rlike(shape) & parsed.isNotNull(), "ok")
               .otherwise("bad"))
    return df.groupBy(verdict.alias("verdict")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def list_check(df: DataFrame, column: str, tokens: DataFrame) -> DataFrame:
    """(value, rows, in_list) for every distinct value of ``column``; in_list null for null."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    listed = tokens.select(F.col("token").alias("value")).distinct().withColumn("_in", F.lit(True))
    j = counts.join(listed, "value", "left")
    return j.select(F.col("value").alias(column), "rows",
                    F.when(F.col("value").isNull(), F.lit(None).cast("boolean"))
                    .otherwise(F.coalesce(F.col("_in"), F.lit(False))).alias("in_list"))


def duplicate_key_report(df: DataFrame, key: list[str]) -> DataFrame:
    """(key..., rows, versions) for every key held by two or more rows.

    Two aggregation levels, both combined map-side: identical rows first,
    then keys.  versions counts distinct whole rows, nulls equal.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*key).agg(F.sum("_copies").cast("bigint").alias("rows"),
                                        F.count(F.lit(1)).cast("bigint").alias("versions"))
    return per_key.filter(F.col("rows") >= 2)


def orphan_counts(child: DataFrame, child_col: str, parent_keys: DataFrame, kind: str) -> DataFrame:
    """(kind, missing_id, rows): non-null child references that match no parent key.

    The child side is counted per value first, so a hot value is one row in
    the anti join.
    """
    counts = child.filter(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("_ref")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias("_ref")).distinct()
    return counts.join(keys, "_ref", "left_anti").select(
        F.lit(kind).alias("kind"), F.col("_ref").cast("bigint").alias("missing_id"), "rows")

