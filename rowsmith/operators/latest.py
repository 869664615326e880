"""Latest-row merges: one current row per key, later loads replacing earlier ones.

The current row of a key is the greatest by (time, then the other columns in
table order, null lowest), taken with ``max`` over a struct.  That aggregate
combines map-side, so a key holding a large share of the rows costs no more
than any other key, and repeats of a row count once by construction.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference SQL (DuckDB) for the current row per employee key.
EMPLOYEES_LATEST_SQL = """
SELECT emp_id, key_id, gender, join_date, dept_id, manager_emp_id, salary, email, status, notes, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY emp_id, key_id
    ORDER BY loaded_at DESC NULLS LAST, gender DESC NULLS LAST, join_date DESC NULLS LAST, dept_id DESC NULLS LAST,
             manager_emp_id DESC NULLS LAST, salary DESC NULLS LAST, email DESC NULLS LAST, status DESC NULLS LAST,
             notes DESC NULLS LAST) AS rn
  FROM employees)
WHERE rn = 1
"""

# Reference SQL (DuckDB) for the current row per department.
DEPARTMENTS_LATEST_SQL = """
SELECT dept_id, dept_name, cost_center, opened_on, budget, updated_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY dept_id
    ORDER BY updated_at DESC NULLS LAST, dept_name DESC NULLS LAST, cost_center DESC NULLS LAST,
             opened_on DESC NULLS LAST, budget DESC NULLS LAST) AS rn
  FROM departments)
WHERE rn = 1
"""


def latest_rows(df: DataFrame, key: Sequence[str], time_col: str) -> DataFrame:
    """One row per ``key``: the greatest by ``time_col``, ties broken by the other columns."""
    others = [c for c in df.columns if c not in key and c != time_col]
    best = F.max(F.struct(F.col(time_col), *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}") for c in [time_col] + others]) \
        .select(*df.columns)


def upsert_latest(target: DataFrame, arriving: DataFrame, key: Sequence[str], time_col: str) -> DataFrame:
    """Merge arriving rows into a current-row table: a key keeps its greatest row."""
    return latest_rows(target.unionByName(arriving), key, time_col)


def employees_latest(employees: DataFrame) -> DataFrame:
    """Current row per (emp_id, key_id) of the employee loads, by ``loaded_at``."""
    return latest_rows(employees, ["emp_id", "key_id"], "loaded_at")


def departments_latest(departments: DataFrame) -> DataFrame:
    """Current row per dept_id of the parent table, by ``updated_at``."""
    return latest_rows(departments, ["dept_id"], "updated_at")


def any_row_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One whole row per key tuple, whichever row it is (the row stays whole)."""
    others = [c for c in df.columns if c not in key]
    pick = F.any_value(F.struct(*[F.col(c) for c in others])).alias("_row")
    return df.groupBy(*key).agg(pick).select(*key, *[F.col(f"_row.{c}") for c in others]).select(*df.columns)
