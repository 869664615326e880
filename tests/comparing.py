"""Rows of Spark frames and of reference SQL in a form that compares."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import duckdb


def duck(folder: str, sql: str, tables: list[str]):
    """Run reference SQL in DuckDB over the Parquet tables of ``folder``; rows as sorted tuples."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return sorted(rows, key=repr)


def spark_rows(df):
    """Rows of a Spark frame as sorted tuples."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


def plan_text(df) -> str:
    """The physical plan of ``df`` with the columns that each step reads."""
    with redirect_stdout(io.StringIO()) as out:
        df.explain("formatted")
    return out.getvalue()
