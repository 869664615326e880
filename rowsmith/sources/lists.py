"""List-of-values files: ordered tokens for list columns and list keys.

A list file is one ``(sheet_id, list_name)``; its lines are read in order and
split on commas.  Tokens keep their spaces, case and repeats; only tokens of
zero length are dropped.  Ordinals run over the whole file in reading order,
computed with a global dense index so that one huge file is still numbered by
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.indexing import group_dense_index

LIST_TOKEN_COLUMNS = ["sheet_id", "list_name", "ordinal", "token"]


def lov_load(lov_lines: DataFrame) -> DataFrame:
    """(sheet_id, list_name, ordinal, token): every kept token of every list file."""
    lines = lov_lines.select(
        "sheet_id", "list_name", "line_no", "lov_line_id",
        F.filter(F.split(F.col("line"), ",", -1), lambda t: F.length(t) > 0).alias("tokens"),
    ).withColumn("n", F.size("tokens").cast("bigint"))
    lines = lines.filter(F.col("n") > 0)
    numbered = group_dense_index(lines, ["sheet_id", "list_name"], ["line_no", "lov_line_id"], "line_start", weight="n")
    return numbered.select(
        "sheet_id", "list_name", F.posexplode("tokens").alias("pos", "token"), "line_start",
    ).select("sheet_id", "list_name", (F.col("line_start") + F.col("pos")).cast("int").alias("ordinal"), "token")


def list_sizes(tokens: DataFrame) -> DataFrame:
    """(sheet_id, list_name, n_tokens, n_distinct) for every list with a token."""
    return tokens.groupBy("sheet_id", "list_name").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.countDistinct("token").alias("n_distinct"))


def first_sheet_list(tokens: DataFrame, list_name: str) -> DataFrame:
    """Tokens of ``list_name`` in the smallest sheet that has at least one of its tokens."""
    named = tokens.filter(F.col("list_name") == list_name)
    first = named.agg(F.min("sheet_id").alias("sheet_id"))
    return named.join(first, "sheet_id").select("ordinal", "token")


def distinct_list(tokens: DataFrame) -> DataFrame:
    """Distinct tokens of each list, numbered by their first occurrence.

    (sheet_id, list_name, ordinal, token) where ordinal is the 0-based rank
    of the token's first place among the distinct tokens of its list.
    """
    first = tokens.groupBy("sheet_id", "list_name", "token").agg(F.min("ordinal").alias("first"))
    return group_dense_index(first, ["sheet_id", "list_name"], ["first"], "ordinal") \
        .select("sheet_id", "list_name", F.col("ordinal").cast("int"), "token")


def missing_lists(spec: DataFrame, lov_lines: DataFrame, tokens: DataFrame) -> DataFrame:
    """List columns whose list is unnamed, absent or yields no token.

    ``spec`` is spec_load output.  reason is 'no_name', 'absent' (no line of
    that exact name in the sheet) or 'empty' (every token dropped).
    """
    lov = spec.filter(F.col("is_lov"))
    files = lov_lines.select("sheet_id", F.col("list_name").alias("lov_name")).distinct().withColumn("_file", F.lit(True))
    with_tokens = tokens.select("sheet_id", F.col("list_name").alias("lov_name")).distinct().withColumn("_tok", F.lit(True))
    j = lov.join(files, ["sheet_id", "lov_name"], "left").join(with_tokens, ["sheet_id", "lov_name"], "left")
    reason = (F.when(F.col("lov_name").isNull(), "no_name")
              .when(F.col("_file").isNull(), "absent")
              .when(F.col("_tok").isNull(), "empty"))
    return j.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "spec_row_id", "sheet_id", "table_name", "column_name", "lov_name", "reason")
