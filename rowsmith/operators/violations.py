"""Invalid-row injection: a quota of rows that break one constraint each.

The quota is the last floor(R * pct / 100) row ids.  Each ``inject_*``
function rewrites one column on quota rows only and names the violation in a
label column (null on untouched rows), so the output doubles as ground truth
for data-quality checks.  Values that must lie outside a parent or a list are
built from one scalar (the largest key or token) read from the data.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.draw import draw, uniform_int
from rowsmith.operators.indexing import dense_index, expand_ranges

LABEL = "label"
# Pattern used to render a date so that the declared pattern cannot read it.
OTHER_DATE_FORMAT = "yyyy-MM-dd"


def quota_start(rows: int, pct: int) -> int:
    """First row id of the quota: R - floor(R * pct / 100)."""
    return rows - (rows * pct) // 100


def number_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``rid``: rows numbered from 0 in ``order``; identical rows are interchangeable.

    Identical rows are first collapsed with a count (combined map-side), the
    distinct rows are numbered with a weighted dense index and the copies are
    expanded again, so a row repeated very often is expanded by many tasks.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    first = dense_index(copies, order, "_first", weight="_copies")
    return expand_ranges(first, "_first", "_copies", "rid")


def mark_quota(df: DataFrame, order: Sequence[Column | str], pct: int) -> tuple[DataFrame, int]:
    """Number rows and flag the quota (``bad``); returns the frame and the quota start."""
    numbered = number_rows(df, order)
    start = quota_start(df.count(), pct)
    return numbered.withColumn("bad", F.col("rid") >= start), start


def _label(name: str) -> Column:
    return F.when(F.col("bad"), F.lit(name)).otherwise(F.lit(None).cast("string")).alias(LABEL)


def inject_nulls(df: DataFrame, column: str) -> DataFrame:
    """Quota rows get null in ``column``."""
    return df.select("rid", F.when(F.col("bad"), F.lit(None)).otherwise(F.col(column)).alias(column), _label("null"))


def inject_null_patterns(df: DataFrame, columns: Sequence[str], start: int) -> DataFrame:
    """Quota rows walk through every non-empty set of nulls over ``columns``.

    With offset = rid - start, mask = offset mod (2^C - 1) + 1 and column j is
    null when bit C - 1 - j of the mask is set (the first column leftmost).
    """
    c = len(columns)
    mask = F.pmod(F.col("rid") - F.lit(start), F.lit((1 << c) - 1)) + 1
    outs = []
    for j, name in enumerate(columns):
        hit = F.col("bad") & (F.shiftright(mask, c - 1 - j).bitwiseAND(F.lit(1)) == 1)
        outs.append(F.when(hit, F.lit(None)).otherwise(F.col(name)).alias(name))
    return df.select("rid", *outs, _label("null_pattern"))


def inject_type_violations(df: DataFrame, column: str) -> DataFrame:
    """The column becomes text; quota rows hold the column's own name."""
    return df.select("rid", F.when(F.col("bad"), F.lit(column)).otherwise(F.col(column).cast("string")).alias(column),
                     _label("type"))


def inject_duplicates(df: DataFrame, column: str, start: int, seed: int) -> DataFrame:
    """Quota rows copy ``column`` from a random row outside the quota (rid < start)."""
    if start < 1:
        raise ValueError("duplicates need at least one row outside the quota")
    donors = df.filter(F.col("rid") < start).select(F.col("rid").alias("_donor"), F.col(column).alias("_dv"))
    picked = df.where("bad").withColumn("_donor", uniform_int(draw(seed, F.col("rid"), column, "violation"), start))
    copies = picked.join(donors, "_donor").select("rid", F.col("_dv").alias(column), _label("dup"))
    return df.where(~F.col("bad")).select("rid", column, _label("dup")).unionByName(copies)


def inject_format_violations(df: DataFrame, column: str, fmt: str, other: str = OTHER_DATE_FORMAT) -> DataFrame:
    """Quota rows get text that ``fmt`` cannot parse: the same date in ``other`` when it parsed."""
    parsed = F.call_function("try_to_date", F.col(column), F.lit(fmt))
    rendered = F.date_format(parsed, other)
    marker = F.concat(F.lit("not a date: "), F.lit(column))
    # Text that already fails to parse is kept unless it is null.
    bad_text = F.when(parsed.isNotNull(), rendered).when(F.col(column).isNotNull(), F.col(column)).otherwise(marker)
    return df.select("rid", F.when(F.col("bad"), bad_text).otherwise(F.col(column)).alias(column), _label("format"))


def inject_fk_violations(df: DataFrame, column: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Quota rows get a key one above the parent's largest key, so no parent row has it."""
    top = parent.agg(F.max(parent_col)).first()[0]
    missing = 1 if top is None else int(top) + 1
    dtype = df.schema[column].dataType
    return df.select("rid", F.when(F.col("bad"), F.lit(missing).cast(dtype)).otherwise(F.col(column)).alias(column),
                     _label("fk"))


def inject_lov_violations(df: DataFrame, column: str, tokens: DataFrame) -> DataFrame:
    """Quota rows get the list's largest token with a suffix: greater than every token, so in none."""
    top = tokens.agg(F.max("token")).first()[0]
    outside = "~" if top is None else top + "~"
    return df.select("rid", F.when(F.col("bad"), F.lit(outside)).otherwise(F.col(column)).alias(column), _label("lov"))


def differ_from(value: Column, type_name: str) -> Column:
    """A value of the same type that differs from ``value``."""
    if type_name in ("int", "bigint", "float", "double"):
        return value + 1
    if type_name == "date":
        return F.date_add(value, 1)
    if type_name == "timestamp":
        return F.timestamp_add("SECOND", F.lit(1), value)
    if type_name == "boolean":
        return ~value
    return F.concat(value, F.lit("~"))


def inject_default_violations(df: DataFrame, column: str, default: str, type_name: str = "string") -> DataFrame:
    """Add ``column`` holding the default; quota rows get a different value of the same type."""
    d = F.lit(default).cast(type_name)
    return df.select("rid", F.when(F.col("bad"), differ_from(d, type_name)).otherwise(d).alias(column),
                     _label("default"))


def inject_range_violations(df: DataFrame, column: str, lo: int, hi: int, seed: int, step: int = 1) -> DataFrame:
    """Quota rows get one step below the start or above the end, chosen by a fair draw."""
    below = uniform_int(draw(seed, F.col("rid"), column, "violation"), 2) == 0
    value = F.when(below, F.lit(lo - step)).otherwise(F.lit(hi + step)).cast(df.schema[column].dataType)
    return df.select("rid", F.when(F.col("bad"), value).otherwise(F.col(column)).alias(column), _label("range"))
