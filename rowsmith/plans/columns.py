"""Columns generated from the lines of a spec sheet and appended to a frame that exists already."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rowsmith.functions import parse as P
from rowsmith.functions import values as V
from rowsmith.functions.draw import draw
from rowsmith.session import sized_broadcast
from rowsmith.sources.spec import range_bounds


def typed(text: Column, type_name: str, fmt: str | None) -> Column:
    """``text`` as a value of the named type, null where it doesn't read as one."""
    if type_name == "date":
        return F.coalesce(P.parse_date(text, P.DEFAULT_DATE_FORMAT), P.parse_date(text, fmt or P.DEFAULT_DATE_FORMAT))
    if type_name == "timestamp":
        return F.coalesce(P.parse_timestamp(text, P.DEFAULT_TIMESTAMP_FORMAT),
                          P.parse_timestamp(text, fmt or P.DEFAULT_TIMESTAMP_FORMAT))
    if type_name in P.INTEGRAL_TYPES:
        return P.parse_integer(text, type_name)
    if type_name in P.FRACTIONAL_TYPES:
        return F.when(F.trim(text).rlike(P.DECIMAL_PATTERN), F.trim(text)).try_cast(type_name)
    return P.parse_boolean(text) if type_name == "boolean" else text


def _in_range(line: Row, h: Column) -> Column:
    if line.spark_type == "date":
        return V.gen_date_range(h, F.lit(line.lo_date), F.lit(line.hi_date))
    if line.spark_type == "timestamp":
        return V.gen_timestamp_range(h, *(F.lit(str(x)).cast("timestamp_ntz") for x in (line.lo_ts, line.hi_ts)))
    if line.spark_type in P.INTEGRAL_TYPES:
        return V.gen_int_range(h, int(line.lo_num), int(line.hi_num)).cast(line.spark_type)
    scale = V.DEFAULT_SCALE if line.scale is None else line.scale
    return V.gen_scaled_range(h, line.lo_num, line.hi_num, scale).cast(line.spark_type)


def _free(line: Row, h: Column, rid: Column, anchor: Column) -> Column:
    made = {"int": V.gen_int, "bigint": V.gen_int, "float": V.gen_float, "double": V.gen_double, "boolean": V.gen_boolean}
    if line.spark_type in made:
        return made[line.spark_type](h).cast(line.spark_type)
    if line.spark_type == "date":
        return V.gen_date_near(h, anchor)
    if line.spark_type == "timestamp":
        return V.gen_timestamp_near(h, anchor)
    return V.cut_length(V.gen_string(line.column_name, rid), F.lit(line.length))


def plain_lines(spec: DataFrame) -> DataFrame:
    """The lines whose values need neither a key space nor a parent."""
    return spec.where(~F.col("is_pk") & (F.col("rule") != "fk"))


def add_columns(frame: DataFrame, rid: str, spec: DataFrame, tokens: DataFrame, seed: int, anchor: str) -> DataFrame:
    """``frame`` with one typed column for each of the plain lines of one table in ``spec``, in the sheet's order.

    A line's first rule that applies decides: a value from its list, from its
    range, its default, or a free draw of its type.  Values depend on ``seed``,
    the table, the column and the bigint column ``rid`` only, so rows that
    repeat a ``rid`` get equal values.  A list without tokens gives nulls.  A
    name that ``frame`` has already, in any case, is an error.

    ``tokens`` (sheet_id, list_name, ordinal, token) stay a table: only the
    lines of the one sheet's table pass through the driver.
    """
    lines = range_bounds(plain_lines(spec)).orderBy("position").collect()
    if len({(x.sheet_id, x.table_name) for x in lines}) > 1:
        raise ValueError("the lines describe more than one table")
    names = [x.lower() for x in frame.columns] + [x.column_name.lower() for x in lines]
    repeated = sorted({x for x in names if names.count(x) > 1})
    if repeated:
        raise ValueError(f"column names would repeat: {', '.join(repeated)}")

    lists = {x.lov_name for x in lines if x.rule == "lov"}
    sizes = {}
    if lists:
        own = tokens.where((F.col("sheet_id") == lines[0].sheet_id) & F.col("list_name").isin(*lists))
        sizes = {r.list_name: r["count"] for r in own.groupBy("list_name").count().collect()}

    key, start = F.col(f"`{rid}`"), F.lit(anchor).cast("timestamp_ntz")
    drawn = {x.column_name: draw(seed, key, x.table_name, x.column_name, "value") for x in lines}
    made, picked = [], {}
    for n, line in enumerate(lines):
        h = drawn[line.column_name]
        if line.rule == "lov" and line.lov_name in sizes:
            picked[f"_place{n}"] = line
            value = V.pick_position(h, sizes[line.lov_name]).cast("int").alias(f"_place{n}")
        elif line.rule == "lov":
            value = typed(F.lit(None).cast("string"), line.spark_type, line.format).alias(line.column_name)
        elif line.rule == "range":
            value = _in_range(line, h).alias(line.column_name)
        elif line.rule == "default":
            value = typed(F.lit(line.default_value), line.spark_type, line.format).alias(line.column_name)
        else:
            value = _free(line, h, key, start).alias(line.column_name)
        made.append(value)
    result = frame.select("*", *made)
    for place, line in picked.items():
        entries = own.where(F.col("list_name") == line.lov_name).select(
            F.col("ordinal").alias(place), typed(F.col("token"), line.spark_type, line.format).alias(line.column_name))
        result = result.join(sized_broadcast(entries), place).drop(place)
    return result.select(*(F.col(f"`{x}`") for x in [*frame.columns, *(x.column_name for x in lines)]))


def widest_table(spec: DataFrame) -> DataFrame:
    """The lines of the table with the most plain lines; ties go to the smaller sheet, then to the smaller name."""
    first = (plain_lines(spec).groupBy("sheet_id", "table_name").count()
             .orderBy(F.desc("count"), "sheet_id", "table_name").limit(1))
    return spec.join(first.select("sheet_id", "table_name"), ["sheet_id", "table_name"], "left_semi")
