"""Catalog of valid sheets: table order, relationships, key spaces and key domains.

All functions take ``spec`` (spec_load output restricted to valid sheets,
see :func:`rowsmith.sources.spec.valid_spec`) and work on every sheet at
once; per-table lists are folded with Spark's higher-order functions, which
keep each table's few lines together without any driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions import parse as P
from rowsmith.functions import values as V
from rowsmith.functions.draw import draw, uniform_int
from rowsmith.operators.graph import longest_path_levels
from rowsmith.operators.indexing import expand_ranges
from rowsmith.sources.lists import distinct_list
from rowsmith.sources.spec import range_bounds

SECONDS_PER_YEAR = V.NEAR_WINDOW_DAYS * V.SECONDS_PER_DAY


def table_order(spec: DataFrame) -> DataFrame:
    """(sheet_id, table_name, level, parents): parents first, by dependency level."""
    no_name = "\0"  # lines without a table name belong together, and joins need a value for them
    spec = spec.withColumn("table_name", F.coalesce("table_name", F.lit(no_name)))
    nodes = spec.select("sheet_id", "table_name").distinct()
    edges = (spec.filter(F.col("parent_table").isNotNull() & (F.col("parent_table") != F.col("table_name")))
             .select("sheet_id", "table_name", "parent_table").distinct())
    levels = longest_path_levels(nodes, edges, "sheet_id", "table_name", "parent_table")
    parents = edges.groupBy("sheet_id", "table_name").agg(F.array_sort(F.collect_set("parent_table")).alias("parents"))
    return (levels.join(parents, ["sheet_id", "table_name"], "left")
            .select("sheet_id", F.nullif("table_name", F.lit(no_name)).alias("table_name"), "level",
                    F.coalesce(F.col("parents"), F.array().cast("array<string>")).alias("parents")))


def fk_relationships(spec: DataFrame) -> DataFrame:
    """Whole relationships of each table to each parent, composite keys kept together.

    Lines of one (sheet, table, parent) are taken by position; a line whose
    parent column already occurs in the current relationship starts a new
    one.  Columns: sheet_id, table_name, parent_table, group_no,
    child_columns, parent_columns, in_key, plus ``positions`` and ``any_key``.
    """
    fk = spec.filter(F.col("rule") == "fk")
    line = F.struct(F.col("position"), F.col("column_name"), F.col("parent_column"), F.col("is_pk"),
                    F.col("spark_type"))
    grouped = fk.groupBy("sheet_id", "table_name", "parent_table").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    line_type = "struct<position:int,column_name:string,parent_column:string,is_pk:boolean,spark_type:string>"
    init = F.array().cast(f"array<array<{line_type}>>")

    def step(acc: Column, x: Column) -> Column:
        last = F.element_at(acc, -1)
        repeat = F.coalesce(F.array_contains(F.transform(last, lambda y: y["parent_column"]), x["parent_column"]),
                            F.lit(False))
        start_new = (F.size(acc) == 0) | repeat
        return F.when(start_new, F.concat(acc, F.array(F.array(x)))).otherwise(
            F.concat(F.slice(acc, 1, F.size(acc) - 1), F.array(F.concat(last, F.array(x)))))

    rels = grouped.select("sheet_id", "table_name", "parent_table",
                          F.posexplode(F.aggregate("lines", init, step)).alias("g", "rel"))
    return rels.select(
        "sheet_id", "table_name", "parent_table",
        (F.col("g") + 1).cast("int").alias("group_no"),
        F.transform("rel", lambda x: x["column_name"]).alias("child_columns"),
        F.transform("rel", lambda x: x["parent_column"]).alias("parent_columns"),
        F.forall("rel", lambda x: x["is_pk"]).alias("in_key"),
        F.exists("rel", lambda x: x["is_pk"]).alias("any_key"),
        F.transform("rel", lambda x: x["position"]).alias("positions"),
        F.transform("rel", lambda x: x["spark_type"]).alias("types"),
    )


def own_key_sizes(spec: DataFrame, tokens: DataFrame) -> DataFrame:
    """Own key columns (is_pk, rule not fk) with their domain ``size`` and parsed bounds."""
    keys = range_bounds(spec.filter(F.col("is_pk") & (F.col("rule") != "fk")))
    lists = distinct_list(tokens).groupBy("sheet_id", F.col("list_name").alias("lov_name")) \
        .agg(F.count(F.lit(1)).alias("_lov_size"))
    keys = keys.join(lists, ["sheet_id", "lov_name"], "left")
    t = F.col("spark_type")
    range_size = (F.when(t.isin(*P.INTEGRAL_TYPES), F.col("hi_num") - F.col("lo_num"))
                  .when(t.isin(*P.FRACTIONAL_TYPES), F.ceil(F.col("hi_num")) - F.ceil(F.col("lo_num")))
                  .when(t == "date", F.datediff(F.col("hi_date"), F.col("lo_date")))
                  .when(t == "timestamp", F.timestamp_diff("SECOND", V.whole_second(F.col("lo_ts")), F.col("hi_ts"))))
    plain = (F.when(t == "boolean", F.lit(2))
             .when(t == "date", F.least(F.col("unique_values"), F.lit(V.NEAR_WINDOW_DAYS)))
             .when(t == "timestamp", F.least(F.col("unique_values"), F.lit(SECONDS_PER_YEAR)))
             .otherwise(F.col("unique_values")))
    size = (F.when(F.col("rule") == "range", range_size)
            .when(F.col("rule") == "lov", F.coalesce(F.col("_lov_size"), F.lit(0)))
            .otherwise(plain))
    return keys.withColumn("size", F.greatest(size.cast("bigint"), F.lit(0).cast("bigint"))).drop("_lov_size")


def key_space_sizes(spec: DataFrame, tokens: DataFrame) -> DataFrame:
    """(sheet_id, table_name, kind, part, size): one row per key digit of every table."""
    own = own_key_sizes(spec, tokens).select("sheet_id", "table_name", F.lit("own").alias("kind"),
                                             F.col("column_name").alias("part"), "size")
    rels = fk_relationships(spec).filter(F.col("any_key"))
    fk = rels.select("sheet_id", "table_name", F.lit("fk").alias("kind"),
                     F.concat(F.col("parent_table"), F.lit("#"), F.col("group_no").cast("string")).alias("part"),
                     F.lit(None).cast("bigint").alias("size"))
    return own.unionByName(fk)


def temporal_slot_value(slot: Column, n: Column, is_date: bool, seed: Column, anchor: Column,
                        tags: list) -> Column:
    """One point inside slot ``slot`` of n equal slots cut from the near-anchor window.

    The window starts at anchor - 182 days and spans 365 days (dates) or
    31,536,000 seconds (timestamps); slot i covers units floor(i*W/n) ..
    floor((i+1)*W/n) - 1, and the point is drawn with the seed.  Dates come
    back as midnight timestamps.
    """
    window = V.NEAR_WINDOW_DAYS if is_date else SECONDS_PER_YEAR
    s = slot.cast("bigint")
    lo = F.call_function("div", s * window, n.cast("bigint"))
    hi = F.call_function("div", (s + 1) * window, n.cast("bigint"))
    unit = lo + uniform_int(draw(seed, s, *tags, "slot"), hi - lo)
    if is_date:
        start = F.date_add(F.to_date(anchor), -V.NEAR_DAYS_BEFORE)
        return F.date_add(start, unit.cast("int")).cast("timestamp_ntz")
    start = F.timestamp_add("DAY", F.lit(-V.NEAR_DAYS_BEFORE), V.whole_second(anchor))
    return F.timestamp_add("SECOND", unit, start)


def _key_lines(spec: DataFrame) -> DataFrame:
    return spec.select("sheet_id", "table_name", "column_name", "spark_type", "rule", "is_pk", "unique_values",
                       "range_start", "range_end", "format", "lov_name")


def pk_sequence(spec: DataFrame) -> DataFrame:
    """Values 1 .. unique_values of every plain numeric key column."""
    lines = _key_lines(spec).filter((F.col("rule") == "key") & F.col("spark_type").isin(*P.NUMERIC_TYPES))
    return expand_ranges(lines, F.lit(1), F.col("unique_values"), "value").select(
        "sheet_id", "table_name", "column_name", F.col("value").cast("bigint"))


def pk_string(spec: DataFrame) -> DataFrame:
    """Values <column>_1 .. <column>_n of every plain string key column."""
    lines = _key_lines(spec).filter((F.col("rule") == "key") & (F.col("spark_type") == "string"))
    return expand_ranges(lines, F.lit(1), F.col("unique_values"), "k").select(
        "sheet_id", "table_name", "column_name",
        F.concat(F.col("column_name"), F.lit("_"), F.col("k").cast("string")).alias("value"))


def pk_range(spec: DataFrame) -> DataFrame:
    """Values start .. end - 1 of every ranged integer key column (end excluded)."""
    lines = _key_lines(spec).filter(F.col("is_pk") & (F.col("rule") == "range")
                                    & F.col("spark_type").isin(*P.INTEGRAL_TYPES))
    lines = lines.withColumn("_lo", P.parse_integer(F.col("range_start"))).withColumn(
        "_hi", P.parse_integer(F.col("range_end")))
    return expand_ranges(lines, F.col("_lo"), F.col("_hi") - F.col("_lo"), "value").select(
        "sheet_id", "table_name", "column_name", F.col("value").cast("bigint"))


def pk_lov(spec: DataFrame, tokens: DataFrame) -> DataFrame:
    """Distinct tokens of each list key column's list, numbered by first occurrence."""
    lines = _key_lines(spec).filter(F.col("is_pk") & (F.col("rule") == "lov"))
    dl = distinct_list(tokens).withColumnRenamed("list_name", "lov_name")
    return lines.join(dl, ["sheet_id", "lov_name"]).select(
        "sheet_id", "table_name", "column_name", "ordinal", F.col("token").alias("value"))


def pk_temporal(spec: DataFrame, tokens: DataFrame, anchor: Column, seed: Column) -> DataFrame:
    """Distinct date and timestamp key values, one per slot of the key's window or range."""
    rule = F.when(F.col("rule") == "range", "range").otherwise("key")  # whatever else fills the column
    keys = own_key_sizes(spec.filter(F.col("spark_type").isin(*P.TEMPORAL_TYPES)).withColumn("rule", rule), tokens)
    slots = expand_ranges(keys, F.lit(0), F.col("size"), "slot")
    is_date = F.col("spark_type") == "date"
    tags = [F.col("table_name"), F.col("column_name")]
    ranged = F.when(is_date, F.date_add(F.col("lo_date"), F.col("slot").cast("int")).cast("timestamp_ntz")) \
        .otherwise(F.timestamp_add("SECOND", F.col("slot"), V.whole_second(F.col("lo_ts"))))
    plain = F.when(is_date, temporal_slot_value(F.col("slot"), F.col("size"), True, seed, anchor, tags)) \
        .otherwise(temporal_slot_value(F.col("slot"), F.col("size"), False, seed, anchor, tags))
    value = F.when(F.col("rule") == "range", ranged).otherwise(plain)
    return slots.select("sheet_id", "table_name", "column_name", F.col("slot").cast("bigint"), value.alias("value"))
