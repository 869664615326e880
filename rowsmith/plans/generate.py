"""Generate every valid run's tables from its sheet, parents first, in one plan per level.

The work is data-driven: sheets, runs and tables are rows, not driver-side
loops.  For each dependency level, every table of every run at that level is
generated by a single Spark plan:

1. **Descriptors.** One row per (run, table) carrying the run's seed, anchor
   and size, the table's key digits and an ordered array of column specs
   (lists of values are embedded as arrays: they are sheet metadata).
2. **Rows.** min(N, K) distinct key ordinals per table
   (:func:`rowsmith.operators.keys.pick_ordinals`), decoded into digits.
3. **References.** Each foreign-key relationship is one slot; its parent
   tuple index is a key digit (relationship in the key) or a seeded draw,
   resolved with an equi-join to the parent's distinct tuples.
4. **Values.** ``transform`` over the column specs computes every cell as
   text with native expressions; the seeded draw makes each cell a pure
   function of (seed, table, column, row id).

Each level is written to the shared output root and read back: the written
table cuts the lineage and is the parent that the next level joins to.
Delimited files are then written in each run's dialect, one headed part file
per chunk of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.functions import parse as P
from rowsmith.functions import values as V
from rowsmith.functions.draw import draw, uniform_int
from rowsmith.operators.indexing import buckets_for, dense_index, group_dense_index
from rowsmith.operators.keys import MAX_KEY_SPACE, fitting_sizes, pick_ordinals, spread
from rowsmith.operators.relations import parent_key_index
from rowsmith.plans import catalog as C
from rowsmith.plans.invalid import break_quota, first_invalid, flagged_pairs, injection_report
from rowsmith.session import cut_lineage, sized_broadcast, without_time_zone
from rowsmith.sources.lists import distinct_list, lov_load
from rowsmith.sources.settings import config_load
from rowsmith.sources.spec import range_bounds, spec_load, spec_validate, valid_spec

# Rows per written part file; each part file starts with the header.
ROWS_PER_FILE = 1_000_000


@dataclass
class Inputs:
    """Parsed inputs of a generation job."""

    spec: DataFrame      # spec_load lines of valid sheets
    tokens: DataFrame    # lov_load tokens
    runs: DataFrame      # config_load rows that can run on a valid sheet


def load_inputs(spec_columns: DataFrame, lov_lines: DataFrame, run_settings: DataFrame) -> Inputs:
    """Parse sheets, lists and settings, keeping valid runs of valid sheets."""
    spec_all = cut_lineage(spec_load(spec_columns))
    problems = spec_validate(spec_all)
    spec = cut_lineage(valid_spec(spec_all, problems))
    tokens = cut_lineage(lov_load(lov_lines))
    runs = config_load(run_settings, spec_columns).filter(F.col("valid"))
    runs = cut_lineage(runs.join(spec.select("sheet_id").distinct(), "sheet_id", "left_semi"))
    return Inputs(spec, tokens, runs)


def default_text(value: Column, type_name: Column, fmt: Column) -> Column:
    """The default as generated: unchanged for strings, else the trimmed text when it reads as the type."""
    t = F.trim(value)
    date_ok = (P.parse_date(t, F.lit(P.DEFAULT_DATE_FORMAT)).isNotNull()
               | F.coalesce(P.parse_date(t, fmt).isNotNull(), F.lit(False)))
    ts_ok = (P.parse_timestamp(t, F.lit(P.DEFAULT_TIMESTAMP_FORMAT)).isNotNull()
             | F.coalesce(P.parse_timestamp(t, fmt).isNotNull(), F.lit(False)))
    ok = (F.when(type_name == "int", P.parse_integer(t, "int").isNotNull())
          .when(type_name == "bigint", P.parse_integer(t, "bigint").isNotNull())
          .when(type_name.isin(*P.FRACTIONAL_TYPES), t.rlike(P.DECIMAL_PATTERN))
          .when(type_name == "boolean", P.parse_boolean(t).isNotNull())
          .when(type_name == "date", date_ok)
          .when(type_name == "timestamp", ts_ok)
          .otherwise(F.lit(True)))
    return F.when(type_name == "string", value).when(ok, t)


def numbered_relationships(spec: DataFrame) -> DataFrame:
    """The relationships with ``group_no`` counted through per child table, so that it names one parent."""
    in_table = Window.partitionBy("sheet_id", "table_name").orderBy(F.array_min("positions"), "parent_table", "group_no")
    return C.fk_relationships(spec).withColumn("group_no", F.row_number().over(in_table))


def column_specs(inputs: Inputs) -> DataFrame:
    """One row per column of every valid table, with everything its value rule needs."""
    spec = range_bounds(inputs.spec)
    lists = inputs.tokens.groupBy("sheet_id", F.col("list_name").alias("lov_name")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ordinal", "token"))), lambda x: x["token"]).alias("tokens"))
    dlists = distinct_list(inputs.tokens).groupBy("sheet_id", F.col("list_name").alias("lov_name")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ordinal", "token"))), lambda x: x["token"]).alias("dtokens"))
    sizes = C.own_key_sizes(inputs.spec, inputs.tokens).select("spec_row_id", F.col("size").alias("key_size"))
    rels = numbered_relationships(inputs.spec).select(
        "sheet_id", "table_name", "group_no", "in_key", F.posexplode("child_columns").alias("elem", "column_name"),
        "parent_table")
    spec = (spec.join(lists, ["sheet_id", "lov_name"], "left").join(dlists, ["sheet_id", "lov_name"], "left")
            .join(sizes, "spec_row_id", "left")
            .join(rels.drop("parent_table"), ["sheet_id", "table_name", "column_name"], "left"))
    own_key = F.col("is_pk") & (F.col("rule") != "fk")
    section = F.when(F.col("rule") == "fk", 0).when(own_key, 1).otherwise(2)
    return spec.select(
        "sheet_id", "table_name", "column_name", "position", "spark_type", "rule", "is_pk",
        own_key.alias("own_key"), section.alias("section"), "format", "length", "scale", "unique_values",
        default_text(F.col("default_value"), F.col("spark_type"), F.col("format")).alias("default_text"),
        "lo_num", "hi_num", "lo_date", "hi_date", "lo_ts", "hi_ts",
        F.coalesce(F.col("tokens"), F.array().cast("array<string>")).alias("tokens"),
        F.coalesce(F.col("dtokens"), F.array().cast("array<string>")).alias("dtokens"),
        "key_size", "group_no", (F.col("elem") + 1).cast("int").alias("fk_elem"), "in_key", "violations",
    )


def table_layouts(inputs: Inputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per (sheet, table): ordered column specs; the FK groups; and the key digits.

    Digits are the own key columns and the relationships inside the key,
    ordered by position, the first varying slowest.
    """
    cols = cut_lineage(column_specs(inputs))
    rels = cut_lineage(numbered_relationships(inputs.spec))
    levels = cut_lineage(C.table_order(inputs.spec))

    own_digits = cols.filter(F.col("own_key")).select(
        "sheet_id", "table_name", F.col("position").alias("dpos"), F.lit("own").alias("dkind"),
        F.col("column_name").alias("dname"), F.col("key_size").alias("dsize"), F.lit(None).cast("int").alias("dgroup"))
    fk_digits = rels.filter(F.col("in_key")).select(
        "sheet_id", "table_name", F.array_min("positions").alias("dpos"), F.lit("fk").alias("dkind"),
        F.col("parent_table").alias("dname"), F.lit(None).cast("bigint").alias("dsize"),
        F.col("group_no").alias("dgroup"))
    digits = own_digits.unionByName(fk_digits)
    digit_struct = F.struct("dpos", "dkind", "dname", "dsize", "dgroup")
    digit_arrays = digits.groupBy("sheet_id", "table_name").agg(F.array_sort(F.collect_list(digit_struct)).alias("digits"))

    # Digit number of each own key column and each in-key group.
    numbered = digit_arrays.select("sheet_id", "table_name", F.posexplode("digits").alias("digit_no", "d"))
    own_no = numbered.filter(F.col("d.dkind") == "own").select(
        "sheet_id", "table_name", F.col("d.dname").alias("column_name"), "digit_no")
    grp_no = numbered.filter(F.col("d.dkind") == "fk").select(
        "sheet_id", "table_name", F.col("d.dgroup").alias("group_no"), F.col("digit_no").alias("group_digit"))

    cols = cols.join(own_no, ["sheet_id", "table_name", "column_name"], "left")
    col_struct = F.struct(
        "section", "position", "column_name", "spark_type", "rule", "own_key", "format", "length", "scale",
        "unique_values", "default_text", "lo_num", "hi_num", "lo_date", "hi_date", "lo_ts", "hi_ts", "tokens",
        "dtokens", "key_size", "group_no", "fk_elem", "digit_no", "violations")
    layouts = cols.groupBy("sheet_id", "table_name").agg(F.array_sort(F.collect_list(col_struct)).alias("columns"))
    layouts = layouts.join(levels.select("sheet_id", "table_name", "level"), ["sheet_id", "table_name"])
    groups = rels.join(grp_no, ["sheet_id", "table_name", "group_no"], "left")
    exploded = numbered.select("sheet_id", "table_name", "digit_no", F.col("d.dsize").alias("dsize"),
                               F.col("d.dgroup").alias("dgroup"))
    return layouts, groups, exploded


def _date_text(day: Column, fmt: Column) -> Column:
    """A date rendered in the column's format (default yyyy-MM-dd)."""
    return F.call_function("date_format", day.cast("timestamp_ntz"), F.coalesce(fmt, F.lit(P.DEFAULT_DATE_FORMAT)))


def _ts_text(ts: Column, fmt: Column) -> Column:
    """A timestamp rendered in the column's format (default yyyy-MM-dd HH:mm:ss)."""
    return F.call_function("date_format", ts, F.coalesce(fmt, F.lit(P.DEFAULT_TIMESTAMP_FORMAT)))


def cell_value(c: Column, rid: Column, digits: Column, tuples: list[Column], seed: Column, anchor: Column,
               table: Column) -> Column:
    """Text of one cell from its column spec ``c`` (a struct), by the column's rule."""
    t = c["spark_type"]
    rule = c["rule"]
    name = c["column_name"]
    h = draw(seed, rid, table, name, "value")
    d = F.try_element_at(digits, (c["digit_no"] + 1).cast("int"))
    fmt = c["format"]
    integral = t.isin(*P.INTEGRAL_TYPES)
    fractional = t.isin(*P.FRACTIONAL_TYPES)

    fk_tuple = F.lit(None).cast("array<string>")
    for g in range(len(tuples) - 1, -1, -1):
        fk_tuple = F.when(c["group_no"] == g + 1, tuples[g]).otherwise(fk_tuple)
    fk_value = F.try_element_at(fk_tuple, c["fk_elem"])

    lov_key = F.try_element_at(c["dtokens"], (d + 1).cast("int"))
    lov_any = F.try_element_at(c["tokens"], (uniform_int(h, F.size(c["tokens"])) + 1).cast("int"))

    range_key = (F.when(integral, (c["lo_num"] + d).cast("bigint").cast("string"))
                 .when(fractional, (F.ceil(c["lo_num"]) + d).cast("double").cast("string"))
                 .when(t == "date", _date_text(F.date_add(c["lo_date"], d.cast("int")), fmt))
                 .when(t == "timestamp", _ts_text(F.timestamp_add("SECOND", d, V.whole_second(c["lo_ts"])), fmt)))
    real = V.gen_scaled_range(h, c["lo_num"], c["hi_num"], F.coalesce(c["scale"], F.lit(V.DEFAULT_SCALE)))
    range_any = (F.when(integral, V.gen_int_range(h, c["lo_num"], c["hi_num"]).cast("string"))
                 .when(t == "float", real.cast("float").cast("string"))
                 .when(t == "double", real.cast("string"))
                 .when(t == "date", _date_text(V.gen_date_range(h, c["lo_date"], c["hi_date"]), fmt))
                 .when(t == "timestamp", _ts_text(V.gen_timestamp_range(h, c["lo_ts"], c["hi_ts"]), fmt)))

    n_slots = c["key_size"]
    plain_key = (F.when(integral, (d + 1).cast("string"))
                 .when(fractional, (d + 1).cast("double").cast("string"))
                 .when(t == "boolean", F.when(d == 1, "true").otherwise("false"))
                 .when(t == "date", _date_text(C.temporal_slot_value(d, n_slots, True, seed, anchor, [table, name]), fmt))
                 .when(t == "timestamp",
                       _ts_text(C.temporal_slot_value(d, n_slots, False, seed, anchor, [table, name]), fmt))
                 .otherwise(F.concat(name, F.lit("_"), (d + 1).cast("string"))))

    random_value = (F.when(integral, V.gen_int(h).cast("string"))
                    .when(t == "float", V.gen_float(h).cast("string"))
                    .when(t == "double", V.gen_double(h).cast("string"))
                    .when(t == "boolean", V.gen_boolean(h).cast("string"))
                    .when(t == "date", _date_text(V.gen_date_near(h, anchor), fmt))
                    .when(t == "timestamp", _ts_text(V.gen_timestamp_near(h, anchor), fmt))
                    .otherwise(V.gen_string(name, rid)))

    value = (F.when(rule == "fk", fk_value)
             .when((rule == "lov") & c["own_key"], lov_key)
             .when(rule == "lov", lov_any)
             .when((rule == "range") & c["own_key"], range_key)
             .when(rule == "range", range_any)
             .when(rule == "key", plain_key)
             .when(rule == "default", c["default_text"])
             .otherwise(random_value))
    # Keys, references, list values and defaults stay whole: cut, they could repeat or break their rule.
    cut = (rule == "random") & (t == "string") & c["length"].isNotNull()
    return F.when(cut, V.cut_length(value, c["length"])).otherwise(value)


def parent_index(generated: DataFrame, layouts: DataFrame, groups: DataFrame, runs: DataFrame, rows: int) -> DataFrame:
    """Distinct parent tuples of every (run, child table, group), with a dense ``idx`` per group.

    ``generated`` holds the parents' rows (run_id, table_name, rid, values), about ``rows`` of them.
    """
    names = layouts.select("sheet_id", F.col("table_name").alias("parent_table"),
                           F.transform("columns", lambda x: x["column_name"]).alias("parent_names"))
    g = (groups.join(names, ["sheet_id", "parent_table"])
         .select("sheet_id", "table_name", "group_no", "parent_table",
                 F.transform("parent_columns", lambda pc: F.array_position(F.col("parent_names"), pc).cast("int"))
                 .alias("ppos")))
    g = g.join(runs.select("run_id", "sheet_id"), "sheet_id")
    parents = generated.select("run_id", F.col("table_name").alias("parent_table"), "values")
    tuples = (parents.join(sized_broadcast(g), ["run_id", "parent_table"])
              .select("run_id", "table_name", "group_no",
                      F.transform("ppos", lambda p: F.try_element_at(F.col("values"), p)).alias("tuple")))
    tuples = tuples.filter(~F.exists("tuple", lambda x: x.isNull())).distinct()
    tuples = tuples.withColumn("_th", F.xxhash64(F.col("tuple")))
    return group_dense_index(tuples, ["run_id", "table_name", "group_no"], ["_th", "tuple"], "idx",
                             buckets=buckets_for(tuples, rows)).drop("_th")


def total_rows(desc: DataFrame) -> int:
    """The rows of all tables described by ``desc``."""
    return desc.agg(F.sum("row_count")).first()[0] or 0


def generate_level(spark: SparkSession, desc: DataFrame, index: DataFrame | None, max_groups: int) -> DataFrame:
    """Rows (run_id, table_name, rid, values) of every table described by ``desc``."""
    plan = desc.select("run_id", "table_name", "K", "N", "random_key")
    picked = pick_ordinals(plan, ["run_id", "table_name"], "K", "N", F.col("random_key"), [F.col("table_name")],
                           buckets_for(desc, total_rows(desc)))
    rows = picked.join(sized_broadcast(desc.drop("columns", "pairs")), ["run_id", "table_name"])
    digit_values = F.transform("fitted", lambda s, i: spread(F.pmod(
        F.call_function("div", F.col("ordinal"), F.try_element_at(F.col("strides"), (i + 1).cast("int"))), s),
        s, F.try_element_at(F.col("sizes"), (i + 1).cast("int"))))
    rows = rows.withColumn("_digits", digit_values)

    places = []
    for g in range(1, max_groups + 1):
        drawn = uniform_int(draw(F.col("random_key"), F.col("rid"), F.col("table_name"), "fk", F.lit(g)),
                            F.col(f"g{g}_F"))
        idx = F.when(F.col(f"g{g}_in_key"), F.try_element_at("_digits", (F.col(f"g{g}_digit") + 1).cast("int"))) \
            .otherwise(drawn)
        places.append(F.when(F.col(f"g{g}_F").isNotNull(), idx).alias(f"_idx{g}"))
    # Rows may be shuffled once for each reference, so the column specs with their lists join only after that.
    rows = rows.select("run_id", "table_name", "rid", "_digits", *places)
    tuples = []
    for g in range(1, max_groups + 1):
        if index is not None:
            look = index.filter(F.col("group_no") == g).select(
                "run_id", "table_name", F.col("idx").alias(f"_idx{g}"), F.col("tuple").alias(f"_tuple{g}"))
            # Rows without this slot carry a null index; AQE splits that partition if it is skewed.
            rows = rows.join(look, ["run_id", "table_name", f"_idx{g}"], "left").drop(f"_idx{g}")
        else:
            rows = rows.withColumn(f"_tuple{g}", F.lit(None).cast("array<string>"))
        tuples.append(F.col(f"_tuple{g}"))
    rows = rows.join(sized_broadcast(desc.select("run_id", "table_name", "random_key", "anchor", "columns")), ["run_id", "table_name"])

    anchor = F.col("anchor").cast("timestamp_ntz")
    values = F.transform("columns", lambda c: cell_value(c, F.col("rid"), F.col("_digits"), tuples,
                                                         F.col("random_key"), anchor, F.col("table_name")))
    return rows.select("run_id", "table_name", "rid", values.alias("values"))


def describe_tables(inputs: Inputs, layouts: DataFrame, digits: DataFrame, groups: DataFrame, level: int,
                    f_counts: DataFrame | None, max_groups: int) -> DataFrame:
    """Descriptor rows for all (run, table) pairs at ``level``: sizes, key space, strides and layout.

    Built from exploded digits and relationships with joins and grouping,
    then cached, so later plans see plain columns.
    """
    lay = layouts.filter(F.col("level") == level)
    runs = inputs.runs.select("run_id", "sheet_id", F.col("rows").alias("N"), "random_key", "anchor", "invalid_percent")
    tables = runs.join(lay.select("sheet_id", "table_name"), "sheet_id")
    g = groups.join(tables.select("run_id", "sheet_id", "table_name"), ["sheet_id", "table_name"])
    if f_counts is not None:
        g = g.join(f_counts, ["run_id", "table_name", "group_no"], "left")
    else:
        g = g.withColumn("F", F.lit(None).cast("bigint"))
    g = cut_lineage(g.withColumn("F", F.coalesce(F.col("F"), F.lit(0)).cast("bigint")))

    d = digits.join(tables.select("run_id", "sheet_id", "table_name"), ["sheet_id", "table_name"])
    d = d.join(g.select("run_id", "table_name", F.col("group_no").alias("dgroup"), F.col("F").alias("_F")),
               ["run_id", "table_name", "dgroup"], "left")
    d = d.withColumn("size", F.coalesce(F.col("dsize"), F.col("_F"), F.lit(0)).cast("bigint"))
    per = d.groupBy("run_id", "table_name").agg(
        F.array_sort(F.collect_list(F.struct("digit_no", "size"))).alias("_ds"))
    per = cut_lineage(per.select("run_id", "table_name", F.transform("_ds", lambda x: x["size"]).alias("sizes")))
    # Strides: product of the later digits' sizes; key space: product of all, capped.
    cap = F.lit(MAX_KEY_SPACE).cast("decimal(38,0)")

    def prod(arr: Column) -> Column:
        return F.aggregate(arr, F.lit(1).cast("decimal(38,0)"), lambda acc, x: F.least(acc * x, cap))

    per = per.withColumn("fitted", fitting_sizes(F.col("sizes")))
    per = per.select("run_id", "table_name", "sizes", "fitted",
                     F.transform("fitted", lambda s, i: prod(F.slice(F.col("fitted"), i + 2, F.size("fitted"))).cast("bigint"))
                     .alias("strides"),
                     prod(F.col("fitted")).cast("bigint").alias("_prod"))

    slot_cols = []
    for gno in range(1, max_groups + 1):
        slot_cols += [F.max(F.when(F.col("group_no") == gno, F.col("in_key"))).alias(f"g{gno}_in_key"),
                      F.max(F.when(F.col("group_no") == gno, F.col("group_digit"))).alias(f"g{gno}_digit"),
                      F.max(F.when(F.col("group_no") == gno, F.col("F"))).alias(f"g{gno}_F")]
    no_parent = F.max(F.when(~F.col("in_key") & (F.col("F") == 0), 1).otherwise(0)).alias("_no_parent")
    slots = g.groupBy("run_id", "table_name").agg(no_parent, *slot_cols) if max_groups > 0 else \
        g.groupBy("run_id", "table_name").agg(no_parent)

    desc = (tables.join(lay.select("sheet_id", "table_name", "level", "columns"), ["sheet_id", "table_name"])
            .join(per, ["run_id", "table_name"], "left")
            .join(slots, ["run_id", "table_name"], "left"))
    for gno in range(1, max_groups + 1):
        if f"g{gno}_F" not in desc.columns:
            desc = desc.withColumn(f"g{gno}_in_key", F.lit(None).cast("boolean")) \
                .withColumn(f"g{gno}_digit", F.lit(None).cast("int")).withColumn(f"g{gno}_F", F.lit(None).cast("bigint"))
    desc = desc.withColumn("sizes", F.coalesce(F.col("sizes"), F.array().cast("array<bigint>"))) \
        .withColumn("fitted", F.coalesce(F.col("fitted"), F.array().cast("array<bigint>"))) \
        .withColumn("strides", F.coalesce(F.col("strides"), F.array().cast("array<bigint>")))
    k = F.when(F.col("_prod").isNull(), F.col("N")).otherwise(F.col("_prod"))
    k = F.when(F.coalesce(F.col("_no_parent"), F.lit(0)) == 1, F.lit(0)).otherwise(k)
    desc = desc.withColumn("K", k.cast("bigint")).withColumn("row_count", F.least(F.col("K"), F.col("N"))) \
        .drop("_prod", "_no_parent")
    desc = desc.withColumn("first_invalid", first_invalid(F.col("row_count"), F.col("invalid_percent"))) \
        .withColumn("pairs", flagged_pairs(F.col("columns")))
    return cut_lineage(desc)


def referred_columns(layouts: DataFrame, groups: DataFrame) -> DataFrame:
    """``layouts`` with only those columns that some relationship refers to; most tables have none."""
    referred = groups.select("sheet_id", F.col("parent_table").alias("table_name"), F.explode("parent_columns").alias("name")) \
        .groupBy("sheet_id", "table_name").agg(F.collect_set("name").alias("_referred"))
    kept = F.filter("columns", lambda c: F.array_contains(F.coalesce("_referred", F.array().cast("array<string>")), c["column_name"]))
    return layouts.join(referred, ["sheet_id", "table_name"], "left").withColumn("columns", kept).drop("_referred")


def generate_all(spark: SparkSession, inputs: Inputs, work_folder: str, referred_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """Generate every level; returns (descriptors of all tables, generated rows of all tables, all still valid).

    Each level's rows are written as Parquet under ``work_folder`` and read
    back before the next level joins to them.  With ``referred_only``, rows hold
    just the columns that other tables refer to, and tables without such a
    column have none; every table's size is the same as otherwise.
    """
    layouts, groups, digits = table_layouts(inputs)
    groups = cut_lineage(groups)
    layouts = cut_lineage(referred_columns(layouts, groups) if referred_only else layouts)
    digits = cut_lineage(digits)
    max_level = layouts.agg(F.max("level")).first()[0]
    max_groups = groups.agg(F.max("group_no")).first()[0] or 0
    all_desc = None
    generated = valid = None
    n_rows = 0
    for level in range(0, (max_level if max_level is not None else -1) + 1):
        index = None
        f_counts = None
        if generated is not None:
            level_groups = groups.join(layouts.filter(F.col("level") == level).select("sheet_id", "table_name"),
                                       ["sheet_id", "table_name"], "left_semi")
            index = parent_index(valid, layouts, level_groups, inputs.runs, n_rows)
            index_path = f"{work_folder}/index/level={level}"
            index.write.mode("overwrite").parquet(index_path)
            index = spark.read.parquet(index_path)
            f_counts = index.groupBy("run_id", "table_name", "group_no").agg(F.count(F.lit(1)).alias("F"))
        desc = describe_tables(inputs, layouts, digits, groups, level, f_counts, max_groups)
        rows = generate_level(spark, desc.where(F.size("columns") > 0) if referred_only else desc, index, max_groups)
        path = f"{work_folder}/rows/level={level}"
        rows.write.mode("overwrite").parquet(path)
        level_rows = spark.read.parquet(path)
        n_rows += total_rows(desc)
        generated = level_rows if generated is None else generated.unionByName(level_rows)
        # Children refer to rows that no violation will change or, where all rows will be, to those before the change.
        quota = sized_broadcast(desc.select("run_id", "table_name", "first_invalid"))
        level_valid = (level_rows.join(quota, ["run_id", "table_name"]).where("rid < first_invalid or first_invalid = 0")
                       .select(level_rows.columns))
        valid = level_valid if valid is None else valid.unionByName(level_valid)
        all_desc = desc if all_desc is None else all_desc.unionByName(desc)
    if generated is None:
        empty = spark.createDataFrame([], "run_id bigint, table_name string, rid bigint, values array<string>")
        return layouts.limit(0), empty
    return all_desc, generated


def quote_field(value: Column, delimiter: Column, qualifier: Column, escape: Column) -> Column:
    """A field in the run's dialect: qualified when empty or holding special characters, null as nothing.

    Inside a qualified field the qualifier is preceded by the escape
    character, and an escape character that differs from the qualifier is
    doubled.
    """
    needs = ((value == "") | F.call_function("contains", value, delimiter) | F.call_function("contains", value, qualifier)
             | F.call_function("contains", value, escape) | F.call_function("contains", value, F.lit("\t"))
             | F.call_function("contains", value, F.lit("\n")) | F.call_function("contains", value, F.lit("\r"))
             | (value != F.trim(value)))
    doubled = F.when(escape != qualifier, F.replace(value, escape, F.concat(escape, escape))).otherwise(value)
    escaped = F.replace(doubled, qualifier, F.concat(escape, qualifier))
    return F.when(value.isNull(), F.lit("")).when(needs, F.concat(qualifier, escaped, qualifier)).otherwise(value)


def format_line(fields: Column, delimiter: Column, qualifier: Column, escape: Column) -> Column:
    """One delimited line from an array of text fields."""
    quoted = F.transform(fields, lambda v: quote_field(v, delimiter, qualifier, escape))
    return F.call_function("array_join", quoted, delimiter)


def encoded_line(line: Column, encoding: Column, starts_file: Column) -> Column:
    """``line`` as text whose bytes are in the run's encoding; characters that it lacks become '?'.

    UTF-16 is written with the high byte first and a byte-order mark at the
    start of each file; its lines end with the high byte of the line feed that
    follows.  Encodings other than those below are written as UTF-8.
    """
    name = F.upper(encoding)

    def in_charset(text: Column, charset: str) -> Column:
        return F.encode(text, charset).cast("string")

    return (F.when(name.isin("ISO-8859-1", "LATIN1"), in_charset(F.regexp_replace(line, "[^\\x{0}-\\x{FF}]", "?"), "ISO-8859-1"))
            .when(name == "US-ASCII", F.regexp_replace(line, "[^\\x{0}-\\x{7F}]", "?"))
            .when(name == "UTF-16", F.concat(
                in_charset(F.when(starts_file, F.concat(F.lit("\ufeff"), line)).otherwise(line), "UTF-16BE"), F.lit("\0")))
            .otherwise(line))


def write_tables(spark: SparkSession, desc: DataFrame, generated: DataFrame, runs: DataFrame, folder: str,
                 labelled: bool = False) -> None:
    """Write every generated table as headed delimited text in its run's dialect and encoding.

    Files go to ``folder/files/run_id=<run>/table_name=<table>/``; rows are cut
    in chunks of ROWS_PER_FILE, each chunk is one Spark partition (placed by id)
    and one part file that starts with the header line.  With ``labelled``, the
    last column is the row's ``label``.
    """
    dialect = runs.select("run_id", "delimiter", "text_qualifier", "escape_char", "encoding")
    names = F.transform("columns", lambda c: c["column_name"])
    heads = desc.join(runs, "run_id", "left_semi").select(
        "run_id", "table_name", "row_count", (F.concat(names, F.array(F.lit("label"))) if labelled else names).alias("names"))
    chunks = heads.withColumn("file_no", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.greatest(F.lit(0).cast("bigint"),
                                            F.call_function("div", F.col("row_count") - 1, F.lit(ROWS_PER_FILE))))))
    n_chunks = chunks.count()
    if n_chunks == 0:
        return
    chunks = cut_lineage(dense_index(chunks, ["run_id", "table_name", "file_no"], "chunk_id", buckets=buckets_for(chunks, n_chunks)))
    rows = generated.withColumn("file_no", F.call_function("div", F.col("rid"), F.lit(ROWS_PER_FILE)))
    if labelled:
        rows = rows.withColumn("values", F.concat("values", F.array("label")))
    rows = rows.join(sized_broadcast(chunks.select("run_id", "table_name", "file_no", "chunk_id")),
                     ["run_id", "table_name", "file_no"])
    header_rows = chunks.select("run_id", "table_name", F.lit(-1).cast("bigint").alias("rid"),
                                F.col("names").alias("values"), "chunk_id")
    body = rows.select("run_id", "table_name", "rid", "values", "chunk_id").unionByName(header_rows)
    body = body.join(sized_broadcast(dialect), "run_id")
    line = format_line(F.col("values"), F.col("delimiter"), F.col("text_qualifier"), F.col("escape_char"))
    lines = body.select("run_id", "table_name", "chunk_id", "rid",
                        encoded_line(line, F.col("encoding"), F.col("rid") < 0).alias("value"))
    (lines.repartitionById(int(n_chunks), F.col("chunk_id").cast("int"))
     .sortWithinPartitions("run_id", "table_name", "rid")
     .select("run_id", "table_name", "value")
     .write.mode("append").option("lineSep", "\n").partitionBy("run_id", "table_name").text(f"{folder}/files"))


def generation_report(desc: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_id, table_name, row_count, columns, output_path) of every generated table."""
    r = runs.select("run_id", "output_folder", "file_type")
    return desc.join(r, "run_id").select(
        "run_id", "table_name", F.col("row_count").cast("bigint"),
        F.transform("columns", lambda c: c["column_name"]).alias("columns"),
        F.concat(F.col("output_folder"), F.lit("/"), F.col("table_name"), F.col("file_type")).alias("output_path"))


def write_database(spark: SparkSession, inputs: Inputs, folder: str) -> DataFrame:
    """Generate and write all tables of ``inputs``, invalid rows included; returns the tables' descriptors."""
    desc, generated = generate_all(spark, inputs, folder)
    write_tables(spark, desc, break_quota(generated, desc, numbered_relationships(inputs.spec)), inputs.runs, folder)
    return desc


def generate_database(spark: SparkSession, spec_columns: DataFrame, lov_lines: DataFrame, run_settings: DataFrame,
                      folder: str) -> DataFrame:
    """Generate and write every valid run's tables under ``folder``, invalid rows included; returns the report."""
    with without_time_zone(spark):
        inputs = load_inputs(spec_columns, lov_lines, run_settings)
        return generation_report(write_database(spark, inputs, folder), inputs.runs)


def expected_rows(spark: SparkSession, spec_columns: DataFrame, lov_lines: DataFrame, run_settings: DataFrame,
                  folder: str) -> DataFrame:
    """(run_id, table_name, expected): the size of every table of the valid runs that have finished.

    A child's size can depend on how many distinct tuples its parents hold, so
    what children refer to is generated, under ``folder``, but not written as files.
    """
    with without_time_zone(spark):
        inputs = load_inputs(spec_columns, lov_lines, run_settings)
        inputs.runs = inputs.runs.where("last_status = 'finished'")
        desc, _ = generate_all(spark, inputs, folder, referred_only=True)
        return desc.select("run_id", "table_name", F.col("row_count").alias("expected"))


def generate_dirty_database(spark: SparkSession, spec_columns: DataFrame, lov_lines: DataFrame, run_settings: DataFrame,
                            folder: str) -> DataFrame:
    """Generate the runs that ask for some invalid rows, with a column that labels them; returns the counts injected."""
    with without_time_zone(spark):
        inputs = load_inputs(spec_columns, lov_lines, run_settings)
        inputs.runs = inputs.runs.where(F.col("invalid_percent").between(1, 99))
        desc, generated = generate_all(spark, inputs, folder)
        rows = break_quota(generated, desc, numbered_relationships(inputs.spec))
        write_tables(spark, desc, rows, inputs.runs, folder, labelled=True)
        return injection_report(desc, rows)


def generate_child_of_existing(spark: SparkSession, parent: DataFrame, parent_col: str, tokens: DataFrame,
                               seed: int, rows: int, fk_col: str = "deptid") -> DataFrame:
    """Generate the sample Employee child against a parent table that already exists.

    Keys empid in [2000, 2020) and keyid in [100, 120) form a 20 x 20 key
    space; min(rows, 400) distinct key pairs are picked; ``fk_col`` refers to
    one of the parent's distinct non-null keys; Gender comes from the list
    ``tokens`` (ordinal, token) and joindate from [2019-10-10, 2019-12-12).
    The parent is only read.
    """
    emp_n, key_n = 20, 20
    plan = spark.createDataFrame([("Employee", emp_n * key_n, rows)], "t string, K bigint, N bigint")
    picked = pick_ordinals(plan, ["t"], "K", "N", F.lit(seed), ["Employee"])
    base = picked.select("rid", (2000 + F.call_function("div", F.col("ordinal"), F.lit(key_n))).cast("int").alias("empid"),
                         (100 + F.pmod(F.col("ordinal"), F.lit(key_n))).cast("int").alias("keyid"))
    index = parent_key_index_for(parent, parent_col, fk_col)
    parents = index.count()
    n_tokens = tokens.count()
    h_fk = draw(seed, F.col("rid"), "Employee", fk_col, "fk")
    h_g = draw(seed, F.col("rid"), "Employee", "Gender", "value")
    h_d = draw(seed, F.col("rid"), "Employee", "joindate", "value")
    rows_df = base.select("rid", "empid", "keyid", uniform_int(h_fk, parents).alias("_pick"),
                          uniform_int(h_g, n_tokens).cast("int").alias("ordinal"),
                          V.gen_date_range(h_d, F.to_date(F.lit("10/10/2019"), "dd/MM/yyyy"),
                                           F.to_date(F.lit("12/12/2019"), "dd/MM/yyyy")).alias("joindate"))
    out = (rows_df.join(sized_broadcast(index.withColumnRenamed("idx", "_pick")), "_pick")
           .join(sized_broadcast(tokens), "ordinal"))
    return out.select(F.col(fk_col).cast("int"), "empid", "keyid", F.col("token").alias("Gender"), "joindate")


def parent_key_index_for(parent: DataFrame, parent_col: str, child_col: str) -> DataFrame:
    """Distinct non-null parent keys renamed for the child, densely indexed."""
    return parent_key_index(parent, [parent_col], [child_col])
