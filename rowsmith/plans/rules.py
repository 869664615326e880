"""Check exported records against the rules of their sheet, and name the rules that each record breaks.

Every rule of a table concerns some of its columns.  Records are checked by
distinct values of those columns, so a value that very many records share is
judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions import parse as P
from rowsmith.plans import catalog as C
from rowsmith.plans.generate import default_text
from rowsmith.session import cut_lineage, sized_broadcast
from rowsmith.sources.exports import named_field
from rowsmith.sources.spec import range_bounds

CHECK = ["run_id", "table_name", "rule", "columns", "values"]


def sheet_rules(spec: DataFrame, tokens: DataFrame) -> DataFrame:
    """(sheet_id, table_name, rule, concerned, ...): every rule that a record of a table can break.

    ``spec`` holds the lines of valid sheets.  Lists without a token and defaults
    that don't read as their type give no rule.
    """
    keys = spec.where("is_pk").groupBy("sheet_id", "table_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "column_name"))), lambda c: c["column_name"]).alias("concerned"))
    single = F.array("column_name").alias("concerned")
    lists = tokens.select("sheet_id", F.col("list_name").alias("lov_name")).distinct()
    default = default_text(F.col("default_value"), F.col("spark_type"), F.col("format"))
    bounds = range_bounds(spec.where("rule = 'range'"))
    rules = [
        keys.withColumn("rule", F.lit("key")),
        spec.where("is_not_null or is_pk").select("sheet_id", "table_name", single, F.lit("null").alias("rule")),
        C.fk_relationships(spec).select("sheet_id", "table_name", F.col("child_columns").alias("concerned"),
                                        F.lit("fk").alias("rule"), "parent_table", "parent_columns"),
        spec.where("rule = 'lov'").join(lists, ["sheet_id", "lov_name"], "left_semi").select(
            "sheet_id", "table_name", single, "rule", "lov_name"),
        spec.where("rule = 'default'").where(default.isNotNull()).select(
            "sheet_id", "table_name", single, "rule", "spark_type", "format", default.alias("default_text")),
        bounds.select("sheet_id", "table_name", single, "rule", "spark_type", "format", "is_pk",
                      "lo_num", "hi_num", "lo_date", "hi_date", "lo_ts", "hi_ts"),
    ]
    out = rules[0]
    for more in rules[1:]:
        out = out.unionByName(more, allowMissingColumns=True)
    return out.withColumn("columns", F.array_join("concerned", ","))


def _outside_range(value: Column) -> Column:
    """Whether a text that reads as its column's type lies outside the range; ends of keys, dates and timestamps are excluded."""
    def outside(v: Column, low: Column, high: Column, end_excluded: Column) -> Column:
        return (v < low) | (v > high) | (end_excluded & (v == high))

    kind, text = F.col("spark_type"), F.trim(value)
    day = F.coalesce(P.parse_date(text, P.DEFAULT_DATE_FORMAT), P.parse_date(text, F.col("format")))
    second = F.coalesce(P.parse_timestamp(text, P.DEFAULT_TIMESTAMP_FORMAT), P.parse_timestamp(text, F.col("format")))
    number = text.try_cast("double")
    return (F.when(kind.isin(*P.INTEGRAL_TYPES), outside(text.try_cast("decimal(38,12)"), F.col("lo_num"), F.col("hi_num"), F.col("is_pk")))
            .when(kind.isin(*P.FRACTIONAL_TYPES), outside(number, F.col("lo_num").cast("double"), F.col("hi_num").cast("double"), F.col("is_pk")))
            .when(kind == "date", outside(day, F.col("lo_date"), F.col("hi_date"), F.lit(True)))
            .otherwise(outside(second, F.col("lo_ts"), F.col("hi_ts"), F.lit(True))))


def check_records(records: DataFrame, rules: DataFrame, tokens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which records break which rules.

    ``records`` (run_id, sheet_id, table_name, file_id, line_no, names, fields)
    are checked where their header names all columns that a rule concerns and,
    except for missing values, none of them is null.  Returns the counts
    (run_id, table_name, rule, columns, checked, broken) and the broken records
    (file_id, line_no, rules).
    """
    rules = cut_lineage(rules)
    value = F.col("values")[0]
    readable = default_text(value, F.col("spark_type"), F.col("format")).isNotNull()
    named = F.size(F.array_except("concerned", "names")) == 0
    checks = (records.join(sized_broadcast(rules), ["sheet_id", "table_name"]).where(named)
              .withColumn("values", F.transform("concerned", named_field))
              .where((F.col("rule") == "null") | ~F.exists("values", F.isnull))
              .where(~F.col("rule").isin("range", "default") | readable)
              .select("file_id", "line_no", "sheet_id", *CHECK))
    checks = cut_lineage(checks)
    cases = (checks.groupBy("sheet_id", *CHECK).agg(F.count("*").alias("n"))
             .join(sized_broadcast(rules.drop("concerned")), ["sheet_id", "table_name", "rule", "columns"]))

    parents = sized_broadcast(rules.where("rule = 'fk'").select("sheet_id", F.col("table_name").alias("child"), "columns", "parent_table", "parent_columns"))
    known = (records.withColumnRenamed("table_name", "parent_table").join(parents, ["sheet_id", "parent_table"])
             .select("run_id", F.col("child").alias("table_name"), "columns", "parent_table",
                     F.transform("parent_columns", named_field).alias("values")).distinct().withColumn("known", F.lit(True)))
    listed = tokens.select("sheet_id", F.col("list_name").alias("lov_name"), F.array("token").alias("values")).distinct() \
        .withColumn("known", F.lit(True))
    by_value = F.when(F.col("rule") == "key", F.col("n") > 1).when(F.col("rule") == "null", value.isNull()) \
        .when(F.col("rule") == "default", default_text(value, F.col("spark_type"), F.col("format")) != F.col("default_text")) \
        .otherwise(_outside_range(value))
    missing = F.col("known").isNull()
    result = [*CHECK, "n", "broken"]
    judged = (cases.where("rule not in ('fk', 'lov')").withColumn("broken", by_value).select(result)
              .union(cases.where("rule = 'fk'").join(known, ["run_id", "table_name", "columns", "parent_table", "values"], "left")
                     .withColumn("broken", missing).select(result))
              .union(cases.where("rule = 'lov'").join(listed, ["sheet_id", "lov_name", "values"], "left")
                     .withColumn("broken", missing).select(result)))
    judged = cut_lineage(judged)
    counts = judged.groupBy("run_id", "table_name", "rule", "columns").agg(
        F.sum("n").alias("checked"), F.sum(F.when(F.col("broken"), F.col("n")).otherwise(0)).alias("broken"))
    faults = judged.where("broken").select(*[F.col(c).alias(f"_{c}") for c in CHECK])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CHECK]
    broken = checks.join(faults, same, "left_semi").groupBy("file_id", "line_no").agg(
        F.sort_array(F.collect_set(F.concat("rule", F.lit(":"), "columns"))).alias("rules"))
    return counts, broken
