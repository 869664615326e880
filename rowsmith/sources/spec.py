"""Spec sheets: load each line into a typed column spec, and validate sheets.

A sheet is the set of ``spec_columns`` rows sharing a ``sheet_id``; each row
is one wanted column, with its 27 fields bound by position.  ``spec_load``
turns the free text into typed fields and picks the column's value rule;
``spec_validate`` lists every reason a sheet cannot be generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions import parse as P
from rowsmith.operators.graph import reachable

# The 27 fields of a sheet line, in sheet order.
SHEET_FIELDS = [
    "serial_no", "file_name", "column_name", "is_primary_key", "to_generate_dup_data", "is_not_null",
    "to_generate_null_rows", "data_type", "length", "decimal", "to_generate_rows_violating_dt", "format",
    "to_generate_rows_violating_format", "is_foreign_key", "parent_file_name", "parent_column_name",
    "to_generate_rows_violating_fk", "is_from_lov", "lov_file_name", "to_generate_rows_violating_lov",
    "default_value", "to_generate_rows_violating_dv", "is_should_be_in_range", "range_start_value",
    "range_end_value", "to_generate_rows_violating_range", "no_of_unique_values",
]

# Violation flags, in the order a column's violations are listed.
VIOLATION_FLAGS = [
    ("dup", "to_generate_dup_data"),
    ("null", "to_generate_null_rows"),
    ("type", "to_generate_rows_violating_dt"),
    ("format", "to_generate_rows_violating_format"),
    ("fk", "to_generate_rows_violating_fk"),
    ("lov", "to_generate_rows_violating_lov"),
    ("default", "to_generate_rows_violating_dv"),
    ("range", "to_generate_rows_violating_range"),
]

# Primary-key domain size when the sheet leaves it blank.
DEFAULT_UNIQUE_VALUES = 10

SPEC_COLUMNS = [
    "sheet_id", "spec_row_id", "table_name", "column_name", "position", "spark_type", "is_pk", "is_not_null",
    "is_fk_flag", "parent_table", "parent_column", "is_lov", "lov_name", "in_range", "range_start", "range_end",
    "format", "default_value", "length", "scale", "unique_values", "rule", "violations",
]


def bind_by_position(raw: DataFrame) -> DataFrame:
    """Name the sheet fields by their position after the two id columns.

    A sheet is read by position, not by header: the third column is always
    ``serial_no`` and so on, whatever the header said.
    """
    cols = raw.columns
    named = [F.col(cols[0]).alias("spec_row_id"), F.col(cols[1]).alias("sheet_id")]
    named += [F.col(cols[2 + i]).cast("string").alias(name) for i, name in enumerate(SHEET_FIELDS) if 2 + i < len(cols)]
    named += [F.lit(None).cast("string").alias(name) for i, name in enumerate(SHEET_FIELDS) if 2 + i >= len(cols)]
    return raw.select(*named)


def spec_load(spec_columns: DataFrame) -> DataFrame:
    """One typed column spec per kept sheet line.

    Lines with a blank column name are skipped; lines of one sheet equal in
    all 27 fields after trimming count once (the lowest ``spec_row_id``).
    """
    raw = bind_by_position(spec_columns)
    raw = raw.filter(F.coalesce(F.trim(F.col("column_name")), F.lit("")) != "")
    same = Window.partitionBy("sheet_id", *[F.trim(F.col(c)) for c in SHEET_FIELDS]).orderBy("spec_row_id")
    kept = raw.withColumn("_copy", F.row_number().over(same)).filter(F.col("_copy") == 1).drop("_copy")

    stype = P.spark_type(F.col("data_type"))
    parent_table = P.trimmed_or_null(F.col("parent_file_name"))
    column_name = F.trim(F.col("column_name"))
    typed = kept.select(
        "sheet_id", "spec_row_id", "serial_no",
        F.trim(F.col("file_name")).alias("table_name"),
        column_name.alias("column_name"),
        stype.alias("spark_type"),
        P.flag(F.col("is_primary_key")).alias("is_pk"),
        P.flag(F.col("is_not_null")).alias("is_not_null"),
        P.flag(F.col("is_foreign_key")).alias("is_fk_flag"),
        parent_table.alias("parent_table"),
        F.coalesce(P.trimmed_or_null(F.col("parent_column_name")), column_name).alias("parent_column"),
        P.flag(F.col("is_from_lov")).alias("is_lov"),
        P.blank_to_null(F.col("lov_file_name")).alias("lov_name"),
        P.flag(F.col("is_should_be_in_range")).alias("in_range"),
        P.blank_to_null(F.col("range_start_value")).alias("range_start"),
        P.blank_to_null(F.col("range_end_value")).alias("range_end"),
        P.blank_to_null(F.col("format")).alias("format"),
        P.blank_to_null(F.col("default_value")).alias("default_value"),
        P.parse_integer(F.col("length"), "int").alias("length"),
        P.parse_integer(F.col("decimal"), "int").alias("scale"),
        F.when(F.coalesce(F.trim(F.col("no_of_unique_values")), F.lit("")) == "", F.lit(DEFAULT_UNIQUE_VALUES))
        .otherwise(P.parse_integer(F.col("no_of_unique_values"), "bigint")).cast("bigint").alias("unique_values"),
        F.filter(F.array(*[F.when(P.flag(F.col(src)), F.lit(name)) for name, src in VIOLATION_FLAGS]),
                 lambda v: v.isNotNull()).alias("violations"),
    )
    ranged_type = F.col("spark_type").isin(*P.NUMERIC_TYPES, *P.TEMPORAL_TYPES)
    rule = (F.when(F.col("parent_table").isNotNull(), "fk")
            .when(F.col("is_lov"), "lov")
            .when(F.col("in_range") & ranged_type, "range")
            .when(F.col("is_pk"), "key")
            .when(F.col("default_value").isNotNull(), "default")
            .otherwise("random"))
    position = F.row_number().over(Window.partitionBy("sheet_id", "table_name").orderBy("spec_row_id"))
    out = typed.withColumn("rule", rule).withColumn("position", position.cast("int"))
    return out.select(*SPEC_COLUMNS, "serial_no")


def range_bounds(spec: DataFrame) -> DataFrame:
    """Add the parsed range bounds of each line as typed columns.

    ``lo_num``/``hi_num`` (decimal) for numbers, ``lo_date``/``hi_date`` for
    dates and ``lo_ts``/``hi_ts`` for timestamps; dates and timestamps are read
    with the line's format or the default pattern.
    """
    t = F.col("spark_type")
    integral = t.isin(*P.INTEGRAL_TYPES)
    fractional = t.isin(*P.FRACTIONAL_TYPES)
    lo_num = F.when(integral, P.parse_integer(F.col("range_start")).cast("decimal(38,12)")) \
        .when(fractional, P.parse_decimal(F.col("range_start")))
    hi_num = F.when(integral, P.parse_integer(F.col("range_end")).cast("decimal(38,12)")) \
        .when(fractional, P.parse_decimal(F.col("range_end")))
    date_fmt = F.coalesce(F.col("format"), F.lit(P.DEFAULT_DATE_FORMAT))
    ts_fmt = F.coalesce(F.col("format"), F.lit(P.DEFAULT_TIMESTAMP_FORMAT))
    return spec.select(
        "*",
        lo_num.alias("lo_num"), hi_num.alias("hi_num"),
        F.when(t == "date", P.parse_date(F.col("range_start"), date_fmt)).alias("lo_date"),
        F.when(t == "date", P.parse_date(F.col("range_end"), date_fmt)).alias("hi_date"),
        F.when(t == "timestamp", P.parse_timestamp(F.col("range_start"), ts_fmt)).alias("lo_ts"),
        F.when(t == "timestamp", P.parse_timestamp(F.col("range_end"), ts_fmt)).alias("hi_ts"),
    )


def _problem(df: DataFrame, name: str, with_column: bool = True) -> DataFrame:
    return df.select("sheet_id", F.lit(name).alias("problem"), "table_name",
                     (F.col("column_name") if with_column else F.lit(None).cast("string")).alias("column_name"))


def spec_validate(spec: DataFrame) -> DataFrame:
    """Every reason a sheet cannot be generated: (sheet_id, problem, table_name, column_name).

    ``spec`` is the output of :func:`spec_load`.  A sheet with no row is valid.
    """
    problems = []
    problems.append(_problem(spec.filter(P.parse_integer(F.col("serial_no")).isNull()), "bad_serial"))

    repeats = spec.groupBy("sheet_id", "table_name", "column_name").count().filter(F.col("count") > 1)
    problems.append(_problem(repeats, "repeated_column"))

    mismatch = (F.col("is_fk_flag") & F.col("parent_table").isNull()) | (~F.col("is_fk_flag") & F.col("parent_table").isNotNull())
    problems.append(_problem(spec.filter(mismatch), "fk_flag_mismatch"))

    tables = spec.select("sheet_id", F.col("table_name").alias("parent_table")).distinct()
    refs = spec.filter(F.col("parent_table").isNotNull())
    problems.append(_problem(refs.join(tables, ["sheet_id", "parent_table"], "left_anti"), "unknown_parent"))

    parent_cols = spec.select("sheet_id", F.col("table_name").alias("parent_table"),
                              F.col("column_name").alias("parent_column")).distinct()
    known = refs.join(tables, ["sheet_id", "parent_table"], "left_semi")
    problems.append(_problem(known.join(parent_cols, ["sheet_id", "parent_table", "parent_column"], "left_anti"),
                             "unknown_parent_column"))

    problems.append(_problem(refs.filter(F.col("parent_table") == F.col("table_name")), "self_reference"))

    edges = (known.filter(F.col("parent_table") != F.col("table_name"))
             .select("sheet_id", F.col("table_name").alias("child"), F.col("parent_table").alias("parent")))
    closure = reachable(edges, "sheet_id", "child", "parent")
    on_cycle = closure.filter(F.col("child") == F.col("parent")).select("sheet_id", F.col("child").alias("table_name"))
    problems.append(_problem(on_cycle, "cycle", with_column=False))

    b = range_bounds(spec.filter(F.col("rule") == "range"))
    t = F.col("spark_type")
    lo_missing = F.when(t.isin(*P.NUMERIC_TYPES), F.col("lo_num").isNull()) \
        .when(t == "date", F.col("lo_date").isNull()).otherwise(F.col("lo_ts").isNull())
    hi_missing = F.when(t.isin(*P.NUMERIC_TYPES), F.col("hi_num").isNull()) \
        .when(t == "date", F.col("hi_date").isNull()).otherwise(F.col("hi_ts").isNull())
    def order(lo, hi):
        return F.when(lo > hi, 1).when(lo == hi, 0).otherwise(-1)
    cmp = F.when(t.isin(*P.NUMERIC_TYPES), order(F.col("lo_num"), F.col("hi_num"))) \
        .when(t == "date", order(F.col("lo_date"), F.col("hi_date"))) \
        .otherwise(order(F.col("lo_ts"), F.col("hi_ts")))
    strict = F.col("is_pk") | t.isin(*P.TEMPORAL_TYPES)
    bad = lo_missing | hi_missing | (cmp > 0) | ((cmp == 0) & strict)
    problems.append(_problem(b.filter(bad), "bad_range"))

    problems.append(_problem(spec.filter((F.col("rule") == "key") & (F.col("unique_values") < 1)), "empty_key_domain"))

    out = problems[0]
    for p in problems[1:]:
        out = out.unionByName(p)
    return out.distinct()


def valid_spec(spec: DataFrame, problems: DataFrame) -> DataFrame:
    """Lines of sheets that have no problem."""
    return spec.join(problems.select("sheet_id").distinct(), "sheet_id", "left_anti")
