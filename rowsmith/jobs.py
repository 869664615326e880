"""Jobs: one function of ``(spark, folder)`` per job, over the input tables of ``folder``.

``folder`` holds one Parquet table per name (``spec_columns``, ``lov_lines``,
``run_settings``, ``export_files``, ``export_lines``, ``departments``,
``employees``...).  Each job reads what it needs, calls the library and
returns a DataFrame; jobs that write tables write under the session's output
root (see :mod:`rowsmith.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions import values as V
from rowsmith.functions.draw import draw
from rowsmith.operators import hierarchy as HI
from rowsmith.operators import keys as K
from rowsmith.operators import latest as LT
from rowsmith.operators import profiles as PR
from rowsmith.operators import relations as RL
from rowsmith.operators import violations as VI
from rowsmith.operators.indexing import expand_ranges
from rowsmith.plans import catalog as CA
from rowsmith.plans import children as CH
from rowsmith.plans import columns as CO
from rowsmith.plans import exports as EX
from rowsmith.plans import generate as GE
from rowsmith.plans import readback as RB
from rowsmith.plans import resume as RS
from rowsmith.plans import rules as RU
from rowsmith.session import cut_lineage, fresh_folder, lasting_folder, sized_broadcast, without_time_zone
from rowsmith.sources import delimited as DL
from rowsmith.sources import exports as XP
from rowsmith.sources import lists as LS
from rowsmith.sources import settings as ST
from rowsmith.sources import spec as SP
from rowsmith.sources import tables as TB
from rowsmith.sources.tables import read_table
from rowsmith.streaming import merges as SM

DEFAULT_SEED = 42
ANCHOR = "2024-01-01 00:00:00"
EMPLOYEE_COLUMNS = ["emp_id", "key_id", "gender", "join_date", "dept_id", "manager_emp_id", "salary", "email",
                    "status", "notes", "loaded_at"]
# Share of rows, in percent, that the injection jobs over employees put in the quota.
EMPLOYEE_INVALID_PERCENT = 10


def _employees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employees")


def _departments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "departments")


def _employee_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _employees(spark, folder).select("emp_id").distinct()


def _tag_draw(seed: int, column: str, purpose: str = "value"):
    return draw(seed, F.col("emp_id"), "employees", column, purpose)


# --- Spec sheets, lists and settings -------------------------------------------------------------

def spec_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed column spec per kept sheet line."""
    return SP.spec_load(read_table(spark, folder, "spec_columns")).drop("serial_no")


def spec_validate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every reason a sheet cannot be generated."""
    return SP.spec_validate(SP.spec_load(read_table(spark, folder, "spec_columns")))


def lov_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered tokens of every list-of-values file."""
    return LS.lov_load(read_table(spark, folder, "lov_lines"))


def config_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Effective, typed settings of every run."""
    return ST.config_load(read_table(spark, folder, "run_settings"), read_table(spark, folder, "spec_columns"))


def missing_lists_job(spark: SparkSession, folder: str) -> DataFrame:
    """List columns whose list file is unnamed, absent or empty."""
    lines = read_table(spark, folder, "lov_lines")
    spec = SP.spec_load(read_table(spark, folder, "spec_columns"))
    return LS.missing_lists(spec, lines, LS.lov_load(lines))


def row_source_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row ids 0 .. rows - 1 for every valid run."""
    runs = config_load_job(spark, folder).filter(F.col("valid")).select("run_id", "rows")
    return expand_ranges(runs, F.lit(0), F.col("rows"), "rid").select("run_id", "rid")


def gender_list(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of the 'gender' list in the first sheet that has one: (ordinal, token)."""
    return LS.first_sheet_list(LS.lov_load(read_table(spark, folder, "lov_lines")), "gender")


# --- Column generators over the employee ids -----------------------------------------------------

def gen_int_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Unconstrained integer in [0, 4) per employee."""
    return _employee_ids(spark, folder).select("emp_id", V.gen_int(_tag_draw(seed, "value")).alias("value"))


def gen_double_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Unit-interval double and float per employee."""
    return _employee_ids(spark, folder).select(
        "emp_id", V.gen_double(_tag_draw(seed, "value")).alias("value"),
        V.gen_float(_tag_draw(seed, "value_float")).alias("value_float"))


def gen_boolean_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fair boolean per employee."""
    return _employee_ids(spark, folder).select("emp_id", V.gen_boolean(_tag_draw(seed, "value")).alias("value"))


def gen_string_job(spark: SparkSession, folder: str) -> DataFrame:
    """Column name 'code' followed by the employee id."""
    return _employee_ids(spark, folder).select("emp_id", V.gen_string("code", F.col("emp_id")).alias("value"))


def gen_datetime_near_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                          anchor: str = ANCHOR) -> DataFrame:
    """Timestamp and date about half a year around a fixed anchor, with the timestamp's text."""
    a = F.lit(anchor).cast("timestamp_ntz")
    value = V.gen_timestamp_near(_tag_draw(seed, "value"), a)
    return _employee_ids(spark, folder).select(
        "emp_id", value.alias("value"), V.gen_date_near(_tag_draw(seed, "value_date"), a).alias("value_date"),
    ).withColumn("text", F.col("value").cast("string"))  # date_format() would pass through the session's time zone


def gen_int_range_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, lo: int = -5,
                      hi: int = 5) -> DataFrame:
    """Integer in [lo, hi], both ends included."""
    return _employee_ids(spark, folder).select(
        "emp_id", V.gen_int_range(_tag_draw(seed, "value"), lo, hi).cast("int").alias("value"))


def gen_double_range_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, lo: str = "0.2",
                         hi: str = "0.8") -> DataFrame:
    """Real in [lo, hi] rounded to three places."""
    return _employee_ids(spark, folder).select(
        "emp_id", V.gen_scaled_range(_tag_draw(seed, "value"), lo, hi, V.DEFAULT_SCALE).alias("value"))


def gen_scale_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, lo: str = "0.5", hi: str = "99.99",
                  scale: int = 2) -> DataFrame:
    """Real in [lo, hi] with the declared number of decimal places."""
    return _employee_ids(spark, folder).select(
        "emp_id", V.gen_scaled_range(_tag_draw(seed, "value"), lo, hi, scale).alias("value"))


def gen_date_range_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, fmt: str = "dd/MM/yyyy",
                       start: str = "27/02/2024", end: str = "02/03/2024") -> DataFrame:
    """Date in [start, end) read with the column's format, with its text in that format."""
    s = F.to_date(F.lit(start), fmt)
    e = F.to_date(F.lit(end), fmt)
    value = V.gen_date_range(_tag_draw(seed, "value"), s, e)
    return _employee_ids(spark, folder).select("emp_id", value.alias("value")) \
        .withColumn("text", F.date_format("value", fmt))


def gen_timestamp_range_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED,
                            start: str = "1950-01-01 00:00:00", end: str = "2050-01-01 00:00:00") -> DataFrame:
    """Whole-second timestamp in [start, end), keeping the time of day."""
    value = V.gen_timestamp_range(_tag_draw(seed, "value"), F.lit(start).cast("timestamp_ntz"),
                                  F.lit(end).cast("timestamp_ntz"))
    return _employee_ids(spark, folder).select("emp_id", value.alias("value"))


def gen_lov_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Token drawn with replacement from the 'gender' list, repeats weighing more."""
    tokens = gender_list(spark, folder).cache()
    n = tokens.count()
    ids = _employee_ids(spark, folder)
    if n == 0:
        return ids.select("emp_id", F.lit(None).cast("string").alias("value")).limit(0)
    picked = ids.withColumn("ordinal", V.pick_position(_tag_draw(seed, "value"), n).cast("int"))
    return picked.join(sized_broadcast(tokens), "ordinal").select("emp_id", F.col("token").alias("value"))


def gen_length_job(spark: SparkSession, folder: str, length: int = 8) -> DataFrame:
    """String column 'remark' (name then id) cut to its declared length."""
    return _employee_ids(spark, folder).select(
        "emp_id", V.cut_length(V.gen_string("remark", F.col("emp_id")), length).alias("value"))


# --- Existing tables: merges, profiles and checks ------------------------------------------------

def employees_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per (emp_id, key_id)."""
    return LT.employees_latest(_employees(spark, folder))


def departments_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per department."""
    return LT.departments_latest(_departments(spark, folder))


def pk_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """One whole employees row per (emp_id, key_id)."""
    return LT.any_row_per_key(_employees(spark, folder), ["emp_id", "key_id"])


def pk_duplicate_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys held by two or more rows, with their number of distinct versions."""
    return PR.duplicate_key_report(_employees(spark, folder), ["emp_id", "key_id"])


def orphan_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per missing department or manager id."""
    emp = _employees(spark, folder)
    dept = PR.orphan_counts(emp, "dept_id", _departments(spark, folder).select("dept_id"), "dept")
    mgr = PR.orphan_counts(emp, "manager_emp_id", emp.select("emp_id"), "manager")
    return dept.unionByName(mgr)


def null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls and blanks per column of employees and departments."""
    return PR.null_profile(_employees(spark, folder), "employees").unionByName(
        PR.null_profile(_departments(spark, folder), "departments"))


def column_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct counts, uniqueness and string lengths per column of employees and departments."""
    return PR.column_profile(_employees(spark, folder), "employees").unionByName(
        PR.column_profile(_departments(spark, folder), "departments"))


def approx_distinct_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched distinct counts per employees column."""
    return PR.approx_distinct_profile(_employees(spark, folder))


def approx_salary_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched median and 90th percentile salary per department."""
    return PR.salary_quantiles(_employees(spark, folder))


def dept_headcount_topk_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten departments with most current employees."""
    return PR.headcount_topk(LT.employees_latest(_employees(spark, folder)), 10)


def join_date_format_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Join dates counted by whether they follow dd/MM/yyyy strictly."""
    return PR.date_format_verdicts(_employees(spark, folder), "join_date", "dd/MM/yyyy")


def gender_list_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each gender value of employees checked against the 'gender' list."""
    return PR.list_check(_employees(spark, folder), "gender", gender_list(spark, folder))


def validate_employee_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Label each employee row by its department key; write valid rows and a quarantine table."""
    labelled = RL.label_references(_employees(spark, folder), "dept_id", _departments(spark, folder), "dept_id")
    target = fresh_folder(spark, "validate_employee_keys")
    (labelled.withColumn("table", F.when(F.col("verdict") == "valid", "valid").otherwise("quarantine"))
     .write.mode("errorifexists").partitionBy("table").parquet(target))
    return spark.read.parquet(target).select(*EMPLOYEE_COLUMNS, "verdict")


def equi_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join of employees to departments on dept_id, chosen columns."""
    return RL.equi_join(_employees(spark, folder), _departments(spark, folder), ["dept_id"], ["dept_id"], "full",
                        left_cols=["emp_id", "key_id", ("dept_id", "left_dept_id")],
                        right_cols=[("dept_id", "right_dept_id"), "dept_name"])


# --- Keys and relationships over the existing tables ---------------------------------------------

def fk_parent_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (emp_id, key_id) parent tuples, renamed for a child, with a dense index."""
    return RL.parent_key_index(_employees(spark, folder), ["emp_id", "key_id"], ["parent_emp_id", "parent_key_id"])


def fk_shared_pk_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-to-one child of departments: one row per distinct dept_id with a dense rid."""
    return RL.parent_key_index(_departments(spark, folder), ["dept_id"], out="rid")


def fk_assign_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A random existing department for every employee id."""
    index = RL.parent_key_index(_departments(spark, folder), ["dept_id"]).cache()
    parents = index.count()
    return RL.assign_parent(_employee_ids(spark, folder), F.col("emp_id"), index, parents, seed,
                            out_cols=["emp_id", "dept_id"])


def fk_cross_job(spark: SparkSession, folder: str) -> DataFrame:
    """Junction table: every (dept_id, key_id) pair of the two parents exactly once."""
    a = RL.parent_key_index(_departments(spark, folder), ["dept_id"]).cache()
    b = RL.parent_key_index(_employees(spark, folder), ["key_id"]).cache()
    return RL.cross_keys(a, a.count(), b, b.count()).select("dept_id", "key_id")


def pk_composite_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinals decoded into (dept_id, key_id), departments varying slowest, both ascending."""
    a = RL.sorted_key_index(_departments(spark, folder), "dept_id").cache()
    b = RL.sorted_key_index(_employees(spark, folder), "key_id").cache()
    return RL.cross_keys(a, a.count(), b, b.count()).select("ordinal", "dept_id", "key_id")


def fk_child_keys_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, per_parent: int = 5,
                      line_lo: int = 1, line_hi: int = 30) -> DataFrame:
    """Child keys (dept_id, line_no): a parent key and an own line number, cut to N = 5 F rows."""
    index = RL.parent_key_index(_departments(spark, folder), ["dept_id"]).cache()
    parents = index.count()
    lines = line_hi - line_lo
    plan = spark.createDataFrame([(1, parents * lines, parents * per_parent)], "t int, k bigint, n bigint")
    picked = K.pick_ordinals(plan, ["t"], "k", "n", F.lit(seed), ["fk_child_keys"])
    decoded = picked.select(K.digit(F.col("ordinal"), lines, parents).alias("idx"),
                            (F.pmod(F.col("ordinal"), F.lit(lines)) + line_lo).cast("int").alias("line_no"))
    return decoded.join(sized_broadcast(index), "idx").select("dept_id", "line_no")


def sample_rows_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Simple random sample of a tenth of the employee rows, without replacement."""
    counted = _employees(spark, folder).groupBy(*EMPLOYEE_COLUMNS).agg(F.count("*").alias("_copies"))
    # A row is told apart by its content and the number of its copy, whatever file it lies in.
    rows = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))))
    return K.sample_rows(rows, [F.col(c) for c in EMPLOYEE_COLUMNS + ["_copy"]], 10, seed).select(*EMPLOYEE_COLUMNS)


# --- Invalid quota and injections over employees -------------------------------------------------

def _quota(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    emp = _employees(spark, folder)
    order = ["emp_id", "key_id", "loaded_at"] + [c for c in EMPLOYEE_COLUMNS if c not in ("emp_id", "key_id", "loaded_at")]
    marked, start = VI.mark_quota(emp, order, EMPLOYEE_INVALID_PERCENT)
    return marked, start


def invalid_quota_job(spark: SparkSession, folder: str) -> DataFrame:
    """Employees rows numbered in key order, the last tenth flagged as the invalid quota."""
    marked, _ = _quota(spark, folder)
    return marked.select("rid", "emp_id", "key_id", "bad")


def inject_nulls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quota rows get a null salary."""
    marked, _ = _quota(spark, folder)
    return VI.inject_nulls(marked, "salary")


def inject_null_patterns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quota rows walk through every null pattern over five columns."""
    marked, start = _quota(spark, folder)
    return VI.inject_null_patterns(marked, ["gender", "join_date", "salary", "email", "status"], start)


def inject_type_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """dept_id becomes text; quota rows hold the text 'dept_id'."""
    marked, _ = _quota(spark, folder)
    return VI.inject_type_violations(marked, "dept_id")


def inject_duplicates_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Quota rows repeat the email of a random valid row."""
    marked, start = _quota(spark, folder)
    return VI.inject_duplicates(marked, "email", start, seed)


def inject_format_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quota rows' join_date rendered in a pattern dd/MM/yyyy cannot read."""
    marked, _ = _quota(spark, folder)
    return VI.inject_format_violations(marked, "join_date", "dd/MM/yyyy")


def inject_fk_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quota rows get a department id that no department has."""
    marked, _ = _quota(spark, folder)
    return VI.inject_fk_violations(marked, "dept_id", _departments(spark, folder), "dept_id")


def inject_lov_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quota rows get a gender outside the 'gender' list."""
    marked, _ = _quota(spark, folder)
    return VI.inject_lov_violations(marked, "gender", gender_list(spark, folder))


def inject_default_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Added column source with default 'import'; quota rows hold another value."""
    marked, _ = _quota(spark, folder)
    return VI.inject_default_violations(marked, "source", "import", "string")


def inject_range_violations_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """key_id declared in [1, 3]; quota rows get 0 or 4."""
    marked, _ = _quota(spark, folder)
    return VI.inject_range_violations(marked, "key_id", 1, 3, seed)


# --- Catalog of sheets and generation ------------------------------------------------------------

def _valid_spec(spark: SparkSession, folder: str) -> DataFrame:
    spec = cut_lineage(SP.spec_load(read_table(spark, folder, "spec_columns")))
    return SP.valid_spec(spec, SP.spec_validate(spec))


def table_order_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tables of each valid sheet with their dependency level and parents."""
    return CA.table_order(_valid_spec(spark, folder))


def fk_relationships_job(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-key relationships of each valid sheet, composite keys kept together."""
    return CA.fk_relationships(_valid_spec(spark, folder)).select(
        "sheet_id", "table_name", "parent_table", "group_no", "child_columns", "parent_columns", "in_key")


def key_space_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Domain size of every key digit of every valid table."""
    return CA.key_space_sizes(_valid_spec(spark, folder), LS.lov_load(read_table(spark, folder, "lov_lines")))


def generate_database_job(spark: SparkSession, folder: str) -> DataFrame:
    """Generate every valid run's tables, write them as delimited folders, report row counts."""
    return GE.generate_database(spark, read_table(spark, folder, "spec_columns"), read_table(spark, folder, "lov_lines"),
                                read_table(spark, folder, "run_settings"), fresh_folder(spark, "generate_database"))


def _generation_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_table(spark, folder, t) for t in ("spec_columns", "lov_lines", "run_settings")]


def generate_database_resume_job(spark: SparkSession, folder: str) -> DataFrame:
    """Finish the runs that stopped, failed or hung, writing only tables without a complete file."""
    return RS.resume_runs(spark, *_generation_inputs(spark, folder), read_table(spark, folder, "export_files"),
                          lasting_folder(spark, "generate_database_resume"))


def generated_readback_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read back all generated tables as written, and compare row counts and keys with the report."""
    return RB.generated_readback(spark, *_generation_inputs(spark, folder), fresh_folder(spark, "generated_readback"))


def generated_fk_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Check every reference of every generated table, as written, against its parent."""
    return RB.generated_fk_audit(spark, *_generation_inputs(spark, folder), fresh_folder(spark, "generated_fk_audit"))


def generate_dirty_database_job(spark: SparkSession, folder: str) -> DataFrame:
    """Generate the runs that ask for invalid rows, label those rows and count each injected violation."""
    return GE.generate_dirty_database(
        spark, read_table(spark, folder, "spec_columns"), read_table(spark, folder, "lov_lines"),
        read_table(spark, folder, "run_settings"), fresh_folder(spark, "generate_dirty_database"))


def pk_sequence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Domain 1 .. n of every plain numeric key column of valid sheets."""
    return CA.pk_sequence(_valid_spec(spark, folder))


def pk_string_job(spark: SparkSession, folder: str) -> DataFrame:
    """Domain <column>_1 .. <column>_n of every plain string key column of valid sheets."""
    return CA.pk_string(_valid_spec(spark, folder))


def pk_range_job(spark: SparkSession, folder: str) -> DataFrame:
    """Domain start .. end - 1 of every ranged integer key column of valid sheets."""
    return CA.pk_range(_valid_spec(spark, folder))


def pk_lov_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tokens of every list key column of valid sheets."""
    return CA.pk_lov(_valid_spec(spark, folder), LS.lov_load(read_table(spark, folder, "lov_lines")))


def pk_temporal_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, anchor: str = ANCHOR) -> DataFrame:
    """Distinct date and timestamp key values of valid sheets, one per slot."""
    return CA.pk_temporal(_valid_spec(spark, folder), LS.lov_load(read_table(spark, folder, "lov_lines")),
                          F.lit(anchor).cast("timestamp_ntz"), F.lit(seed))


def gen_default_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every default of every sheet, checked against its column's type."""
    spec = SP.spec_load(read_table(spark, folder, "spec_columns")).filter(F.col("rule") == "default")
    value = GE.default_text(F.col("default_value"), F.col("spark_type"), F.col("format"))
    return spec.select("spec_row_id", "sheet_id", "spark_type", value.alias("value")) \
        .withColumn("ok", F.col("value").isNotNull())


def add_columns_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, anchor: str = ANCHOR) -> DataFrame:
    """Every employee id with the generated columns of the widest table that a valid sheet describes."""
    loaded = cut_lineage(SP.spec_load(read_table(spark, folder, "spec_columns")))
    spec = cut_lineage(CO.widest_table(SP.valid_spec(loaded, SP.spec_validate(loaded))))
    tokens = cut_lineage(LS.lov_load(read_table(spark, folder, "lov_lines")))
    ids = _employee_ids(spark, folder).withColumnRenamed("emp_id", "row_id")
    return CO.add_columns(ids, "row_id", spec, tokens, seed, anchor)


def export_completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: tables its sheet defines against files it wrote and finished."""
    runs = config_load_job(spark, folder)
    spec = SP.spec_load(read_table(spark, folder, "spec_columns"))
    return EX.export_completeness(runs, spec, read_table(spark, folder, "export_files"))


def _export_records(spark: SparkSession, folder: str) -> DataFrame:
    return XP.parse_exports(read_table(spark, folder, "export_files"), read_table(spark, folder, "export_lines"))


def read_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every record line of the exported files, parsed in its file's dialect.

    Good records go to one folder with the names of their fields, the other
    lines to a quarantine folder as they stand.
    """
    target = fresh_folder(spark, "read_exports")
    records = _export_records(spark, folder)
    (records.withColumn("raw_line", F.when(~F.col("good"), F.col("raw_line")))
     .withColumn("table", F.when(F.col("good"), "records").otherwise("quarantine"))
     .write.partitionBy("table").parquet(target))
    return spark.read.schema(records.schema).parquet(target).select("file_id", "line_no", "good", "fields")


def export_type_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exported fields that don't read as the type their sheet declares, counted by column."""
    return EX.export_type_check(_export_records(spark, folder), read_table(spark, folder, "export_files"),
                                config_load_job(spark, folder), SP.spec_load(read_table(spark, folder, "spec_columns")))


def export_rule_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exported records checked against the rules of their sheet; those that break one are quarantined with its name."""
    with without_time_zone(spark):
        spec, tokens = cut_lineage(_valid_spec(spark, folder)), cut_lineage(LS.lov_load(read_table(spark, folder, "lov_lines")))
        files = read_table(spark, folder, "export_files").where("has_header and success_marker")
        sheets = spec.select("sheet_id").distinct()
        of_file = files.join(config_load_job(spark, folder).select("run_id", "sheet_id"), "run_id").join(sheets, "sheet_id", "left_semi")
        records = cut_lineage(XP.parse_exports(files, read_table(spark, folder, "export_lines")).where("good").join(
            sized_broadcast(of_file.select("file_id", "run_id", "sheet_id", "table_name")), "file_id"))
        counts, broken = RU.check_records(records, RU.sheet_rules(spec, tokens), tokens)
        records.select("file_id", "line_no", "run_id", "table_name", "raw_line").join(broken, ["file_id", "line_no"]).write.parquet(
            fresh_folder(spark, "export_rule_check") + "/quarantine")
        return counts


def export_reconcile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that finished runs should have written against the records in their files."""
    return EX.export_reconcile(_export_records(spark, folder), read_table(spark, folder, "export_files"),
                               GE.expected_rows(spark, read_table(spark, folder, "spec_columns"),
                                                read_table(spark, folder, "lov_lines"), read_table(spark, folder, "run_settings"),
                                                fresh_folder(spark, "export_reconcile")))


def generate_children_job(spark: SparkSession, folder: str) -> DataFrame:
    """Generate only child tables, against the parents in the runs' own exported files."""
    return CH.generate_children(
        spark, *(read_table(spark, folder, t) for t in ("spec_columns", "lov_lines", "run_settings", "export_files", "export_lines")),
        fresh_folder(spark, "generate_children"))


def csv_sink_dialect_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write employees as pipe-delimited text and read it back with the same dialect."""
    emp = _employees(spark, folder)
    dialect = DL.Dialect(delimiter="|", qualifier='"', escape="\\", encoding="UTF-8")
    target = fresh_folder(spark, "csv_sink_dialect")
    DL.write_delimited(emp, target, dialect)
    return DL.read_delimited(spark, target, emp.schema, dialect)


# --- Streaming ------------------------------------------------------------------------------------

def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_folder(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def stream_employees_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current row per employee key, kept up to date from a stream of loads."""
    path = TB.table_path(folder, "employees")
    schema = _employees(spark, folder).schema
    target, ckpt = _stream_folders(spark, "stream_employees_latest")
    SM.merge_latest(SM.file_stream(spark, path, schema), ["emp_id", "key_id"], "loaded_at", target, ckpt)
    return SM.read_latest(spark, target, ["emp_id", "key_id"], "loaded_at", EMPLOYEE_COLUMNS)


def stream_fk_validate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Employee rows streamed in, routed to a valid table or to quarantine by their department key."""
    path = TB.table_path(folder, "employees")
    schema = _employees(spark, folder).schema
    target, ckpt = _stream_folders(spark, "stream_fk_validate")
    SM.route_by_reference(SM.file_stream(spark, path, schema), "dept_id", _departments(spark, folder), "dept_id",
                          target, ckpt)
    return spark.read.parquet(target).select(*EMPLOYEE_COLUMNS, "verdict")


def stream_run_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current status of every run from a stream of submissions."""
    path = TB.table_path(folder, "run_settings")
    schema = read_table(spark, folder, "run_settings").schema
    target, ckpt = _stream_folders(spark, "stream_run_status")
    SM.keep_summaries(SM.file_stream(spark, path, schema), SM.summarise_submissions, target, ckpt)
    return SM.read_run_status(spark, target)


def stream_dept_headcount_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct employees per department from a stream of employee loads."""
    path = TB.table_path(folder, "employees")
    schema = _employees(spark, folder).schema
    target, ckpt = _stream_folders(spark, "stream_dept_headcount")
    SM.keep_summaries(SM.file_stream(spark, path, schema), SM.summarise_headcount, target, ckpt)
    return SM.read_headcount(spark, target)


def manager_chain_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's chain of managers: ok with its depth, dangling or circular."""
    return HI.chain_status(HI.managers_of(LT.employees_latest(_employees(spark, folder))))


def external_parents_job(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED, rows: int = 400) -> DataFrame:
    """Generate only the Employee child against the existing departments table and write it."""
    child = GE.generate_child_of_existing(spark, _departments(spark, folder), "dept_id", gender_list(spark, folder),
                                          seed, rows)
    target = fresh_folder(spark, "external_parents")
    dialect = DL.Dialect(delimiter=",", qualifier='"', escape="\\", encoding="UTF-8")
    DL.write_delimited(child, target, dialect)
    return DL.read_delimited(spark, target, child.schema, dialect)
