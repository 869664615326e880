"""A small sheet with its list, settings and exported parents, made up for tests."""

from __future__ import annotations

import datetime

from rowsmith.sources.spec import SHEET_FIELDS

# Three tables in a row of references, one that refers to a table without files, and one on its own.
LINES = [
    ("Site", "site_id", {"is_primary_key": "Yes", "data_type": "int", "is_should_be_in_range": "Y", "range_start_value": "1",
                         "range_end_value": "6"}),
    ("Site", "opened", {"data_type": "timestamp", "is_should_be_in_range": "Y", "range_start_value": "2021-03-14 01:30:00",
                        "range_end_value": "2021-03-14 03:30:00"}),
    ("Dept", "dept_id", {"is_primary_key": "Yes", "data_type": "string", "no_of_unique_values": "4", "length": "3"}),
    ("Dept", "site_id", {"data_type": "int", "is_foreign_key": "Yes", "parent_file_name": "Site"}),
    ("Emp", "emp_id", {"is_primary_key": "Yes", "data_type": "int", "no_of_unique_values": "50"}),
    ("Emp", "dept", {"data_type": "string", "is_foreign_key": "Yes", "parent_file_name": "Dept", "parent_column_name": "dept_id",
                     "to_generate_rows_violating_fk": "Yes"}),
    ("Emp", "colour", {"data_type": "string", "is_from_lov": "Yes", "lov_file_name": "colours", "is_not_null": "Yes"}),
    ("Emp", "grade", {"data_type": "int", "default_value": "3"}),
    ("Badge", "badge_id", {"is_primary_key": "Yes", "data_type": "int", "no_of_unique_values": "9"}),
    ("Badge", "site_id", {"data_type": "int", "is_foreign_key": "Yes", "parent_file_name": "Site"}),
    ("Note", "text", {"data_type": "string"}),
]
COLOURS = ["red", "dark, blue", " green"]


def spec_columns(spark):
    rows = [(i, 1, *({"serial_no": str(i), "file_name": table, "column_name": column, **fields}.get(f) for f in SHEET_FIELDS))
            for i, (table, column, fields) in enumerate(LINES, 1)]
    return spark.createDataFrame(rows, "spec_row_id bigint, sheet_id bigint, " + ", ".join(f"{f} string" for f in SHEET_FIELDS))


def lov_lines(spark):
    return spark.createDataFrame([(1, 1, "colours", 0, "red, green"), (2, 1, "colours", 1, "blue,,red")],
                                 "lov_line_id bigint, sheet_id bigint, list_name string, line_no int, line string")


def run_settings(spark, *runs):
    """``runs``: (run_id, status, rows, invalid percent, encoding, whether to generate parents)."""
    when = datetime.datetime(2025, 1, 2, 3, 4, 5)
    rows = [(i, run, 1, 1, when, status, n, percent, 42 + run, when, "in", "out", "lists", ".csv", "|", '"', "\\", encoding, parents)
            for i, (run, status, n, percent, encoding, parents) in enumerate(runs)]
    return spark.createDataFrame(rows, """submission_id bigint, run_id bigint, attempt int, sheet_id bigint,
        submitted_at timestamp_ntz, status string, no_of_rows bigint, invalid_record_percent string, random_key bigint,
        anchor timestamp_ntz, input_file_path string, output_folder_path string, list_of_values_path string,
        output_file_type string, output_delimiter string, output_text_qualifier string, output_escape string,
        output_encoding string, generate_parent_files string""")


def exports(spark, *files):
    """Files and lines from (run_id, table_name, finished, text); comma, double quote, header."""
    heads = [(i, run, table, ",", '"', '"', True, done) for i, (run, table, done, _) in enumerate(files)]
    lines = [(i, n, line) for i, (*_, text) in enumerate(files) for n, line in enumerate(text.split("\n"), 1)]
    return (spark.createDataFrame(heads, """file_id bigint, run_id bigint, table_name string, delimiter string,
                text_qualifier string, escape_char string, has_header boolean, success_marker boolean"""),
            spark.createDataFrame(lines, "file_id bigint, line_no int, raw_line string"))
