"""Sheets read and checked line by line in plain Python, to compare the library's results with."""

from __future__ import annotations

import datetime
import re
from collections import defaultdict

from rowsmith.sources.spec import SHEET_FIELDS, VIOLATION_FLAGS

PATTERNS = {"dd": "%d", "MMM": "%b", "MM": "%m", "yyyy": "%Y", "HH": "%H", "mm": "%M", "ss": "%S", "'T'": "T"}
INTEGRAL, NUMERIC, TEMPORAL = ("int", "bigint"), ("int", "bigint", "float", "double"), ("date", "timestamp")
TYPES = {t: t for t in ("int", "bigint", "float", "double", "date", "timestamp", "boolean")} | {
    "smallint": "int", "long": "bigint", "time": "timestamp"}


def integer(text):
    return int(text.strip(" ")) if text is not None and re.fullmatch(r"[+-]?[0-9]+", text.strip(" ")) else None


def moment(text, pattern):
    """A date or time that follows a Java pattern strictly, else None."""
    form = re.sub("dd|MMM|MM|yyyy|HH|mm|ss|'T'", lambda m: PATTERNS[m[0]], pattern)
    try:
        read = datetime.datetime.strptime((text or "").strip(" "), form)
    except ValueError:
        return None
    return read if read.strftime(form) == text.strip(" ") else None


def flag(text):
    return text is not None and text.strip(" ").lower() not in ("", "no", "n", "false")


def text_or_none(text):
    return None if text is None or not text.strip(" ") else text


def load(rows):
    """Kept lines as dictionaries, in the order of spec_row_id."""
    lines, seen, places = [], set(), defaultdict(int)
    for r in sorted(rows, key=lambda r: r["spec_row_id"]):
        same = (r["sheet_id"], *(r[f] and r[f].strip(" ") for f in SHEET_FIELDS))
        if text_or_none(r["column_name"]) is None or same in seen:
            continue
        seen.add(same)
        table, column = r["file_name"] and r["file_name"].strip(" "), r["column_name"].strip(" ")
        places[r["sheet_id"], table] += 1
        parent = text_or_none(r["parent_file_name"])
        line = {
            "sheet_id": r["sheet_id"], "spec_row_id": r["spec_row_id"], "table_name": table, "column_name": column,
            "position": places[r["sheet_id"], table], "spark_type": TYPES.get((r["data_type"] or "").strip(" ").lower(), "string"),
            "is_pk": flag(r["is_primary_key"]), "is_not_null": flag(r["is_not_null"]), "is_fk_flag": flag(r["is_foreign_key"]),
            "parent_table": parent and parent.strip(" "), "parent_column": (text_or_none(r["parent_column_name"]) or column).strip(" "),
            "is_lov": flag(r["is_from_lov"]), "lov_name": text_or_none(r["lov_file_name"]), "in_range": flag(r["is_should_be_in_range"]),
            "range_start": text_or_none(r["range_start_value"]), "range_end": text_or_none(r["range_end_value"]),
            "format": text_or_none(r["format"]), "default_value": text_or_none(r["default_value"]),
            "length": integer(r["length"]), "scale": integer(r["decimal"]),
            "unique_values": 10 if text_or_none(r["no_of_unique_values"]) is None else integer(r["no_of_unique_values"])}
        line["rule"] = ("fk" if parent else "lov" if line["is_lov"] else
                        "range" if line["in_range"] and line["spark_type"] in NUMERIC + TEMPORAL else
                        "key" if line["is_pk"] else "default" if line["default_value"] is not None else "random")
        line["violations"] = [name for name, field in VIOLATION_FLAGS if flag(r[field])]
        line["serial"] = integer(r["serial_no"])
        lines.append(line)
    return lines


def bounds(line):
    """Start and end of a line's range in its type, None where unreadable."""
    kind = line["spark_type"]
    if kind in TEMPORAL:
        pattern = line["format"] or ("yyyy-MM-dd" if kind == "date" else "yyyy-MM-dd HH:mm:ss")
        return [moment(line[b], pattern) for b in ("range_start", "range_end")]
    read = integer if kind in INTEGRAL else lambda t: float(t) if t and re.fullmatch(r"\s*[+-]?\d+(\.\d*)?\s*", t) else None
    return [read(line[b]) for b in ("range_start", "range_end")]


def problems(lines):
    """Every (sheet_id, problem, table_name, column_name)."""
    found = set()
    tables, columns, parents = defaultdict(set), defaultdict(int), defaultdict(set)
    for x in lines:
        tables[x["sheet_id"]].add(x["table_name"])
        columns[x["sheet_id"], x["table_name"], x["column_name"]] += 1
        if x["parent_table"] and x["parent_table"] != x["table_name"]:
            parents[x["sheet_id"], x["table_name"]].add(x["parent_table"])

    def above(sheet, table):
        reached, open_ = set(), [table]
        while open_:
            for p in parents.get((sheet, open_.pop()), ()):
                if p not in reached:
                    reached.add(p)
                    open_.append(p)
        return reached

    for x in lines:
        sheet, table, parent = x["sheet_id"], x["table_name"], x["parent_table"]
        start, end = bounds(x) if x["rule"] == "range" else (0, 1)
        strict = x["is_pk"] or x["spark_type"] in TEMPORAL
        checks = {
            "bad_serial": x["serial"] is None,
            "repeated_column": columns[sheet, table, x["column_name"]] > 1,
            "fk_flag_mismatch": x["is_fk_flag"] != bool(parent),
            "unknown_parent": parent and parent not in tables[sheet],
            "unknown_parent_column": parent and parent in tables[sheet] and not columns.get((sheet, parent, x["parent_column"])),
            "self_reference": parent and parent == table,
            "bad_range": start is None or end is None or start > end or (strict and start == end),
            "empty_key_domain": x["rule"] == "key" and x["unique_values"] is not None and x["unique_values"] < 1}
        found |= {(sheet, name, table, x["column_name"]) for name, broken in checks.items() if broken}
        if table in above(sheet, table):
            found.add((sheet, "cycle", table, None))
    return found


def relationships(lines):
    """(sheet_id, table_name, parent_table, group_no, child_columns, parent_columns, in_key) of all references."""
    groups = defaultdict(list)
    for x in sorted((x for x in lines if x["rule"] == "fk"), key=lambda x: x["position"]):
        mine = groups[x["sheet_id"], x["table_name"], x["parent_table"]]
        if not mine or x["parent_column"] in [y["parent_column"] for y in mine[-1]]:
            mine.append([])
        mine[-1].append(x)
    return [(*key, no, [x["column_name"] for x in g], [x["parent_column"] for x in g], all(x["is_pk"] for x in g))
            for key, mine in groups.items() for no, g in enumerate(mine, 1)]


def tokens(rows):
    """Tokens of each list, in order."""
    lists = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["line_no"], r["lov_line_id"])):
        lists[r["sheet_id"], r["list_name"]] += [t for t in r["line"].split(",") if t]
    return lists
