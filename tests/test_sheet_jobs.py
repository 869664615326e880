"""Jobs over spec sheets, lists and runs, compared with a line-by-line version in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from comparing import spark_rows
from rowsmith import jobs
from rowsmith.sources.spec import SPEC_COLUMNS

import plain_sheets as plain


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def sheets(request, data_root):
    """The folder, its parsed lines, those of valid sheets, and its lists."""
    folder = f"{data_root}/{request.param}"
    lines = plain.load(pq.read_table(f"{folder}/spec_columns.parquet").to_pylist())
    broken = {p[0] for p in plain.problems(lines)}
    lists = plain.tokens(pq.read_table(f"{folder}/lov_lines.parquet").to_pylist())
    return folder, lines, [x for x in lines if x["sheet_id"] not in broken], lists


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


def test_lines_and_their_problems(spark, sheets):
    folder, lines, *_ = sheets
    assert spark_rows(jobs.spec_load_job(spark, folder).select(SPEC_COLUMNS)) == ordered([x[c] for c in SPEC_COLUMNS] for x in lines)
    assert spark_rows(jobs.spec_validate_job(spark, folder)) == ordered(plain.problems(lines))


def test_relationships_and_table_order(spark, sheets):
    folder, _, valid, _ = sheets
    assert spark_rows(jobs.fk_relationships_job(spark, folder)) == ordered(plain.relationships(valid))
    parents = defaultdict(set)
    for x in valid:
        parents[x["sheet_id"], x["table_name"]] |= {x["parent_table"]} - {None}

    def level(sheet, table):
        return max((1 + level(sheet, p) for p in parents[sheet, table]), default=0)

    assert spark_rows(jobs.table_order_job(spark, folder)) == ordered((*k, level(*k), sorted(p)) for k, p in list(parents.items()))


def test_key_domains(spark, sheets):
    folder, _, valid, lists = sheets
    sizes = [(s, t, "fk", f"{p}#{no}", None) for s, t, p, no, children, _, _ in plain.relationships(valid)
             if any(x["is_pk"] for x in valid if (x["sheet_id"], x["table_name"]) == (s, t) and x["column_name"] in children)]
    numbers, names, ranges, listed, slots = [], [], [], [], {}
    for x in valid:
        key, kind, n = (x["sheet_id"], x["table_name"], x["column_name"]), x["spark_type"], x["unique_values"]
        if not x["is_pk"] or x["rule"] == "fk":
            continue
        if x["rule"] == "range":
            start, end = plain.bounds(x)
            n = ((end - start).days if kind == "date" else math.ceil((end - start).total_seconds()) if kind == "timestamp"
                 else math.ceil(end) - math.ceil(start))
            if kind in plain.INTEGRAL:
                ranges += [(*key, v) for v in range(start, end)]
        elif x["rule"] == "lov":
            distinct = list(dict.fromkeys(lists[x["sheet_id"], x["lov_name"]]))
            listed += [(*key, i, token) for i, token in enumerate(distinct)]
            n = len(distinct)
        elif kind in plain.NUMERIC:
            numbers += [(*key, v) for v in range(1, n + 1)]
        elif kind == "string":
            names += [(*key, f"{x['column_name']}_{v}") for v in range(1, n + 1)]
        else:
            n = {"boolean": 2, "date": min(n, 365), "timestamp": min(n, 31_536_000)}[kind]
        if kind in plain.TEMPORAL and x["rule"] != "lov":
            slots[key] = n
        sizes.append((key[0], key[1], "own", key[2], n))
    assert spark_rows(jobs.key_space_sizes_job(spark, folder)) == ordered(sizes)
    for job, wanted in ((jobs.pk_sequence_job, numbers), (jobs.pk_string_job, names), (jobs.pk_range_job, ranges), (jobs.pk_lov_job, listed)):
        assert spark_rows(job(spark, folder)) == ordered(wanted), job.__name__
    values = defaultdict(dict)
    for *key, slot, value in jobs.pk_temporal_job(spark, folder).collect():
        values[tuple(key)][slot] = value
    for key, n in slots.items():
        assert sorted(values[key]) == list(range(n)) and len(set(values[key].values())) == n
        assert list(dict(sorted(values[key].items())).values()) == sorted(values[key].values())


def test_missing_lists_and_defaults(spark, sheets):
    folder, lines, _, lists = sheets
    missing = [(x["spec_row_id"], x["sheet_id"], x["table_name"], x["column_name"], x["lov_name"],
                "no_name" if x["lov_name"] is None else "empty" if (x["sheet_id"], x["lov_name"]) in lists else "absent")
               for x in lines if x["is_lov"] and not lists.get((x["sheet_id"], x["lov_name"]))]
    assert spark_rows(jobs.missing_lists_job(spark, folder)) == ordered(missing)

    def constant(x):
        text, kind = x["default_value"].strip(" "), x["spark_type"]
        if kind == "string":
            return x["default_value"]
        if kind in plain.INTEGRAL:
            return text if plain.integer(text) is not None and abs(int(text)) < 2 ** (31 if kind == "int" else 63) else None
        if kind == "boolean":
            return text if text.lower() in ("true", "false") else None
        if kind in plain.TEMPORAL:
            usual = "yyyy-MM-dd" if kind == "date" else "yyyy-MM-dd HH:mm:ss"
            return text if any(plain.moment(text, p) for p in (usual, x["format"] or usual)) else None
        try:
            return text if float(text) is not None and text.lower().strip("+-")[:1] not in ("n", "i") else None
        except ValueError:
            return None

    wanted = [(x["spec_row_id"], x["sheet_id"], x["spark_type"], constant(x), constant(x) is not None) for x in lines if x["rule"] == "default"]
    assert spark_rows(jobs.gen_default_job(spark, folder)) == ordered(wanted)


def test_row_ids_and_written_tables_of_runs(spark, sheets):
    folder, lines, *_ = sheets
    runs = {r["run_id"]: r for r in jobs.config_load_job(spark, folder).collect()}
    counts = {r["run_id"]: tuple(r)[1:] for r in jobs.row_source_job(spark, folder).groupBy("run_id").agg(
        {"rid": "count", "*": "count"}).collect()}
    assert {k: v[0] for k, v in counts.items()} == {k: r["rows"] for k, r in runs.items() if r["valid"]}
    tables = defaultdict(set)
    for x in lines:
        tables[x["sheet_id"]].add(x["table_name"])
    files = defaultdict(list)
    for f in pq.read_table(f"{folder}/export_files.parquet").to_pylist():
        files[f["run_id"], f["table_name"]].append(f["success_marker"])
    expected = {(run, t) for run, r in runs.items() for t in tables[r["sheet_id"]]}
    wanted = [(*k, k in expected, len(files.get(k, [])), any(files.get(k, []))) for k in expected | set(files)]
    assert spark_rows(jobs.export_completeness_job(spark, folder)) == ordered(wanted)
