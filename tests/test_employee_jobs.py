"""Generators, keys, references and injected faults over the employee tables, each compared with plain Python."""

from __future__ import annotations

import datetime
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from comparing import spark_rows
from rowsmith import jobs

import plain_sheets as plain


@pytest.fixture(scope="module")
def tables(data_root):
    """The folder and its employees and departments as dictionaries; both hold repeats, nulls and odd texts."""
    folder = f"{data_root}/sf0.001"
    return folder, *(pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in ("employees", "departments"))


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


def test_generated_columns_obey_their_rules(spark, tables):
    folder, employees, _ = tables
    ids = {r["emp_id"] for r in employees}

    def values(job):
        rows = [tuple(r) for r in job(spark, folder).collect()]
        assert sorted(r[0] for r in rows) == sorted(ids) and rows == [tuple(r) for r in sorted(rows, key=rows.index)]
        again = {tuple(r) for r in job(spark, folder).repartition(3).collect()}
        assert set(rows) == again
        return {r[0]: r[1] for r in rows}

    share = sum(values(jobs.gen_boolean_job).values()) / len(ids)
    assert abs(share - 0.5) < 4 * 0.5 / math.sqrt(len(ids))
    assert values(jobs.gen_string_job) == {i: f"code{i}" for i in ids}
    assert values(jobs.gen_length_job) == {i: f"remark{i}"[:8] for i in ids}
    scaled = values(jobs.gen_scale_job).values()
    assert all(0.5 <= v <= 99.99 and abs(v * 100 - round(v * 100)) < 1e-7 for v in scaled) and len(set(scaled)) > len(ids) / 2
    times = values(jobs.gen_timestamp_range_job).values()
    assert all(datetime.datetime(1950, 1, 1) <= t < datetime.datetime(2050, 1, 1) and not t.microsecond for t in times)
    assert 0.4 < sum(t.year < 2000 for t in times) / len(ids) < 0.6


def test_keys_and_references(spark, tables):
    folder, employees, departments = tables
    depts = {d["dept_id"] for d in departments}
    key_ids = {r["key_id"] for r in employees}
    assert spark_rows(jobs.fk_cross_job(spark, folder)) == ordered((d, k) for d in depts for k in key_ids)
    pairs = [(d, k) for d in sorted(depts) for k in sorted(key_ids)]
    assert sorted(map(tuple, jobs.pk_composite_job(spark, folder).collect())) == [(i, *p) for i, p in enumerate(pairs)]

    shared = jobs.fk_shared_pk_job(spark, folder).collect()
    assert {r["dept_id"] for r in shared} == depts and sorted(r["rid"] for r in shared) == list(range(len(depts)))
    parents = jobs.fk_parent_keys_job(spark, folder).collect()
    assert ordered(r[:2] for r in parents) == ordered({(r["emp_id"], r["key_id"]) for r in employees})
    assert sorted(r["idx"] for r in parents) == list(range(len(parents)))

    assigned = jobs.fk_assign_job(spark, folder).collect()
    assert sorted(r["emp_id"] for r in assigned) == sorted({r["emp_id"] for r in employees})
    assert {r["dept_id"] for r in assigned} <= depts and max(Counter(r["dept_id"] for r in assigned).values()) < len(assigned) / 10
    children = jobs.fk_child_keys_job(spark, folder).collect()
    assert len(children) == len(set(map(tuple, children))) == 5 * len(depts)
    assert {r["dept_id"] for r in children} <= depts and {r["line_no"] for r in children} == set(range(1, 30))

    versions = defaultdict(set)
    for r in employees:
        versions[r["emp_id"], r["key_id"]].add(tuple(r.values()))
    kept = [tuple(r) for r in jobs.pk_dedup_job(spark, folder).collect()]
    assert len(kept) == len(versions) and all(r in versions[r[:2]] for r in kept)


def test_join_keeps_unmatched_rows_of_both_sides(spark, tables):
    folder, employees, departments = tables
    by_id = defaultdict(list)
    for d in departments:
        by_id[d["dept_id"]].append(d["dept_name"])
    wanted = [(r["emp_id"], r["key_id"], r["dept_id"], r["dept_id"] if r["dept_id"] in by_id else None, name)
              for r in employees for name in by_id.get(r["dept_id"], [None])]
    used = {r["dept_id"] for r in employees}
    wanted += [(None, None, None, d["dept_id"], d["dept_name"]) for d in departments if d["dept_id"] not in used]
    assert spark_rows(jobs.equi_join_job(spark, folder)) == ordered(wanted)


def test_injected_faults_stay_in_the_quota(spark, tables, data_root):
    folder, employees, departments = tables
    start = len(employees) - len(employees) // 10
    # Rows in key order: what they held before is known up to rows with the same key and load time.
    numbered = {r["rid"]: r for r in jobs.invalid_quota_job(spark, folder).collect()}
    assert sorted(numbered) == list(range(len(employees))) and all(r["bad"] == (rid >= start) for rid, r in numbered.items())
    versions = defaultdict(list)
    for r in employees:
        versions[r["emp_id"], r["key_id"]].append(r)

    def check(job, label, column, good):
        """Other rows keep the values of their key; quota rows have the label and a value that ``good`` accepts."""
        rows = job(spark, folder).collect()
        assert sorted(r["rid"] for r in rows) == sorted(numbered)
        for r in rows:
            old = [v.get(column) for v in versions[numbered[r["rid"]][1:3]]]
            if r["rid"] >= start:
                assert r["label"] == label and good(r[column], old), (label, r)
            else:
                assert r["label"] is None and (column == "source" or r[column] in [v if job is not jobs.inject_type_violations_job
                                                                                  or v is None else str(v) for v in old])
        return rows

    depts = {d["dept_id"] for d in departments}
    lists = plain.tokens(pq.read_table(f"{folder}/lov_lines.parquet").to_pylist())
    gender = lists[min(k for k, v in lists.items() if k[1] == "gender" and v)]
    emails = {v["email"] for v in employees}

    def other_date(new, old):
        days = {plain.moment(o, "dd/MM/yyyy") for o in old if o and o == o.strip()} - {None}
        same = any(plain.moment(new, p) in days for p in ("yyyy-MM-dd", "dd.MM.yyyy"))
        return new is not None and plain.moment(new, "dd/MM/yyyy") is None and (same or any(plain.moment(o, "dd/MM/yyyy") is None for o in old))

    check(jobs.inject_nulls_job, "null", "salary", lambda new, old: new is None)
    check(jobs.inject_type_violations_job, "type", "dept_id", lambda new, old: new == "dept_id")
    check(jobs.inject_duplicates_job, "dup", "email", lambda new, old: new in emails)
    check(jobs.inject_format_violations_job, "format", "join_date", other_date)
    check(jobs.inject_fk_violations_job, "fk", "dept_id", lambda new, old: new is not None and new not in depts)
    check(jobs.inject_lov_violations_job, "lov", "gender", lambda new, old: new is not None and new not in gender)
    rows = check(jobs.inject_default_violations_job, "default", "source", lambda new, old: new not in (None, "import"))
    assert {r["source"] for r in rows if r["rid"] < start} == {"import"}
    rows = check(jobs.inject_range_violations_job, "range", "key_id", lambda new, old: new in (0, 4))
    assert min(Counter(r["key_id"] for r in rows if r["rid"] >= start).values()) > (len(employees) - start) / 4
    columns = ["gender", "join_date", "salary", "email", "status"]
    for r in jobs.inject_null_patterns_job(spark, folder).collect():
        mask = (r["rid"] - start) % 31 + 1 if r["rid"] >= start else 0
        old = versions[numbered[r["rid"]][1:3]]
        assert any(all(r[c] == (None if mask >> (4 - j) & 1 else v[c]) for j, c in enumerate(columns)) for v in old)


def test_profiles(spark, tables):
    folder, employees, departments = tables
    nulls, columns = [], []
    for name, rows in (("employees", employees), ("departments", departments)):
        for c in rows[0]:
            held = [r[c] for r in rows if r[c] is not None]
            texts = [v for v in held if isinstance(v, str)]
            nulls.append((name, c, len(rows), len(rows) - len(held), sum(not v.strip(" \t\r\n") for v in texts)))
            sizes = [len(t) for t in texts]
            columns.append((name, c, len(set(held)), len(set(held)) == len(held), min(sizes, default=None), max(sizes, default=None)))
    assert spark_rows(jobs.null_profile_job(spark, folder)) == ordered(nulls)
    assert spark_rows(jobs.column_profile_job(spark, folder)) == ordered(columns)
    exact = {c: n for table, c, n, *_ in columns if table == "employees"}
    assert all(abs(r["estimate"] - exact[r["column_name"]]) <= 0.05 * exact[r["column_name"]]
               for r in jobs.approx_distinct_profile_job(spark, folder).collect())

    salaries = defaultdict(list)
    for r in employees:
        if r["salary"] is not None:
            salaries[r["dept_id"]].append(r["salary"])
    found = {r["dept_id"]: r for r in jobs.approx_salary_quantiles_job(spark, folder).collect()}
    assert {k: r["n"] for k, r in found.items()} == {k: len(v) for k, v in salaries.items()}
    for dept, held in salaries.items():
        held.sort()
        for share, value in ((0.5, found[dept]["p50"]), (0.9, found[dept]["p90"])):
            ranks = [i for i, v in enumerate(held, 1) if v == value]
            assert min(abs(i - math.ceil(share * len(held))) for i in ranks) <= max(1, 0.01 * len(held))


def test_dates_genders_and_headcounts(spark, tables):
    folder, employees, _ = tables

    def verdict(text):
        if text is None:
            return "null"
        if not text.strip():
            return "blank"
        return "ok" if re.fullmatch(r"\d\d/\d\d/\d{4}", text) and plain.moment(text, "dd/MM/yyyy") else "bad"

    assert spark_rows(jobs.join_date_format_check_job(spark, folder)) == ordered(Counter(verdict(r["join_date"]) for r in employees).items())
    lists = plain.tokens(pq.read_table(f"{folder}/lov_lines.parquet").to_pylist())
    gender = lists[min(k for k, v in lists.items() if k[1] == "gender" and v)]
    counted = Counter(r["gender"] for r in employees)
    assert spark_rows(jobs.gender_list_check_job(spark, folder)) == ordered(
        (g, n, None if g is None else g in gender) for g, n in counted.items())
    rows, people = Counter(), defaultdict(set)
    for r in employees:
        rows[r["dept_id"]] += 1
        people[r["dept_id"]].add(r["emp_id"])
    assert ordered(r[:3] for r in jobs.stream_dept_headcount_job(spark, folder).collect()) == ordered(
        (d, n, len(people[d])) for d, n in rows.items())
