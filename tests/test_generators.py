"""Laws of the column generators over the employee ids of the largest tables."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from rowsmith import jobs


@pytest.fixture(scope="module")
def large(data_root):
    return os.path.join(data_root, "sf0.1")


def _shares(df, col):
    rows = df.groupBy(col).count().collect()
    total = sum(r["count"] for r in rows)
    return {r[col]: r["count"] / total for r in rows}, total


def test_gen_int_uniform_and_seeded(spark, large):
    df = jobs.gen_int_job(spark, large)
    shares, total = _shares(df, "value")
    assert total >= 100_000 and set(shares) == {0, 1, 2, 3}
    assert all(abs(s - 0.25) < 0.01 for s in shares.values())
    other = jobs.gen_int_job(spark, large, seed=7)
    assert df.join(other, "emp_id").filter(df.value != other.value).count() > 0


def test_gen_int_range_includes_both_ends(spark, large):
    shares, _ = _shares(jobs.gen_int_range_job(spark, large), "value")
    assert set(shares) == set(range(-5, 6))
    assert all(abs(s - 1 / 11) < 0.01 for s in shares.values())


def test_gen_double_and_float_in_unit_interval(spark, large):
    df = jobs.gen_double_job(spark, large)
    r = df.agg(F.min("value"), F.max("value"), F.avg("value"), F.min("value_float"), F.max("value_float"),
               F.avg("value_float")).first()
    assert 0 <= r[0] and r[1] < 1 and abs(r[2] - 0.5) < 0.005
    assert 0 <= r[3] and r[4] < 1 and abs(r[5] - 0.5) < 0.005


def test_gen_double_range_grid(spark, large):
    df = jobs.gen_double_range_job(spark, large)
    r = df.agg(F.min("value"), F.max("value"), F.max(F.abs(F.col("value") * 1000 - F.round(F.col("value") * 1000)))).first()
    assert r[0] == pytest.approx(0.2) and r[1] == pytest.approx(0.8) and r[2] < 1e-9


def test_gen_date_range_hits_leap_day(spark, large):
    shares, _ = _shares(jobs.gen_date_range_job(spark, large), "value")
    want = {datetime.date(2024, 2, d) for d in (27, 28, 29)} | {datetime.date(2024, 3, 1)}
    assert set(shares) == want and all(abs(s - 0.25) < 0.01 for s in shares.values())


def test_gen_datetime_near_window(spark, large):
    df = jobs.gen_datetime_near_job(spark, large)
    anchor = datetime.datetime(2024, 1, 1)
    r = df.agg(F.min("value"), F.max("value"), F.min("value_date"), F.max("value_date"),
               F.avg((F.col("value") < F.lit(anchor)).cast("int"))).first()
    assert r[0] >= anchor - datetime.timedelta(days=182) and r[1] < anchor + datetime.timedelta(days=183)
    assert r[2] >= datetime.date(2023, 7, 3) and r[3] <= datetime.date(2024, 7, 1)
    assert abs(r[4] - 182 / 365) < 0.01


def test_gen_lov_follows_token_counts(spark, large):
    tokens = [r["token"] for r in jobs.gender_list(spark, large).collect()]
    shares, _ = _shares(jobs.gen_lov_job(spark, large), "value")
    for t in set(tokens):
        assert abs(shares.get(t, 0) - tokens.count(t) / len(tokens)) < 0.01
