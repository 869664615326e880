"""Importance resampling: equal to a plain version, and the selection of a key equal to a sort."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowsmith.llm import resampling


def plain_resample(docs, target, percent=5):
    """The definition, document by document; returns {doc_id: (n_features, weight, score, rank)} of distinct ids."""
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def buckets(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    s, t = Counter(b for _, x in docs for b in buckets(x)), Counter(b for x in target for b in buckets(x))
    all_s, all_t = sum(s.values()), sum(t.values())
    rows = {}
    for doc_id, text in docs:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
                     for b in buckets(text))
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = [len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((-rows[d][2], d) for d, x in docs if len(words(x)) >= 20)
    for rank, (_, d) in enumerate(able[:len(able) * percent // 100], 1):
        rows[d][3] = rank
    return {d: tuple(r) for d, r in rows.items()}


def as_dict(frame):
    return {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in frame.collect()}


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = ["Straße", "naïve", "the", "THE", "a1", "x", "data", "mode\x00l", "[b]", "déjà-vu", "€5", "tree_top", "漢字"]
    docs = [(i, pick.choice([" ", "\n", ", "]).join(pick.choices(words, k=pick.randrange(60)))) for i in range(300)]
    return docs + [(900, None), (901, ""), (902, "..."), (903, "one"), (904, "long " * 50_000)]


def test_equals_the_definition(spark, texts):
    target = ["the data model, the DATA tree", None, "x " * 30]
    docs = spark.createDataFrame([(d, x, 1, 2) for d, x in texts], "doc_id bigint, text string, score int, _row int")
    found = as_dict(resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), 20))
    assert found == plain_resample(texts, target, 20)


def test_empty_tables_and_repeated_rows(spark):
    nothing = spark.createDataFrame([], "doc_id bigint, text string")
    assert resampling.resample(nothing, nothing).collect() == []
    rows = spark.createDataFrame([(7, "word " * 25)] * 40 + [(None, "word " * 25)] * 10, "doc_id bigint, text string")
    found = resampling.resample(rows, nothing, 50).collect()
    assert len(found) == 50
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 26))


def test_key_at_equals_a_sort(spark):
    pick = random.Random(1)
    values = [(pick.randrange(5), pick.randrange(20), i) for i in range(3000)]  # many ties
    frame = spark.createDataFrame(values, "falling bigint, id bigint, row bigint").select(
        F.struct("falling", "id", "row").alias("key"))
    for place in (1, 2, 1500, 2999, 3000):
        assert tuple(resampling.key_at(frame, place)) == sorted(values)[place - 1]
