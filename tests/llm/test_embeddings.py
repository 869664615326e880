"""Near-duplicate groups and top-k search of embeddings against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from rowsmith.llm import embedding_groups, top_scores
from rowsmith.sources.tables import read_table

SCHEMA = "vec_id bigint, embedding array<float>, label int, unit string"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: families of near copies, many equal ones and odd rows."""
    chosen = np.random.default_rng(8)
    rows = []
    for family in range(25):
        centre = chosen.normal(size=16)
        for _ in range(int(chosen.choice([1, 4, 40]))):
            vector = centre + chosen.normal(size=16) * chosen.choice([0, 0.1, 0.2])
            rows.append((len(rows), [float(x) for x in vector.astype(np.float32)], family % 3, "x"))
    nan, infinite = float("nan"), float("inf")
    for vector in (None, [], [0.0] * 16, [1.0, None] * 8, [nan] * 16, [infinite] * 16, [1.0, 2.0], [1.0, 2.0], [-0.0, 1.0], [0.0, 1.0]):
        rows.append((1000 + len(rows), vector, 1, "x"))
    return rows + [(5000, rows[0][1], None, "x"), (5001, rows[0][1], None, "x")]


def sound(vector):
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


def brute_force_groups(rows):
    ids = [r[0] for r in rows]
    links, group = dict.fromkeys(ids, 0), {i: i for i in ids}
    good = [(i, np.array(v, float), l) for i, v, l, *_ in rows if sound(v) and any(v) and l is not None]
    for n, (i, v, l) in enumerate(good):
        for j, w, m in good[:n]:
            if l == m and len(v) == len(w) and v @ w / np.sqrt(v @ v) / np.sqrt(w @ w) >= 0.98 - 1e-12:
                links[i] += 1
                links[j] += 1
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (links[i], group[i], group[i] == i) for i in ids}


@pytest.mark.parametrize("block", [500, 9])
def test_groups_equal_brute_force(spark, rows, monkeypatch, block):
    monkeypatch.setattr(embedding_groups, "BLOCK", block)
    found = embedding_groups.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == brute_force_groups(rows)
    assert len(found) == len(rows)


def test_recall_on_embeddings(spark, small):
    table = read_table(spark, small, "embeddings")
    expected = brute_force_groups([tuple(r) for r in table.select("vec_id", "embedding", "label").collect()])
    found = {r.vec_id: r.n_links for r in embedding_groups.near_vectors(table).collect()}
    assert all(found[i] <= expected[i][0] for i in found)
    assert sum(found.values()) >= 0.98 * sum(n for n, *_ in expected.values())


@pytest.mark.parametrize("sizes", [(1_000, 4_000, 8), (3, 20, 2)])
def test_top_scores_equal_brute_force(spark, rows, monkeypatch, sizes):
    for name, size in zip(("QUERIES", "VECTORS", "BLOCKS"), sizes):
        monkeypatch.setattr(top_scores, name, size)
    found = top_scores.top_scores(spark.createDataFrame(rows, SCHEMA), every=10).collect()
    whole = {r[0]: [int(np.floor(256 * float(x))) for x in r[1]] for r in rows if sound(r[1])}
    expected = set()
    for q, v in whole.items():
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole.items() if i != q and len(w) == len(v))
            expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_rows_without_vec_id_leave_top_scores_as_they_are(spark, rows):
    unnamed = [(None, *r[1:]) for r in rows[:3]]
    found, expected = (top_scores.top_scores(spark.createDataFrame(r, SCHEMA), every=10).collect() for r in (rows + unnamed, rows))
    assert sorted(found) == sorted(expected) and found


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert embedding_groups.near_vectors(empty).collect() == []
    assert top_scores.top_scores(empty).collect() == []
