"""The mix: targets against a plain calculation, words taken against the targets."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowsmith.llm import mixing


def plain_targets(sizes):
    """Targets by handing out the excess again until there is none."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(order)}
    left, target, free = 1.5 * sum(sizes.values()), dict.fromkeys(order, 0.0), set(order)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        gains = {s: left * weight[s] / total for s in free}
        left = 0.0
        for s, gain in gains.items():
            target[s] += gain
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                free.discard(s)
    return target


@pytest.fixture(scope="module")
def rows():
    chosen = random.Random(2)
    sources = ["a", "B", "é", None, "z", "c"]
    rows = [(i, " ".join(chosen.choices(["x", "yy", "z\t"], k=chosen.randint(1, 400))), "en",
             chosen.choice(sources + ["a"] * 6)) for i in range(300)]
    return rows + [(900, None, None, "a"), (901, " \n", "en", "none"), (902, "one", "en", "tiny"), (903, "w " * 30_000, "en", "z")]


def test_words_taken_come_near_the_targets(documents, rows):
    sizes, targets, taken = mixing.mix_sources(documents(rows))
    size = {r.doc_id: r["size"] for r in sizes.collect()}
    assert size == {r[0]: len((r[1] or "").split()) for r in rows}
    by_source = Counter()
    for doc_id, _, _, source in rows:
        by_source[source] += size[doc_id]
    wanted = {r.source: r.target for r in targets.collect()}
    assert wanted == pytest.approx(plain_targets(by_source))
    source_of = {r[0]: r[3] for r in rows}
    per_document, per_source = Counter(), Counter()
    for r in taken.collect():
        assert r.n_words > 0 and r.first_word + r.n_words <= size[r.doc_id]
        per_document[r.doc_id] += r.n_words
        per_source[source_of[r.doc_id]] += r.n_words
    assert all(n <= 2 * size[d] for d, n in per_document.items())
    assert all(abs(per_source[s] - t) <= mixing.BLOCK_WORDS for s, t in wanted.items())
    assert sorted(taken.collect()) == sorted(mixing.mix_sources(documents(rows[::-1]))[2].collect())


def test_mixed_texts_hold_the_words_taken(documents, rows):
    docs = documents(rows).withColumn("size", F.lit("clash"))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    taken = {r.doc_id: r.n for r in mixing.mix_sources(docs)[2].groupBy("doc_id").agg(F.sum("n_words").alias("n")).collect()}
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
        assert r.n_chars == len(r.text)
    assert words == taken


def test_no_documents(documents):
    assert mixing.mixed_documents(documents([])).collect() == []
    assert mixing.mixed_documents(documents([(1, None), (2, "")])).collect() == []
