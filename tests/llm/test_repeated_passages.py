"""Removal of repeated passages: equal to a plain version that looks up every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from rowsmith.llm import repeated_passages as repeats


def plain_removal(docs):
    """The definition: count every string of 400 bytes, then drop what those that occur twice cover."""
    data = [(text or "").encode() for _, text in docs]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    rows = []
    for (doc_id, _), d in zip(docs, data):
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 399):
            if seen[d[i:i + 400]] > 1:
                gone[i:i + 400] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        kept = bytes(np.frombuffer(d, np.uint8)[~gone[:-1]])
        rows.append((doc_id, len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(8)

    def prose(n):
        return "".join(pick.choice("abcdefg é漢\n") for _ in range(n))

    passages = [prose(n) for n in (399, 400, 401, 450, 900, 3000)]
    docs = [(i, prose(pick.randrange(700))) for i in range(30)]
    for i in range(30, 90):
        p = pick.choice(passages)
        cut = pick.randrange(0, 60)
        docs.append((i, prose(pick.randrange(300)) + p[cut:len(p) - pick.randrange(60)] + prose(pick.randrange(300))))
    near = prose(2500)
    for i in range(90, 110):  # copies with a changed letter here and there
        at = pick.randrange(2500)
        docs.append((i, near[:at] + "#" + near[at + 1:]))
    docs += [(200, None), (201, ""), (202, "x" * 1000), (203, "ab" * 300), (204, passages[4] * 3)]
    docs += [(205, near), (205, near), (205, passages[3]), (None, passages[5]), (None, "short")]
    return docs


def test_equals_the_definition(spark, texts):
    frame = spark.createDataFrame([(*d, 1, "x") for d in texts], "doc_id bigint, text string, start int, content string")
    assert sorted(map(tuple, repeats.remove_repeats(frame).collect()), key=repr) == plain_removal(texts)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_pieces_cover_every_window_once(monkeypatch, texts):
    monkeypatch.setattr(repeats, "PIECE", 1000)
    import pyarrow as pa
    column = pa.array(["skipped"] + [t for _, t in texts])[1:]
    found = Counter((int(r), int(p)) for _, row, place in repeats.pieces(column) for r, p in zip(row, place) if r >= 0)
    wanted = [(r, p) for r, (_, t) in enumerate(texts) for p in range(len((t or "").encode()) - 399)]
    assert found == Counter(wanted)


def test_index_holds_few_levels_and_finds_matches_across_batches(spark):
    index, found = repeats.SuffixIndex(), []
    for batch in range(5):
        rows = [(0, 100 + batch), (0, 7), (1, batch // 2)]
        frame = spark.createDataFrame(rows, "opening bigint, head bigint")
        found.append(sorted({tuple(r)[:2] for r in index.add(frame).collect()}))
    assert found == [[], [(0, 7), (1, 0)], [(0, 7)], [(0, 7), (1, 1)], [(0, 7)]]
    assert [rank for rank, _ in index.levels] == [2, 0]
    assert [level.agg({"n": "sum"}).first()[0] for _, level in index.levels] == [12, 3]
