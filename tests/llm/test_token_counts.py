"""Unigram token counts against a plain search over all splits."""

from __future__ import annotations

import base64
import math
import random
from functools import lru_cache

from rowsmith.llm import token_counts
from rowsmith.llm.bpe import read_model


def made_up_ranks():
    """A small vocabulary: all bytes, then some strings."""
    pieces = [bytes([b]) for b in range(256)] + [b"ab", b"abc", b"bc", b" a", b"aa", b"aaa", b"ca", "é".encode()]
    return "\n".join(f"{base64.b64encode(p).decode()} {i}" for i, p in enumerate(pieces)), pieces


def test_counts_equal_the_best_of_all_splits(monkeypatch):
    monkeypatch.setattr(token_counts, "NODES", 50)
    ranks, pieces = made_up_ranks()
    order = [p for p in pieces if len(p) > 1] + [p for p in pieces if len(p) == 1]
    total = sum(1 / r for r in range(1, len(order) + 1))
    weight = {p: math.log(1 / r / total) for r, p in enumerate(order, 1)}

    @lru_cache(None)
    def best(word):
        if not word:
            return 0.0, 0
        splits = [(weight[word[i:]], best(word[:i])) for i in range(len(word)) if word[i:] in weight]
        return max(((w + s, c - 1) for w, (s, c) in splits), key=lambda x: (round(x[0], 9), x[1]))

    counter, chosen = token_counts.UnigramCounter(ranks), random.Random(4)
    for _ in range(500):
        word = "".join(chosen.choice("abcé") for _ in range(chosen.randint(1, 12)))
        assert counter.count(word) == -best(word.encode())[1], word


def test_odd_documents(documents):
    docs = documents([(1, None), (2, ""), (3, "the"), (4, "the the"), (5, "x" * 20_000)]).selectExpr("*", "'x' AS n_tokens")
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, read_model(name="byte_bpe_50k.tiktoken")).collect()}
    assert (found[1], found[2], found[3], found[4]) == (0, 0, 1, 2) and 0 < found[5] <= 20_000
