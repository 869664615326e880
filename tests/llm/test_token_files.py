"""Token files: the code itself, exact round trips and places in the file."""

from __future__ import annotations

import heapq
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rowsmith.llm import token_files as files
from rowsmith.llm.bpe import read_model
from rowsmith.session import fresh_folder


def plain_huffman_cost(counts):
    """Total bits of an unlimited Huffman code."""
    heap = [int(c) for c in counts if c]
    heapq.heapify(heap)
    total = 0
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        total += pair
        heapq.heappush(heap, pair)
    return total


def test_code_lengths_are_optimal_and_limited():
    chosen = np.random.default_rng(3)
    for size in (2, 3, 17, 1000):
        counts = chosen.integers(50, 500, size)  # even enough for 16 bits
        lengths = files.code_lengths(counts).astype(int)
        assert (lengths * counts).sum() == plain_huffman_cost(counts)
        assert sum(2.0 ** -n for n in lengths if n) == 1
    steep = np.array([2 ** i for i in range(40)])
    lengths = files.code_lengths(steep)
    assert lengths.max() == files.MAX_BITS and sum(2.0 ** -int(n) for n in lengths) == 1
    assert files.code_lengths(np.array([0, 9])).tolist() == [0, 1]


@pytest.mark.parametrize("n", [0, 1, 63, 64, 65, 10_000])
def test_pack_and_unpack(n):
    chosen = np.random.default_rng(n)
    ids = np.minimum(chosen.geometric(0.01, n), 45_000)
    codec = files.TokenCodec(files.code_lengths(np.bincount(ids, minlength=2)))
    assert codec.unpack(*codec.pack(ids), n).tolist() == ids.tolist()


def test_documents_come_back_in_order(spark, documents, monkeypatch):
    monkeypatch.setattr(files, "BLOCK_IDS", 500)
    chosen = random.Random(1)
    words = ["Über", "straße,", "don't", "THE", "été", "漢字", "12.5", "<|endoftext|>", "a\x1cb", " ", "\n"]
    rows = [(i, " ".join(chosen.choices(words, k=chosen.randint(0, 300)))) for i in chosen.sample(range(10_000), 200)]
    rows += [(20_000, None), (-5, ""), (20_001, "x" * 5_000)]
    model = read_model(name="word_bpe_49k.json")
    folder = fresh_folder(spark, "test")
    files.write_token_files(documents(rows), folder, model, parts=4)
    found = {r.doc_id: r for r in files.read_token_files(spark, folder).collect()}
    library, start = Tokenizer.from_str(model), 0
    assert len(found) == len(rows)
    for doc_id, text in sorted(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [files.END_OF_DOCUMENT]
        assert found[doc_id].start == start
        assert zlib.crc32(found[doc_id].ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_no_documents(spark, documents):
    folder = fresh_folder(spark, "test")
    files.write_token_files(documents([]), folder, read_model(name="word_bpe_49k.json"))
    assert files.read_token_files(spark, folder).collect() == []
