"""BPE encoding and decoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from rowsmith.llm import bpe


@pytest.fixture(scope="module")
def model():
    return bpe.read_model()


def odd_texts():
    chosen = random.Random(5)
    letters = list("aabbtheer  \n\t'sS.,!?é漢1 2#$\x1c\xa0 İß")
    return (["", " ", "a  b\n\n  c\t d ", "a\n \nb", "b\n ", "word <|endoftext|>next<|endoftext|>", "don't THEY'RE 12345",
             "漢字かな👩‍👩‍👧", "a" * 500, "ab" * 300]
            + ["".join(chosen.choice(letters) for _ in range(chosen.randint(1, 60))) for _ in range(3000)])


def test_ids_and_texts_equal_the_librarys(model):
    library, encoder, decoder = Tokenizer.from_str(model), bpe.BacktrackingEncoder(model), bpe.OffsetDecoder(model)
    for text in odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, repr(text)
        assert decoder.decode(encoder.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_memory_of_stretches_can_overflow(model):
    encoder, library = bpe.BacktrackingEncoder(model), Tokenizer.from_str(model)
    for memory in (encoder.map_text.known, encoder.map_text.after_space, encoder.pieces):
        memory.entries = 3
    text = "one two three four five one, two. three one two six"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text).ids


def test_digests_per_document(documents, model):
    rows = [(1, "Some words."), (2, None), (3, ""), (4, "Some words."), (5, "x y " * 50_000)]
    docs = documents(rows).selectExpr("*", "'clash' AS ids", "'clash' AS decoded")
    found = {r.doc_id: r for r in bpe.round_trip_digests(docs, model).collect()}
    library = Tokenizer.from_str(model)
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        row = found[doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_no_documents(documents, model):
    assert bpe.round_trip_digests(documents([]), model).collect() == []


def test_other_kinds_of_models_are_refused():
    with pytest.raises(ValueError):
        bpe.BacktrackingEncoder(bpe.read_model(name="word_bpe_49k.json"))
