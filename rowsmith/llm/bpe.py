"""Byte-level BPE encoding and decoding of whole texts.

The encoder finds, with an Aho-Corasick automaton over the vocabulary, the
longest token that starts at every position.  It then walks through the text
taking those tokens and keeps a token only if it is compatible with the one
before it, that is, if no merge would ever join characters across their
border.  Otherwise it tries the next shorter token, and steps back when none
is left.  A sequence whose neighbours are all compatible is exactly the result
of applying the merges in order, and no position is given up twice, so the
work is linear in the text's length.

The decoder keeps all tokens' bytes in one buffer with a table of offsets, and
gathers a document's bytes from it in whole arrays.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from rowsmith.llm.stretches import Remembered, TextMap
from rowsmith.sources.tables import read_table

# A word of Latin letters, maybe after a space, then punctuation: always split between the two.
PLAIN_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]*)")

# Ids decoded at once, which bounds the memory that one very long document takes.
DECODE_CHUNK = 1_000_000


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for their own code; the other bytes, in
    ascending order, follow from code point 256 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


# The same alphabet from bytes, read as Latin-1, to characters.
SPELLING = {b: c for c, b in byte_alphabet().items()}


class BacktrackingEncoder:
    """Exact BPE ids of texts, by longest matches and compatible neighbours."""

    def __init__(self, model_json: str):
        model = json.loads(model_json)
        added = model.get("added_tokens") or []
        if model.get("normalizer") or model["pre_tokenizer"].get("type") != "ByteLevel" \
                or model["pre_tokenizer"].get("add_prefix_space") \
                or any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("only plain byte-level BPE models are supported")
        self.ids: dict[str, int] = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in added}
        marks = sorted(self.special, key=len, reverse=True)
        self.special_mark = re.compile("(" + "|".join(map(re.escape, marks)) + ")") if marks else None

        self.merge_rank: dict[tuple[str, str], int] = {}
        self.made_from: dict[str, tuple[str, str]] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merge_rank[left, right] = rank
            self.made_from.setdefault(left + right, (left, right))

        self.automaton = ahocorasick.Automaton()
        for token in self.ids:
            self.automaton.add_word(token, (len(token) - 1, token))
        self.automaton.make_automaton()
        self.id_bytes = {token: i.to_bytes(4, "little") for token, i in self.ids.items()}
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self.compatible_pairs = Remembered(lambda pair: self._compatible(*pair), entries=2_000_000)
        self.shorter = Remembered(self._shorter, longest=1_000)
        self.pieces = Remembered(self._encode_piece)
        self.map_text = TextMap(self._encode_stretch)

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers; no bytes for null."""
        if not text:
            return b""
        parts = self.special_mark.split(text) if self.special_mark else [text]
        found = []
        for i, part in enumerate(parts):
            if i % 2:
                found.append(self.special[part].to_bytes(4, "little"))
            else:
                found.extend(self.map_text(part))
        return b"".join(found)

    def _encode_stretch(self, stretch: str) -> bytes:
        if word := PLAIN_WORD.fullmatch(stretch):
            letters, marks = word.groups()
            return self.pieces[letters] + self.pieces[marks] if marks else self.pieces[letters]
        return b"".join(self.pieces[stretch[a:b]] for _, (a, b) in self.splitter.pre_tokenize_str(stretch))

    def _encode_piece(self, piece: str) -> bytes:
        spelled = piece.encode().decode("latin-1").translate(SPELLING)
        return b"".join(map(self.id_bytes.__getitem__, self.tokens(spelled)))

    def tokens(self, piece: str) -> list[str]:
        """BPE tokens of one pre-token, written in the vocabulary's alphabet."""
        longest = [""] * (len(piece) + 1)
        for end, (back, token) in self.automaton.iter(piece):
            longest[end - back] = token  # matches come in the order of their ends, so the longest is last
        size = len(piece)
        given_up = bytearray(size + 1)
        taken: list[str] = []
        at, token, last = 0, longest[0], ""
        while at < size:
            end = at + len(token)
            if not given_up[end] and (not last or self.compatible_pairs[last, token]):
                taken.append(token)
                at, last, token = end, token, longest[end]
                continue
            token = self.shorter[token]
            while not token:
                given_up[at] = 1
                taken.pop()
                at -= len(last)
                token = self.shorter[last]
                last = taken[-1] if taken else ""
        return taken

    def _shorter(self, token: str) -> str:
        """The next shorter token that ``token`` starts with, or an empty string."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), "")

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at one end of ``token`` while it is built, each with the rank of the merge that absorbs it."""
        if (token, side) not in self.edges:
            chain, until, part = [], float("inf"), token
            while True:
                chain.append((part, until))
                if part not in self.made_from:
                    break
                pair = self.made_from[part]
                until, part = self.merge_rank[pair], pair[side]
            self.edges[token, side] = chain
        return self.edges[token, side]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether no merge joins the end of ``left`` to the start of ``right``; equal merges go from left to right."""
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self.merge_rank.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True


class OffsetDecoder:
    """Texts from ids, by offsets into one buffer that holds every token's bytes."""

    def __init__(self, model_json: str):
        model = json.loads(model_json)
        alphabet = byte_alphabet()
        spelled = {i: bytes(alphabet[c] for c in token) for token, i in model["model"]["vocab"].items()}
        spelled |= {t["id"]: t["content"].encode() for t in model.get("added_tokens") or []}
        pieces = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.buffer = np.frombuffer(b"".join(pieces), np.uint8)
        self.lengths = np.array([len(p) for p in pieces], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: bytes | None) -> str:
        """Text of little-endian unsigned 32-bit ids; bytes that are not UTF-8 become U+FFFD."""
        numbers = np.frombuffer(ids or b"", "<u4")
        parts = []
        for i in range(0, len(numbers), DECODE_CHUNK):
            some = numbers[i:i + DECODE_CHUNK]
            lengths = self.lengths[some]
            before = np.cumsum(lengths) - lengths
            place = np.repeat(self.offsets[some] - before, lengths) + np.arange(lengths.sum())
            parts.append(self.buffer[place].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder_for(model_json: str) -> BacktrackingEncoder:
    """The encoder of a model, built once per Python worker."""
    return BacktrackingEncoder(model_json)


@lru_cache(maxsize=2)
def decoder_for(model_json: str) -> OffsetDecoder:
    """The decoder of a model, built once per Python worker."""
    return OffsetDecoder(model_json)


def read_model(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file: ``path``, or ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode_text(docs: DataFrame, model_json: str, text: str = "text", out: str = "ids") -> DataFrame:
    """Add ``out``: the ids of ``text`` as little-endian unsigned 32-bit integers.

    A null or empty text has no ids (an empty binary).  Every other column
    stays; an existing column named ``out`` is replaced.
    """
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = encoder_for(model_json)
        return pa.array([encoder.encode(t.as_py()) for t in texts], pa.binary())

    return docs.withColumn(out, encode(F.col(text)))


def decode_ids(docs: DataFrame, model_json: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the text of ``ids``, special tokens included; null or no ids give an empty string."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        decoder = decoder_for(model_json)
        return pa.array([decoder.decode(r.as_py()) for r in rows], pa.string())

    return docs.withColumn(out, decode(F.col(ids)))


def round_trip_digests(docs: DataFrame, model_json: str) -> DataFrame:
    """Per document: its number of tokens and the SHA-256 of its ids and of the text decoded from them."""
    both = decode_ids(encode_text(docs.select("doc_id", "text"), model_json), model_json)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def bpe_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document of ``folder`` with the byte-level model in TOKENIZER_DIR."""
    return round_trip_digests(read_table(spark, folder, "documents"), read_model())
