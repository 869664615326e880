"""Token-id files: documents as ids under a canonical Huffman code, in blocks that are decoded independently.

A file set is a folder with two Parquet tables.  ``codebook`` holds the length
of each used id's code (at most 16 bits), from which the canonical codes
follow.  ``blocks`` holds the documents in ascending doc_id order: each row is
one block with its documents' ids and lengths, the packed codes, and the bit
offset of every 64th id.  The reader starts at all those checkpoints at once
and moves every one of them ahead by one table lookup per step, so decoding
runs on whole arrays.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from string import punctuation
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from rowsmith.llm.bpe import read_model
from rowsmith.llm.stretches import Remembered, words
from rowsmith.session import cut_lineage, fresh_folder
from rowsmith.sources.tables import read_table

MAX_BITS = 16
STEP = 64
BLOCK_IDS = 200_000
END_OF_DOCUMENT = 2
# Texts whose new words are encoded in one call.
TOGETHER = 8

BLOCKS_SCHEMA = ("part int, ids_before bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
                 "checkpoints binary, payload binary")


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Code length of each symbol in an optimal prefix code of at most ``max_bits`` bits; 0 where the count is 0.

    Package-merge: on every level the symbols are merged with pairs of the
    level below.  Walking back from the last level, the cheapest items taken
    there say how many of the rarest symbols get one more bit.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols do not fit into codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels, pairs = [], np.empty(0)
    for _ in range(max_bits):
        both = np.concatenate([weights, pairs])
        place = np.argsort(both, kind="stable")
        levels.append(place < len(weights))
        merged = both[place]
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(used) - 2
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:take].sum())
        lengths[order[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


class TokenCodec:
    """Packs and unpacks ids under the canonical code with the given lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        sizes = 1 << (MAX_BITS - self.lengths[order])
        starts = np.cumsum(sizes) - sizes
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[order] = starts >> (MAX_BITS - self.lengths[order])
        self.symbol_at = np.zeros(1 << MAX_BITS, np.uint32)
        self.symbol_at[:sizes.sum()] = np.repeat(order, sizes)

    def pack(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """(checkpoints, payload) of ``ids``; a checkpoint is the number of bits since the one before."""
        bits = self.lengths[ids]
        ends = np.cumsum(bits)
        starts = ends - bits
        marks = np.diff(starts[::STEP], prepend=0).astype("<u2")
        words = (int(ends[-1]) if len(ids) else 0) // 32 + 2
        place = starts >> 5
        # Each code within the two 32-bit words that it touches, shifted by one bit to stay clear of the sign.
        value = self.codes[ids] << (63 - (starts & 31) - bits)
        high, low = value >> 31, (value & 0x7FFFFFFF) << 1
        packed = np.bincount(place, high, words) + np.bincount(place + 1, low, words)
        return marks.tobytes(), packed.astype(">u4").tobytes()

    def unpack(self, checkpoints: bytes, payload: bytes, n_ids: int) -> np.ndarray:
        """The ids of one block."""
        at = np.cumsum(np.frombuffer(checkpoints, "<u2").astype(np.int64))
        data = np.frombuffer(payload + b"\0\0", np.uint8).astype(np.uint32)
        window = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        ids = np.zeros((STEP, len(at)), np.uint32)
        last = len(window) - 1
        for row in ids:
            seen = window[np.minimum(at >> 3, last)] >> (8 - (at & 7)).astype(np.uint32) & 0xFFFF
            row[:] = self.symbol_at[seen]
            at = at + self.lengths[row]
        return ids.T.reshape(-1)[:n_ids]


class WordEncoder:
    """Ids of texts under a tokenizer that lower-cases, drops white space, parts letters from marks and has word ends.

    The tokenizers library encodes each word once while it is remembered.
    """

    def __init__(self, model_json: str):
        self.library = Tokenizer.from_str(model_json)
        self.library.no_padding()
        self.library.no_truncation()
        # In lower-case ASCII letters there is nothing to normalise or to part but at spaces.
        self.plain = Tokenizer(self.library.model)
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.ends = np.zeros(self.library.get_vocab_size(), bool)
        for token, i in self.library.get_vocab().items():
            self.ends[i] = token.endswith("</w>")
        self.known = Remembered(self._encode, entries=600_000)

    def _encode(self, word: str) -> bytes:
        return np.array(self.library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, new: set[str]) -> None:
        """Encode new words together: letters and the marks after them are words of their own to the tokenizer."""
        marked, parts = [], set()
        for word in new:
            letters = word.rstrip(punctuation)
            if letters.isalpha():
                parts.add(letters)
                if letters != word:
                    marked.append((word, letters, word[len(letters):]))
        parts = self.known.new(parts)
        plain = [part for part in parts if part.isascii()]
        self._learn_parts(self.plain, plain, " ".join(plain).lower())
        other = [part for part in parts if not part.isascii()]
        self._learn_parts(self.library, other, " ".join(other))
        for word, letters, marks in marked:
            self.known.remember(word, self.known[letters] + self.known[marks])

    def _learn_parts(self, tokenizer: Tokenizer, parts: list[str], joined: str) -> None:
        if not parts:
            return
        ids = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, "<u4")
        cuts = np.flatnonzero(self.ends[ids]) + 1
        if len(cuts) == len(parts):  # else a letter was normalised into several words: encode one by one
            data, at = ids.tobytes(), 0
            for part, cut in zip(parts, (cuts * 4).tolist()):
                self.known.remember(part, data[at:cut])
                at = cut

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        found = [words(text or "") for text in texts]
        self._learn(self.known.new(chain.from_iterable(found)))
        return [b"".join(map(self.known.__getitem__, some)) for some in found]


@lru_cache(maxsize=2)
def word_encoder(model_json: str) -> WordEncoder:
    """The encoder of a model, built once per Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already run side by side
    return WordEncoder(model_json)


def encode_in_order(docs: DataFrame, model_json: str, end_id: int, parts: int) -> DataFrame:
    """(part, place, doc_id, ids, counts): the documents' ids in the order of doc_id, in parts that follow each other.

    ``place`` is the number of ids before within the part.  Each part ends
    with a row that has only ``counts``: how often it has each id, as 64-bit
    integers.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("part", pa.int32()), ("place", pa.int64()), ("doc_id", pa.int64()), ("ids", pa.binary()),
                        ("counts", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_encoder(model_json), TaskContext.get().partitionId(), 0
        counts = np.zeros(max(len(encoder.ends), end_id + 1), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                some = batch.slice(start, TOGETHER)
                ids = [found + end for found in encoder.encode(some.column(1).to_pylist())]
                counts += np.bincount(np.frombuffer(b"".join(ids), "<u4"), minlength=len(counts))
                ends = before + np.cumsum([len(i) // 4 for i in ids], dtype=np.int64)
                places = np.concatenate([[before], ends[:-1]])
                before = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(ids), pa.int32()), pa.array(places, pa.int64()),
                     some.column(0).cast(pa.int64()), pa.array(ids, pa.binary()), pa.nulls(len(ids), pa.binary())],
                    schema=schema)
        yield pa.RecordBatch.from_pylist([{"part": part, "counts": counts.tobytes()}], schema)

    return (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
            .mapInArrow(encode, "part int, place bigint, doc_id bigint, ids binary, counts binary"))


def count_ids(encoded: DataFrame) -> DataFrame:
    """(id, n) over all documents, from the parts' own counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column(0):
                n = np.frombuffer(counts.as_py(), np.int64)
                used = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(n[used])], ["id", "n"])

    return (encoded.select("counts").where("counts is not null").mapInArrow(count, "id bigint, n bigint")
            .groupBy("id").agg(F.sum("n").alias("n")))


def write_token_files(docs: DataFrame, folder: str, model_json: str, end_id: int = END_OF_DOCUMENT,
                      parts: int | None = None) -> None:
    """Write the ids of ``docs`` (doc_id, text) into the new folder ``folder``, in ascending doc_id order.

    Every document's ids are followed by ``end_id``; a null or empty text has
    only that one.  Rows with equal doc_id are all kept, in the order of their
    texts.  Other columns are not stored.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    encoded = cut_lineage(encode_in_order(docs, model_json, end_id, parts))
    # At most one row per id of the vocabulary reaches the driver.
    counted = count_ids(encoded).toArrow()
    ids, n = counted.column("id").to_numpy(), counted.column("n").to_numpy()
    counts = np.zeros(int(ids.max(initial=end_id)) + 1, np.int64)
    counts[ids] = n
    lengths = code_lengths(counts)
    book = pa.table({"id": pa.array(np.flatnonzero(lengths), pa.int64()),
                     "bits": pa.array(lengths[lengths > 0].astype(np.int32))})
    spark.createDataFrame(book).coalesce(1).write.parquet(f"{folder}/codebook")

    schema = pa.schema([("part", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("checkpoints", pa.binary()), ("payload", pa.binary())])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TokenCodec(lengths)
        held, doc_ids, size, begin = [], [], 0, (0, 0)

        def block() -> pa.RecordBatch:
            marks, payload = codec.pack(np.concatenate(held))
            return pa.RecordBatch.from_pylist([{
                "part": begin[0], "ids_before": begin[1], "n_ids": size, "doc_ids": doc_ids,
                "lengths": [len(h) for h in held], "checkpoints": marks, "payload": payload}], schema)

        for batch in batches:
            for part, place, doc_id, row_ids in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if held and (size >= BLOCK_IDS or (part, place) != (begin[0], begin[1] + size)):
                    yield block()
                    held, doc_ids, size = [], [], 0
                if not held:
                    begin = part, place
                held.append(np.frombuffer(row_ids, "<u4"))
                doc_ids.append(doc_id)
                size += len(held[-1])
        if held:
            yield block()

    documents = encoded.where("counts is null").select("part", "place", "doc_id", "ids")
    documents.mapInArrow(blocks, BLOCKS_SCHEMA).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of a folder written by :func:`write_token_files`.

    ``start`` is the number of ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers, the end id included.
    """
    book = spark.read.parquet(f"{folder}/codebook").toArrow()  # bounded by the vocabulary
    lengths = np.zeros(int(book.column("id").to_numpy().max(initial=0)) + 1, np.uint8)
    lengths[book.column("id").to_numpy()] = book.column("bits").to_numpy()
    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{folder}/blocks")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TokenCodec(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = codec.unpack(block["checkpoints"], block["payload"], block["n_ids"]).astype("<u4")
                ends = np.cumsum(block["lengths"])
                starts = ends - block["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["part"]] * len(ends), pa.int32()), pa.array(block["doc_ids"], pa.int64()),
                     pa.array(starts + block["ids_before"], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["part", "doc_id", "place", "ids"])

    # One row per part, that is, per writing task.
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n_part").over(before), F.lit(0)).alias("offset"))
    return (blocks.mapInArrow(documents, "part int, doc_id bigint, place bigint, ids binary")
            .join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("offset") + F.col("place")).alias("start"), "ids"))


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents of ``folder`` as token files and list, from the files, each one's place, size and CRC-32."""
    target = fresh_folder(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), target, read_model(name="word_bpe_49k.json"))
    return read_token_files(spark, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
