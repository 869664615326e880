"""Remove passages that occur more than once in a collection of documents, found with suffix arrays.

A window is a string of WINDOW bytes.  Of the starts inside a window, the one
whose next HEAD bytes have the smallest hash is its sample; equal windows have
the same sample at the same place.  Only sampled suffixes are indexed, about
one in 100 bytes: each by its opening letters and a hash of its first HEAD
bytes.  A suffix array holds them in that order.

The index is a family of such arrays.  The documents come in batches.  Each
batch gets an array of its own, which is merge-scanned against those of earlier
batches for suffixes that begin with the same HEAD bytes; then arrays of equal
rank are merged, so there are never more than the logarithm of the number of
batches.

Suffixes with a match lead to the passages.  A stretch is what the windows of
one sample cover.  Stretches that occur again as a whole are removed as they
are.  At the edges of repeated passages, every window is compared on its own.
"""

from __future__ import annotations

import hashlib
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rowsmith.llm.bitmaps import bitmap, held_in, holds
from rowsmith.session import cut_lineage
from rowsmith.sources.tables import read_table

WINDOW = 400
HEAD = 200
BATCHES = 4
# Window starts that a task works on at a time.
PIECE = 1 << 20

_POWER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_POWER), -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
# The low bits of a sample's key hold its place in the piece.
_PLACE = np.uint64((PIECE << 1) - 1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from the running minima of blocks of that width."""
    blocks = np.append(values, np.full(-len(values) % width, ~np.uint64(0))).reshape(-1, width)
    up = np.minimum.accumulate(blocks, 1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(down[:len(values) - width + 1], up[width - 1:len(values)])


class Piece:
    """Hashes of all strings in up to PIECE + WINDOW - 1 bytes, by prefix sums."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data)
        if len(Piece.powers) <= n:  # made once in each worker
            size = PIECE + WINDOW
            Piece.powers = np.cumprod(np.append(np.uint64(1), np.full(size, _POWER)))
            Piece.inverses = np.cumprod(np.append(np.uint64(1), np.full(size, _INVERSE)))
        self.data = data
        self.sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * Piece.powers[:n]))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * Piece.inverses[starts])

    def samples(self) -> np.ndarray:
        """Where the sample of the window at each start lies."""
        last = len(self.data) - HEAD + 1
        heads = _mixed((self.sums[HEAD:] - self.sums[:last]) * Piece.inverses[:last])
        keys = heads & ~_PLACE | np.arange(last, dtype=np.uint64)
        return (_sliding_least(keys, WINDOW - HEAD + 1) & _PLACE).astype(np.int64)


def pieces(texts: pa.Array) -> Iterator[tuple[Piece, np.ndarray, np.ndarray]]:
    """All texts, one after the other and cut in pieces.

    With each piece come, for every start of a window in it, the row of its
    text (-1 where the window would leave the text) and its place in the text.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    for start in range(0, len(data) - WINDOW + 1, PIECE):
        part = data[start:start + PIECE + WINDOW - 1]
        first, last = np.searchsorted(offsets, [start, start + len(part)], "right") - 1
        ends = np.clip(offsets[first + 1:last + 2], None, start + len(part)) - start
        row = np.repeat(np.arange(first, first + len(ends)), np.diff(ends, prepend=0))[:len(part) - WINDOW + 1]
        at = np.arange(start, start + len(row))
        row = np.where(at + WINDOW <= offsets[row + 1], row, -1)
        yield Piece(part), row, at - offsets[row]


def stretches(docs: DataFrame) -> DataFrame:
    """(id, content, start, windows, opening, head, whole): every stretch of every document.

    ``start`` is the place of its first window and ``windows`` their number.
    ``opening`` and ``head`` stand for the first bytes of the sampled suffix, in
    the order of letters, and ``whole`` for all bytes of the stretch.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, row, place in pieces(batch.column(2)):
                sample = np.where(row < 0, -1, piece.samples())
                first = np.flatnonzero(np.diff(sample, prepend=-2))
                end = np.append(first[1:], len(sample))
                inside = sample[first] >= 0
                first, end = first[inside], end[inside]
                at = sample[first]
                whole = piece.hashes(first, end - 1 + WINDOW) ^ (at - first).astype(np.uint64) * _MIX
                opening = np.zeros(len(at), np.int64)
                for byte in range(7):
                    opening = opening << 8 | piece.data[at + byte]
                rows = pa.array(row[first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(place[first], pa.int64()),
                     pa.array(end - first, pa.int32()), pa.array(opening), pa.array(piece.hashes(at, at + HEAD).view(np.int64)),
                     pa.array(whole.view(np.int64))], names)

    names = ["id", "content", "start", "windows", "opening", "head", "whole"]
    return docs.mapInArrow(cut, "id bigint, content bigint, start bigint, windows int, opening bigint, head bigint, whole bigint")


class SuffixIndex:
    """A logarithmic family of suffix arrays.

    A level is a table (opening, head, n) in that order, with ``n`` the number of
    its suffixes that begin so, and has a rank.
    """

    KEY = ["opening", "head"]

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Add a batch (opening, head) and return the keys of its suffixes that match another, in it or in an earlier batch.

        ``n`` tells how many suffixes of the batch begin so.
        """
        if len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            self._merge()
        array = cut_lineage(suffixes.groupBy(*self.KEY).agg(F.count("*").alias("n")).sortWithinPartitions(*self.KEY))
        matches = array.where("n > 1")
        for _, level in self.levels:
            matches = matches.union(array.join(level.hint("merge"), self.KEY, "left_semi"))
        matches = cut_lineage(matches.distinct())
        self.levels.append((0, array))
        return matches

    def _merge(self) -> None:
        """Merge the newest levels of equal rank, as far as that goes; left until the next batch needs it."""
        rank, merged = self.levels.pop()
        while self.levels and self.levels[-1][0] == rank:
            merged, rank = self.levels.pop()[1].union(merged), rank + 1
        merged = merged.groupBy(*self.KEY).agg(F.sum("n").alias("n")).sortWithinPartitions(*self.KEY)
        self.levels.append((rank, cut_lineage(merged)))


def keep_listed(rows: DataFrame, listed: DataFrame, key: list[str]) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``listed`` (key, n), which also tells how often each key occurs in them.

    Keys that hold over a thousandth of the rows, of which there can't be more
    than a thousand, are looked up in place, so no task gets all their rows.
    """
    common = F.broadcast(listed.where(F.col("n") * 1000 > rows.count()).select(key))
    others = rows.join(common, key, "left_anti").join(listed.select(key), key, "left_semi")
    return rows.join(common, key, "left_semi").select(rows.columns).union(others.select(rows.columns))


def _stretch_hash(ids: np.ndarray, contents: np.ndarray, starts: np.ndarray) -> np.ndarray:
    ids, contents, starts = (x.astype(np.int64).view(np.uint64) for x in (ids, contents, starts))
    return _mixed(_mixed(ids * _POWER + contents) * _POWER + starts)


@F.arrow_udf(LongType())
def stretch_hash(ids: pa.Array, contents: pa.Array, starts: pa.Array) -> pa.Array:
    """The hash by which tasks recognise a stretch."""
    return pa.array(_stretch_hash(*(x.to_numpy(zero_copy_only=False) for x in (ids, contents, starts))).view(np.int64))


def windows_of(docs: DataFrame, chosen: np.ndarray) -> DataFrame:
    """(id, content, start, head, window): every window of the stretches in the bitmap ``chosen``, hashed."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, contents = (batch.column(i).to_numpy() for i in (0, 1))
            for piece, row, place in pieces(batch.column(2)):
                sample = np.where(row < 0, -1, piece.samples())
                first = np.flatnonzero(np.diff(sample, prepend=-2))
                size = np.diff(np.append(first, len(sample)))
                wanted = (sample[first] >= 0) & holds(chosen, _stretch_hash(ids[row[first]], contents[row[first]], place[first]))
                at = np.flatnonzero(np.repeat(wanted, size))
                head = piece.hashes(sample[at], sample[at] + HEAD)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row[at]]), pa.array(contents[row[at]]), pa.array(place[at]), pa.array(head.view(np.int64)),
                     pa.array(piece.hashes(at, at + WINDOW).view(np.int64))], ["id", "content", "start", "head", "window"])

    return docs.mapInArrow(cut, "id bigint, content bigint, start bigint, head bigint, window bigint")


def repeated_spans(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """(id, content, start, end): bytes of ``docs`` (id, content, text) covered by windows that start elsewhere too.

    Spans of a document may overlap.
    """
    every = cut_lineage(stretches(docs))
    index, key = SuffixIndex(), SuffixIndex.KEY
    matches = None
    for batch in range(batches):
        found = index.add(every.where(F.pmod("content", F.lit(batches)) == batch).select(key)).select(F.col("head").alias("hash"))
        matches = found if matches is None else matches.union(found)
    # Those without a match that get through are counted once below, and go then.
    matched = cut_lineage(every.where(held_in(bitmap(matches))("head")))

    same = cut_lineage(matched.groupBy(*key, "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "content", "start")).alias("one")))
    whole = keep_listed(matched, same.where("n > 1"), [*key, "whole"])
    spans = whole.select("id", "content", "start", (F.col("start") + F.col("windows") + (WINDOW - 1)).alias("end"))

    # Where a stretch occurs once but its suffix again, one of each kind of stretch with that suffix is compared by windows.
    edges = same.groupBy(key).agg(F.min("n").alias("least"), F.count("*").alias("kinds")).where("least = 1 and kinds > 1")
    chosen = bitmap(same.join(edges, key, "left_semi").select(stretch_hash("one.id", "one.content", "one.start").alias("hash")))
    times = F.count("*").over(Window.partitionBy("head", "window"))
    single = windows_of(docs, chosen).withColumn("times", times).where("times > 1")
    return spans.union(single.select("id", "content", "start", F.col("start") + WINDOW))


def _without(text: str | None, spans: list[dict] | None) -> tuple[int, int, int, str]:
    data = (text or "").encode()
    kept, removed, runs, at = hashlib.sha256(), 0, 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if start > at or not runs:  # spans that touch make one run
            kept.update(data[at:start])
            runs, at = runs + 1, start
        if end > at:
            removed, at = removed + end - at, end
    kept.update(data[at:])
    return len(data), removed, runs, kept.hexdigest()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256): what is left of each document without repeated passages.

    ``docs`` holds doc_id and text (null: empty).  A byte goes if a string of
    WINDOW bytes that covers it also starts anywhere else in the collection, the
    same document included.  Strings are judged on the whole input, so all
    copies of a passage go.  Rows that repeat a document count as copies.
    """
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).cast("bigint").alias("id"),
                        F.xxhash64("doc_id", "text").alias("content"), "text")
    spans = repeated_spans(keyed.select("id", "content", "text"))
    # Spans that start within the length of a window have no gap between them.
    joined = spans.groupBy("id", "content", F.floor(F.col("start") / WINDOW)).agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    by_document = cut_lineage(joined.groupBy("id", "content").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    touched = held_in(bitmap(by_document.select(F.col("content").alias("hash"))))("content")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_without(text.as_py(), spans.as_py()) for text, spans in zip(batch.column(1), batch.column(2))]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    # Most documents without a span need not be dealt out for the join.
    found = keyed.where(touched).join(by_document, ["id", "content"], "left").select("doc_id", "text", "spans")
    others = keyed.where(~touched).select("doc_id", "text", F.lit(None).cast(by_document.schema["spans"].dataType).alias("spans"))
    return found.union(others).mapInArrow(
        remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the documents in ``folder`` without passages that occur more than once."""
    return remove_repeats(read_table(spark, folder, "documents"))
