"""Phrases whose words occur together far more often than by chance, found with stripes.

A stripe belongs to a prefix of words and counts which word comes next after
it.  Tasks build the stripes of their texts and stripes of the same prefix are
merged element by element.  The merged stripes hold all that scoring needs: a
phrase's count is an element, its parts are elements of shorter prefixes, and
the longer phrases that may make it redundant are the elements of its own
stripe and of the stripes that begin one word earlier.

A phrase can't be frequent unless its parts are, so prefixes grow over three
readings of the texts and only frequent parts are extended.  Long stripes are
cut in parts by their next words, so no task holds a whole one.
"""

from __future__ import annotations

from typing import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rowsmith.llm.bitmaps import bitmap, holds
from rowsmith.session import cut_lineage
from rowsmith.sources.tables import read_table

LEAST_COUNT = 30
LONGEST = 4
# Phrases returned for each language.
PHRASES = 2000
# A phrase is redundant when a longer one holds this share of its occurrences, in percent.
REDUNDANT = 80
UNKNOWN_LANGUAGE = "und"
# Parts that a stripe is cut in, by the number of words in its prefix.
PARTS = (1024, 64, 8, 8)
# Bytes of text whose stripes are built together.
CHUNK = 8_000_000

# Marks the end of a piece of text; no UTF-8 text holds this byte.
_END = b"\xff"
_LETTERS = bytes(0x20 if b == 0x09 else 0xFF if 0x0A <= b <= 0x0D or b in b".,;:!?" else ord(chr(b).lower()) if b < 0x80 else b
                 for b in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _joined(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a phrase from that of its beginning and of its last word."""
    mixed = (before ^ (before >> np.uint64(29))) * _FACTOR + word
    return (mixed ^ (mixed >> np.uint64(32))) * _FACTOR


def _start(lang: str) -> np.ndarray:
    return np.array([crc32(lang.encode())], np.uint64)


@F.arrow_udf(LongType())
def phrase_hash(lang: pa.Array, phrase: pa.Array) -> pa.Array:
    """The hash under which tasks look up a frequent phrase."""
    found = np.zeros(len(phrase), np.uint64)
    for i, (of, text) in enumerate(zip(lang.to_pylist(), phrase.to_pylist())):
        value = _start(of)
        for word in text.encode().split(b" "):
            value = _joined(value, np.array([crc32(word)], np.uint64))
        found[i] = value[0]
    return pa.array(found.view(np.int64))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """(language, words) of stretches of text that end where a piece ends."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = (text.as_py() or "").encode().translate(_LETTERS)
            start = 0
            while start < len(data):
                end = data.find(_END, start + CHUNK)
                end = len(data) if end < 0 else end
                held.setdefault(lang, []).append(data[start:end])
                sizes[lang] = sizes.get(lang, 0) + end - start
                start = end
                if sum(sizes.values()) >= CHUNK:
                    for name in list(held):
                        yield name, _split(held.pop(name))
                    sizes.clear()
    for name in held:
        yield name, _split(held[name])


def _split(texts: list[bytes]) -> list[bytes]:
    return (_END.join(texts) + _END).replace(_END, b" \xff ").split()


# A stripe's next words are kept as one text, which takes less room than a list of words.
STRIPE = ["lang", "prefix", "part", "next", "n"]


class _Words:
    """The words of a stretch of text as numbers, with the hashes by which frequent phrases are looked up."""

    def __init__(self, lang: str, words: list[bytes]):
        encoded = pa.array(words, pa.binary()).dictionary_encode()
        self.lang, self.vocabulary = lang, encoded.dictionary
        self.ids = encoded.indices.to_numpy().astype(np.int64)
        known = self.vocabulary.to_pylist()
        self.checksums = np.fromiter(map(crc32, known), np.uint64, len(known))
        self.is_word = self.ids != known.index(_END)
        self.hashes = _joined(_start(lang), self.checksums)[self.ids]  # of the phrase of one word at each place

    def pairs(self) -> np.ndarray:
        """Hash of the two words from each place but the last."""
        return _joined(self.hashes[:-1], self.checksums[self.ids[1:]])

    def stripes(self, at: np.ndarray, prefix_words: int, in_parts: np.ndarray) -> pa.RecordBatch:
        """The stripes of the phrases that start at the places ``at``: a prefix and the counts of its next words.

        ``in_parts`` tells which of the prefixes are cut in parts.
        """
        size, parts = len(self.vocabulary), PARTS[prefix_words]
        prefix = np.zeros(len(at), np.int64)
        for word in range(prefix_words):
            prefix = np.unique(prefix * size + self.ids[at + word], return_inverse=True)[1]
        after = self.ids[at + prefix_words]
        part = np.where(in_parts, (self.checksums[after] % np.uint64(parts)).astype(np.int64), 0)
        elements, example, counts = np.unique((prefix * parts + part) * size + after, return_index=True, return_counts=True)
        starts = np.flatnonzero(np.diff(elements // size, prepend=-1))
        offsets = pa.array(np.append(starts, len(elements)), pa.int32())
        first = example[starts]
        text = [self.vocabulary.take(pa.array(self.ids[at[first] + word])) for word in range(prefix_words)]
        joined = pc.binary_join_element_wise(*text, b" ") if text else pa.array([b""] * len(first), pa.binary())
        next_words = pa.ListArray.from_arrays(offsets, self.vocabulary.take(pa.array(elements % size)))
        return pa.RecordBatch.from_arrays(
            [pa.array([self.lang] * len(first), pa.string()), joined, pa.array(part[first], pa.int32()),
             pc.binary_join(next_words, b" "), pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))], STRIPE)


def _merged(docs: DataFrame, build: Callable[[_Words], Iterator[pa.RecordBatch]]) -> DataFrame:
    """(lang, prefix, next, n): the stripes that ``build`` makes, merged, without next words below LEAST_COUNT."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _chunks(batches):
            yield from build(_Words(lang, words))

    stripes = docs.mapInArrow(work, "lang string, prefix binary, part int, next binary, n array<int>")
    next_words = F.split(F.col("next").cast("string"), " ").alias("next")
    elements = (stripes.repartition("lang", "prefix", "part")
                .select("lang", "prefix", "part", F.explode(F.arrays_zip(next_words, "n")).alias("e"))
                .groupBy("lang", "prefix", "part", F.col("e.next").alias("next")).agg(F.sum("e.n").alias("n")))
    kept = (F.col("n") >= LEAST_COUNT) | (F.col("next") == "")
    return cut_lineage(elements.where(kept).select(
        "lang", F.col("prefix").cast("string").alias("prefix"), "next", "n"))


def phrase_of(prefix: Column, next_word: Column) -> Column:
    return F.when(prefix == "", next_word).otherwise(F.concat(prefix, F.lit(" "), next_word))


def _frequent(elements: DataFrame, all_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of ``elements`` as a bitmap, and the hashes of those that hold over a thousandth of all words."""
    hashed = elements.select(phrase_hash("lang", phrase_of(F.col("prefix"), F.col("next"))).alias("hash"), "n")
    common = hashed.where(F.col("n") * 1000 > all_words).select("hash").toArrow().column(0)  # 1000 at most
    return bitmap(hashed), common.to_numpy().view(np.uint64)


def count_phrases(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merged stripes of all prefixes of up to LONGEST - 1 words, and the number of words in each language.

    ``docs`` holds lang and text.  The stripes are rows (lang, prefix, next,
    n): ``next`` follows ``prefix`` (empty: any word) ``n`` times.
    """
    def single(words: _Words) -> Iterator[pa.RecordBatch]:
        at = np.flatnonzero(words.is_word)
        if len(at):
            yield words.stripes(at, 0, np.ones(len(at), bool))
            yield pa.RecordBatch.from_arrays(
                [pa.array([words.lang]), pa.array([b""]), pa.array([0], pa.int32()), pa.array([b""]),
                 pa.array([[len(at)]], pa.list_(pa.int32()))], STRIPE)  # an empty next word stands for all words

    counted = _merged(docs, single)
    words = counted.where("next != ''")
    totals = counted.where("next = ''").select("lang", F.col("n").alias("total"))
    all_words = totals.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    known, common = _frequent(words, all_words)

    def double(words: _Words) -> Iterator[pa.RecordBatch]:
        fits = words.is_word & holds(known, words.hashes)
        at = np.flatnonzero(fits[:-1] & fits[1:])
        if len(at):
            yield words.stripes(at, 1, np.isin(words.hashes[at], common))

    pairs = _merged(docs, double)
    known_pairs, common_pairs = _frequent(pairs, all_words)

    def longer(words: _Words) -> Iterator[pa.RecordBatch]:
        hashes = words.pairs()
        fits = pair = words.is_word[:-1] & words.is_word[1:] & holds(known_pairs, hashes)
        for prefix_words in range(2, LONGEST):  # every pair of neighbours in the phrase must be frequent
            fits = fits[:-1] & pair[prefix_words - 1:]
            at = np.flatnonzero(fits)
            if len(at):
                yield words.stripes(at, prefix_words, np.isin(hashes[at], common_pairs))

    return words.union(pairs).union(_merged(docs, longer)), totals


def mine_phrases(docs: DataFrame, limit: int = PHRASES) -> DataFrame:
    """The ``limit`` best phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    ``docs`` holds lang (null: ``und``) and text (null: empty).  A phrase of 2 to
    LONGEST words that occurs ``a`` times is cut where its parts, with ``l`` and
    ``r`` occurrences, make it least remarkable; its score is 2,000,000 a / (l + r).
    Phrases that mostly occur inside a longer one are left out.  Ties go to the
    more frequent phrase, then to the first in byte order.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    elements, totals = count_phrases(docs)
    found = cut_lineage(elements.select("lang", phrase_of(F.col("prefix"), F.col("next")).alias("phrase"), F.col("n").alias("a"),
                                        "prefix"))
    phrases = found.where("prefix != ''").withColumn("words", F.split("phrase", " "))

    # A phrase is redundant if a longer one that extends it by a word, on either side, is nearly as frequent.
    tail = F.array_join(F.slice("words", 2, LONGEST), " ")
    longer = (phrases.select("lang", F.explode(F.array("prefix", tail)).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longest")))
    exact = "decimal(38,0)"
    redundant = F.col("longest").cast(exact) * 100 >= F.col("a").cast(exact) * REDUNDANT
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(redundant, F.lit(False)))

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    parts = kept.select("lang", "phrase", "a", "words", cut.alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.lit(LONGEST)), " ").alias("right"))
    parts = (parts.join(found.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
             .join(found.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"]))
    score = F.call_function("div", F.col("a").cast(exact) * 2_000_000, F.col("l").cast(exact) + F.col("r").cast(exact))
    worst = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
    order = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    best = worst.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "at.l", "at.r", F.col("total").alias("n"), "at.score")


def mine_phrases_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of each language in the documents of ``folder``."""
    return mine_phrases(read_table(spark, folder, "documents"))
