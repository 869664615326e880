"""Draw documents whose word features look like those of a target collection.

A document's features are its runs of one to three words, hashed into a fixed
number of buckets.  How much more common a bucket is in the target than in the
documents is its gain, and a document's weight is the sum of gains over its
features.  Adding seeded Gumbel noise to the weights and keeping the highest
scores draws documents without replacement, in proportion to their weights.

The last score that still belongs to the draw is found by selection instead of
a sort: random pivot keys cut the remaining keys into ranges, the exact number
of keys in each range tells which one holds the wanted key, and only that one
is cut again.  Only the drawn documents are sorted.
"""

from __future__ import annotations

import hashlib
import math
from itertools import chain
from typing import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.indexing import dense_index
from rowsmith.session import with_row_key
from rowsmith.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3
SEED = 42
# Documents with fewer words are never drawn.
LEAST_WORDS = 20
# Pivot keys per pass over the keys that remain.
PIVOTS = 32

# Words are runs of digits, lower-case letters and anything beyond ASCII; the other bytes part them.
_LETTERS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))


def feature_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """A text's number of words, and the bucket of each of its features, repeats included."""
    words = (text or "").encode().translate(_LETTERS).split()
    runs = list(map(crc32, words))
    following = [b" " + word for word in words]
    every = [runs]
    for shift in range(1, LONGEST_RUN):  # a longer run's checksum goes on from that of the run without its last word
        runs = list(map(crc32, following[shift:], runs))
        every.append(runs)
    return len(words), np.fromiter(chain(*every), np.int64, sum(map(len, every))) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py())[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    table = (texts.select("text").mapInArrow(count, "bucket bigint, n bigint")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(BUCKETS, np.int64)
    counts[table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths: the logarithm of its share in the target over that in the documents, smoothed."""
    s, t = documents.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def gumbel_noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, fixed by the seed and the document's id (null: no digits)."""
    name = "" if doc_id is None else doc_id
    h = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every row of ``docs`` (doc_id, text)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n_words, buckets = feature_buckets(text.as_py())
                weight = int(gains[buckets].sum())
                rows.append((doc_id, n_words, len(buckets), weight, weight + gumbel_noise(doc_id, seed)))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["doc_id", "n_words", "n_features", "weight", "score"]
    return docs.select("doc_id", "text").mapInArrow(score, ", ".join(f"{n} bigint" for n in names))


def draw_order() -> Column:
    """Place in the draw: highest score first, then smallest doc_id (null last), then a key that no two rows share."""
    return F.struct((-F.col("score")).alias("falling"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"),
                    F.col("_row").alias("row"))


def _literal(key: Row) -> Column:
    return F.struct(*[F.lit(key[name]).cast("bigint").alias(name) for name in ("falling", "id", "row")])


def key_at(keys: DataFrame, place: int) -> Row:
    """The ``place``-th smallest (from 1) of the distinct keys in column ``key``, see :func:`draw_order`."""
    left, turn = keys, 0
    while True:
        turn += 1
        drawn = left.orderBy(F.xxhash64(F.lit(turn), "key.row"), "key").limit(PIVOTS).select("key.*").collect()
        pivots = sorted(drawn)
        literals = F.array(*map(_literal, pivots))
        # A key's range is told by how many pivots lie before it; a pivot itself closes its range.
        before = F.size(F.filter(literals, lambda pivot: pivot < F.col("key")))
        is_pivot = F.array_contains(literals, F.col("key"))
        for at, closes, n in sorted(left.groupBy(before, is_pivot).count().collect()):
            if place <= n:
                break
            place -= n
        if closes:
            return pivots[at]
        if at > 0:
            left = left.where(F.col("key") > _literal(pivots[at - 1]))
        if at < len(pivots):
            left = left.where(F.col("key") < _literal(pivots[at]))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = SEED) -> DataFrame:
    """Every document's weight towards ``target`` and its rank in the draw: (doc_id, n_features, weight, score, rank).

    ``docs`` holds doc_id and text, ``target`` text; other columns are left
    alone.  Of the N documents with at least LEAST_WORDS words,
    floor(``percent`` x N / 100) are drawn; ``rank`` is null for the others.  A
    null or empty text has no features and weight 0.  Rows that repeat a doc_id
    are drawn one by one.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    rows = with_row_key(scored(docs, gains, seed), "_row").withColumn("key", draw_order())
    able = rows.where(F.col("n_words") >= LEAST_WORDS)
    wanted = able.count() * percent // 100
    names = ["doc_id", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("bigint").alias("rank")
    if wanted == 0:
        return rows.select(*names, unranked)
    last = _literal(key_at(able.select("key"), wanted))
    drawn = F.col("key") <= last
    ranked = dense_index(able.where(drawn), ["key"], "place").select(*names, (F.col("place") + 1).alias("rank"))
    return ranked.union(rows.where((F.col("n_words") < LEAST_WORDS) | ~drawn).select(*names, unranked))


def resample_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the twentieth of the documents in ``folder`` that look most like its benchmark."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
