"""Jaccard self-join of documents on word shingles, and the groups that its links form.

Two sets that are similar enough share an element among the first few of each,
whatever the order of the elements.  Two orders are used.  Under the first one,
sets meet that share an element.  Under the second one, the pairs found are
tested: what their first elements have in common, and what can still follow,
must allow enough common elements in all.  Only pairs that pass are compared.
The orders put elements first that fall into sparsely filled buckets of a
hashed count over all documents, each order with buckets of its own, so
passages that many documents share come last.  The counts only decide the
order; the result does not depend on them.

Documents with equal sets are compared once.  Sets that share an element with
many others are compared in blocks inside tasks, which return one link per
document at most.  Near copies share many such elements, so sets that these
connect form one group, in which each pair of blocks is compared only once.
Texts are moved rather than their sets, which are larger.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.bitmaps import bitmap, held_in
from rowsmith.llm.components import connected_components, in_block_pairs, star_links
from rowsmith.session import cut_lineage
from rowsmith.sources.tables import read_table

ORDERS = 2
BUCKET_BITS = 17
# Sets that may share an element before they are compared in blocks, and the rows of a block.
PAIRED = 60
BLOCK = 500
# Columns of the matrix that counts common elements, at a time.
COLUMNS = 4096
# Texts whose shingles are counted at a time; a batch from Spark may hold many more.
COUNTED = 500

_POWER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_POWER), -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@lru_cache(maxsize=64)
def _powers(base: int, bits: int) -> np.ndarray:
    """The powers of ``base`` from 0 to 2 ** ``bits``, modulo 2 ** 64."""
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(1 << bits, base, np.uint64))])


def _mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    values = (values ^ np.uint64(seed * 0x5851F42D + 1)) * _MIX
    return (values ^ (values >> np.uint64(29))) * _POWER ^ (values >> np.uint64(32))


def shingle_hashes(text: str | None, words: int = 3) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``words`` words.

    A-Z count as a-z, and words are runs of anything but ASCII white space.
    Fewer words make one shingle; a text without words has none.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    words = min(words, len(parts))
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(parts) - words + 1]
    ends = ends[words - 1:]
    data = np.frombuffer(b" ".join(parts), np.uint8)
    found = []
    for i in range(0, len(starts), 50_000):  # bounds the memory for very long texts
        first, last = starts[i:i + 50_000], ends[i:i + 50_000]
        piece = data[first[0]:last[-1]]
        bits = len(piece).bit_length()
        powers, back = _powers(int(_POWER), bits)[1:len(piece) + 1], _powers(int(_INVERSE), bits)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((piece + np.uint64(1)) * powers)])
        first, last = first - first[0], last - first[0]
        found.append(_mixed((sums[last] - sums[first]) * back[first]))
    return np.unique(np.concatenate(found))


def _bucket(hashes: np.ndarray, order: int) -> np.ndarray:
    return (hashes >> np.uint64(BUCKET_BITS * order) & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)


def count_buckets(texts: pa.Array, words: int) -> np.ndarray:
    """How many shingles of ``texts`` fall into each bucket of each order; some texts' hashes are held at a time."""
    total = np.zeros((ORDERS, 1 << BUCKET_BITS), np.int64)
    for start in range(0, len(texts), COUNTED):
        together = np.concatenate([shingle_hashes(t.as_py(), words) for t in texts.slice(start, COUNTED)])
        for order in range(ORDERS):
            total[order] += np.bincount(_bucket(together, order), minlength=1 << BUCKET_BITS)
    return total


def bucket_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents' shingles fall into each bucket of each order; its size is fixed by BUCKET_BITS."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((ORDERS, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            total += count_buckets(batch.column(0), words)
        flat = total.reshape(-1)
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["bucket", "n"])

    table = (docs.select("text").mapInArrow(count, "bucket bigint, n bigint")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(ORDERS << BUCKET_BITS, np.int64)
    total[table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    return total.reshape(ORDERS, -1)


def first_elements(docs: DataFrame, counts: np.ndarray, percent: int, words: int) -> DataFrame:
    """Each document's set size ``n``, ``digest``, and first elements under both orders.

    ``firsts`` has those of the first order.  ``tested`` has 16 bits of each of
    the second order's, and ``last`` tells how far in that order they reach.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, firsts, tested, reach = [], [], [], [], []
            for text in batch.column(1):
                hashes = shingle_hashes(text.as_py(), words)
                n = len(hashes)
                take = n - _least_common(n, percent) + 1 if n else 0
                chosen = []
                for order in range(ORDERS):
                    often, mixed = counts[order][_bucket(hashes, order)], _mixed(hashes, order + 1)
                    place = np.lexsort((mixed, often))[:take]
                    chosen.append(hashes[place])
                sizes.append(n)
                digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                firsts.append(chosen[0].view(np.int64))
                tested.append(chosen[1].astype(np.uint16).tobytes())
                reach.append(min(int(often[place[-1]]), (1 << 31) - 1) << 32 | int(mixed[place[-1]]) >> 32 if n else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()),
                 pa.array(firsts, pa.list_(pa.int64())), pa.array(tested, pa.binary()), pa.array(reach, pa.int64())],
                ["doc_id", "n", "digest", "firsts", "tested", "last"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id bigint, n int, digest binary, firsts array<bigint>, tested binary, last bigint")


def _least_common(n: int, percent: int) -> int:
    """The fewest elements that a set of ``n`` has in common with a similar one."""
    return -(-percent * n // 100)


def may_link(percent: int) -> Callable[..., Column]:
    """Whether two sets can be similar, judged by ``n``, ``tested`` and ``last`` of one and of the other.

    Elements that agree in 16 bits only count as common, so no similar pair fails.
    """
    @F.arrow_udf("boolean")
    def possible(*columns: pa.Array) -> pa.Array:
        found = []
        for n, x, end, m, y, other_end in zip(*(c.to_pylist() for c in columns)):
            # Any further common element comes after the first elements of the set whose first elements end earlier.
            after, other_after = _least_common(n, percent) - 1, _least_common(m, percent) - 1
            rest = after if end < other_end else other_after if end > other_end else max(after, other_after)
            common = int(np.isin(np.frombuffer(x, np.uint16), np.frombuffer(y, np.uint16)).sum())
            found.append((100 + percent) * (common + rest) >= percent * (n + m))
        return pa.array(found, pa.bool_())
    return possible


def common_elements(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the numbers of common elements of ``sets``; elements of one set only are left out."""
    values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = times > 1
    column = np.cumsum(shared) - 1
    keep = shared[place]
    rows, place = rows[keep], column[place[keep]]
    by_column = np.argsort(place, kind="stable")
    rows, place = rows[by_column], place[by_column]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(place, [start, start + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[rows[a:b], place[a:b] - start] = 1
        common += part @ part.T
    return common


def one_of_each_set(sketched: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``sketched`` that stand for their set in ``classes`` (digest, class)."""
    used = sketched.where("n > 0 AND doc_id IS NOT NULL")
    copies = used.select("doc_id", "digest").join(classes, "digest").where(F.col("doc_id") != F.col("class"))
    # Only the rows that the bitmap holds are moved to find out whether they are copies.
    hashed = F.xxhash64("doc_id")
    maybe = held_in(bitmap(copies.select(hashed.alias("hash"))))(hashed)
    return used.where(~maybe).union(used.where(maybe).join(copies, ["doc_id", "digest"], "left_anti").select(used.columns))


def compared_together(many: DataFrame) -> DataFrame:
    """(id, size, whole, key): groups of ``size`` sets to compare with each other, so that all who share an element meet.

    ``many`` has a row (id, element, size) for each element of a set that
    ``size`` sets share.  Sets that such elements connect form one group, named
    by its smallest id, unless comparing each element's sets by themselves is
    less work.
    """
    hubs = many.groupBy("element").agg(F.min("id").alias("b"))
    connected = connected_components(many.join(hubs, "element").select(F.col("id").alias("a"), "b"))
    rows = many.join(connected, many.id == connected.node).select("id", "element", "size", "component")
    work = (rows.groupBy("component", "id").agg(F.sum("size").alias("apart"))
            .groupBy("component").agg(F.count("*").alias("n_sets"), F.sum("apart").alias("apart")))
    whole = F.col("n_sets") * F.col("n_sets") <= F.col("apart")
    return (rows.join(work, "component")
            .select("id", F.when(whole, F.col("n_sets")).otherwise(F.col("size")).alias("size"), whole.alias("whole"),
                    F.when(whole, F.col("component")).otherwise(F.col("element")).alias("key")).distinct())


def similar_groups(docs: DataFrame, percent: int = 90, words: int = 3) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document of ``docs`` (doc_id, text).

    Documents link when 100 x common shingles >= ``percent`` x all their
    shingles; a component is named by its smallest doc_id.  A document without
    words links with nothing.  doc_id should be unique: rows that repeat one
    each get a row, but are compared by the text of any of them.
    """
    docs = docs.select("doc_id", "text")
    counts = bucket_counts(docs, words)
    sketched = cut_lineage(first_elements(docs, counts, percent, words))
    # One document stands for all with an equal set.
    classes = sketched.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("class"))
    chosen = one_of_each_set(sketched, classes)
    # Dealt by element once: counting reads the same columns as the join, so that Spark reuses the exchange.
    elements = (chosen.select(F.col("doc_id").alias("id"), "n", F.explode("firsts").alias("element"))
                .repartition("element"))
    shared = elements.groupBy("element").agg(F.expr("count(id, n)").alias("size")).where("size > 1")
    shared = cut_lineage(elements.join(shared.hint("merge"), "element"))

    few, many = shared.where(F.col("size") <= PAIRED), shared.where(F.col("size") > PAIRED)
    a = few.select("element", F.col("id").alias("a"), F.col("n").alias("n_a"))
    b = few.select("element", F.col("id").alias("b"), F.col("n").alias("n_b"))
    near_size = F.least("n_a", "n_b").cast("bigint") * 100 >= F.greatest("n_a", "n_b").cast("bigint") * percent
    pairs = cut_lineage(a.join(b, "element").where((F.col("a") < F.col("b")) & near_size).select("a", "b").distinct())
    hashed = F.xxhash64("doc_id")
    either = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    paired = sketched.where(held_in(bitmap(either.select(hashed.alias("hash"))))(hashed))
    sides = [paired.select(F.col("doc_id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("n", "tested", "last")))
             for x in "ab"]
    pairs = cut_lineage(pairs.join(sides[0], "a").join(sides[1], "b")
                        .where(may_link(percent)("n_a", "tested_a", "last_a", "n_b", "tested_b", "last_b"))
                        .select("a", "b").distinct())

    together = cut_lineage(compared_together(many))
    needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).union(together.select("id")).distinct()
    # The bitmap keeps most other texts out of the join's shuffle.
    texts = cut_lineage(docs.where(held_in(bitmap(needed.select(hashed.alias("hash"))))(hashed)).join(needed, "doc_id")
                        .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), "text"))

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        # Rows with equal texts on one side mostly follow each other.
        elements = lru_cache(maxsize=64)(lambda text: shingle_hashes(text, words))
        found = []
        for x, y in zip(left, right):
            x, y = elements(x.as_py()), elements(y.as_py())
            common = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(found, pa.bool_())

    links = (pairs.join(texts.alias("x"), F.col("a") == F.col("x.id")).join(texts.alias("y"), F.col("b") == F.col("y.id"))
             .where(linked("x.text", "y.text")).select("a", "b"))

    def links_in_blocks(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        members = [shingle_hashes(text.as_py(), words) for text in table.column("text")]
        sizes = np.array([len(m) for m in members])
        common = common_elements(members).astype(np.int64)
        near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        one, other = star_links(near, ids)
        return pa.table({"a": pa.array(one, pa.int64()), "b": pa.array(other, pa.int64())})

    in_blocks = (in_block_pairs(together, "size", BLOCK).join(texts, "id")
                 .groupBy("whole", "key", "one", "two").applyInArrow(links_in_blocks, "a bigint, b bigint"))
    groups = connected_components(links.union(in_blocks))
    named = (classes.join(groups, classes["class"] == groups.node, "left")
             .select("digest", F.coalesce("component", "class").alias("component")))
    return (sketched.select("doc_id", "n", "digest").join(named, "digest", "left")
            .select("doc_id", F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents in ``folder``: at least 90% of their three-word shingles in common."""
    return similar_groups(read_table(spark, folder, "documents"))
