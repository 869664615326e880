"""Exact top-k search by inner product, with a uniform threshold in three phases.

The components are cut into a few ranges; a range's part of the inner product
gives one list of scores.  First, every list names its best entries, whose
whole scores are worked out; the k-th best of them is a safe cutoff for the
query.  Second, the cutoff goes to all lists, and each gives the entries that
reach its even share: whatever reaches the cutoff as a whole does so in at
least one list.  Third, the missing parts of those entries are added, and the
best k remain.

Queries and vectors are packed into blocks.  Every block of queries meets
every block of vectors in some task, and each task returns k entries a query at
most, so ties cost no more than other scores.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.session import cut_lineage
from rowsmith.sources.tables import read_table

LISTS = 2
QUERIES = 1_000
VECTORS = 4_000
# Blocks of vectors that one task compares with one block of queries.
BLOCKS = 8

FOUND = "query_id bigint, vec_id bigint, score bigint"


def _packed(rows: DataFrame, members: int) -> DataFrame:
    """Blocks (block, width, ids, data) of about ``members`` rows of (vec_id, vector) each."""
    count = max(1, -(-rows.count() // members))

    def pack(table: pa.Table) -> pa.Table:
        width = len(table.column("vector")[0])
        return pa.table({"block": table.column("block")[:1], "width": pa.array([width], pa.int32()),
                         "ids": pa.array([table.column("vec_id").to_numpy().tobytes()]),
                         "data": pa.array([np.array(table.column("vector").to_pylist(), np.int64).tobytes()])})

    return (rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
            .withColumn("width", F.size("vector")).groupBy("block", "width")
            .applyInArrow(pack, "block bigint, width int, ids binary, data binary"))


def _products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point is used where it is exact."""
    largest = float(np.abs(one).max(initial=0)) * float(np.abs(two).max(initial=0)) * one.shape[1]
    if largest < 2 ** 53:
        return (one.astype(np.float64) @ two.T.astype(np.float64)).astype(np.int64)
    return one @ two.T


def _best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` best allowed scores of each row, ties to the smaller id; columns are in id order."""
    rows, columns = np.nonzero(allowed)
    order = np.lexsort((ids[columns], -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    first = np.searchsorted(rows, rows)
    keep = np.arange(len(rows)) - first < k
    return rows[keep], columns[keep]


def top_scores(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest scores of each query among all other vectors.

    Components become floor(``scale`` x component), and a score is the integer
    inner product.  Queries are the rows of ``vectors`` (vec_id, embedding)
    whose vec_id is divisible by ``every``; ties go to the smaller vec_id.
    Vectors that are null, empty or not finite take no part, nor do rows with a
    null vec_id, and vectors of different lengths aren't compared.  vec_id
    should be unique.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    rows = vectors.where(finite).where("vec_id IS NOT NULL").select("vec_id", whole.alias("vector"))
    blocks = cut_lineage(_packed(rows, VECTORS))
    queries = cut_lineage(_packed(rows.where(F.col("vec_id") % every == 0), QUERIES)
                          .select("width", F.col("block").alias("query_block"), F.col("ids").alias("query_ids"),
                                  F.col("data").alias("query_data")))
    query_blocks = (queries.agg(F.max("query_block")).first()[0] or 0) + 1
    meeting = (blocks.withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(query_blocks - 1).cast("bigint"))))
               .withColumn("part", F.floor(F.col("block") / BLOCKS)))

    def search(pairs: DataFrame, with_cutoff: bool) -> DataFrame:
        def compare(table: pa.Table) -> pa.Table:
            held = [np.zeros(0, np.int64)] * 3
            for row in table.to_pylist():
                width = row["width"]
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                asked = np.frombuffer(row["query_data"], np.int64).reshape(-1, width)
                data = np.frombuffer(row["data"], np.int64).reshape(-1, width)
                other = query_ids[:, None] != ids[None, :]
                cuts = np.linspace(0, width, LISTS + 1).astype(int)
                lists = [_products(asked[:, a:b], data[:, a:b]) for a, b in zip(cuts, cuts[1:])]
                chosen = np.zeros(other.shape, bool)
                if with_cutoff:
                    known = dict(zip(row["cut_ids"] or [], row["cutoffs"] or []))
                    lowest = np.iinfo(np.int64).min // 4
                    cutoff = np.array([known.get(q, lowest) for q in query_ids.tolist()])[:, None]
                    for part in lists:
                        chosen |= part * LISTS >= cutoff
                else:
                    for part in lists:
                        near = np.argpartition(-np.where(other, part, np.iinfo(np.int64).min // 4), min(k, len(ids)) - 1, 1)[:, :k]
                        np.put_along_axis(chosen, near, True, 1)
                total = sum(lists)
                if with_cutoff:
                    chosen &= total >= cutoff
                q, v = _best(total, ids, chosen & other, k)
                held = [np.concatenate(x) for x in zip(held, (query_ids[q], ids[v], total[q, v]))]
                order = np.lexsort((held[1], -held[2], held[0]))
                held = [x[order] for x in held]
                keep = np.arange(len(order)) - np.searchsorted(held[0], held[0]) < k
                held = [x[keep] for x in held]
            return pa.table(dict(zip(("query_id", "vec_id", "score"), held)))

        return pairs.groupBy("query_block", "width", "part").applyInArrow(compare, FOUND)

    first = search(meeting.join(queries, ["query_block", "width"]), False)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    cutoffs = (first.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == k)
               .withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)))
               .groupBy("query_block").agg(F.collect_list("query_id").alias("cut_ids"), F.collect_list("score").alias("cutoffs")))
    second = search(meeting.join(queries.join(cutoffs, "query_block", "left"), ["query_block", "width"]), True)
    return (second.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding in ``folder``."""
    return top_scores(read_table(spark, folder, "embeddings"))
