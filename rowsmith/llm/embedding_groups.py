"""Near-duplicate embeddings within a label, by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms, and its hash
is the axis it then lies closest to.  Two such hashes make a bucket.  Every
table of buckets also gets the vector under its second-closest axes, so close
vectors that fall on two sides of a border still meet.  Whatever meets is
compared exactly, and only pairs at the wanted cosine count.

Equal vectors are compared once.  Large buckets are compared in pairs of
blocks.  A pair that meets in several buckets is counted in the first of them,
which every row can tell from its own list of buckets, so no pairs are stored.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.components import connected_components, in_block_pairs, star_links
from rowsmith.session import cut_lineage
from rowsmith.sources.tables import read_table

TABLES = 8
PROBES = 3
BLOCK = 500


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the width is a power of two."""
    width, half = rows.shape[1], 1
    while half < width:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), width)
        half *= 2
    return rows / np.sqrt(width)


def bucket_codes(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Codes of the PROBES buckets per table that each unit vector belongs to; the table's number is part of a code."""
    count, size = vectors.shape
    width = 1 << max(1, (size - 1).bit_length())
    padded = np.zeros((count, width))
    padded[:, :size] = vectors
    signs = np.random.default_rng(97)
    codes = np.zeros((count, tables, PROBES), np.int64)
    rows = np.arange(count)
    for table in range(tables):
        axes = []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * signs.choice([-1.0, 1.0], width))
            closest = np.argsort(-np.abs(turned), 1, kind="stable")[:, :2]
            axes.append([2 * closest[:, i] + (turned[rows, closest[:, i]] < 0) for i in range(2)])
        for probe, (i, j) in enumerate([(0, 0), (1, 0), (0, 1)]):
            codes[:, table, probe] = (table * 2 * width + axes[0][i]) * 2 * width + axes[1][j]
    return codes.reshape(count, -1)


def usable(vector: str) -> str:
    """SQL condition: the array column ``vector`` has only finite components and isn't zero."""
    return (f"{vector} IS NOT NULL AND size({vector}) > 0 AND exists({vector}, x -> x <> 0) AND forall({vector}, "
            "x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Rows link when their labels are equal and the cosine of their vectors is
    at least ``cosine``.  Rows with a null label, or a vector that is null,
    empty, zero or not finite, link with nothing.  vec_id should be unique.
    """
    rows = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), F.transform("embedding", lambda x: x.cast("double") + 0.0).alias("vector"))
    usable_rows = rows.where(f"label IS NOT NULL AND ({usable('vector')})")
    # Equal vectors stand in one class; the smallest vec_id names it.
    members = cut_lineage(usable_rows.select("vec_id", F.sha2(F.to_binary(F.concat_ws(",", F.lit("v"), "label", F.col("vector").cast("array<string>")),
                                                                         F.lit("utf-8")), 256).alias("key"), "label", "vector"))
    classes = members.groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    chosen = (members.join(classes, "key").where("vec_id = id").dropDuplicates(["id"])
              .select("id", "copies", "label", "vector"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_size: dict[int, list[int]] = {}
            data = batch.column(3).to_pylist()
            for i, vector in enumerate(data):
                by_size.setdefault(len(vector), []).append(i)
            for places in by_size.values():
                matrix = np.array([data[i] for i in places])
                matrix /= np.abs(matrix).max(1, keepdims=True)  # so that squares neither vanish nor overflow
                matrix /= np.sqrt((matrix * matrix).sum(1, keepdims=True))
                some = batch.take(pa.array(places))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), some.column(2), pa.array([m.tobytes() for m in matrix]),
                     pa.array(bucket_codes(matrix).tolist(), pa.list_(pa.int64()))], ["id", "copies", "label", "unit", "codes"])

    units = cut_lineage(chosen.mapInArrow(hashed, "id bigint, copies bigint, label bigint, unit binary, codes array<bigint>"))
    places = units.select("id", "label", F.length("unit").alias("width"), F.explode(F.array_distinct("codes")).alias("code"))
    buckets = places.groupBy("label", "width", "code").agg(F.count("*").alias("size")).where("size > 1")
    meeting = in_block_pairs(places.join(buckets, ["label", "width", "code"]), "size", BLOCK)

    def compare(table: pa.Table) -> pa.Table:
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        units = np.array([np.frombuffer(u) for u in table.column("unit").to_pylist()])
        block, here = table.column("block").to_numpy(), table.column("code")[0].as_py()
        near = units @ units.T >= cosine
        np.fill_diagonal(near, False)
        if table.column("one")[0] != table.column("two")[0]:
            near &= block[:, None] != block[None, :]
        one, two = np.nonzero(near)
        if len(one):
            codes = np.array(table.column("codes").to_pylist()).reshape(len(ids), -1, PROBES)
            for t in range(codes.shape[1]):
                for i in range(PROBES):
                    for j in range(PROBES):
                        same = codes[one, t, i] == codes[two, t, j]
                        met_before = same & (codes[one, t, i] < here)
                        one, two = one[~met_before], two[~met_before]
        links = np.bincount(one, copies[two], len(ids)).astype(np.int64)
        target = ids.copy()
        starred, centre = star_links(near, np.arange(len(ids)))
        target[starred] = ids[centre]
        some = near.any(1)
        return pa.table({"id": ids[some], "links": links[some], "target": target[some]})

    found = cut_lineage(meeting.select("id", "code", "one", "two", "block", "width", "label")
                        .join(units.select("id", "copies", "unit", "codes"), "id")
                        .groupBy("label", "width", "code", "one", "two")
                        .applyInArrow(compare, "id bigint, links bigint, target bigint"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("target").alias("b")))
    named = (classes.join(links, "id", "left").join(groups, classes.id == groups.node, "left")
             .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    result = (rows.select("vec_id").join(members.select("vec_id", "key").join(named, "key"), "vec_id", "left")
              .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      F.coalesce("component_id", "vec_id").alias("component_id")))
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings in ``folder``."""
    return near_vectors(read_table(spark, folder, "embeddings"))
