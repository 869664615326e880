"""Connected components of a graph given as links, and groups cut into blocks that are compared pairwise.

Components follow from alternating two steps until nothing changes: every
node points its larger neighbours at its smallest one, then its smaller
neighbours.  Each step is an aggregate and an equi-join, and each round is
written to the shared checkpoint folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node."""
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    edges = cut_lineage(links.select(high, low).where("high > low").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        seen = state
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        stars = (both.where("other > node").join(least, "node")
                 .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
        stars = cut_lineage(stars)
        least = stars.groupBy("high").agg(F.min("low").alias("least"))
        edges = cut_lineage(
            stars.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(least.select("high", "least")).distinct())


def in_block_pairs(grouped: DataFrame, size: str, members: int) -> DataFrame:
    """Deal the rows of large groups to pairs of blocks, so that any two rows of a group meet in some task.

    ``size`` is the column with the number of rows of a row's group.  A group
    is cut into blocks of about ``members`` rows by the hash of column ``id``.
    Adds ``one`` and ``two``, the pair of blocks a copy of the row belongs to,
    and ``block``, the row's own.
    """
    blocks = F.ceil(F.col(size) / members).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return (grouped.withColumn("_blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
            .withColumn("_other", other)
            .withColumn("one", F.least("block", "_other")).withColumn("two", F.greatest("block", "_other"))
            .drop("_blocks", "_other"))


def star_links(linked: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect what the symmetric boolean matrix ``linked`` connects, one per row at most."""
    label = np.arange(len(ids))
    while True:
        least = np.minimum(label, np.where(linked, label, len(ids)).min(1, initial=len(ids)))
        least = least[least]
        if (least == label).all():
            moved = np.flatnonzero(label != np.arange(len(ids)))
            return ids[moved], ids[label[moved]]
        label = least
