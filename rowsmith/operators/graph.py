"""Reachability over parent links, one small graph per group (sheet).

Both functions extend paths by one edge per step with an equi-join, so the
number of Spark jobs grows with the longest chain of parents, not with the
number of sheets or tables.  ``reachable`` ends when a step adds no pair, also
with cycles; ``longest_path_levels`` is for graphs without cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.session import cut_lineage


def reachable(edges: DataFrame, group: str, src: str, dst: str) -> DataFrame:
    """All (group, src, dst) pairs joined by a path of one or more edges."""
    e = edges.select(group, src, dst).distinct()
    closure = e
    frontier = e
    while True:
        step = (frontier.alias("p").join(e.alias("e"), (F.col(f"p.{group}") == F.col(f"e.{group}"))
                                          & (F.col(f"p.{dst}") == F.col(f"e.{src}")))
                .select(F.col(f"p.{group}").alias(group), F.col(f"p.{src}").alias(src), F.col(f"e.{dst}").alias(dst))
                .distinct())
        new = cut_lineage(step.join(closure, [group, src, dst], "left_anti"))
        if new.isEmpty():
            break
        closure = cut_lineage(closure.unionByName(new))
        frontier = new
    return closure


def longest_path_levels(nodes: DataFrame, edges: DataFrame, group: str, node: str, parent: str,
                        level: str = "level") -> DataFrame:
    """Level of each node of an acyclic graph: 0 without parents, else 1 + the parents' highest level.

    ``edges`` link ``node`` to ``parent``.  The level equals the length of the
    longest chain of parents above the node, found by growing chains one
    edge at a time until none grows.
    """
    e = edges.select(group, node, parent).distinct()
    best = nodes.select(group, node).distinct().withColumn(level, F.lit(0))
    frontier = e.select(group, node, F.col(parent).alias("_end"))
    k = 1
    levels = [frontier.select(group, node).distinct().withColumn(level, F.lit(k))]
    while True:
        frontier = (frontier.alias("f").join(e.alias("e"), (F.col(f"f.{group}") == F.col(f"e.{group}"))
                                             & (F.col("f._end") == F.col(f"e.{node}")))
                    .select(F.col(f"f.{group}").alias(group), F.col(f"f.{node}").alias(node),
                            F.col(f"e.{parent}").alias("_end"))
                    .distinct())
        frontier = cut_lineage(frontier)
        if frontier.isEmpty():
            break
        k += 1
        levels.append(frontier.select(group, node).distinct().withColumn(level, F.lit(k)))
    allv = best
    for lv in levels:
        allv = allv.unionByName(lv)
    return allv.groupBy(group, node).agg(F.max(level).cast("int").alias(level))
