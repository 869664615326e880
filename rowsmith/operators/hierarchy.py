"""Manager chains: follow each employee's managers to the top, finding broken and circular chains.

Chains are followed by pointer jumping: every open row holds the node it has
reached and the steps taken, and each round replaces that node by the node
its own row has reached, doubling the distance covered.  A chain therefore
resolves in about log2(n) equi-join rounds, whatever its length, and a row
still open after that many rounds lies on or leads into a cycle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.session import cut_lineage


def chain_status(parents: DataFrame, node: str = "emp_id", parent: str = "manager_id") -> DataFrame:
    """(node, status, depth) for every node of a pointer graph given as (node, parent) rows.

    status is 'ok' (depth = steps to a node without parent), 'dangling' (a
    step reaches an id that is not a node) or 'cycle'; depth is null unless ok.
    """
    p = parents.select(F.col(node).alias("n"), F.col(parent).alias("m"))
    ids = p.select(F.col("n").alias("m"), F.lit(True).alias("_known"))
    state = p.join(ids, "m", "left").select(
        "n",
        F.when(F.col("m").isNull(), "ok").when(F.col("_known").isNull(), "dangling").otherwise("open").alias("status"),
        F.when(F.col("m").isNull(), F.lit(0)).when(F.col("_known").isNotNull(), F.lit(1)).alias("dist"),
        F.col("m").alias("target"))
    state = cut_lineage(state)
    nodes = state.count()
    rounds = int(math.ceil(math.log2(nodes + 1))) + 2
    for _ in range(rounds):
        if state.filter(F.col("status") == "open").isEmpty():
            break
        ahead = state.select(F.col("n").alias("target"), F.col("status").alias("t_status"),
                             F.col("dist").alias("t_dist"), F.col("target").alias("t_target"))
        j = state.join(ahead, "target", "left")
        is_open = F.col("status") == "open"
        status = (F.when(~is_open, F.col("status"))
                  .when(F.col("t_status") == "ok", "ok")
                  .when(F.col("t_status") == "dangling", "dangling")
                  .when(F.col("t_target") == F.col("n"), "cycle")
                  .otherwise("open"))
        dist = F.when(~is_open, F.col("dist")).otherwise(F.col("dist") + F.col("t_dist"))
        target = F.when(is_open & (F.col("t_status") == "open"), F.col("t_target")).otherwise(F.col("target"))
        state = cut_lineage(j.select("n", status.alias("status"), dist.alias("dist"), target.alias("target")))
    status = F.when(F.col("status") == "open", "cycle").otherwise(F.col("status"))
    return state.select(F.col("n").alias(node), status.alias("status"),
                        F.when(F.col("status") == "ok", F.col("dist")).cast("int").alias("depth"))


def managers_of(current: DataFrame) -> DataFrame:
    """(emp_id, manager_id): the manager on each employee's current row with the smallest key_id."""
    return current.groupBy("emp_id").agg(F.min_by("manager_emp_id", "key_id").alias("manager_id"))
