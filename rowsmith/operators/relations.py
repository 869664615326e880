"""Foreign keys: parent key indexes, assignment, junctions, joins and checks.

A child refers to its parent through the parent's distinct key tuples,
numbered densely (``idx``) so that a random or decoded number picks a tuple
with an equi-join.  Parent indexes are small next to children; they are
broadcast only after their size is checked, otherwise Spark shuffles (and AQE
splits skewed partitions).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.draw import draw, uniform_int
from rowsmith.operators.indexing import dense_index, hash_dense_index
from rowsmith.operators.keys import digit
from rowsmith.session import sized_broadcast


def parent_key_index(parent: DataFrame, parent_cols: Sequence[str], child_cols: Sequence[str] | None = None,
                     out: str = "idx", seed: int = 0) -> DataFrame:
    """Distinct non-null parent tuples, renamed for the child, with a dense 0-based index.

    Composite tuples stay whole; a tuple with a null member is left out.
    The index order is fixed by a hash of the tuple, which spreads the
    numbering work evenly over tasks.
    """
    child_cols = list(child_cols or parent_cols)
    tuples = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)]).dropna().distinct()
    return hash_dense_index(tuples, child_cols, out, seed=seed)


def sorted_key_index(parent: DataFrame, col: str, out: str = "idx") -> DataFrame:
    """Distinct non-null values of one column, numbered 0.. in ascending order."""
    values = parent.select(col).dropna().distinct()
    return dense_index(values, [col], out)


def assign_parent(child: DataFrame, rid: Column, index: DataFrame, parents: int, seed: int,
                  tag: str = "fk", out_cols: Sequence[str] | None = None) -> DataFrame:
    """Give each child row one parent tuple, uniform over the ``parents`` distinct tuples."""
    picked = child.withColumn("_pick", uniform_int(draw(seed, rid, tag, "fk"), parents))
    idx = sized_broadcast(index.withColumnRenamed("idx", "_pick"))
    joined = picked.join(idx, "_pick").drop("_pick")
    return joined if out_cols is None else joined.select(*out_cols)


def cross_keys(a: DataFrame, a_count: int, b: DataFrame, b_count: int) -> DataFrame:
    """Every (a, b) combination of two indexed key lists, as ordinals decoded into two digits.

    ``a`` and ``b`` carry an ``idx`` column numbering their rows from 0.  The
    product is built from ``range(a_count * b_count)`` with two equi-joins,
    so work is proportional to the output and spread evenly over tasks.
    """
    spark = a.sparkSession
    ordinals = spark.range(0, a_count * b_count).withColumnRenamed("id", "ordinal")
    decoded = ordinals.select("ordinal", digit(F.col("ordinal"), b_count, a_count).alias("_ia"),
                              F.pmod(F.col("ordinal"), F.lit(b_count)).alias("_ib"))
    out = decoded.join(sized_broadcast(a.withColumnRenamed("idx", "_ia")), "_ia") \
        .join(sized_broadcast(b.withColumnRenamed("idx", "_ib")), "_ib")
    return out.drop("_ia", "_ib")


def label_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                     out: str = "verdict") -> DataFrame:
    """Every child row, unchanged and never multiplied, with 'valid', 'orphan' or 'null_key'.

    The parent keys are made distinct first, so a key repeated in the parent
    counts once.  When the distinct keys are few they are broadcast and the
    child is not shuffled at all, whatever the skew of its key.
    """
    keys = parent.select(F.col(parent_col).alias("_pk")).dropna().distinct().withColumn("_hit", F.lit(True))
    joined = child.join(sized_broadcast(keys), child[child_col] == F.col("_pk"), "left")
    verdict = (F.when(F.col(child_col).isNull(), "null_key")
               .when(F.col("_hit").isNotNull(), "valid").otherwise("orphan"))
    return joined.withColumn(out, verdict).drop("_pk", "_hit")


def existing_rows(child: DataFrame, parent: DataFrame, child_cols: Sequence[str],
                  parent_cols: Sequence[str] | None = None, keep: bool = True) -> DataFrame:
    """Child rows whose key exists in the parent (``keep``) or does not (rejects), child columns only."""
    parent_cols = list(parent_cols or child_cols)
    cond = [child[c] == parent[p] for c, p in zip(child_cols, parent_cols)]
    return child.join(parent.select(*parent_cols), cond, "left_semi" if keep else "left_anti")


def equi_join(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str] | None = None,
              how: str = "inner", left_cols: Sequence[str] | None = None,
              right_cols: Sequence[str] | None = None) -> DataFrame:
    """Multi-column equi-join of any type; null keys never match.

    ``left_cols`` and ``right_cols`` are lists of (name, alias) pairs or
    names to keep from each side.  A full outer join against a small right
    side is split into a broadcast left join plus the unmatched right rows,
    so a hot key on the left is never shuffled into one task.
    """
    right_keys = list(right_keys or left_keys)
    lsel = _selection(left, left_cols, "l")
    rsel = _selection(right, right_cols, "r")
    L = left.alias("l")
    R = right.alias("r")
    cond = [F.col(f"l.{a}") == F.col(f"r.{b}") for a, b in zip(left_keys, right_keys)]
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return L.join(R, cond, how).select(*lsel)
    if how in ("full", "full_outer", "outer"):
        small = right.limit(200_001).count() <= 200_000
        if small:
            with_left = L.join(F.broadcast(R), cond, "left").select(*lsel, *rsel)
            lkeys = left.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(left_keys)]).dropna().distinct()
            rcond = [F.col(f"r.{b}") == F.col(f"_k{i}") for i, b in enumerate(right_keys)]
            only_right = R.join(lkeys, rcond, "left_anti").select(
                *[F.lit(None).cast(left.schema[c.split(".", 1)[1]].dataType).alias(a) for c, a in _pairs(left_cols, left)],
                *rsel)
            return with_left.unionByName(only_right)
    return L.join(R, cond, how).select(*lsel, *rsel)


def _pairs(cols, df: DataFrame) -> list[tuple[str, str]]:
    if cols is None:
        return [(f"l.{c}", c) for c in df.columns]
    out = []
    for c in cols:
        name, alias = (c, c) if isinstance(c, str) else c
        out.append((f"l.{name}", alias))
    return out


def _selection(df: DataFrame, cols, side: str) -> list[Column]:
    if cols is None:
        return [F.col(f"{side}.{c}").alias(c) for c in df.columns]
    out = []
    for c in cols:
        name, alias = (c, c) if isinstance(c, str) else c
        out.append(F.col(f"{side}.{name}").alias(alias))
    return out
