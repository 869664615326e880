"""Dense row numbering and range expansion without a single-partition step.

``dense_index`` numbers rows 0, 1, 2... in a total order.  It range-partitions
the rows on the order, writes them with their range number to the shared
checkpoint folder, numbers each range with a window local to that range, and
adds the sizes of the earlier ranges, so only one small row per range passes
through one task.  ``expand_ranges`` turns (start, count) rows into one
row per position, cutting large counts into chunks that are spread over tasks
before they are expanded, so one very large group never lands on one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.session import cut_lineage

# Positions that one row unfolds to when a count is expanded.
EXPAND_CHUNK = 100_000
# Rows that are worth a task and a file of their own.
ROWS_PER_TASK = 10_000


def buckets_for(df: DataFrame, rows: int) -> int:
    """How many tasks to deal about ``rows`` rows to: the session's shuffle partitions, or fewer for few rows."""
    return max(1, min(_bucket_count(df, None), -(-rows // ROWS_PER_TASK)))


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dense_index(df: DataFrame, order: Sequence[Column | str], out: str = "rid",
                weight: Column | str | None = None, buckets: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based place of each row in ``order``.

    ``order`` should be a total order up to rows that are interchangeable;
    nulls sort first and strings by code point.  With ``weight``, each row
    stands for that many positions and ``out`` is the first of them.
    """
    n = _bucket_count(df, buckets)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = F.lit(1).cast("bigint") if weight is None else (F.col(weight) if isinstance(weight, str) else weight).cast("bigint")
    # Range bounds come from a sample that depends on the order rows arrive in,
    # so the bucket of every row is written once and both uses below read it.
    ranged = cut_lineage(df.repartitionByRange(n, *order_cols)
                         .withColumn("_ix_bucket", F.spark_partition_id())
                         .withColumn("_ix_weight", w))
    sizes = ranged.groupBy("_ix_bucket").agg(F.sum("_ix_weight").alias("_ix_size"))
    before = Window.orderBy("_ix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_ix_bucket", F.coalesce(F.sum("_ix_size").over(before), F.lit(0)).alias("_ix_offset"))
    inside = Window.partitionBy("_ix_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    numbered = ranged.withColumn("_ix_local", F.coalesce(F.sum("_ix_weight").over(inside), F.lit(0)))
    return (numbered.join(F.broadcast(offsets), "_ix_bucket")
            .withColumn(out, (F.col("_ix_offset") + F.col("_ix_local")).cast("bigint"))
            .drop("_ix_bucket", "_ix_weight", "_ix_offset", "_ix_local"))


def group_dense_index(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], out: str,
                      weight: Column | str | None = None, buckets: int | None = None) -> DataFrame:
    """Like :func:`dense_index`, but numbering from 0 within each group.

    The numbering is global over (group, order); each group's first position
    is subtracted, so one large group is still spread over many tasks.
    """
    order_all = [F.col(g) for g in group] + [F.col(c) if isinstance(c, str) else c for c in order]
    indexed = dense_index(df, order_all, "_gx_global", weight=weight, buckets=buckets)
    keys = [f"_gx_key{i}" for i in range(len(group))]
    starts = indexed.groupBy(*[F.col(g).alias(k) for g, k in zip(group, keys)]) \
        .agg(F.min("_gx_global").alias("_gx_start"))
    cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys)]
    return (indexed.join(starts, cond)
            .withColumn(out, F.col("_gx_global") - F.col("_gx_start"))
            .drop("_gx_global", "_gx_start", *keys))


def expand_ranges(df: DataFrame, start: Column | str, count: Column | str, out: str,
                  chunk: int = EXPAND_CHUNK, buckets: int | None = None) -> DataFrame:
    """One row per position ``start`` .. ``start + count - 1`` of each input row.

    Every count is cut into pieces of at most ``chunk`` positions.  The small
    piece rows are dealt evenly to a fixed number of tasks, which adaptive
    execution leaves as it is, and only then unfold.
    """
    s = F.col(start) if isinstance(start, str) else start
    c = F.col(count) if isinstance(count, str) else count
    base = df.withColumn("_er_start", s.cast("bigint")).withColumn("_er_count", c.cast("bigint"))
    last_piece = F.call_function("div", F.col("_er_count") - 1, F.lit(chunk).cast("bigint"))
    pieces = (base.filter(F.col("_er_count") > 0)
              .withColumn("_er_piece", F.explode(F.sequence(F.lit(0).cast("bigint"), last_piece)))
              .repartition(_bucket_count(df, buckets)))
    lo = F.col("_er_start") + F.col("_er_piece") * chunk
    hi = F.least(F.col("_er_start") + F.col("_er_count"), lo + chunk) - 1
    return pieces.withColumn(out, F.explode(F.sequence(lo, hi))).drop("_er_piece", "_er_start", "_er_count")


def hash_dense_index(df: DataFrame, key: Sequence[str], out: str = "idx", seed: int = 0,
                     buckets: int | None = None) -> DataFrame:
    """Dense 0-based index of distinct rows in an order fixed by a hash of the key.

    Used where any order will do: the hash spreads the rows evenly over the
    ranges whatever the key distribution, and the key breaks hash ties.
    """
    keyed = df.withColumn("_hx", F.xxhash64(F.lit(seed), *[F.col(k) for k in key]))
    return dense_index(keyed, ["_hx"] + list(key), out, buckets=buckets).drop("_hx")
