"""The seeded draw: randomness as a hash of the row id.

Every random choice in rowsmith is ``h = xxhash64(seed, tags..., rid)`` cut
to 60 non-negative bits.  The tags name the table, the column and the purpose
of the draw (``value``, ``sample``, ``fk``, ``violation``...), so draws for
different purposes are independent.  Because ``h`` depends only on its
inputs, a table comes out the same under any partitioning, after executor
loss and on recomputation, which ``rand(seed)`` does not promise.
"""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrValue = Union[Column, str, int, float]

MASK_60 = (1 << 60) - 1
TWO_53 = float(1 << 53)
TWO_24 = float(1 << 24)


def as_column(value) -> Column:
    """A Column for a Column, or a literal for a plain value."""
    return value if isinstance(value, Column) else F.lit(value)


def draw(seed: ColumnOrValue, rid: Column, *tags: ColumnOrValue) -> Column:
    """Non-negative 60-bit draw for row ``rid`` under ``seed`` and ``tags``."""
    parts = [as_column(seed).cast("bigint")] + [as_column(t).cast("string") for t in tags]
    parts.append(rid.cast("bigint"))
    return F.xxhash64(*parts).bitwiseAND(F.lit(MASK_60))


def uniform_int(h: Column, n: ColumnOrValue) -> Column:
    """Integer in [0, n) from a draw; null when n is not positive.

    A range wider than a draw's 60 bits takes 63 bits from a hash of the draw.
    """
    size = as_column(n).cast("bigint")
    wide = F.xxhash64(h).bitwiseAND(F.lit((1 << 63) - 1))
    return F.when(size > MASK_60, F.pmod(wide, size)).when(size > 0, F.pmod(h, size))


def unit_double(h: Column) -> Column:
    """Double in [0, 1) with 53 random bits."""
    return F.shiftright(h, 7).cast("double") / F.lit(TWO_53)


def unit_float(h: Column) -> Column:
    """Float in [0, 1) with 24 random bits, so the cast never rounds to 1."""
    return (F.shiftright(h, 36).cast("double") / F.lit(TWO_24)).cast("float")


def coin(h: Column) -> Column:
    """Fair boolean from a draw."""
    return F.pmod(h, F.lit(2)) == 1
