"""Sets of hashes as bitmaps of a fixed size, to leave out early what a later exact step would drop anyway.

A bitmap may hold more than was put in, never less, so only the work that
follows depends on how full it is.
"""

from __future__ import annotations

from typing import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

SLOTS = 1 << 26


def bitmap(hashes: DataFrame) -> np.ndarray:
    """The bitmap of all values in the bigint column ``hash``: 8 MB, however many there are."""
    slot = F.col("hash").bitwiseAND(SLOTS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), slot.bitwiseAND(63).cast("int"))
    table = (hashes.select(F.shiftright(slot, 6).alias("word"), bit.alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    words = np.zeros(SLOTS // 64, np.int64)
    words[table.column("word").to_numpy()] = table.column("bits").to_numpy()
    return words.view(np.uint64)


def holds(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` (unsigned 64-bit) may be in the bitmap."""
    slot = hashes & np.uint64(SLOTS - 1)
    return (words[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def held_in(words: np.ndarray) -> Callable[..., Column]:
    """:func:`holds` as a function of a bigint column."""
    @F.arrow_udf(BooleanType())
    def held(hashes: pa.Array) -> pa.Array:
        return pa.array(holds(words, hashes.to_numpy().view(np.uint64)), pa.bool_())
    return held
