"""Value generators: one Column expression per rule of a column spec.

Each generator takes the seeded draw ``h`` (see :mod:`rowsmith.functions.draw`)
or the row id, plus the column's parameters as literals or as columns, so the
same code serves a single column and a data-driven plan where every row
carries its own spec.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsmith.functions.draw import ColumnOrValue, as_column, coin, uniform_int, unit_double, unit_float

# Unconstrained integers take values 0 .. DEFAULT_INT_MAX - 1.
DEFAULT_INT_MAX = 4
# "Near now" window: from anchor - NEAR_DAYS_BEFORE days, NEAR_WINDOW_DAYS days long.
NEAR_DAYS_BEFORE = 182
NEAR_WINDOW_DAYS = 365
SECONDS_PER_DAY = 86_400
# Places kept by a real range when the spec gives no scale.
DEFAULT_SCALE = 3


def whole_second(ts: Column) -> Column:
    """Drop the fraction of a second from a timestamp without time zone."""
    frac = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint") % 1_000_000
    return F.timestamp_add("MICROSECOND", -frac, ts)


def gen_int(h: Column, max_value: ColumnOrValue = DEFAULT_INT_MAX) -> Column:
    """Uniform integer in [0, max_value)."""
    return uniform_int(h, max_value).cast("int")


def gen_double(h: Column) -> Column:
    """Uniform double in [0, 1)."""
    return unit_double(h)


def gen_float(h: Column) -> Column:
    """Uniform float in [0, 1), never 1.0."""
    return unit_float(h)


def gen_boolean(h: Column) -> Column:
    """Fair coin."""
    return coin(h)


def gen_string(column_name: ColumnOrValue, rid: Column) -> Column:
    """Column name followed directly by the row id in base-10 digits."""
    return F.concat(as_column(column_name).cast("string"), rid.cast("string"))


def gen_timestamp_near(h: Column, anchor: Column) -> Column:
    """Whole second in [anchor - 182 days, anchor + 183 days)."""
    offset = uniform_int(h, NEAR_WINDOW_DAYS * SECONDS_PER_DAY) - NEAR_DAYS_BEFORE * SECONDS_PER_DAY
    return F.timestamp_add("SECOND", offset, whole_second(anchor))


def gen_date_near(h: Column, anchor: Column) -> Column:
    """Day in [anchor date - 182, anchor date + 182]."""
    offset = uniform_int(h, NEAR_WINDOW_DAYS) - NEAR_DAYS_BEFORE
    return F.date_add(F.to_date(anchor), offset.cast("int"))


def gen_int_range(h: Column, lo: ColumnOrValue, hi: ColumnOrValue) -> Column:
    """Uniform integer in [lo, hi], both ends included (64-bit)."""
    lo_c = as_column(lo).cast("bigint")
    hi_c = as_column(hi).cast("bigint")
    return lo_c + uniform_int(h, hi_c - lo_c + 1)


def scaled_bounds(lo: ColumnOrValue, hi: ColumnOrValue, scale: ColumnOrValue) -> tuple[Column, Column, Column]:
    """Integer bounds [ceil(lo * 10^s), floor(hi * 10^s)] and 10^s, computed exactly."""
    s = as_column(scale).cast("int")
    factor = F.pow(F.lit(10), s).cast("decimal(38,0)")
    lo_d = as_column(lo).cast("decimal(38,12)")
    hi_d = as_column(hi).cast("decimal(38,12)")
    return F.ceil(lo_d * factor).cast("bigint"), F.floor(hi_d * factor).cast("bigint"), factor.cast("double")


def gen_scaled_range(h: Column, lo: ColumnOrValue, hi: ColumnOrValue,
                     scale: ColumnOrValue = DEFAULT_SCALE) -> Column:
    """Real in [lo, hi] with ``scale`` decimal places, uniform over that grid."""
    lo_k, hi_k, factor = scaled_bounds(lo, hi, scale)
    return (lo_k + uniform_int(h, hi_k - lo_k + 1)).cast("double") / factor


def gen_date_range(h: Column, start: Column, end: Column) -> Column:
    """Uniform day in [start, end), end excluded."""
    days = F.datediff(end, start)
    return F.date_add(start, uniform_int(h, days).cast("int"))


def gen_timestamp_range(h: Column, start: Column, end: Column) -> Column:
    """Uniform whole second in [start, end), keeping the time of day."""
    start_s = whole_second(start)
    seconds = F.timestamp_diff("SECOND", start_s, end)
    return F.timestamp_add("SECOND", uniform_int(h, seconds), start_s)


def pick_position(h: Column, n: ColumnOrValue) -> Column:
    """0-based position of a uniform pick from a list of n entries."""
    return uniform_int(h, n)


def cut_length(value: Column, length: ColumnOrValue) -> Column:
    """The first ``length`` characters (code points) of a string, or all of it."""
    n = as_column(length).cast("int")
    return F.when(n.isNull(), value).otherwise(F.call_function("substring", value, F.lit(1), n))
