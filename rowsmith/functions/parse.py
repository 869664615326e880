"""Column expressions that read the free text typed into spec sheets and settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsmith.functions.draw import as_column

# Trimmed, lower-cased flag texts that mean "no"; anything else non-null is "yes".
FALSE_FLAG_TEXTS = ["", "no", "n", "false"]

# Spec data-type tokens (trimmed, any case) and the Spark type each selects;
# any other token means string.
TYPE_TOKENS = {
    "int": "int",
    "smallint": "int",
    "long": "bigint",
    "bigint": "bigint",
    "float": "float",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp",
    "time": "timestamp",
    "boolean": "boolean",
}

NUMERIC_TYPES = ["int", "bigint", "float", "double"]
INTEGRAL_TYPES = ["int", "bigint"]
FRACTIONAL_TYPES = ["float", "double"]
TEMPORAL_TYPES = ["date", "timestamp"]

DEFAULT_DATE_FORMAT = "yyyy-MM-dd"
DEFAULT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def flag(c: Column) -> Column:
    """Spec flag: false when null or one of the "no" texts, true otherwise."""
    return F.coalesce(~F.lower(F.trim(c)).isin(FALSE_FLAG_TEXTS), F.lit(False))


def blank_to_null(c: Column) -> Column:
    """The text unchanged, or null when it is empty or only white space."""
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def trimmed_or_null(c: Column) -> Column:
    """Trimmed text, or null when blank."""
    t = F.trim(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def spark_type(data_type: Column) -> Column:
    """Map a spec data-type token to the Spark type name it selects."""
    token = F.lower(F.trim(data_type))
    expr = F.lit("string")
    for key, value in reversed(list(TYPE_TOKENS.items())):
        expr = F.when(token == key, F.lit(value)).otherwise(expr)
    return expr


def parse_integer(text: Column, cast_to: str = "bigint") -> Column:
    """Trimmed base-10 integer text (sign and leading zeros allowed), else null."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(cast_to))


def parse_decimal(text: Column) -> Column:
    """Trimmed decimal-number text as an exact decimal(38, 12), else null."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,12)"))


def parse_date(text: Column, fmt: Column | str | None = None) -> Column:
    """Strictly parse trimmed text as a date in ``fmt`` (default yyyy-MM-dd)."""
    f = F.coalesce(as_column(fmt).cast("string") if fmt is not None else F.lit(None).cast("string"),
                   F.lit(DEFAULT_DATE_FORMAT))
    return _try_date(F.trim(text), f)


def _try_date(text: Column, fmt: Column) -> Column:
    return F.call_function("try_to_date", text, fmt)


def parse_timestamp(text: Column, fmt: Column | str | None = None) -> Column:
    """Strictly parse trimmed text as a timestamp without time zone."""
    f = F.coalesce(as_column(fmt).cast("string") if fmt is not None else F.lit(None).cast("string"),
                   F.lit(DEFAULT_TIMESTAMP_FORMAT))
    return F.call_function("try_to_timestamp", F.trim(text), f).cast("timestamp_ntz")


def parse_boolean(text: Column) -> Column:
    """'true' or 'false' in any case, trimmed; else null."""
    t = F.lower(F.trim(text))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def parse_as_type(text: Column, type_name: Column, fmt: Column | None = None) -> Column:
    """True when the text reads as the named Spark type (strings always read)."""
    t = F.trim(text)
    int_ok = parse_integer(t, "int").isNotNull()
    big_ok = parse_integer(t, "bigint").isNotNull()
    dec_ok = F.trim(t).rlike(DECIMAL_PATTERN) & t.try_cast("double").isNotNull()
    date_ok = _try_date(t, F.coalesce(fmt, F.lit(DEFAULT_DATE_FORMAT)) if fmt is not None
                        else F.lit(DEFAULT_DATE_FORMAT)).isNotNull()
    ts_ok = parse_timestamp(t, fmt).isNotNull()
    bool_ok = parse_boolean(t).isNotNull()
    return (F.when(type_name == "int", int_ok)
            .when(type_name == "bigint", big_ok)
            .when(type_name.isin(*FRACTIONAL_TYPES), dec_ok)
            .when(type_name == "date", date_ok)
            .when(type_name == "timestamp", ts_ok)
            .when(type_name == "boolean", bool_ok)
            .otherwise(F.lit(True)))
