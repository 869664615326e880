"""Delimited files: writing a table in a dialect and reading it back losslessly."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Text form of timestamps without time zone in files: microseconds kept.
TIMESTAMP_NTZ_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Stand-in the parser reports for an unquoted empty field.
NEVER_TEXT = "\u0000"


@dataclass(frozen=True)
class Dialect:
    """Delimiter, text qualifier, escape character and encoding of a delimited file."""

    delimiter: str = ","
    qualifier: str = '"'
    escape: str = "\\"
    encoding: str = "UTF-8"
    header: bool = True

    def options(self) -> dict[str, str]:
        """Reader and writer options that keep nulls, empty strings, spaces and line breaks apart."""
        return {
            "sep": self.delimiter, "quote": self.qualifier, "escape": self.escape, "encoding": self.encoding,
            "header": str(self.header).lower(), "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "timestampNTZFormat": TIMESTAMP_NTZ_TEXT, "timestampFormat": TIMESTAMP_NTZ_TEXT,
            "mode": "FAILFAST",
        }


def write_delimited(df: DataFrame, folder: str, dialect: Dialect) -> None:
    """Write ``df`` as one headed folder of part files in ``dialect``, in parallel."""
    # An empty string is written as two qualifiers, a null as nothing.
    opts = dict(dialect.options(), nullValue="", emptyValue=dialect.qualifier * 2)
    df.write.mode("errorifexists").options(**opts).csv(folder)


def read_delimited(spark: SparkSession, folder: str, schema: StructType, dialect: Dialect) -> DataFrame:
    """Read a folder written by :func:`write_delimited` with the same dialect and schema."""
    # The reader's null text is one that never occurs, so only an unquoted empty
    # field (which the parser reports as that text) reads as null and a
    # qualified empty field stays ''.
    opts = dict(dialect.options(), nullValue=NEVER_TEXT, emptyValue="")
    return spark.read.schema(schema).options(**opts).csv(folder)
