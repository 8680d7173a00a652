"""Headed CSV hand-off: write staged tables and read them back by header name.

The format: one header row of column names, dates as yyyy-MM-dd, booleans
as lower-case true/false, amounts as plain decimals, NULL as an empty
field, and fields holding commas, quotes or line breaks quoted with doubled
quotes.  Reading binds columns by header name, never by position, and
casts to the declared types with ANSI mode, so a value that does not parse
fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caclens.sources.raw import conform

# What the reader returns for a quoted empty field, so it is not mistaken for NULL.
_QUOTED_EMPTY = "\u0001"

_CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    # Values keep their own leading and trailing spaces, on write and on read.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as a headed CSV folder, replacing earlier output at ``path``."""
    (df.write.mode("overwrite").options(**_CSV_OPTIONS)
     .option("emptyValue", '""').option("quoteAll", "false").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, table_name: str = "csv") -> DataFrame:
    """Read headed CSV by column name and cast to ``schema``.

    Every column is read as text first; the header decides which text goes
    to which column.  Line ends may be LF or CRLF.  A row with more or fewer
    fields than the header fails the read.
    """
    raw = (spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false").option("mode", "FAILFAST")
           .option("emptyValue", _QUOTED_EMPTY).csv(path))
    # A quoted empty field is an empty string; an unquoted one is NULL.
    texts = raw.select([F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)).alias(c)
                        for c in raw.columns])
    return conform(texts, schema, table_name)
