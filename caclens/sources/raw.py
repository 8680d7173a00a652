"""Read raw landing tables by column name with their declared types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caclens.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A source lacks a declared column."""


def conform(df: DataFrame, schema: T.StructType, table_name: str) -> DataFrame:
    """Select the declared columns by name and fix their types.

    Extra columns are dropped.  A missing column raises at once, before any
    job runs.  A column of another type is cast; a value that the declared
    type cannot hold unchanged fails the job that reads it.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"{table_name}: missing column(s) {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if present[field.name] != field.dataType:
            c = lossless(c, present[field.name], field.dataType, f"{table_name}.{field.name}")
        cols.append(c.alias(field.name))
    return df.select(cols)


def lossless(value: Column, given: T.DataType, wanted: T.DataType, name: str) -> Column:
    """``value`` as ``wanted``, or an error where that would change it, such as 3.7 as an integer."""
    cast = value.cast(wanted)
    if not isinstance(given, T.StringType):
        same = cast.cast(given) == value
    elif isinstance(wanted, T.DateType):
        same = cast.cast("timestamp") == value.cast("timestamp")
    elif isinstance(wanted, T.DecimalType):
        same = cast == value.cast("decimal(38,12)")
    else:  # reading the text fails by itself if it is no such value
        return cast
    return F.when(value.isNull() | same, cast).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} cannot hold "), value.cast("string"))).cast(wanted))


def source_path(source_dir: str, name: str) -> str:
    """Landing layout: one Parquet dataset per table, ``<dir>/<table>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table with its declared columns and types (``loaded_at`` kept)."""
    df = spark.read.parquet(source_path(source_dir, name))
    return conform(df, RAW_SCHEMAS[name], name)


class Sources:
    """Lazy access to the raw tables of one landing folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def raw(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @property
    def signups(self) -> DataFrame:
        return self.raw("therapist_signups")

    @property
    def sessions(self) -> DataFrame:
        return self.raw("directory_sessions")

    @property
    def contacts(self) -> DataFrame:
        return self.raw("contact_requests")

    @property
    def spend(self) -> DataFrame:
        return self.raw("marketing_spend")

    @property
    def touches(self) -> DataFrame:
        return self.raw("campaign_touches")

    @property
    def budgets(self) -> DataFrame:
        return self.raw("channel_budgets")
