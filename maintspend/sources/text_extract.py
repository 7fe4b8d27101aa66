"""Extracts delivered as text files: every field is read leniently into its declared type.

A field that can't be read becomes null and its row is listed with its original
text, so one bad value neither fails a load nor passes unnoticed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maintspend.sources.extracts import SCHEMAS

# A date, alone or with a time behind a space or 'T'.
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$"


def lenient_timestamp(text: Column) -> Column:
    """The timestamp that ``text`` names; outer spaces don't matter, a date alone is its midnight.

    Any other text is null, impossible dates included.
    """
    bare = F.trim(text)
    return F.when(bare.rlike(_TIMESTAMP), bare.try_cast("timestamp"))


def _lenient(text: Column, wanted: T.DataType) -> Column:
    if isinstance(wanted, T.StringType):
        return text
    return lenient_timestamp(text) if isinstance(wanted, T.TimestampType) else F.trim(text).try_cast(wanted)


def read_text_records(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> DataFrame:
    """The CSV files of an extract (with header lines, in any column order) as plain text; absent columns are null.

    ``multi_line`` allows line breaks inside quoted fields; large files can't be split then.
    """
    records = spark.read.options(header=True, escape='"', multiLine=multi_line).csv(path)
    return records.select(*[F.col(f.name) if f.name in records.columns else F.lit(None).cast("string").alias(f.name)
                            for f in SCHEMAS[table]])


def _unreadable(table: str) -> Column:
    """Names of the fields that hold text but no value of their type."""
    return F.array_compact(F.array(*[
        F.when((F.trim(f.name) != "") & _lenient(F.col(f.name), f.dataType).isNull(), F.lit(f.name)) for f in SCHEMAS[table]]))


def typed_records(records: DataFrame, table: str) -> DataFrame:
    """``records`` in the declared types of ``table``, and in ``unreadable`` the names of fields that became null
    although they hold text. No row is left out."""
    return records.select(*[_lenient(F.col(f.name), f.dataType).alias(f.name) for f in SCHEMAS[table]],
                          _unreadable(table).alias("unreadable"))


def unreadable_records(records: DataFrame, table: str) -> DataFrame:
    """The records with an unreadable field, all fields with their original text."""
    return records.withColumn("unreadable", _unreadable(table)).filter(F.size("unreadable") > 0)
