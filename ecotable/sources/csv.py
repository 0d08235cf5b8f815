"""Lossless CSV files: what is read back equals what was written, in every column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING = "NA"
#: Quoted fields with doubled quotes; white space and line breaks within them are kept.
FORMAT = {"header": True, "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8", "lineSep": "\n",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _text(name: str, kind: T.DataType) -> Column:
    """A value as text; clock times keep six decimals, whatever the session's time zone."""
    if isinstance(kind, T.StringType):
        return F.col(name)
    text = F.col(name).cast("string")
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        text = F.when(F.contains(text, F.lit(".")), F.rpad(text, 26, "0")).otherwise(F.concat(text, F.lit(".000000")))
    return F.coalesce(text, F.lit(MISSING))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files, each with a header; missing numbers and times are NA.

    Strings must not be null, since CSV has no way to tell them from a text.
    """
    df.select(*[_text(f.name, f.dataType).alias(f.name) for f in df.schema.fields]).write.csv(
        path, quoteAll=True, emptyValue="", **FORMAT)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read such files with the types of ``schema``; a field that is not of its type is an error, not a null."""
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    rows = spark.read.schema(texts).csv(path, multiLine=True, mode="FAILFAST", enforceSchema=False, nullValue="\0", emptyValue="", **FORMAT)

    def typed(f: T.StructField) -> Column:
        if isinstance(f.dataType, T.StringType):
            return F.col(f.name)
        return F.when(F.col(f.name) != MISSING, F.col(f.name)).cast(f.dataType)

    return rows.select(*[typed(f).alias(f.name) for f in schema.fields])
