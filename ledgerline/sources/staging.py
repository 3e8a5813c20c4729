"""CSV staging: write a dataset as a header CSV folder and read it back exactly.

Staged text must survive the round trip unchanged: leading and trailing
spaces, tabs, newlines, quotes, commas and non-ASCII text; NULL versus empty
strings; microsecond timestamps. The writer and reader therefore share one set
of options, and the reader always applies the declared schema (never infers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u2400",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
    "mode": "FAILFAST",
}


# NULL is written as the symbol for null (U+2400) so that it can never be confused
# with an empty string. emptyValue is asymmetric: the text written for an empty
# string, and the value returned when reading an empty quoted field.
WRITE_EMPTY = '""'
READ_EMPTY = ""


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header row; fails if the folder exists."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).option("emptyValue", WRITE_EMPTY).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a staged CSV folder with its declared schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", READ_EMPTY).csv(path)


def roundtrip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Stage ``df`` at ``path`` and return the rows read back."""
    write_csv(df, path)
    return read_csv(spark, path, df.schema)
