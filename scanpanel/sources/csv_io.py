"""Headed CSV import and export with the NA token for missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "nanValue": "NaN",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def _texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Replace a pattern in every text column."""
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    quoted = lambda name: F.col("`" + name.replace("`", "``") + "`")
    return df.select(*(F.regexp_replace(quoted(c), pattern, replacement).alias(c) if c in texts else quoted(c) for c in df.columns))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV folder with a header row and NA for NULL.

    Texts come back unchanged: blanks at their edges stay, an empty text is
    written in quotes, and a text that reads NA gets a backslash before it.

    Doubles are written through their shortest round-trip text, so they read
    back to the same value.
    """
    _texts(df, r"^(\\*)NA\z", r"\\$1NA").write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV folder; NA reads as NULL.  Without a schema, types are inferred."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is None:
        rows = reader.option("inferSchema", "true").csv(path)
    else:
        rows = reader.option("enforceSchema", "false").schema(schema).csv(path)
    return _texts(rows, r"^\\(\\*)NA\z", "$1NA")
