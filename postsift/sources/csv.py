"""The quoted CSV dialect of the flagged release and of the class corpora.

One dialect for both directions: header row, comma, ``"`` quotes with quotes
doubled inside a field, fields spanning lines. Reading never infers types;
every column is a string until a projection types it.

Writing quotes every field. By default it keeps surrounding spaces and tells a
null from an empty string (null is written as an unquoted empty field, the
empty string as ``""``), so a write followed by a read returns the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postsift.schemas import all_strings

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Null marker of our own corpus files. The release itself writes nulls as empty
# fields, which is why it is read with the default marker.
CORPUS_NULL = "\\N"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_quoted_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """Read a headered, multi-line, doubled-quote CSV file, folder or glob.

    Without ``schema`` the column names come from the header and every column
    is a string. Multi-line CSV cannot be split inside a file, so a large
    release should be converted to Parquet once (see the ingest jobs).
    """
    reader = spark.read.options(**READ_OPTIONS)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    return reader.csv(path)


def _change_strings(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    kinds = {f.name: f.dataType for f in df.schema}
    return df.select(*(change(F.col(f"`{c}`")).alias(c) if k == T.StringType() else F.col(f"`{c}`") for c, k in kinds.items()))


def escape_markers(df: DataFrame) -> DataFrame:
    """Put a backslash before strings that would read as the null marker, or as a marker escaped like this."""
    return _change_strings(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))


def write_quoted_csv(df: DataFrame, path: str, mode: str = "overwrite", null_value: str = CORPUS_NULL) -> None:
    """Write headered CSV with every field quoted and quotes doubled.

    With every field quoted Spark writes a null and an empty string alike, so
    nulls are written as ``null_value``; read the files back with
    :func:`read_corpus_csv`, which also undoes :func:`escape_markers`.
    """
    escape_markers(df).write.mode(mode).options(**WRITE_OPTIONS).option("nullValue", null_value).csv(path)


def read_corpus_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`write_quoted_csv` under a declared schema."""
    rows = read_quoted_csv(spark, path, schema=schema, null_value=CORPUS_NULL)
    return _change_strings(rows, lambda c: F.when(c.rlike(r"^\\{2,}N$"), F.substring(c, 2, F.length(c))).otherwise(c))


# Stand-in for a quoted empty field while a release is parsed. Spark's CSV
# reader would otherwise read ``""`` and an unquoted empty field both as null.
EMPTY_FIELD = "\u0000\u0001empty\u0001\u0000"


def read_release_csv(spark: SparkSession, path: str | list[str], columns: list[str]) -> DataFrame:
    """A release CSV with ``columns`` as strings, telling empty fields from empty strings.

    An unquoted empty field reads as null and a quoted ``""`` as the empty
    string; other values are unchanged. Columns are matched by header name.
    """
    raw = (
        spark.read.options(**READ_OPTIONS)
        .option("emptyValue", EMPTY_FIELD)
        .option("enforceSchema", "false")
        .schema(all_strings(columns))
        .csv(path)
    )
    return raw.select(*[F.when(F.col(c) == EMPTY_FIELD, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns])
