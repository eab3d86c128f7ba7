"""Delimited text in and out: the key list and the daily hand-off files.

Texts are written with quoting, so blanks, quotes and the separator survive;
nulls are written as empty fields. Read back, every column is text and the
usual missing-value spellings become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts that mean "no value" in exported spreadsheets and are read as null.
NULL_TOKENS = ("", "nan", "NaN", "NA", "N/A", "NULL", "null", "None")

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def null_tokens_to_null(df: DataFrame) -> DataFrame:
    """Replace the missing-value spellings in every text column by null."""
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    return df.select(
        *[F.when(~F.array_contains(tokens, F.col(c)), F.col(c)).alias(c) for c in df.columns]
    )


def write_csv(df: DataFrame, path: str, sep: str = ";") -> None:
    """Overwrite ``path`` with a headed delimited text table.

    Every task writes a part file with a header of its own; the parts of a sorted table
    are in order. Adaptive execution leaves a small sorted table in one part.
    """
    df.write.mode("overwrite").options(sep=sep, **_WRITE_OPTIONS).csv(path)


def scan_csv_strings(spark: SparkSession, path: str, sep: str = ";", columns: list[str] | None = None) -> DataFrame:
    """Read a headed delimited text table with every column as text.

    With ``columns`` the header is checked against the expected names, so a
    file written by another job with other columns fails loudly.
    """
    df = spark.read.options(sep=sep, **_READ_OPTIONS).csv(path)
    if columns is not None and df.columns != list(columns):
        raise ValueError(f"unexpected columns in {path}: {df.columns}")
    return null_tokens_to_null(df.select([F.col(c).cast("string") for c in df.columns]))


def scan_csv_typed(spark: SparkSession, path: str, types: dict[str, str], sep: str = ",") -> DataFrame:
    """Read a headed text table as text, then cast the named columns (bad values become null).

    Whole numbers written with a decimal point, such as ``4.0``, are integers; ``4.5`` is not.
    """
    df = scan_csv_strings(spark, path, sep=sep)
    return df.select([_typed(F.col(c), types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def _typed(text: Column, to: str) -> Column:
    if to.lower() not in ("tinyint", "smallint", "int", "integer", "bigint", "long"):
        return text.try_cast(to)
    number = text.try_cast("decimal(38,9)")
    return F.when(number == F.floor(number), number.try_cast(to))
