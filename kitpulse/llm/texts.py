"""Helpers shared by the text operators: words and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everything in the ASCII range that is neither a digit nor a lower-case letter.
WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLANKS = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z alone; other letters stay. All-ASCII texts take the faster built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def split_words(text: Column, breaks: str) -> Column:
    """The non-empty pieces between ``breaks``; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), breaks), "")


def plain_words(text: Column) -> Column:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return split_words(lower_ascii(text), WORD_BREAKS)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(*columns: str) -> Column:
    """128 bits that tell rows apart by content; equal rows share a key, nulls included."""
    cols = [F.col(f"`{c}`") for c in columns]
    marks = F.concat_ws(",", *[c.isNull().cast("string") for c in cols])
    return F.struct(F.xxhash64(*cols, marks).alias("a"), F.xxhash64(marks, F.lit(1), *reversed(cols)).alias("b"))
