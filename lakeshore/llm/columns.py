"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a longest run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_key(text: Column) -> Column:
    """16 bytes that tell texts apart; NULL counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def words(text: Column) -> Column:
    """The words of a text, as an array."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def with_results(rows: DataFrame, packed: str, **results: Column) -> DataFrame:
    """The fields of the struct column ``packed``, followed by ``results``.

    Operators carry a caller's columns as one struct, so that no name on the way
    clashes with theirs. A column named like a result is replaced by it.
    """
    names = rows.schema[packed].dataType.names
    kept = [F.col(packed)[name].alias(name) for name in names if name.lower() not in results]
    return rows.select(*kept, *[column.alias(name) for name, column in results.items()])
