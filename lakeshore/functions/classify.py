"""Item type from a name: the first rule whose word occurs in it wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions._col import as_col

# (word, label) pairs tried in order on the name as written; no match gives 'Other'.
MATCH_CASE_RULES: tuple[tuple[str, str], ...] = (("Toy", "Toy"), ("Droid", "Droid"))

# (word, label) pairs tried in order on the upper-cased name; no match gives 'Unknown'.
IGNORE_CASE_RULES: tuple[tuple[str, str], ...] = (("TOY", "Toy"), ("DROID", "Droid"))


def _first_match(text: Column, rules: Sequence[tuple[str, str]], default: str) -> Column:
    out = None
    for word, label in rules:
        cond = text.contains(word)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def classify_match_case(
    name: Column | str,
    rules: Sequence[tuple[str, str]] = MATCH_CASE_RULES,
    default: str = "Other",
) -> Column:
    """Case-sensitive classification; a NULL name gets the default."""
    return _first_match(as_col(name), rules, default)


def classify_ignore_case(
    name: Column | str,
    rules: Sequence[tuple[str, str]] = IGNORE_CASE_RULES,
    default: str = "Unknown",
) -> Column:
    """Classification on the upper-cased name, so case never changes the type."""
    return _first_match(F.upper(as_col(name)), rules, default)
