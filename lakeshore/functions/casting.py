"""Narrowing integer columns without wrapping: values that do not fit become NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions._col import as_col

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
SMALLINT_MIN, SMALLINT_MAX = -(2**15), 2**15 - 1


def fits_int(c: Column | str) -> Column:
    return as_col(c).between(INT_MIN, INT_MAX)


def fits_smallint(c: Column | str) -> Column:
    return as_col(c).between(SMALLINT_MIN, SMALLINT_MAX)


def int_or_null(c: Column | str) -> Column:
    """The value as a 32-bit int when it fits, else NULL."""
    return F.when(fits_int(c), as_col(c).cast("int"))


def smallint_or_null(c: Column | str) -> Column:
    """The value as a 16-bit smallint when it fits, else NULL."""
    return F.when(fits_smallint(c), as_col(c).cast("smallint"))
