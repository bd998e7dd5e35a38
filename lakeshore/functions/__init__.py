"""Column functions: parsing, narrowing, classification and quoting.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from lakeshore.functions.casting import fits_int, fits_smallint, int_or_null, smallint_or_null
from lakeshore.functions.classify import (
    IGNORE_CASE_RULES,
    MATCH_CASE_RULES,
    classify_ignore_case,
    classify_match_case,
)
from lakeshore.functions.timestamps import (
    ISO_INSTANT_PATTERN,
    iso_calendar_date,
    parse_iso_instant,
    round_half_up_millis,
    utc_wall_clock,
)

__all__ = [
    "IGNORE_CASE_RULES",
    "ISO_INSTANT_PATTERN",
    "MATCH_CASE_RULES",
    "classify_ignore_case",
    "classify_match_case",
    "fits_int",
    "fits_smallint",
    "int_or_null",
    "iso_calendar_date",
    "parse_iso_instant",
    "round_half_up_millis",
    "smallint_or_null",
    "utc_wall_clock",
]
