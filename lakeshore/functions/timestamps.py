"""ISO-8601 time text to dates and instants, and millisecond rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions._col import as_col

# Accepted instant text: date, 'T', time, an optional fraction of one to six
# digits, then 'Z' or a +HH:MM / -HH:MM offset.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


def parse_iso_instant(text: Column | str) -> Column:
    """The instant an ISO-8601 text names, or NULL.

    The text must have the shape above and name a real instant (so
    2025-02-30 or hour 24 give NULL); empty and malformed text give NULL
    rather than an error.
    """
    c = as_col(text)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def iso_calendar_date(text: Column | str) -> Column:
    """The calendar date written in an ISO-8601 instant text, before any offset.

    NULL whenever the text does not parse as an instant.
    """
    c = as_col(text)
    return F.when(parse_iso_instant(c).isNotNull(), F.substring(c, 1, 10).try_cast("date"))


def round_half_up_millis(ts: Column | str) -> Column:
    """Rounds a timestamp to milliseconds, half up (.999500 s becomes the next second)."""
    micros = F.unix_micros(as_col(ts)) + F.lit(500)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(1000)))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC calendar time of an instant, as a timestamp without zone.

    ``year``, ``month`` and ``to_date`` of the result are UTC fields whatever
    the session's time zone.
    """
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), as_col(ts).cast("timestamp_ntz"))
