"""Column functions on hand-picked edge values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeshore.functions import (
    classify_ignore_case,
    classify_match_case,
    int_or_null,
    iso_calendar_date,
    parse_iso_instant,
    round_half_up_millis,
    smallint_or_null,
)


def _one(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_iso_instants(spark):
    texts = [
        "2023-06-29T21:47:25.999500Z",
        "2025-12-10T03:21:45.376+02:00",
        "2022-08-16T23:20:53Z",
        "2025-02-30T10:00:00Z",  # no such day
        "2024-01-01T24:00:00Z",  # no such hour
        "2024-01-01 10:00:00Z",  # space instead of T
        "2024-01-01T10:00:00.1234567Z",  # seven fraction digits
        "2024-01-01T10:00:00",  # no zone
        "2024-01-01T10:00Z",  # no seconds
        "27/05/2021 21:47",
        "",
        None,
    ]
    got = _one(spark, texts, "t string", parse_iso_instant)
    assert got[:3] == [dt.datetime(2023, 6, 29, 21, 47, 25, 999500), dt.datetime(2025, 12, 10, 1, 21, 45, 376000),
                       dt.datetime(2022, 8, 16, 23, 20, 53)]
    assert got[3:] == [None] * 9
    dates = _one(spark, texts[:4], "t string", iso_calendar_date)
    assert dates == [dt.date(2023, 6, 29), dt.date(2025, 12, 10), dt.date(2022, 8, 16), None]


def test_millisecond_rounding_half_up(spark):
    times = [dt.datetime(2023, 6, 29, 21, 47, 25, 999500), dt.datetime(2023, 6, 29, 21, 47, 25, 999499),
             dt.datetime(1969, 12, 31, 23, 59, 59, 999500), dt.datetime(2020, 1, 1, 0, 0, 0, 500)]
    got = _one(spark, times, "t timestamp", round_half_up_millis)
    assert got == [dt.datetime(2023, 6, 29, 21, 47, 26), dt.datetime(2023, 6, 29, 21, 47, 25, 999000),
                   dt.datetime(1970, 1, 1, 0, 0, 0), dt.datetime(2020, 1, 1, 0, 0, 0, 1000)]


def test_narrowing_never_wraps(spark):
    values = [3_000_000_000, 2**31 - 1, -(2**31), -(2**31) - 1, 70000, 32767, -32768, -1, None]
    assert _one(spark, values, "n bigint", int_or_null) == [None, 2**31 - 1, -(2**31), None, 70000, 32767, -32768, -1, None]
    assert _one(spark, values, "n bigint", smallint_or_null) == [None, None, None, None, None, 32767, -32768, -1, None]


def test_classification(spark):
    names = ["Star Toy", "toy robot", "TOYBOX", "Android", "Droid Toy", "Mk II", None, "DROID"]
    assert _one(spark, names, "n string", classify_match_case) == [
        "Toy", "Other", "Other", "Other", "Toy", "Other", "Other", "Other"]
    assert _one(spark, names, "n string", classify_ignore_case) == [
        "Toy", "Toy", "Toy", "Droid", "Toy", "Unknown", "Unknown", "Droid"]
