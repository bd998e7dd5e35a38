"""Source database discovery, CSV export and reading exports back."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import aggregate


def test_approx_summary_is_bounded_when_values_are_many(spark):
    # Many distinct values and one hot value: the estimate stays within epsilon * N.
    df = spark.range(200_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("v"))
    got = {r[0]: r[1] for r in aggregate.approx_frequent_values(df, "v", above=5, epsilon=0.001).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 66_667) <= 200
