"""Grouped counts and sums, frequent values, and approximate variants."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Sum of ``value`` per group as bigint; NULLs are ignored, all-NULL gives NULL."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(name))


def frequent_values(df: DataFrame, column: str, above: int = 5, value_name: str | None = None,
                    count_name: str = "count") -> DataFrame:
    """Values held by more than ``above`` rows, most frequent first.

    Exact comparison; NULL is one value. A hash aggregate with map-side
    partial counts, so a value held by a third of the rows is no hot spot.
    """
    out = (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > above)
        .orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_first())
    )
    return out.withColumnRenamed(column, value_name) if value_name else out


def approx_frequent_values(df: DataFrame, column: str, above: int = 5, epsilon: float = 0.001,
                           value_name: str | None = None, count_name: str = "count") -> DataFrame:
    """Frequent values with estimated counts, for tables too large to group exactly.

    Each partition keeps a Misra-Gries summary of at most ``ceil(1 / epsilon)``
    counters (a vectorised pandas step per Arrow batch); Spark then sums the
    summaries per value. Every estimate is at most the true count and falls
    short of it by less than ``epsilon * N``. Keeping estimates above
    ``above`` therefore reports no value whose true count is at most
    ``above``, and reports every value whose true count exceeds
    ``above + epsilon * N``. The shuffle carries at most one summary per
    partition, however many distinct values there are.
    """
    capacity = int(math.ceil(1.0 / epsilon))
    keyed = df.select(
        F.col(column).isNull().alias("_is_null"), F.coalesce(F.col(column).cast("string"), F.lit("")).alias("_value")
    )

    def summarise(batches):
        summary = None
        for pdf in batches:
            counts = pdf.groupby(["_is_null", "_value"], dropna=False).size()
            summary = counts if summary is None else summary.add(counts, fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        if summary is not None and len(summary):
            out = summary.rename("_n").reset_index()
            yield out.astype({"_n": "int64"})

    summaries = keyed.mapInPandas(summarise, "_is_null boolean, _value string, _n bigint")
    out = (
        summaries.groupBy("_is_null", "_value")
        .agg(F.sum("_n").alias(count_name))
        .where(F.col(count_name) > above)
        .select(F.when(~F.col("_is_null"), F.col("_value")).alias(column), F.col(count_name))
        .orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_first())
    )
    return out.withColumnRenamed(column, value_name) if value_name else out


def approx_distinct(df: DataFrame, column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """One row estimating the number of distinct non-NULL values (HyperLogLog++).

    Each task keeps a fixed-size sketch, merged at the end: memory does not
    grow with the data and there is no shuffle of the values.
    """
    return df.agg(F.approx_count_distinct(column, rsd=rsd).cast("double").alias(name))
