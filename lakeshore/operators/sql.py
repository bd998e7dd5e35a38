"""Spark SQL over DataFrames: expose a DataFrame under a name and query it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def sql_over_views(views: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Runs ``sql`` with each DataFrame of ``views`` visible under its name.

    The names are session views, so the query plans exactly as the same
    DataFrame operations would (CTEs and subqueries are inlined).
    """
    spark = next(iter(views.values())).sparkSession
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
