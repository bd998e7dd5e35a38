"""Validity intervals from repeated observations of keyed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_history(df: DataFrame, key: str, observed_at: str, columns: Sequence[str], tie: Sequence[str]) -> DataFrame:
    """``columns`` of each version of each key, with ``version`` (1, 2, ...), ``valid_from``, ``valid_to`` and ``is_current``.

    A key is observed once at a time: of rows that share both, the one with the
    greatest ``tie`` columns counts. An observation opens a version if any of
    ``columns`` differs from the one before (NULL equals NULL), so a return to old
    values is a version of its own. The newest version has no ``valid_to``; absence
    ends nothing. Rows without key or time are left out.

    Copies are reduced before the only shuffle. What is put in order is one row for
    each key and time of observation, however many rows a time has.
    """
    observed = df.where(F.col(key).isNotNull() & F.col(observed_at).isNotNull()).groupBy(
        F.col(key).alias("key"), F.col(observed_at).alias("valid_from"),
    ).agg(F.max_by(F.struct(*columns), F.struct(*tie)).alias("row"))
    in_order = Window.partitionBy("key").orderBy("valid_from")
    before = F.lag("row").over(in_order)
    versions = observed.withColumn("opens", before.isNull() | ~before.eqNullSafe(F.col("row"))).where("opens")
    following = F.lead("valid_from").over(in_order)
    return versions.select(
        "row", F.row_number().over(in_order).alias("version"), "valid_from", following.alias("valid_to"),
        following.isNull().alias("is_current"),
    ).select("row.*", "version", "valid_from", "valid_to", "is_current")
