"""Finding and removing duplicates, and ranking versions of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.ordering import blocked_running_sums

_MAX_LONG = 2**63 - 1


def duplicate_keys(df: DataFrame, key: str, above: int = 1, count_name: str = "count") -> DataFrame:
    """Key values carried by more than ``above`` rows, with their counts.

    Exact comparison; NULL is one group. Counting is a hash aggregate with a
    map-side partial count, so a hot key costs one row per task.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > above)


def duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Every row whose key is repeated (copies kept); NULL keys never match.

    A left semi join against the repeated keys, as an ``IN (subquery)``
    would plan it.
    """
    repeated = duplicate_keys(df.where(F.col(key).isNotNull()), key).select(key)
    return df.join(repeated, on=key, how="left_semi").select(*df.columns)


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Removes exact copies over ``columns`` (all by default); NULLs compare equal."""
    cols = list(columns) if columns is not None else df.columns
    return df.select(*cols).distinct()


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """One row per non-NULL key: the row with the greatest ``order`` tuple.

    Implemented as ``max(struct(order..., row))`` per key: a single shuffle
    with map-side partial aggregation, so a key repeated in many rows is
    reduced before it is shuffled. Remaining ties are broken by the row's
    values, so the choice is deterministic.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*payload).alias("_row"))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("_best")).select("_best._row.*")


def newest_first_key(ts: Column) -> Column:
    """An ascending sort key for newest-first with NULL times last."""
    return F.coalesce(-F.unix_micros(ts), F.lit(_MAX_LONG))


def number_versions(
    df: DataFrame,
    key: str,
    ts: Column,
    rn_name: str = "RN",
    block_seconds: int = 86400,
) -> DataFrame:
    """Adds ``RN`` = 1..n within each key (NULL keys form one group), newest
    ``ts`` first, NULL times last; equal times take their numbers in any order.

    Numbering runs per (key, block of time) with block offsets, so a key with
    very many versions is spread over many tasks.
    """
    cols = df.columns
    ranked = (
        df.withColumn("_ord", newest_first_key(ts))
        .withColumn("_blk", F.floor(F.col("_ord") / F.lit(block_seconds * 1_000_000)))
        .withColumn("_one", F.lit(1))
    )
    out = blocked_running_sums(ranked, [key], [F.col("_ord"), *[F.col(c) for c in cols]], "_blk", ["_one"])
    return out.select(*cols, F.col("running__one").cast("int").alias(rn_name))
