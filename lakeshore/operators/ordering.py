"""Running totals within a key that stay parallel when one key is hot.

A plain ``sum(...).over(Window.partitionBy(key).orderBy(t))`` sends every row
of a key to one task, so a key holding a third of the data stalls the job.
Here each key is cut into blocks of its ordering value (for example hours of
a timestamp). Totals per block are small (one row per key and block), their
prefix sums give each block's offset, and the running total inside a block
plus the block's offset is the running total over the whole key. Results are
exact; only the work is spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def blocked_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: str,
    sums: Sequence[str],
    prefix: str = "running_",
) -> DataFrame:
    """Adds ``prefix + c`` for each column in ``sums``.

    ``running_c`` is the sum of ``c`` over the rows of the same ``keys`` that
    come at or before the row in ``order`` (a row frame, so ties in ``order``
    are numbered one by one). ``block`` names a column that never decreases
    along ``order`` within a key; NULL keys form a group of their own.
    """
    block_totals = df.groupBy(*keys, block).agg(*[F.sum(c).alias(f"_bt_{c}") for c in sums])
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_totals.select(
        *[F.col(k).alias(f"_ok_{k}") for k in keys],
        F.col(block).alias("_ok_block"),
        *[F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
    )
    # Null-safe on every column, so no filter is inferred on one side only and
    # both sides keep the same plan below the join (their shuffle is reused).
    cond = [df[k].eqNullSafe(offsets[f"_ok_{k}"]) for k in keys] + [df[block].eqNullSafe(offsets["_ok_block"])]
    joined = df.join(offsets, cond, "inner")
    upto = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = joined
    for c in sums:
        out = out.withColumn(prefix + c, F.col(f"_off_{c}") + F.sum(c).over(upto))
    drop = [f"_ok_{k}" for k in keys] + ["_ok_block"] + [f"_off_{c}" for c in sums]
    return out.drop(*drop)
