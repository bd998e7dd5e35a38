"""Mixing sources to target weights, with a cap on how often a source is repeated.

Every source gets a share of the whole in proportion to its weight, but no more
than ``max_epochs`` times its own size; what capped sources cannot give is shared
among the others by weight until no target is above its cap. A source's documents
are then taken whole as often as the target allows, and once more in the order of
a seeded hash until its remaining words are reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.columns import with_results
from lakeshore.llm.staging import staged

CELLS = 1 << 12


def source_targets(sizes: DataFrame, weights: Sequence[int], max_epochs: int) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's ``target``; targets add up to all sizes.

    ``weights`` go to the sources in code point order, NULL last, and start again when used up.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), position % len(weights))).withColumn(
        "cap", F.col("source_size") * max_epochs)
    # Sources reach their caps in the order of cap by weight. One is capped if it can't
    # give its part of what those before it have left over.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = lambda column, all_of: F.sum(all_of).over(everything) - F.coalesce(F.sum(column).over(earlier), F.lit(0))
    capped = weighted.withColumn("capped", F.col("cap") * rest("weight", "weight").cast("decimal(20,0)")
                                 <= F.col("weight") * rest("cap", "source_size").cast("decimal(20,0)"))
    left = F.sum("source_size").over(everything) - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0)).over(everything)
    sharing = F.sum(F.when(F.col("capped"), 0).otherwise(F.col("weight"))).over(everything)
    return capped.select("source", "source_size", F.when(F.col("capped"), F.col("cap").cast("double")).otherwise(
        left * F.col("weight") / sharing).alias("target"))


def _planned(
    docs: DataFrame, size: Column, source: str = "source", key: Sequence[str] = ("doc_id", "text"),
    weights: Sequence[int] = (1, 2, 3), max_epochs: int = 3, seed: int = 17,
) -> DataFrame:
    """Each row as a struct ``row``, with its size, its source's size and target, and its ``repetitions``."""
    drawn = F.xxhash64(F.lit(seed), *key)
    rows = docs.select(F.col(source).alias("source"), size.cast("long").alias("size"), drawn.alias("drawn"),
                       F.pmod(drawn, F.lit(CELLS)).alias("cell"), F.struct("*").alias("row"))
    cells = staged(rows.groupBy("source", "cell").agg(F.sum("size").alias("size")), "mix-cells")
    sizes = cells.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Whole repetitions, and the words to take from one more.
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sizes, weights, max_epochs).withColumn("whole", epochs).withColumn(
        "more", F.col("target") - F.col("whole") * F.col("source_size"))
    # The cell in which the words run out is known from the cells' sizes; only its documents are put in order.
    upto = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    last_cell = cells.withColumn("upto", F.sum("size").over(upto)).alias("c").join(
        targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))).where("upto >= more").groupBy("t.source").agg(
        F.min(F.struct("cell", (F.col("more") - F.col("upto") + F.col("size")).alias("more"))).alias("last"))
    last_cell = staged(last_cell.select("source", "last.*"), "mix-last-cells")
    in_order = Window.partitionBy("source").orderBy("drawn").rangeBetween(Window.unboundedPreceding, 0)
    same_draw = Window.partitionBy("source", "drawn")
    in_last = rows.select("source", "cell", "drawn", "size").alias("r").join(
        last_cell.alias("l"), F.col("r.source").eqNullSafe(F.col("l.source")) & (F.col("r.cell") == F.col("l.cell"))
    ).select("r.source", "drawn", "size", "more")
    limits = in_last.select("source", "drawn", "more", F.sum("size").over(in_order).alias("upto"),
                            F.sum("size").over(same_draw).alias("own")).where(
        F.col("upto") - F.col("own") / 2 <= F.col("more")).groupBy("source").agg(F.max("drawn").alias("limit"))
    plan = targets.alias("t").join(last_cell.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left").join(
        limits.alias("m"), F.col("t.source").eqNullSafe(F.col("m.source")), "left"
    ).select("t.source", "source_size", "target", "whole", F.col("t.more").alias("rest"), F.col("l.cell").alias("last_cell"), "limit")
    plan = staged(plan, "mix-plan")
    once_more = (F.col("rest") > 0) & ((F.col("cell") < F.col("last_cell")) | (
        (F.col("cell") == F.col("last_cell")) & F.coalesce(F.col("drawn") <= F.col("limit"), F.lit(False))))
    mixed = rows.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
    return mixed.select("row", "size", "source_size", "target",
                        (F.col("whole") + once_more.cast("int")).cast("int").alias("repetitions"))


def mix_sources(docs: DataFrame, size: Column, **options) -> DataFrame:
    """Adds ``repetitions``, how often the mix takes a row, with ``size``, ``source_size`` and ``target``.

    ``size`` is what targets count, such as words. ``options`` are ``source`` and
    ``key`` (column names), ``weights``, ``max_epochs`` and ``seed``. A source's taken size misses
    its target by half a document at most. Rows are drawn by a hash of ``key``, so
    reruns agree; rows equal in all of ``key`` are drawn together. NULL is a source
    of its own. A source without size has target 0. Columns of ``docs`` named like
    the new ones are replaced.
    """
    planned = _planned(docs, size, **options)
    return with_results(planned, "row", **{name: F.col(name) for name in ("size", "source_size", "target", "repetitions")})


def mixed_rows(docs: DataFrame, size: Column, **options) -> DataFrame:
    """The mix itself: every row as often as it is taken, with its columns unchanged. Takes what ``mix_sources`` takes."""
    return _planned(docs, size, **options).select("row", F.explode(F.expr("array_repeat(0, repetitions)"))).select("row.*")
