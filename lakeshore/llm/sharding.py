"""Even shards from a consistent-hash ring with bounded loads.

Shards stand on a ring at many points (virtual nodes); a row belongs to the
next point clockwise from its own hash. Plain rings leave some shards several
percent fuller than others. Here each shard may take an even share of the rows
and no more: it is divided among the shard's points as the rows fall to them,
and what a full point cannot take continues clockwise to the next free places.
So all shards hold equal numbers of rows (at most one apart), and only the
overflow leaves the place that plain consistent hashing gives it; a further
shard moves little more than what it receives.

The ring has a fixed number of cells, and for many shards each is divided further,
so that no shard loses all its points to others; the shard that brings a further
division (above 128, 256, ... shards) moves more rows than others do. All planning is done on the cells'
row counts, a table whose size does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.columns import with_results

CELLS = 1 << 14
POINTS_PER_SHARD = 128


def _divisions(shards: int) -> int:
    """Into how many parts (a power of two) each cell is divided, for at least as many parts as points."""
    return 1 << max(0, (shards * POINTS_PER_SHARD - 1) // CELLS).bit_length()


def _cell(hashed: Column, divisions: int) -> Column:
    """A hash's place on the ring. Division keeps the order of the cells, so most rows stay in place."""
    within = F.pmod(F.shiftright(hashed, CELLS.bit_length() - 1), F.lit(divisions))
    return F.pmod(hashed, F.lit(CELLS)) * divisions + within


def _ring(docs: DataFrame, shards: int) -> DataFrame:
    """``cell``, and the virtual node (``point``) and ``owner`` that its rows fall to."""
    spark, divisions = docs.sparkSession, _divisions(shards)
    points = spark.range(shards * POINTS_PER_SHARD, numPartitions=1).select(
        (F.col("id") % shards).cast("int").alias("owner"),
        _cell(F.xxhash64(F.lit("point"), F.col("id") % shards, F.floor(F.col("id") / shards)), divisions).alias("cell"),
    ).groupBy("cell").agg(F.min("owner").alias("owner"))
    cells = spark.range(CELLS * divisions, numPartitions=1).select(F.col("id").alias("cell")).join(points, "cell", "left")
    ahead = Window.orderBy(F.desc("cell")).rowsBetween(Window.unboundedPreceding, 0)
    past_the_end = Window.partitionBy()
    own = F.when(F.col("owner").isNotNull(), F.struct(F.col("cell").alias("point"), "owner"))
    return cells.select("cell", F.coalesce(
        F.last(own, ignorenulls=True).over(ahead), F.min(own).over(past_the_end)).alias("p")
    ).select("cell", "p.*")


def _places(loads: DataFrame, shards: int) -> DataFrame:
    """Where the rows of each point go.

    ``loads`` has ``point``, ``owner`` and ``load`` (rows). The result has, for
    each ``point``, ranges ``[low, high)`` of its rows with their ``shard`` and
    the first one's ``slot``.
    """
    total = F.sum("load").over(Window.partitionBy())
    by_shard = Window.partitionBy("owner")
    upto = by_shard.orderBy("point").rowsBetween(Window.unboundedPreceding, 0)
    share = F.floor(total / shards) + (F.col("owner") < total % shards).cast("long")
    # A shard's share is dealt to its points in proportion to their rows, rounded so that the sum is exact.
    weight = F.when(F.sum("load").over(by_shard) > 0, F.col("load")).otherwise(1)
    part = F.sum("weight").over(upto) / F.sum("weight").over(by_shard)
    places = loads.withColumn("share", share).withColumn("weight", weight).withColumn(
        "upto", F.floor(F.col("share") * part)).withColumn(
        "first_slot", F.coalesce(F.lag("upto").over(by_shard.orderBy("point")), F.lit(0))).select(
        "point", "owner", "load", "first_slot",
        F.least("load", F.col("upto") - F.col("first_slot")).alias("kept"),
        (F.col("upto") - F.col("first_slot")).alias("room"))
    clockwise = Window.orderBy("turn", "point").rowsBetween(Window.unboundedPreceding, 0)
    overflow, free = F.col("load") - F.col("kept"), F.col("room") - F.col("kept")
    # Start where nothing arrives from behind: after the point at which the running overflow is least.
    balance = places.withColumn("turn", F.lit(0)).withColumn("balance", F.sum(overflow - free).over(clockwise))
    start = F.min(F.struct("balance", "point")).over(Window.partitionBy())["point"]
    ring = balance.withColumn("turn", (F.col("point") <= start).cast("int")).select(
        "*", (F.sum(overflow).over(clockwise) - overflow).alias("leaving"),
        (F.sum(free).over(clockwise) - free).alias("arriving"))
    home = places.where("kept > 0").select(
        "point", F.lit(0).cast("long").alias("low"), F.col("kept").alias("high"), F.col("owner").alias("shard"),
        F.col("first_slot").alias("slot"))
    # The n-th row that overflows takes the n-th free place. Both orders are cut at each other's borders.
    source = F.struct("point", F.col("kept").alias("low"), F.col("leaving").alias("since"))
    target = F.struct("owner", (F.col("first_slot") + F.col("kept")).alias("slot"), F.col("arriving").alias("since"))
    cuts = ring.where(overflow > 0).select(F.col("leaving").alias("n"), source.alias("source"), F.lit(None).alias("target")
        ).unionByName(ring.where(free > 0).select(
            F.col("arriving").alias("n"), F.lit(None).alias("source"), target.alias("target"))
        ).groupBy("n").agg(F.max("source").alias("source"), F.max("target").alias("target"))
    along = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    moved = cuts.select(
        "n", F.last("source", ignorenulls=True).over(along).alias("source"),
        F.last("target", ignorenulls=True).over(along).alias("target"),
        F.lead("n").over(Window.orderBy("n")).alias("until"))
    low = F.col("source.low") + F.col("n") - F.col("source.since")
    # The last stretch ends with its point's rows.
    high = F.coalesce(low + F.col("until") - F.col("n"), F.lit((1 << 63) - 1))
    return home.unionByName(moved.select(
        "source.point", low.alias("low"), high.alias("high"), F.col("target.owner").alias("shard"),
        (F.col("target.slot") + F.col("n") - F.col("target.since")).alias("slot")))


def assign_shards(docs: DataFrame, shards: int, key: Sequence[str]) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    The columns in ``key`` place a row on the ring and order rows there; they
    should tell rows apart. Rows that are equal in them, or have NULLs, are placed
    one by one all the same; which of them gets which slot is then left open.
    With fewer rows than shards, some shards stay empty. Columns of ``docs`` named
    ``shard`` or ``slot`` are replaced.
    """
    hashed = F.xxhash64(*key)
    on_ring = docs.select(hashed.alias("hash"), _cell(hashed, _divisions(shards)).alias("cell"), F.struct("*").alias("row"))
    counts = on_ring.groupBy("cell").agg(F.count("*").alias("rows"))
    ring = _ring(docs, shards).join(counts, "cell", "left").fillna(0, ["rows"])
    places = _places(ring.groupBy("point", "owner").agg(F.sum("rows").alias("load")), shards)
    places = places.groupBy("point").agg(F.collect_list(F.struct("low", "high", "shard", "slot")).alias("places"))
    before = Window.partitionBy("point").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = ring.withColumn("earlier", F.coalesce(F.sum("rows").over(before), F.lit(0))).where("rows > 0").join(
        places, "point").select("cell", "earlier", "places")
    order = Window.partitionBy("cell").orderBy("hash", *[F.col("row")[name] for name in key])
    at = F.col("earlier") + F.col("rank") - 1
    # At most one row for each part of the ring, so the broadcast is bounded.
    placed = on_ring.withColumn("rank", F.row_number().over(order)).join(F.broadcast(cells), "cell").withColumn(
        "place", F.filter("places", lambda place: (at >= place["low"]) & (at < place["high"]))[0])
    return with_results(placed, "row", shard=F.col("place.shard").cast("int"),
                        slot=F.col("place.slot") + at - F.col("place.low"))
