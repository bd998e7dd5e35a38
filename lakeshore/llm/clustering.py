"""Exact centroid clustering (k-means in whole numbers) that skips most distances.

Every vector remembers its nearest centroid, the one that was second, an upper
bound on its distance to the first and a lower bound on its distance to all
others. Centroids move little between rounds, so moved bounds settle most vectors
without a distance. For the rest, both remembered centroids are measured, the
search starts at the closer one and visits its neighbours in order of their
distance from it. The ball that can still hold a better centroid shrinks with
every find and ends the search (the Shallot search). Bounds only ever decide what
is left out; the centroids that remain are compared by whole-number distances.

Vectors are stored once, in blocks spread over the buckets of a table. A round
reads them beside the small table of what they remember, bucketed the same way,
so vectors are never shuffled again. Only sums of moved vectors leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import new_table_name

BLOCK_VECTORS = 1024
BUCKET_VECTORS = 1 << 20
# Squared distances of components below this stay exact in 64 bits, up to 1,024 of them.
LARGEST = 1 << 25
SLACK = 1e-9  # bounds are rounded outwards by this share

BLOCKS = "ids array<long>, vectors array<int>"
PLACED = "id long, cluster int, distance long"
MEMORY = "block long, nearest array<int>, second array<int>, upper array<double>, lower array<double>"


def whole_number_vectors(df: DataFrame, id_column: str, vector: str, size: int, scale: int) -> DataFrame:
    """``id`` and ``vector``: each component ``x`` as ``floor(scale * x)``, computed in double precision.

    Vectors of another length, and those with a NULL, infinite or NaN component, are left out.
    """
    x = F.col(vector).cast("array<double>")
    usable = (F.size(x) == size) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    scaled = F.transform(x, lambda c: F.floor(c * scale))
    fits = F.forall(scaled, lambda c: c.between(-LARGEST, LARGEST))
    return df.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_column).cast("long").alias("id"),
        F.when(fits, scaled.cast("array<int>")).otherwise(
            F.raise_error(F.lit(f"a component lies outside ±{LARGEST // scale}"))).alias("vector"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK_VECTORS):
            part = batch.slice(at, BLOCK_VECTORS)
            yield pa.RecordBatch.from_arrays([
                pa.array([part.column(0)], pa.list_(pa.int64())),
                pa.array([part.column(1).flatten()], pa.list_(pa.int32())),
            ], ["ids", "vectors"])


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((vectors.astype(np.int64) - centroids) ** 2).sum(1)


def nearest_two(
    vectors: np.ndarray, first: np.ndarray, second: np.ndarray, centroids: np.ndarray, apart: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest and the second-nearest centroid of each vector, with both squared distances.

    ``first`` and ``second`` (different centroids) are where to begin; ``apart``
    holds the distances between centroids. Of equally near centroids, the smaller
    number counts as nearer.
    """
    near, far = _squared(vectors, centroids[first]), _squared(vectors, centroids[second])
    swap = (far < near) | ((far == near) & (second < first))
    start, other = np.where(swap, second, first), np.where(swap, first, second)
    near, far = np.where(swap, far, near), np.where(swap, near, far)
    best, begun = start.copy(), np.sqrt(near)
    by_distance = np.argsort(apart, axis=1, kind="stable")
    searching = np.arange(len(vectors))
    for step in range(len(centroids)):
        # A centroid nearer than the second one lies inside this ball around the start.
        reach = (begun[searching] + np.sqrt(far[searching])) * (1 + SLACK)
        candidate = by_distance[start[searching], step]
        inside = apart[start[searching], candidate] <= reach
        searching, candidate = searching[inside], candidate[inside]
        if not len(searching):
            break
        unseen = (candidate != first[searching]) & (candidate != second[searching])
        rows, candidate = searching[unseen], candidate[unseen]
        distance = _squared(vectors[rows], centroids[candidate])
        wins = (distance < near[rows]) | ((distance == near[rows]) & (candidate < best[rows]))
        next_best = ~wins & ((distance < far[rows]) | ((distance == far[rows]) & (candidate < other[rows])))
        moved = rows[wins]
        other[moved], far[moved] = best[moved], near[moved]
        best[moved], near[moved] = candidate[wins], distance[wins]
        other[rows[next_best]], far[rows[next_best]] = candidate[next_best], distance[next_best]
    return best, other, near, far


def _assign(centroids: np.ndarray, moves: np.ndarray | None):
    """Assigns the vectors of each block; ``moves`` says how far each centroid went since they last were."""
    k = len(centroids)
    apart = np.sqrt(((centroids[:, None].astype(np.int64) - centroids[None]) ** 2).sum(2))
    half_gap = np.where(np.eye(k, dtype=bool), np.inf, apart).min(1, initial=np.inf) / 2

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in range(len(batch)):
                column = lambda name: batch.column(name)[row].values.to_numpy(zero_copy_only=False)
                vectors = column("vectors").reshape(-1, centroids.shape[1])
                if moves is None:
                    old = np.full(len(vectors), -1, np.int32)
                    nearest, second = np.zeros(len(vectors), np.int32), np.full(len(vectors), min(1, k - 1), np.int32)
                    upper, lower = np.full(len(vectors), np.inf), np.zeros(len(vectors))
                else:
                    old, second = column("nearest"), column("second").copy()
                    nearest, furthest = old.copy(), np.array([np.delete(moves, j).max(initial=0) for j in range(k)])
                    upper = (column("upper") + moves[nearest]) * (1 + SLACK)
                    lower = (column("lower") - furthest[nearest]) * (1 - SLACK)
                if k == 1:
                    nearest[:] = 0
                else:
                    unsure = np.flatnonzero(upper >= np.maximum(lower, half_gap[nearest] * (1 - SLACK)))
                    first, runner_up, near, far = nearest_two(
                        vectors[unsure], nearest[unsure], second[unsure], centroids, apart)
                    nearest[unsure], second[unsure] = first, runner_up
                    upper[unsure], lower[unsure] = np.sqrt(near) * (1 + SLACK), np.sqrt(far) * (1 - SLACK)
                gone = np.flatnonzero(nearest != old)
                sums = np.zeros((k, centroids.shape[1] + 1), np.int64)
                moved = np.column_stack([vectors[gone], np.ones(len(gone), np.int64)]).astype(np.int64)
                for j in range(k):
                    sums[j] = moved[nearest[gone] == j].sum(0) - moved[old[gone] == j].sum(0)
                out.append({"block": batch.column("block")[row].as_py(), "nearest": nearest, "second": second,
                            "upper": upper, "lower": lower, "sums": sums.ravel() if len(gone) else None})
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("block", pa.int64()), ("nearest", pa.list_(pa.int32())), ("second", pa.list_(pa.int32())),
                ("upper", pa.list_(pa.float64())), ("lower", pa.list_(pa.float64())), ("sums", pa.list_(pa.int64()))]))

    return step


def _distances(centroids: np.ndarray):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                nearest = batch.column("nearest")[row].values.to_numpy()
                vectors = batch.column("vectors")[row].values.to_numpy().reshape(-1, centroids.shape[1])
                yield pa.RecordBatch.from_arrays([
                    batch.column("ids")[row].values, pa.array(nearest), pa.array(_squared(vectors, centroids[nearest])),
                ], ["id", "cluster", "distance"])

    return measure


def _store(df: DataFrame, label: str, buckets: int) -> DataFrame:
    """``df`` as a table bucketed by block; it stays in the warehouse, as the result reads it."""
    name = new_table_name(label)
    df.write.bucketBy(buckets, "block").saveAsTable(name)
    return df.sparkSession.table(name)


def _moved_sums(memory: DataFrame, size: int, k: int) -> np.ndarray:
    """What moved vectors add to each cluster: component sums, then the count (Python integers)."""
    total = np.zeros(k * (size + 1), object)
    for place, value in memory.select(F.posexplode("sums")).groupBy("pos").agg(
            F.sum(F.col("col").cast("decimal(38,0)"))).collect():
        total[place] = int(value)
    return total.reshape(k, size + 1)


def cluster_vectors(
    df: DataFrame, id_column: str, vector: str, size: int, clusters: int, rounds: int, scale: int = 1024, seed: str = "3",
) -> DataFrame:
    """One row per usable vector: ``id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` (distances summed over its cluster and over all) and ``centroid`` (its cluster's components).

    Components become whole numbers, ``floor(scale * x)``. The first centroids are
    the vectors with the smallest SHA-256 of ``<seed>:<id>``. Each of the ``rounds``
    assigns all vectors to their nearest centroid (ties: the smaller number) and
    then moves each centroid to the floor of its vectors' mean; empty clusters stay
    where they are. Vectors are assigned once more at the end.

    Vectors that are NULL, of another length, or hold a NULL, NaN or infinite
    component are left out. Repeated rows count each time. With fewer vectors than
    ``clusters`` there are fewer clusters, and an empty table gives no rows. A
    component too large for exact distances (32,768 at the usual scale) is an error.
    Other columns are not read.
    """
    spark = df.sparkSession
    usable = whole_number_vectors(df, id_column, vector, size, scale)
    ranked = usable.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).alias("hash"), "vector")
    chosen = ranked.orderBy(F.col("hash").asc_nulls_last(), "vector").limit(clusters).collect()
    if not chosen:
        return _result(spark, spark.createDataFrame([], PLACED), [])
    centroids = np.array([row["vector"] for row in chosen], np.int64)
    k = len(centroids)

    buckets = min(100_000, max(spark.sparkContext.defaultParallelism, df.count() // BUCKET_VECTORS))
    blocks = usable.mapInArrow(_blocks, BLOCKS).withColumn("block", F.monotonically_increasing_id())
    blocks = _store(blocks.repartition(buckets, "block"), "cluster_vectors", buckets)
    memory, moves, sums = None, None, np.zeros((k, size + 1), object)
    for turn in range(rounds + 1):
        known = blocks.select("block", "vectors") if memory is None else blocks.select("block", "vectors").join(
            memory.drop("sums").hint("merge"), "block")
        memory = _store(known.mapInArrow(_assign(centroids, moves), f"{MEMORY}, sums array<long>"), "cluster_memory", buckets)
        if turn == rounds:
            break
        sums += _moved_sums(memory, size, k)
        means = np.array([row[:-1] // row[-1] if row[-1] else centroids[j] for j, row in enumerate(sums)]).astype(np.int64)
        moves = np.sqrt(((means - centroids) ** 2).sum(1))
        centroids = means
        if not moves.any():
            break  # further rounds would repeat this one
    placed = blocks.join(memory.select("block", "nearest").hint("merge"), "block").mapInArrow(
        _distances(centroids), PLACED)
    return _result(spark, placed, centroids.tolist())


def _result(spark: SparkSession, placed: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``placed`` with what is known of each row's cluster; there are as many clusters as centroids."""
    sums = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    known = [(j, sums[j], sum(sums.values()), centroids[j]) for j in sorted(sums)]
    clusters = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(clusters), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")

