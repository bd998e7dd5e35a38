"""Centroid clustering against a plain version of the same rounds."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from lakeshore.llm.clustering import cluster_vectors, nearest_two


def _plain(rows, clusters, rounds):
    vectors = np.array([[int(np.floor(np.float64(x) * 1024)) for x in v] for _, v in rows])
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), vectors[i].tolist()))
    centroids = vectors[order[:clusters]]
    for turn in range(rounds + 1):
        distance = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
        nearest = distance.argmin(1)
        if turn < rounds:
            centroids = np.array([
                vectors[nearest == j].sum(0) // (nearest == j).sum() if (nearest == j).any() else c
                for j, c in enumerate(centroids)])
    distance = distance.min(1)
    inertia = {j: int(distance[nearest == j].sum()) for j in set(nearest.tolist())}
    return Counter((i, int(j), int(d), inertia[j], int(distance.sum()), tuple(centroids[j].tolist()))
                   for (i, _), j, d in zip(rows, nearest, distance, strict=True))


def _clustered(spark, rows, clusters, rounds, size=3):
    df = spark.createDataFrame([(i, v, "kept apart") for i, v in rows], "vec_id long, v array<double>, cluster string")
    return Counter((*row[:5], tuple(row[5])) for row in cluster_vectors(df, "vec_id", "v", size, clusters, rounds).collect())


@pytest.mark.parametrize("clusters,rounds", [(5, 6), (1, 3), (60, 2)])
def test_equals_plain_rounds(spark, clusters, rounds):
    random.seed(clusters)
    # Coarse components, so that many vectors are equal and many distances tie.
    rows = [(i % 45, [random.randint(-3, 3) / 4 for _ in range(3)]) for i in range(50)]
    assert _clustered(spark, rows, clusters, rounds) == _plain(rows, clusters, rounds)


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [0.1, 0.2, 0.3]), (2, [0.1, 0.2, 0.4])]
    odd = [(3, None), (4, []), (5, [0.1, None, 0.2]), (6, [0.1, float("nan"), 0.2]), (7, [0.1, float("inf"), 0.2]), (8, [0.1] * 4)]
    assert _clustered(spark, rows + odd, 4, 2) == _plain(rows, 4, 2)
    assert not _clustered(spark, odd, 4, 2)
    with pytest.raises(Exception, match="outside"):
        _clustered(spark, [(1, [1e300, 0.0, 0.0])], 4, 2)


def test_search_finds_both_nearest():
    random = np.random.default_rng(4)
    vectors, centroids = random.integers(-9, 9, (500, 2)), random.integers(-9, 9, (30, 2))
    apart = np.sqrt(((centroids[:, None] - centroids[None]) ** 2).sum(2))
    first = random.integers(0, 30, 500)
    best, other, near, far = nearest_two(vectors, first, (first + 1) % 30, centroids, apart)
    distance = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    order = np.argsort(distance, axis=1, kind="stable")
    assert (best == order[:, 0]).all() and (other == order[:, 1]).all()
    assert (near == np.sort(distance)[:, 0]).all() and (far == np.sort(distance)[:, 1]).all()
