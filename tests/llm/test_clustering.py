"""Vector clusters against plain k-means in whole numbers."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from transitlake.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster int"


def plain_clusters(rows: list[tuple], k: int, rounds: int) -> list[tuple]:
    """Rows in starting order to (vec_id, cluster, distance)."""
    vectors = np.array([v for _, v in rows])
    centroids = vectors[:k].copy()
    for last in [False] * rounds + [True]:
        distance = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        for c in () if last else set(cluster.tolist()):
            mine = vectors[cluster == c]
            centroids[c] = mine.sum(axis=0) // len(mine)
    return sorted((i, int(c), int(d)) for (i, _), c, d in
                  zip(rows, cluster, distance.min(axis=1), strict=True))


def found_clusters(table, k: int, rounds: int, dims: int) -> list[tuple]:
    vectors = clustering.integer_vectors(table, "embedding", dims)
    found = clustering.fit(vectors, k, rounds, F.col("vec_id"))
    return sorted(map(tuple, clustering.assign(found).collect()))


def test_equals_plain_clusters(spark):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(6, 12))
    # A third of the vectors are equal, and some tie between two centroids.
    made = [centres[0] if n % 3 == 0 else centres[n % 6] + pick.normal(size=12) / 5 for n in range(900)]
    rows = [(n, [float(x) for x in v], 0) for n, v in enumerate(np.float32(made))]
    expected = plain_clusters([(n, np.floor(np.array(v) * 256).astype(int)) for n, v, _ in rows], 7, 4)
    assert found_clusters(spark.createDataFrame(rows, SCHEMA).repartition(5), 7, 4, 12) == expected


def test_odd_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (2, None, 1), (3, [1.0], 1), (4, [nan, 1.0], 1),
            (5, [inf, 1.0], 1), (6, [None, 1.0], 1), (None, [-1.0, 0.5], None), (7, [], 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    vectors = clustering.integer_vectors(table, "embedding", 2)
    assert sorted(r["vec_id"] or 0 for r in vectors.collect()) == [0, 1, 1]
    found = clustering.fit(vectors, 40, 2, F.col("vec_id"))
    assert len(found.centroids) == 3 and found.inertia.sum() == 0
    assert clustering.fit(vectors.limit(0), 40, 2, F.col("vec_id")) is None


def test_curve_visits_neighbours():
    grid = np.array(list(itertools.product(range(8), repeat=3)))
    place = clustering.hilbert_index(grid, 3)
    assert sorted(place) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_keep_every_nearest_centroid():
    pick = np.random.default_rng(5)
    for _ in range(50):
        centroids = pick.integers(-40, 40, (9, 4))
        box = pick.integers(-60, 60, 4) + pick.integers(0, 25, (30, 4))
        kept = clustering.candidates(box.min(axis=0), box.max(axis=0), centroids)
        distance = ((box[:, None] - centroids) ** 2).sum(axis=2)
        assert set(distance.argmin(axis=1)) <= set(kept)
