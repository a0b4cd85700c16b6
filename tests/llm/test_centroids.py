"""Clusters in exact integers against a plain version that measures every distance."""

import hashlib
import math
import random

import numpy as np

from slotwise.llm import centroids


def plain_clusters(rows, size, scale, clusters, rounds, seed):
    kept = [
        (key, [math.floor(scale * x) for x in vector])
        for key, vector in rows
        if vector is not None and len(vector) == size and all(x is not None and abs(scale * x) < 2**27 for x in vector)
    ]
    order = sorted((hashlib.sha256(f"{seed}:{key}".encode()).hexdigest(), v) for key, v in kept if key is not None)
    points = [v for _, v in order[:clusters]]

    def nearest(vector):
        distance, number = min((sum((a - b) ** 2 for a, b in zip(vector, p, strict=True)), n) for n, p in enumerate(points))
        return number, distance

    for _ in range(rounds):
        members = {}
        for _, vector in kept:
            members.setdefault(nearest(vector)[0], []).append(vector)
        points = [[sum(c) // len(c) for c in zip(*members[n], strict=True)] if n in members else p for n, p in enumerate(points)]
    return sorted(((key, *nearest(v)) for key, v in kept), key=repr), points


def test_clusters_equal_a_plain_version(spark):
    rnd = random.Random(4)
    middles = [[rnd.uniform(-3, 3) for _ in range(6)] for _ in range(5)]
    rows = [(n, [m + rnd.gauss(0, 0.7) for m in rnd.choice(middles)]) for n in range(300)]
    rows += rows[:5] + [(n, [0.5] * 6) for n in range(300, 400)]  # repeated rows and one very common vector
    rows += [(500, None), (501, []), (502, [1.0] * 5), (503, [None] * 6), (504, [math.nan] + [0.0] * 5), (505, [-math.inf] * 6), (506, [1e30] * 6), (507, [1e6] * 6), (None, [0.0] * 6)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int").repartition(4)
    found = centroids.cluster_vectors(table, size=6, scale=16, clusters=7, rounds=4, seed=3, leading=2)
    want, points = plain_clusters(rows, 6, 16, 7, 4, 3)
    assert found.assigned.columns == ["vec_id", "cluster", "distance"]
    assert sorted(map(tuple, found.assigned.collect()), key=repr) == want and found.centroids == points


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    few = centroids.cluster_vectors(table, size=2)
    assert sorted(map(tuple, few.assigned.collect())) == [(1, 0, 0), (2, 0, 0)] and few.centroids == [[64, 128]] * 2
    none = centroids.cluster_vectors(table.limit(0), size=2)
    assert none.assigned.count() == 0 and none.assigned.columns == few.assigned.columns and none.centroids == []


def test_equal_distances_go_to_the_smaller_number():
    points = np.array([[4, 0], [0, 0], [2, 2], [0, 0]])
    vectors = np.array([[2, 0], [0, 0], [2, 1]])
    rotation = centroids.Rotation(np.zeros(2), np.array([[1.0], [0.0]]))
    cluster, distance = centroids.nearest(vectors, rotation.short(vectors), points, rotation)
    assert (cluster.tolist(), distance.tolist()) == ([0, 1, 2], [4, 0, 1])
