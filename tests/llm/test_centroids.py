"""Exact clustering against brute force over Python integers."""

import hashlib
import math
import random

import numpy as np

from linewise.llm.centroids import LIMIT, Bisectors, cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string, v int"


def _brute(rows, k, rounds, size, scale):
    kept = [(i, [max(-LIMIT, min(LIMIT, math.floor(x * scale))) for x in e]) for i, e in rows
            if e is not None and len(e) == size and all(x is not None and math.isfinite(x) for x in e)]
    seeds = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in seeds[:k]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [[] for _ in centroids]
        for _, v in kept:
            own[near(v)[1]].append(v)
        centroids = [[sum(x) // len(o) for x in zip(*o)] if o else c for o, c in zip(own, centroids)]
    return sorted(((i, near(v)[1], near(v)[0]) for i, v in kept), key=str), centroids


def test_clusters_equal_brute_force_with_ties_repeats_and_unusable_vectors(spark):
    rng = random.Random(4)
    rows = [(i, [float(rng.randint(-3, 3)) / 4 for _ in range(3)]) for i in range(90)]
    rows += [(90, None), (91, []), (92, [1.0, None, 0.0]), (93, [1.0, math.nan, 0.0]), (94, [math.inf, 0.0, 0.0]), (95, [1.0, 2.0])]
    rows += [(5, rows[5][1]), (5, rows[5][1]), (96, [1e30, -1e30, 0.0]), (None, [0.5, 0.5, 0.5])]
    frame = spark.createDataFrame([(i, e, "x", 1) for i, e in rows], SCHEMA).repartition(5)
    for k, rounds in ((7, 3), (1, 2), (500, 1)):
        vectors, centroids = cluster_vectors(frame, k=k, rounds=rounds, size=3, scale=4)
        want, places = _brute(rows, k, rounds, 3, 4)
        assert sorted((tuple(r) for r in vectors.collect()), key=str) == want
        for r in centroids.collect():
            own = [d for _, c, d in want if c == r.cluster]
            assert (r.centroid, r.n_vectors, r.inertia) == (places[r.cluster], len(own), sum(own))


def test_no_vectors_give_no_clusters(spark):
    vectors, centroids = cluster_vectors(spark.createDataFrame([(1, [1.0], "x", 1)], SCHEMA))
    assert vectors.columns == ["vec_id", "cluster", "distance"]
    assert vectors.count() == centroids.count() == 0


def test_the_smaller_number_wins_on_the_plane():
    planes = Bisectors(np.array([[0, 0], [2, 0], [0, 2], [0, 0]]))
    assert planes.nearest(np.array([[1, 0], [1, 1], [2, 1], [0, 0], [0, 2]])).tolist() == [0, 0, 1, 0, 2]
