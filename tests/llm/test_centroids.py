"""Clusters against a plain computation of all distances in Python integers."""

import hashlib
import math

import numpy as np

from basketrank.llm.centroids import cluster_vectors


def expected_clusters(rows, k, rounds, width):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and abs(x) < 1000 for x in v)]
    order = sorted((r for r in kept if r[0] is not None), key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    best = lambda v: min((distance(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(best(v)[1], []).append(v)
        for i, vs in members.items():
            centroids[i] = [sum(x) // len(vs) for x in zip(*vs)]
    found = [(i, *best(v)[::-1]) for i, v in kept]
    inertia = {}
    for _, c, d in found:
        inertia[c] = inertia.get(c, 0) + d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, c, d in found), key=repr)


def test_clusters_equal_plain_distances(spark):
    rng = np.random.default_rng(4)
    # Few distinct values, so that many vectors are as far from one centroid as from another.
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4) / 4]) for i in range(400)]
    rows += [(9, rows[9][1]), (None, [0.5] * 4), (500, None), (501, []), (502, [1.0] * 3), (503, [None, 1.0, 1.0, 1.0]),
             (504, [float("nan")] * 4), (505, [float("inf")] * 4), (506, [1e300] * 4), (507, [-0.001] * 4)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<double>, cluster int")
    for k, rounds in ((7, 3), (1000, 1), (1, 0)):
        found = cluster_vectors(frame, k, rounds, width=4)
        assert sorted(map(tuple, found.collect()), key=repr) == expected_clusters(rows, k, rounds, 4)
    assert cluster_vectors(frame.limit(0), width=4).collect() == []
