"""Clustering against plain loops over whole numbers. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

from tripforge.llm.clustering import cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string, apex int"


def plain(rows, clusters, rounds, dimensions):
    kept = [(vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector, *_ in rows
            if vector and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector)]
    order = sorted(kept, key=lambda row: (hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), row[1]))
    centroids = [vector for _, vector in order[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, centroid)), number)
                   for number, centroid in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, vector in kept:
            members[nearest(vector)[1]].append(vector)
        centroids = [[sum(part) // len(own) for part in zip(*own)] if own else old
                     for own, old in zip(members, centroids)]
    return sorted((vec_id, nearest(vector)[1], nearest(vector)[0]) for vec_id, vector in kept), centroids


def test_members_and_centroids_match_plain_loops(spark):
    chance = random.Random(3)
    middles = [[chance.uniform(-1, 1) for _ in range(6)] for _ in range(4)]
    rows = [(number, [x + chance.gauss(0, 0.2) for x in chance.choice(middles)], "x", 1) for number in range(300)]
    rows += [(300 + copy, rows[0][1], None, None) for copy in range(40)] + [(7, rows[7][1], None, None)]
    rows += [(900, None, "", 0), (901, [], "", 0), (902, [1.0] * 5, "", 0), (903, [float("nan")] * 6, "", 0),
             (904, [None] * 6, "", 0), (905, [float("inf")] + [0.0] * 5, "", 0), (906, [0.0] * 6, "", 0)]
    members, centroids = cluster_vectors(spark.createDataFrame(rows, SCHEMA), 5, 4, 6)
    expected, middle = plain(rows, 5, 4, 6)
    assert sorted(map(tuple, members.collect())) == expected
    summary = sorted(map(tuple, centroids.collect()))
    assert [row[1] for row in summary] == middle
    assert [row[2] for row in summary] == [sum(m[1] == n for m in expected) for n in range(5)]
    assert sum(row[3] for row in summary) == sum(m[2] for m in expected)


def test_few_equal_and_no_vectors(spark):
    same = [(number, [0.5, 0.25], None, None) for number in range(3)]
    members, centroids = cluster_vectors(spark.createDataFrame(same, SCHEMA), 8, 2, 2)
    assert {tuple(row)[1:] for row in members.collect()} == {(0, 0)}
    assert centroids.count() == 3
    members, centroids = cluster_vectors(spark.createDataFrame([], SCHEMA), 8, 2, 2)
    assert members.count() == centroids.count() == 0
