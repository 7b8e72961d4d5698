"""Cluster vectors around centroids in exact whole numbers.

Each round gives every vector to its nearest centroid and moves the centroids. Most
comparisons are avoided by an n-simplex projection: the distances of a vector to a few
pivots are computed once and turned into the apex of a simplex over them, a point with one
coordinate per pivot. The distance between two apexes is at most that of the vectors, and
with one apex mirrored at the pivots' plane it is at least that. A centroid whose lower
bound exceeds another's upper bound is out; the rest are compared in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.workspace import Workspace

#: Larger components would overflow the squared distance.
LARGEST = 1 << 27
ROWS = 4096


class SimplexProjection:
    """Apex coordinates over pivots, from distances alone."""

    def __init__(self, pivots: np.ndarray):
        self.pivots, self.base = pivots[:0], np.zeros((0, 0))
        for pivot in pivots:
            if len(self.pivots):
                apex = self.apexes(pivot[None])[0]
                if apex[-1] < 1e-3 * (1 + np.linalg.norm(apex)):
                    continue  # it lies in the plane of the others
                self.base = np.vstack([np.pad(self.base, ((0, 0), (0, len(apex) - self.base.shape[1]))), apex])
            else:
                self.base = np.zeros((1, 0))
            self.pivots = np.vstack([self.pivots, pivot])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of vectors; the last one is the height above the pivots' plane."""
        squares = np.stack([((vectors - pivot).astype(float) ** 2).sum(axis=1) for pivot in self.pivots], axis=1)
        corners = self.base[1:]
        right = (squares[:, :1] - squares[:, 1:] + (corners**2).sum(axis=1)) / 2
        flat = np.linalg.solve(corners, right.T).T if len(corners) else right
        height = np.sqrt(np.maximum(squares[:, 0] - (flat**2).sum(axis=1), 0))
        return np.column_stack([flat, height])


def nearest_centroids(
    vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (ties: the smaller) and the squared distance."""
    flat = ((apexes[:, None, :-1] - centroid_apexes[None, :, :-1]) ** 2).sum(axis=2)
    heights, others = apexes[:, -1:], centroid_apexes[:, -1]
    lower, upper = flat + (heights - others) ** 2, flat + (heights + others) ** 2
    # Room for rounding, so that no possible centroid is ruled out.
    limit = upper.min(axis=1) * (1 + 1e-6) + 1e-6 * (1 + (apexes**2).sum(axis=1))
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    cluster = np.zeros(len(vectors), np.int32)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(lower[:, number] <= limit)
        distance = ((vectors[rows] - centroid) ** 2).sum(axis=1)
        nearer = distance < best[rows]
        best[rows[nearer]], cluster[rows[nearer]] = distance[nearer], number
    return cluster, best


def _matrix(column: pa.Array, width: int, kind) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Cluster ``vec_id, embedding``; returns the members and the centroids.

    Members: ``vec_id, cluster, distance`` (squared). Centroids: ``cluster, centroid, members,
    inertia``, the distance summed over its members.

    Components count as floor(scale * x). Vectors of another length, or with a component that
    is NULL, not finite or beyond 2^27 after scaling, are left out. The vectors with the
    smallest SHA-256 of ``seed:vec_id`` are the first centroids; fewer vectors make fewer
    clusters. Means are rounded down, and a centroid without members stays. Repeated rows and
    a NULL vec_id count like others. Other columns are ignored, and an empty table gives two
    empty ones. Only the centroids, and their members' sums, reach the driver.
    """
    spark, work = vectors.sparkSession, Workspace(vectors.sparkSession, "clustering")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    usable = F.forall("embedding", lambda x: F.coalesce(
        F.abs(x.cast("double")) < F.lit(LARGEST / scale), F.lit(False)))
    kept = vectors.where((F.size("embedding") == dimensions) & usable).select("vec_id", scaled.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return (spark.createDataFrame([], "vec_id long, cluster int, distance long"),
                spark.createDataFrame([], "cluster int, centroid array<long>, members long, inertia long"))
    simplex = SimplexProjection(centroids)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch["vector"], dimensions, np.int64))
            ends = pa.array(np.arange(len(apexes) + 1) * apexes.shape[1], pa.int32())
            yield pa.record_batch(
                [batch["vec_id"], batch["vector"], pa.ListArray.from_arrays(ends, pa.array(apexes.ravel()))],
                ["vec_id", "vector", "apex"])

    stored = work.save(
        kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<int>").alias("vector"))
        .mapInArrow(project, "vec_id long, vector array<int>, apex array<double>"), "apexes")

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        corners = simplex.apexes(centroids)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                own = _matrix(part["vector"], dimensions, np.int64)
                apexes = _matrix(part["apex"], corners.shape[1], float)
                yield part, own, *nearest_centroids(own, apexes, centroids, corners)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), dimensions + 1), np.int64)  # the last column counts members
        for _, own, cluster, _ in parts(batches):
            np.add.at(sums, cluster, np.column_stack([own, np.ones(len(own), np.int64)]))
        number, place = np.nonzero(sums)
        yield pa.record_batch([pa.array(number, pa.int32()), pa.array(place, pa.int32()),
                               pa.array(sums[number, place], pa.int64())], ["cluster", "place", "total"])

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in parts(batches):
            yield pa.record_batch([part["vec_id"], pa.array(cluster), pa.array(distance)],
                                  ["vec_id", "cluster", "distance"])

    for _ in range(rounds):
        sums = np.zeros((len(centroids), dimensions + 1), np.int64)
        found = stored.mapInArrow(totals, "cluster int, place int, total long").groupBy("cluster", "place").agg(
            F.sum("total").alias("total"))
        for row in found.collect():
            sums[row["cluster"], row["place"]] = row["total"]
        full = sums[:, -1] > 0
        centroids = centroids.copy()
        centroids[full] = sums[full, :-1] // sums[full, -1:]

    assigned = work.save(stored.mapInArrow(members, "vec_id long, cluster int, distance long"), "members")
    named = spark.createDataFrame(
        [(number, centroid.tolist()) for number, centroid in enumerate(centroids)], "cluster int, centroid array<long>")
    sizes = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("members"), F.sum("distance").alias("inertia"))
    summary = named.join(sizes, "cluster", "left").select(
        "cluster", "centroid", F.coalesce("members", F.lit(0)).alias("members"),
        F.coalesce("inertia", F.lit(0)).alias("inertia"))
    return assigned, summary
