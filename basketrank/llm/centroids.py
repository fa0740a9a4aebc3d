"""Clustering vectors around centroids, exactly, in whole numbers.

The nearest of k centroids is found by a tournament. The points that are as far from one
centroid as from another form a plane, the bisector of the two; its normal and threshold
are precomputed for every pair. Which side of it a vector lies on tells which of the two
centroids is nearer, so k - 1 such tests leave the winner. Only its distance is computed.
All numbers are integers: results do not depend on the order of rows or additions.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketrank.functions.shipping import ship_by_value
from basketrank.session import materialize

ship_by_value(__name__)

#: Components below 2^27 keep every sum of up to 64 products within 63 bits.
MOST_BITS = 27


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normals and thresholds by pair (i, j): x is nearer to j than to i if x . normal > threshold."""
    length = (centroids ** 2).sum(axis=1)
    return 2 * (centroids[None, :, :] - centroids[:, None, :]), length[None, :] - length[:, None]


def nearest(points: np.ndarray, normals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The number of each point's nearest centroid; of equally near ones the smallest."""
    winner = np.zeros(len(points), np.int64)
    for rival in range(1, len(normals)):
        side = np.einsum("ij,ij->i", points, normals[winner, rival]) - thresholds[winner, rival]
        winner[side > 0] = rival
    return winner


def _points(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _sums(centroids: np.ndarray):
    """Per batch and cluster: the number of vectors and the sum of each component."""
    planes, (k, width) = bisectors(centroids), centroids.shape

    def sums(batches):
        for batch in batches:
            points = _points(batch.column(0), width)
            cluster = nearest(points, *planes)
            total = np.zeros((k, width), np.int64)
            np.add.at(total, cluster, points)
            size = np.bincount(cluster, minlength=k)
            some = np.flatnonzero(size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(some.astype(np.int32)), pa.array(size[some]),
                 pa.ListArray.from_arrays(np.arange(0, len(some) * width + 1, width, dtype=np.int32),
                                          pa.array(total[some].ravel()))], names=["cluster", "n", "total"])
    return sums


def _assign(centroids: np.ndarray):
    planes = bisectors(centroids)

    def assign(batches):
        for batch in batches:
            points = _points(batch.column(1), centroids.shape[1])
            cluster = nearest(points, *planes)
            distance = ((points - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"])
    return assign


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """vec_id and point: the components times ``scale``, rounded down; unusable vectors are left out."""
    limit = float((1 << MOST_BITS) // scale)
    usable = F.coalesce((F.size("embedding") == width) & F.forall("embedding", lambda x: x.isNotNull() & (
        F.abs(x.cast("double")) < limit)), F.lit(False))
    return vectors.where(usable).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale)).alias("point"))


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, width: int = 64, scale: int = 256,
                    seed: int = 2) -> DataFrame:
    """Groups vectors by their nearest centroid after ``rounds`` moves of the centroids.

    ``vectors`` has vec_id (bigint) and embedding (array of float or double). Left out are
    vectors that are null, have not ``width`` components, or have null, non-finite or huge
    ones (2^27 / ``scale`` or more). The components count as integers, see
    :func:`whole_vectors`. Centroids start as the ``k`` vectors (all, if fewer) whose
    ``seed:vec_id`` has the smallest SHA-256. A move puts each centroid at the mean of its
    vectors, rounded down; one without vectors stays. Returns per vector: vec_id, cluster,
    distance (squared), cluster_inertia and inertia (its sum over the cluster and over all),
    and centroid_sha256. Repeated rows count as often as they come; vectors without an id
    are clustered but are no starting points. Without vectors the result is empty.
    """
    spark = vectors.sparkSession
    points = materialize(whole_vectors(vectors, width, scale))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = points.where("vec_id IS NOT NULL").orderBy(order, "point").limit(k).collect()
    centroids = np.array([r.point for r in start], np.int64).reshape(-1, width)
    for _ in range(rounds if len(start) else 0):
        parts = points.select("point").mapInArrow(_sums(centroids), "cluster int, n bigint, total array<bigint>")
        # One row per cluster and component, whatever the number of vectors.
        means = (parts.select("cluster", "n", F.posexplode("total").alias("at", "part")).groupBy("cluster", "at")
                 .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(20,0)")).alias("total")).collect())
        centroids = centroids.copy()
        for row in means:
            centroids[row.cluster, row.at] = int(row.total) // row.n
    schema = "vec_id bigint, cluster int, distance bigint"
    found = materialize(points.mapInArrow(_assign(centroids), schema)) if len(start) else spark.createDataFrame([], schema)
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    of_cluster = spark.createDataFrame(
        [(c, n, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
         for c, n in inertia.items()], "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia",
                                                                 "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All usable stored embeddings in 40 clusters."""
    return cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
