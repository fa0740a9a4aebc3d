"""Near-duplicate vectors through a pivot-permutation index.

Reference points, the pivots, order themselves by nearness differently for each vector, but
alike for similar vectors. The index lists each vector under the pairs of its nearest
pivots, so two vectors meet in a list if they share at least two of them. Vectors that
meet are compared exactly. The number of pivots grows with the root of the number of
vectors, which keeps lists short. Among more pivots the nearest ones of two similar vectors
differ more, so the number of nearest pivots grows with the logarithm of their number.

Embeddings often share a direction, which says nothing about who is similar to whom. So the
index sees vectors from their common centre. Seen from there, vectors at the threshold are less
alike, and more nearest pivots are indexed to make up for it.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketrank.functions.shipping import ship_by_value
from basketrank.llm.groups import components, in_block_pairs, smallest_reached, whole_groups
from basketrank.session import materialize

ship_by_value(__name__)

MOST_PIVOTS, MOST_NEAREST = 16384, 32
#: Vectors that tell how many nearest pivots are enough.
JUDGES = 1000


def nearest_count(pivots: int) -> int:
    """Number of nearest pivots to index, so that about 99% of vectors at a cosine of 0.9 meet."""
    return min(max(7, round(math.log2(pivots)) - 1), pivots)


def apart(points: np.ndarray, most: float, wanted: int) -> np.ndarray:
    """The first ``wanted`` unit vectors with a cosine of at most ``most`` to those before them."""
    chosen, n = np.empty_like(points), 0
    for point in points:
        if n < wanted and not (chosen[:n] @ point > most).any():
            chosen[n] = point
            n += 1
    return chosen[:n]


class Pivots:
    """Reference points around the vectors' centre, and how many nearest ones to index."""

    def __init__(self, sample: np.ndarray, wanted: int, threshold: float):
        """``sample`` has unit vectors. Near copies among them count once for the centre."""
        sample = apart(sample, threshold, len(sample))
        n, self.centre = len(sample), sample.mean(axis=0)
        shared = max((n * n * self.centre @ self.centre - n) / max(n * (n - 1), 1), 0)
        alike = (threshold - shared) / max(1 - shared, 1e-9)
        inner = unit(sample - self.centre)
        # Where unrelated vectors are almost links, one list for all is the only complete one.
        self.points = apart(inner, 0.7, wanted if alike > 0.4 else 1)
        # Pivots are their own nearest ones, so the rest of the sample tells how many are enough.
        self.near = self._enough(inner[len(self.points):][-JUDGES:], alike)

    def _enough(self, points: np.ndarray, alike: float) -> int:
        """The smallest number by which 99% of ``points`` meet a made-up partner at cosine ``alike``."""
        least = nearest_count(len(self.points))
        if len(self.points) <= least or len(points) < 3:
            return least
        away = np.roll(points, 1, axis=0) - np.roll(points, 2, axis=0)
        away = unit(away - (away * points).sum(axis=1, keepdims=True) * points)
        partners = alike * points + (1 - alike ** 2) ** 0.5 * away
        place, other = (np.argsort(np.argsort(-(x @ self.points.T), axis=1), axis=1) for x in (points, partners))
        # Two points meet as soon as their second common pivot is among the nearest of both.
        second = np.partition(np.maximum(place, other), 1, axis=1)[:, 1] + 1
        return int(min(max(least, np.quantile(second, 0.99)), MOST_NEAREST, len(self.points)))


def choose_pivots(vectors: DataFrame, width: int, count: int, threshold: float) -> Pivots:
    """About the root of ``count`` vectors, chosen by a hash, without near copies of each other."""
    wanted = int(min(max(count ** 0.5, 48), MOST_PIVOTS))
    sample = (vectors.select("embedding", F.xxhash64("embedding").alias("h")).orderBy("h")
              .limit(wanted + max(wanted, JUDGES)).collect())
    return Pivots(unit(np.array([pad(r.embedding, width) for r in sample]).reshape(-1, width)), wanted, threshold)


def pad(values, width: int) -> np.ndarray:
    out = np.zeros(width)
    out[:len(values)] = values
    return out


def unit(points: np.ndarray) -> np.ndarray:
    """Rows of length one. Scaling by the largest component first keeps squares finite."""
    points = points / np.abs(points).max(axis=1, keepdims=True, initial=1e-300)
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-300)


def matrix(column, width: int) -> np.ndarray:
    """A list column as a matrix of doubles, short rows filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _index(pivots: np.ndarray, width: int, near: int | None = None, centre: np.ndarray | float = 0.0):
    near = near or nearest_count(len(pivots))
    pairs = list(combinations(range(near), 2)) or [(0, 0)]

    def index(batches):
        for rows in batches:
            if rows.num_rows:
                cosine = unit(unit(matrix(rows.column(1), width)) - centre) @ pivots.T
                # Equal cosines are told apart by the pivot's number: the sort is stable.
                nearest = np.sort(np.argsort(-cosine, axis=1, kind="stable")[:, :near], axis=1)
                keys = np.stack([nearest[:, a] * len(pivots) + nearest[:, b] for a, b in pairs], axis=1)
                lists = lambda x, t: pa.ListArray.from_arrays(
                    np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.ravel().astype(t)))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, lists(nearest, np.int32), lists(keys, np.int64)],
                    names=["vec_id", "embedding", "copies", "nearest", "keys"])
    return index


def _first_shared_pair(a: np.ndarray, b: np.ndarray, pivots: int) -> np.ndarray:
    """Key of the smallest two pivots that each pair of rows shares."""
    shared = (a[:, :, None] == b[:, None, :]).any(axis=2)
    first = shared.argmax(axis=1)
    rows = np.arange(len(a))
    shared[rows, first] = False
    second = np.where(shared.any(axis=1), shared.argmax(axis=1), first)
    return a[rows, first].astype(np.int64) * pivots + a[rows, second]


def _compare(width: int, pivots: int, near: int, threshold: float):
    def compare(batches):
        for table, bounds in whole_groups(batches, ["key", "left", "right"]):
            ids, copies, own = (table[c].to_numpy() for c in ("vec_id", "copies", "own"))
            key, left, right = (table[c].to_numpy() for c in ("key", "left", "right"))
            points, nearest = unit(matrix(table["embedding"], width)), matrix(
                table["nearest"], near).astype(np.int32)
            out = [[], [], []]
            for start, stop in zip(bounds, [*bounds[1:], table.num_rows]):
                part = slice(start, stop)
                linked = points[part] @ points[part].T >= threshold
                np.fill_diagonal(linked, False)
                if left[start] != right[start]:  # pairs of one block meet elsewhere
                    linked &= own[part][:, None] != own[part][None, :]
                some = np.flatnonzero(linked.any(axis=1))
                if not len(some):
                    continue
                linked = linked[np.ix_(some, some)]
                some = some + start
                n_links = np.zeros(len(some), np.int64)
                for i in range(0, len(some), 256):
                    a, b = np.nonzero(linked[i:i + 256])
                    # Vectors may meet in several lists; their link counts in the first one.
                    here = _first_shared_pair(nearest[some[a + i]], nearest[some[b]], pivots) == key[start]
                    n_links += np.bincount(a[here] + i, copies[some[b[here]]], len(some)).astype(np.int64)
                order = np.argsort(ids[some])
                reached = np.empty(len(some), np.int64)
                reached[order] = ids[some][order][smallest_reached(linked[np.ix_(order, order)])]
                for x, y in zip(out, (ids[some], n_links, reached)):
                    x.append(y)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in out],
                                             names=["vec_id", "n_links", "reached"])
    return compare


def link_vectors(vectors: DataFrame, threshold: float = 0.9, block: int = 1024) -> DataFrame:
    """Links vectors with a cosine of at least ``threshold``, in double precision.

    ``vectors`` has vec_id (bigint) and embedding (array of float or double). Returns one
    row per row: vec_id, n_links (other vectors linked directly), component_id (smallest id
    reached over links, itself included) and kept (whether that is its own). Vectors that
    are null, empty, zero or hold null or non-finite components have no links; shorter
    ones count as filled up with zeros. Exact copies are compared once. Rows that repeat
    an id and its vector count as links of each other; a null id is left out of all
    components.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding")
    sound = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("embedding", lambda x: x != 0), F.lit(False))
    alone = vectors.select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                           F.col("vec_id").alias("component_id"))
    distinct = materialize(vectors.where(sound & F.col("vec_id").isNotNull()).groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).select("vec_id", "embedding", "copies"))
    count, width = distinct.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not count:
        return alone.withColumn("kept", F.lit(True))
    pivots = choose_pivots(distinct, width, count, threshold)
    kind = vectors.schema["embedding"].dataType.simpleString()
    indexed = distinct.mapInArrow(
        _index(pivots.points, width, pivots.near, pivots.centre),
        f"vec_id bigint, embedding {kind}, copies bigint, nearest array<int>, keys array<bigint>")
    sizes = indexed.select(F.explode("keys").alias("key")).groupBy("key").agg(
        F.count(F.lit(1)).alias("n")).where("n > 1")
    listed = indexed.select("vec_id", "embedding", "copies", "nearest", F.explode("keys").alias("key"))
    found = materialize(in_block_pairs(listed, sizes, ["key"], "vec_id", block).mapInArrow(
        _compare(width, len(pivots.points), pivots.near, threshold), "vec_id bigint, n_links bigint, reached bigint"))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("_found"))
    reached = components(found.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")))
    of_class = (distinct.join(counts, "vec_id", "left")
                .join(reached.withColumnRenamed("id", "vec_id"), "vec_id", "left")
                .select(F.col("embedding").alias("_same"), (F.coalesce("_found", F.lit(0)) + F.col("copies") - 1)
                        .alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))
    joined = vectors.join(of_class, F.when(sound & F.col("vec_id").isNotNull(), F.col("embedding")) == F.col("_same"),
                          "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all stored embeddings."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
