"""Why a product is recommended: the part of each score that earlier products contribute.

A consumer's factors are a weighted sum over the consumer's own rated rows, so the score of
any product splits into one part per rated product. The weights need the inverse of one
small matrix per consumer; its sums are plain aggregates over the ratings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from basketrank.functions.shipping import ship_by_value
from basketrank.schema import ALS_REG_PARAM

ship_by_value(__name__)


def _weigh(rank: int, reg_param: float):
    lower = np.tril_indices(rank)

    def weigh(batches):
        for batch in batches:
            n, sums, y = (batch[c] for c in ("n", "sums", "features"))
            sums = sums.flatten().to_numpy().reshape(len(n), -1)
            left = np.zeros((len(n), rank, rank))
            left[:, lower[0], lower[1]] = left[:, lower[1], lower[0]] = sums
            left[:, range(rank), range(rank)] += reg_param * n.to_numpy()[:, None]
            y = y.flatten().to_numpy().astype(float).reshape(-1, rank)
            weights = np.linalg.solve(left, y[:, :, None]).ravel()
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("consumerId", "place", "productId", "rating")),
                 pa.ListArray.from_arrays(np.arange(0, weights.size + 1, rank, dtype=np.int32), pa.array(weights))],
                names=["consumerId", "place", "productId", "rating", "weights"])
    return weigh


def _dot(a: str, b: str, rank: int) -> Column:
    return sum((F.col(a)[i] * F.col(b)[i] for i in range(1, rank)), F.col(a)[0] * F.col(b)[0])


def explain_lists(lists: DataFrame, interactions: DataFrame, items: DataFrame,
                  reg_param: float = ALS_REG_PARAM) -> DataFrame:
    """``consumerId, place, productId, rating, reasons`` for every entry of the lists.

    ``lists`` (consumerId, recommendations) come from a model with the product factors
    ``items`` (productId, features), fitted on ``interactions`` (consumerId, productId,
    rating). ``reasons`` has each product that the consumer rated and its part in the
    entry's rating, largest first, ties by id; the parts add up to the rating. A product
    rated in several rows counts with the sum of their ratings.
    """
    schema = "consumerId int, place int, productId bigint, rating float, weights array<double>"
    first = items.select(F.size("features")).first()
    if first is None:
        return lists.sparkSession.createDataFrame([], schema).select(
            "consumerId", "place", "productId", "rating",
            F.array().cast("array<struct<productId:bigint,part:double>>").alias("reasons"))
    rank = first[0]
    rated = interactions.groupBy("consumerId", "productId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").cast("double").alias("given")).join(items, "productId")
    z = [F.col("features")[i].cast("double") for i in range(rank)]
    squares = [F.sum(F.col("n") * z[i] * z[j]) for i in range(rank) for j in range(i + 1)]
    sums = rated.groupBy("consumerId").agg(F.sum("n").alias("n"), F.array(*squares).alias("sums"))
    entries = lists.select("consumerId", F.posexplode("recommendations").alias("at", "entry")).select(
        "consumerId", (F.col("at") + 1).alias("place"), "entry.*")
    weighed = entries.join(items, "productId").join(sums, "consumerId").mapInArrow(_weigh(rank, reg_param), schema)
    parts = weighed.join(rated.select("consumerId", F.col("productId").alias("own"), "given", "features"), "consumerId") \
        .select("consumerId", "place", "productId", "rating", "own",
                (F.col("given") * _dot("weights", "features", rank)).alias("part"))
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("part")).alias("less"), "own")))
    return parts.groupBy("consumerId", "place", "productId", "rating").agg(F.transform(ordered, lambda e: F.struct(
        e["own"].alias("productId"), (-e["less"]).alias("part"))).alias("reasons"))
