"""New lists for some consumers from an existing model, without fitting it again.

With the product factors fixed, a consumer's factors are the solution of one small linear
system: that of the regularised squared error over the consumer's own ratings, as in one
half step of alternating least squares. Its sums are plain aggregates over the ratings, so
a consumer with very many of them is added up on many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from basketrank.functions.shipping import ship_by_value
from basketrank.schema import ALS_REG_PARAM

ship_by_value(__name__)


def _solve(rank: int, reg_param: float, consumer_type: pa.DataType):
    lower = np.tril_indices(rank)

    def solve(batches):
        for batch in batches:
            n = batch.column(1).to_numpy()
            sums = np.stack([batch.column(2 + i).to_numpy() for i in range(len(lower[0]) + rank)], axis=1)
            left = np.zeros((len(n), rank, rank))
            left[:, lower[0], lower[1]] = left[:, lower[1], lower[0]] = sums[:, :len(lower[0])]
            left[:, range(rank), range(rank)] += reg_param * n[:, None]
            features = np.linalg.solve(left, sums[:, len(lower[0]):, None])[:, :, 0]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(consumer_type),
                 pa.ListArray.from_arrays(np.arange(0, features.size + 1, rank, dtype=np.int32),
                                          pa.array(features.ravel().astype(np.float32)))],
                names=["consumerId", "features"])
    return solve


def solve_consumers(interactions: DataFrame, items: DataFrame, reg_param: float = ALS_REG_PARAM) -> DataFrame:
    """``consumerId, features`` that fit each consumer's ratings best, given the products' factors.

    ``interactions`` has consumerId, productId and rating; repeated rows are ratings of
    their own, and rows of products that ``items`` (productId, features) lacks are left out.
    The features x solve ``(Y'Y + reg_param * n * I) x = Y'r`` over the consumer's n rows.
    """
    first = items.select(F.size("features")).first()
    if first is None:
        return interactions.sparkSession.createDataFrame([], "consumerId int, features array<float>")
    rank, y = first[0], [F.col("features")[i].cast("double") for i in range(first[0])]
    pairs = interactions.groupBy("consumerId", "productId").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").cast("double").alias("_r"))
    products = [F.sum(F.col("_n") * y[i] * y[j]).alias(f"_y{i}_{j}") for i in range(rank) for j in range(i + 1)]
    ratings = [F.sum(F.col("_r") * y[i]).alias(f"_r{i}") for i in range(rank)]
    sums = pairs.join(items, "productId").groupBy("consumerId").agg(F.sum("_n").alias("_n"), *products, *ratings)
    return sums.mapInArrow(_solve(rank, reg_param, pa.int32()), "consumerId int, features array<float>")
