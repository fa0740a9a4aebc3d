"""Comparing model settings on the same ratings.

Ids are made once and all settings fit the same coded table, several at a time. Their
factors are then put side by side, so that the test ratings are joined and read once.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, functions as F

from basketrank.operators.ids import dense_ids
from basketrank.operators.recommend import AlsSettings, estimator
from basketrank.session import materialize


class SettingErrors(NamedTuple):
    """Errors over the ``n_test`` ratings whose consumer and product occur in training."""
    n_train: int
    n_test: int
    rmse: list[float | None]
    mean_rmse: float | None


def _side_by_side(factors: list[DataFrame], name: str, key: str) -> DataFrame:
    """``key`` and a map from the number of a setting to its features."""
    numbered = [f.select(F.col("id").alias(key), F.struct(F.lit(i), "features").alias("_f"))
                for i, f in enumerate(factors)]
    return reduce(DataFrame.union, numbered).groupBy(key).agg(F.map_from_entries(F.collect_list("_f")).alias(name))


def setting_errors(train: DataFrame, test: DataFrame, settings: Sequence[AlsSettings],
                   at_once: int = 3) -> SettingErrors:
    """Fits each setting on ``train`` and measures it on ``test`` (consumerId, productId, rating)."""
    users = materialize(dense_ids(train, ["consumerId"], "_uid"))
    items = materialize(dense_ids(train, ["productId"], "_iid"))
    coded = lambda rows: materialize(rows.join(users, "consumerId").join(items, "productId").select(
        "_uid", "_iid", F.col("rating").cast("float").alias("rating")))
    known, asked = coded(train), coded(test)
    n_train, mean = known.agg(F.count(F.lit(1)), F.avg("rating")).first()
    n_test = asked.count()
    if not n_test:
        return SettingErrors(n_train, 0, [None] * len(settings), None)
    sizes = users.count(), items.count()
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        models = list(pool.map(lambda s: estimator(s, *sizes).fit(known), settings))
    scored = (asked.join(_side_by_side([m.userFactors for m in models], "_u", "_uid"), "_uid")
              .join(_side_by_side([m.itemFactors for m in models], "_i", "_iid"), "_iid"))
    squares = [F.pow(F.aggregate(F.zip_with(F.col("_u")[i], F.col("_i")[i], lambda a, b: a.cast("double") * b),
                                 F.lit(0.0), lambda total, x: total + x) - F.col("rating"), 2)
               for i in range(len(settings))]
    found = scored.agg(*(F.sqrt(F.avg(s)) for s in squares), F.sqrt(F.avg(F.pow(F.col("rating") - mean, 2)))).first()
    return SettingErrors(n_train, n_test, list(found[:-1]), found[-1])
