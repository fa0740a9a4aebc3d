"""A second ranking stage: the chance that a consumer buys a candidate of the model soon.

The factor model orders products by predicted rating, which is not the chance of a purchase.
The second stage describes every candidate by what was known at the time of the list
and learns from an earlier time, whose purchases are known, which candidates were bought.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from basketrank.functions.rating import is_deletion
from basketrank.operators.ratings import rate_transactions
from basketrank.operators.recommend import recommend_family

WEEK = 7 * 24 * 3600 * 1000
SIGNALS = ("rating", "nearness", "own", "own_lately", "sold", "sold_lately", "active", "active_lately")


def candidates_at(events: DataFrame, at: int, n: int = 50) -> DataFrame:
    """The model's ``n`` best products per consumer at time ``at``, and whether they were bought.

    ``events`` are valid order events with a time in ``eventDateBlock.epochMilli``. Returns
    consumerId, productId, model_place, ``SIGNALS`` and bought (within a week from ``at``).
    Everything but ``bought`` comes from events before ``at``.
    """
    time = F.col("eventDateBlock.epochMilli")
    history = events.where(time < at)
    kept = events.where(~is_deletion()).select(
        F.col("baseConsumer.consumerId").alias("consumerId"), "productId", time.alias("time"))
    past = kept.where(F.col("time") < at)
    lately = F.col("time") >= at - WEEK

    def counts(keys: list[str], name: str) -> DataFrame:
        return past.groupBy(*keys).agg(F.log1p(F.count(F.lit(1))).alias(name),
                                       F.log1p(F.count_if(lately)).alias(f"{name}_lately"))

    lists = recommend_family(rate_transactions(history, ["seq"], unique_order=True), None, n)
    # There are n candidates per list, so what is known of a consumer joins the lists, and what is
    # known of a pair joins the candidates at once.
    lists = lists.join(counts(["consumerId"], "active"), "consumerId", "left")
    listed = lists.select("consumerId", "active", "active_lately", F.posexplode("recommendations").alias("_at", "_entry")).select(
        "consumerId", "active", "active_lately", "_entry.productId", (F.col("_at") + 1).alias("model_place"),
        F.col("_entry.rating").cast("double").alias("rating"), (1 / (F.col("_at") + 1)).alias("nearness"))
    pair = ["consumerId", "productId"]
    before = F.col("time") < at
    pairs = kept.where(F.col("time") < at + WEEK).groupBy(*pair).agg(
        F.log1p(F.count_if(before)).alias("own"), F.log1p(F.count_if(before & lately)).alias("own_lately"),
        F.bool_or(~before).alias("bought"))
    return (listed.join(pairs, pair, "left").join(counts(["productId"], "sold"), "productId", "left")
            .select(*pair, "model_place", *(F.coalesce(s, F.lit(0.0)).alias(s) for s in SIGNALS),
                    F.coalesce("bought", F.lit(False)).alias("bought")))


def with_chance(known: DataFrame, candidates: DataFrame) -> DataFrame:
    """Adds ``chance``, learned by logistic regression from the purchases among ``known``.

    All chances are equal where there is nothing to tell apart: without known candidates,
    or if all or none of them were bought.
    """
    n, n_bought = known.agg(F.count(F.lit(1)), F.count_if("bought")).first()
    if n_bought in (0, n):
        return candidates.withColumn("chance", F.lit(n_bought / n if n else 0.0))
    assembler = VectorAssembler(inputCols=list(SIGNALS), outputCol="_signals")
    model = LogisticRegression(featuresCol="_signals", labelCol="_label", probabilityCol="_chances",
                               rawPredictionCol="_raw", predictionCol="_predicted", regParam=1e-4).fit(
        assembler.transform(known).select("_signals", F.col("bought").cast("double").alias("_label")))
    return model.transform(assembler.transform(candidates)).withColumn(
        "chance", vector_to_array("_chances")[1]).drop("_signals", "_chances", "_raw", "_predicted")
