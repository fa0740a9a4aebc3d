"""Jobs that measure recommendations by what consumers bought."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from basketrank.functions.rating import is_deletion
from basketrank.operators.conversion import lists_at_purchase, purchases
from basketrank.operators.ratings import filter_valid, interactions, rate_transactions
from basketrank.operators.recommend import AlsSettings, family_interactions, recommend_family
from basketrank.operators.reranking import WEEK, candidates_at, with_chance
from basketrank.operators.segments import segment_column
from basketrank.operators.serving import bestsellers, products_literal
from basketrank.operators.tuning import setting_errors
from basketrank.plans.model_jobs import run_concurrently
from basketrank.plans.serving_jobs import LAST_WEEK
from basketrank.schema import COLLECTIONS, FAMILIES, GENERAL_COLLECTION
from basketrank.session import materialize
from basketrank.sources.tables import read_table

log = logging.getLogger(__name__)
TIME = "eventDateBlock.epochMilli"
SETTINGS = tuple(AlsSettings(rank=rank, reg_param=reg) for rank in (5, 10, 20) for reg in (0.01, 0.1, 1.0))


def recommendation_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """For every purchase and collection, the product's place on the list the consumer had then."""
    found = materialize(lists_at_purchase(purchases(read_table(spark, folder, "order_events")),
                                          read_table(spark, folder, "recommendation_docs")))
    for row in found.groupBy("collection").agg(F.count(F.lit(1)).alias("n"), F.count("place").alias("listed")).collect():
        log.info("%s: %d purchases with a list, %d of them listed", row.collection, row.n, row.listed)
    return found


def backtest_recommendations(spark: SparkSession, folder: str, since: int = LAST_WEEK) -> DataFrame:
    """Hits of the general lists, made from events before ``since``, among the purchases after it.

    One row per consumer known from both times; hits of the ten bestsellers of the time
    before, the same for everyone, are the bar to clear.
    """
    events = filter_valid(read_table(spark, folder, "order_events"))
    history = events.where(F.col(TIME) < since)
    lists = materialize(recommend_family(rate_transactions(history, ["seq"], unique_order=True), None).select(
        "consumerId", F.transform("recommendations", lambda e: e["productId"]).alias("_listed")))
    bought = events.where((F.col(TIME) >= since) & ~is_deletion()).select(
        F.col("baseConsumer.consumerId").alias("consumerId"), "productId").distinct()
    count = lambda products: F.count_if(F.array_contains(products, F.col("productId"))).cast("int")
    found = materialize(bought.join(lists, "consumerId").groupBy("consumerId").agg(
        F.count(F.lit(1)).cast("int").alias("n_bought"), count(F.col("_listed")).alias("model_hits"),
        count(products_literal(bestsellers(history))).alias("bestseller_hits")))
    sums = found.agg(F.count(F.lit(1)), *(F.sum(c) for c in found.columns[1:])).first()
    if sums[0]:
        for name, hits in (("model", sums[2]), ("bestsellers", sums[3])):
            log.info("%s: precision %.4f, recall %.4f", name, hits / (10 * sums[0]), hits / sums[1])
    return found


def compare_recommendation_families(spark: SparkSession, folder: str, since: int = LAST_WEEK) -> DataFrame:
    """Where purchases since ``since`` stood on each family's lists, made from the events before.

    A family's list for a purchase is the consumer's list in the purchase's own segment.
    ``n_products`` is the number of products that the list could be chosen from.
    """
    events = filter_valid(read_table(spark, folder, "order_events"))
    rated = materialize(rate_transactions(events.where(F.col(TIME) < since), ["seq"], unique_order=True).select(
        "baseConsumer", "eventDateBlock", "organizationId", "productId"))
    bought = events.where((F.col(TIME) >= since) & ~is_deletion()).select(
        "seq", F.col("baseConsumer.consumerId").alias("consumerId"), "productId",
        *(segment_column(f).alias(f) for f in FAMILIES))

    def places(family: str | None) -> DataFrame:
        keys = [family] if family else []
        lists = recommend_family(rated, family).select(*keys, "consumerId", F.transform(
            "recommendations", lambda e: e["productId"]).alias("_listed"))
        sizes = family_interactions(rated, family).groupBy(*keys).agg(F.countDistinct("productId").cast("int").alias("n_products"))
        found = bought.join(lists, [*keys, "consumerId"])
        found = found.join(sizes, keys) if keys else found.withColumn("n_products", F.lit(sizes.first().n_products))
        place = F.array_position("_listed", F.col("productId")).cast("int")
        return found.select("seq", F.lit(FAMILIES[family][2] if family else GENERAL_COLLECTION).alias("collection"),
                            "consumerId", "productId", "n_products", F.nullif(place, F.lit(0)).alias("place"))

    parts = run_concurrently([lambda f=f: materialize(places(f)) for f in (None, *FAMILIES)], max_workers=2)
    found = reduce(DataFrame.union, parts)
    listed = F.col("place").isNotNull()
    per_purchase = found.groupBy("seq").agg(*(F.max(F.when(F.col("collection") == c, listed)).alias(c) for c in COLLECTIONS))
    shares = per_purchase.dropna().agg(*(F.avg(F.col(c).cast("int")).alias(c) for c in COLLECTIONS)).first()
    log.info("share of purchases that were listed: %s", shares.asDict())
    return found


def tune_model_settings(spark: SparkSession, folder: str, since: int = LAST_WEEK,
                        settings: Sequence[AlsSettings] = SETTINGS) -> DataFrame:
    """Errors of each model setting on the ratings since ``since``, fitted on those before.

    The best one has the smallest error; of equal ones the smaller rank, then the stronger
    regularisation. Without later ratings of known consumers and products errors are null.
    """
    rated = rate_transactions(read_table(spark, folder, "order_events"), ["seq"], unique_order=True)
    timed = materialize(interactions(rated.where(F.col(TIME).isNotNull()), [F.col(TIME).alias("at")]))
    errors = setting_errors(timed.where(F.col("at") < since), timed.where(F.col("at") >= since), settings)
    order = lambda i: (errors.rmse[i] if errors.n_test else 0, settings[i].rank, -settings[i].reg_param)
    best = min(range(len(settings)), key=order)
    return spark.createDataFrame(
        [(s.rank, s.reg_param, errors.n_train, errors.n_test, errors.rmse[i], errors.mean_rmse, i == best)
         for i, s in enumerate(settings)],
        "rank int, regularization double, n_train bigint, n_test bigint, rmse double, mean_rmse double, best boolean")


def two_stage_recommendations(spark: SparkSession, folder: str, at: int = LAST_WEEK) -> DataFrame:
    """The model's 50 best products per consumer at time ``at``, ranked by the chance of a purchase.

    Chances are learned from the candidates of a week earlier and the purchases up to
    ``at``. ``bought`` tells what was bought in the week from ``at``; the log compares the
    first ten products of both rankings.
    """
    events = filter_valid(read_table(spark, folder, "order_events")).where(F.col(TIME).isNotNull())
    known, now = run_concurrently([lambda t=t: materialize(candidates_at(events, t)) for t in (at - WEEK, at)],
                                  max_workers=2)
    by_chance = Window.partitionBy("consumerId").orderBy(F.desc("chance"), "model_place")
    ranked = materialize(with_chance(known, now).withColumn("place", F.row_number().over(by_chance)).select(
        "consumerId", "productId", "model_place", "place", "chance", "bought"))
    hits = ranked.agg(*(F.count_if(F.col("bought") & (F.col(p) <= 10)) for p in ("place", "model_place"))).first()
    log.info("bought among the first ten: %d by chance, %d by the model's score", *hits)
    return ranked
