"""Jobs behind an application: products for a basket, and lists for every consumer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketrank.operators import baskets, serving
from basketrank.operators import recommend as M
from basketrank.operators.explain import explain_lists
from basketrank.operators.ratings import filter_valid, interactions, rate_transactions
from basketrank.operators.refresh import solve_consumers
from basketrank.operators.topk import top_k
from basketrank.schema import GENERAL_COLLECTION, TOP_K
from basketrank.session import materialize, work_dir
from basketrank.sources.documents import write_recommendations
from basketrank.sources.tables import read_table

log = logging.getLogger(__name__)
#: 25 January 2024, 0:00 UTC: where the month's last week begins.
LAST_WEEK = 1706140800000


def products_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every product, the ten products most often in the same order."""
    return baskets.ordered_together(read_table(spark, folder, "order_events"))


def complete_recommendation_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for every known consumer, written as a table for lookup by consumer.

    The table is sorted by consumer over its files, so a lookup reads one of them.
    """
    lists = serving.complete_lists(read_table(spark, folder, "recommendation_docs"),
                                   read_table(spark, folder, "order_events"))
    path = f"{work_dir(spark, 'served')}/lists"
    lists.orderBy("consumerId").write.parquet(path)
    return spark.read.parquet(path)


MODEL_ROWS = ("kind string, id bigint, features array<float>, "
              "recommendations array<struct<productId:bigint,rating:float>>")


EXPLAINED_ROWS = ("kind string, id bigint, place int, productId bigint, rating float, features array<float>, "
                  "reasons array<struct<productId:bigint,part:double>>")


def recommend_available_products(spark: SparkSession, folder: str) -> DataFrame:
    """The general model's factors, with lists of products sold where each consumer orders.

    A consumer for whom nothing is sold has an empty list.
    """
    events = read_table(spark, folder, "order_events")
    factors = M.fit_factors(materialize(M.family_interactions(rate_transactions(events, ["seq"], unique_order=True), None)))
    if factors is None:
        return spark.createDataFrame([], MODEL_ROWS)
    users, items = map(materialize, factors)
    lists = serving.available_lists(users, items, events)
    kind = lists.schema["recommendations"].dataType
    return items.select(F.lit("product").alias("kind"), F.col("productId").alias("id"), "features",
                        F.lit(None).cast(kind).alias("recommendations")).union(
        users.join(lists, "consumerId", "left").select(
            F.lit("consumer"), F.col("consumerId").cast("bigint"), "features",
            F.coalesce("recommendations", F.array().cast(kind))))


def refresh_consumers(events: DataFrame, users_since: int, items: DataFrame, k: int = TOP_K,
                      reg_param: float = M.ALS_REG_PARAM) -> DataFrame:
    """``consumerId, features, recommendations`` of consumers with a valid event since a time.

    ``items`` are the product factors of an earlier model. All valid events are rated anew,
    and the consumers' factors solved from their ratings of the model's products.
    """
    valid = filter_valid(events)
    active = valid.where(F.col("eventDateBlock.epochMilli") >= users_since).select(
        F.col("baseConsumer.consumerId").alias("consumerId")).distinct()
    rated = interactions(rate_transactions(events.select(
        "seq", "baseConsumer", "productId", "orderElementChangeType"), ["seq"], unique_order=True))
    users = materialize(solve_consumers(rated.join(active, "consumerId", "left_semi"), items, reg_param))
    return users.join(top_k(users, items, k), "consumerId")


def refresh_active_consumers(spark: SparkSession, folder: str, since: int = LAST_WEEK,
                             target: str | None = None) -> DataFrame:
    """Fresh lists for consumers with events since ``since``, from the model of the time before.

    The lists are appended to the general collection under ``target``. Returns the model's
    product factors and the consumers' new factors with their lists.
    """
    events = read_table(spark, folder, "order_events")
    earlier = rate_transactions(events.where(F.col("eventDateBlock.epochMilli") < since), ["seq"], unique_order=True)
    factors = M.fit_factors(materialize(M.family_interactions(earlier, None)))
    if factors is None:
        return spark.createDataFrame([], MODEL_ROWS)
    items = materialize(factors[1])
    fresh = materialize(refresh_consumers(events, since, items))
    docs = M.tag_recommendations(fresh.select("consumerId", "recommendations"))
    write_recommendations(docs, GENERAL_COLLECTION, target or work_dir(spark, "published"))
    nothing = F.lit(None).cast(fresh.schema["recommendations"].dataType)
    return items.select(F.lit("product").alias("kind"), F.col("productId").alias("id"), "features",
                        nothing.alias("recommendations")).union(
        fresh.select(F.lit("consumer"), F.col("consumerId").cast("bigint"), "features", "recommendations"))


def explain_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The general model's product factors, and every list entry with the reasons for it.

    The reasons of an entry are the consumer's own earlier products with their parts in its
    score, for texts like "because you ordered ...".
    """
    rated = rate_transactions(read_table(spark, folder, "order_events"), ["seq"], unique_order=True)
    ratings = materialize(M.family_interactions(rated, None))
    factors = M.fit_factors(ratings)
    if factors is None:
        return spark.createDataFrame([], EXPLAINED_ROWS)
    users, items = map(materialize, factors)
    entries = explain_lists(materialize(top_k(users, items, TOP_K)), ratings, items)
    products = items.select(F.lit("product").alias("kind"), F.col("productId").alias("id"), "features")
    return products.unionByName(entries.select(
        F.lit("consumer").alias("kind"), F.col("consumerId").cast("bigint").alias("id"), "place", "productId", "rating",
        "reasons"), allowMissingColumns=True).select("kind", "id", "place", "productId", "rating", "features", "reasons")
