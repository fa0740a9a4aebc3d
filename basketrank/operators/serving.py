"""The lists an application serves: filled up with bestsellers, or limited to what is sold nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from basketrank.functions.rating import is_deletion
from basketrank.operators.documents import latest_documents
from basketrank.operators.ratings import filter_valid
from basketrank.operators.topk import top_k
from basketrank.schema import GENERAL_COLLECTION, SEGMENT_TAGS, TOP_K


def bestsellers(events: DataFrame, n: int = TOP_K) -> list[int]:
    """The ``n`` products with the most valid events that are no deletions, ties by id."""
    counts = filter_valid(events).where(~is_deletion()).groupBy("productId").agg(F.count(F.lit(1)).alias("_n"))
    return [r.productId for r in counts.orderBy(F.desc("_n"), "productId").limit(n).collect()]


def products_literal(products: list[int]) -> Column:
    return F.array(*map(F.lit, products)).cast("array<bigint>")


def complete_lists(docs: DataFrame, events: DataFrame, k: int = TOP_K) -> DataFrame:
    """``consumerId, products, n_own``: ``k`` products for every consumer with an event or a document.

    First come the products of the consumer's latest general document, in its order, then
    bestsellers that are not among them. Null and repeated products of a document are left
    out. Twice ``k`` bestsellers are enough to fill any list, so they are read as a constant.
    """
    general = docs.where(F.col("collection") == GENERAL_COLLECTION)
    for tag in SEGMENT_TAGS:
        general = general.where(F.col(tag).isNull())
    listed = F.array_distinct(F.filter(F.transform("recommendations", lambda e: e["productId"]),
                                       lambda p: p.isNotNull()))
    own = latest_documents(general).select("consumerId", F.slice(listed, 1, k).alias("_own"))
    known = filter_valid(events).select(F.col("baseConsumer.consumerId").alias("consumerId")).distinct()
    mine = F.coalesce("_own", F.array().cast("array<bigint>"))
    fallback = products_literal(bestsellers(events, 2 * k))
    return known.join(own, "consumerId", "full").select(
        "consumerId", F.slice(F.concat(mine, F.array_except(fallback, mine)), 1, k).alias("products"),
        F.size(mine).alias("n_own"))


def available_lists(users: DataFrame, items: DataFrame, events: DataFrame, k: int = TOP_K) -> DataFrame:
    """``consumerId, recommendations``: the ``k`` best products sold in a city where the consumer orders.

    A product is sold in the cities of its valid events that are no deletions; a null city is
    none. The best products of all of a consumer's cities are among the best of each city,
    so every city is ranked by itself and only those short lists are merged. Consumers
    without such a product are absent.
    """
    placed = filter_valid(events).where(F.col("storeLocationCity").isNotNull())
    city = F.col("storeLocationCity").alias("city")
    visited = placed.select(F.col("baseConsumer.consumerId").alias("consumerId"), city).distinct()
    sold = placed.where(~is_deletion()).select("productId", city).distinct()
    per_city = top_k(users.join(visited, "consumerId"), items.join(sold, "productId"), k, ["city"])
    found = per_city.select("consumerId", F.inline("recommendations")).groupBy("consumerId", "productId").agg(
        F.max("rating").alias("rating"))
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("rating")).alias("r"), "productId"))), 1, k)
    return found.groupBy("consumerId").agg(F.transform(best, lambda e: F.struct(
        e["productId"].alias("productId"), (-e["r"]).alias("rating"))).alias("recommendations"))
