"""Products that stand in the same orders.

Pairs are counted where the two products of an order meet, and only the counts travel on.
An order with very many products is dealt out: each part holds ``PART`` of its products and
meets the whole order, so no task has to pair up a large order alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from basketrank.functions.rating import is_deletion
from basketrank.schema import TOP_K
from basketrank.session import materialize

PART = 1024


def order_contents(events: DataFrame) -> DataFrame:
    """``orderId, productId``: what each order holds after its last events, each product once.

    A product is in an order unless its last event there, by ``seq``, is a deletion. Rows
    without an order or a product (0) do not count; a consumer is not needed.
    """
    return (events.where((F.col("productId") != 0) & (F.col("orderId") != 0))
            .groupBy("orderId", "productId").agg(F.max_by(is_deletion(), "seq").alias("_gone"))
            .where("NOT _gone").select("orderId", "productId"))


def pair_counts(contents: DataFrame, part: int = PART) -> DataFrame:
    """``productId, partnerId, n_together``: orders that hold both, in both directions."""
    parts = contents.groupBy("orderId").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("_parts"))
    dealt = contents.join(parts, "orderId")
    one = dealt.select("orderId", F.col("productId").alias("_a"),
                       F.pmod(F.xxhash64("productId"), "_parts").cast("int").alias("_part"))
    all_ = dealt.select("orderId", F.col("productId").alias("_b"),
                        F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    pairs = (one.join(all_, ["orderId", "_part"]).where("_a < _b")
             .groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("n_together")))
    return pairs.select("n_together", F.inline(F.array(
        F.struct(F.col("_a").alias("productId"), F.col("_b").alias("partnerId")),
        F.struct(F.col("_b").alias("productId"), F.col("_a").alias("partnerId")))))


def ordered_together(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` products most often in the same order as each product, most frequent first.

    Ties go to the smaller partner id. ``share`` is the part of the product's orders that
    hold the partner too. Products that are always alone are absent.
    """
    contents = materialize(order_contents(events))
    orders = contents.groupBy("productId").agg(F.count(F.lit(1)).alias("n_orders"))
    best = Window.partitionBy("productId").orderBy(F.desc("n_together"), "partnerId")
    ranked = pair_counts(contents).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(orders, "productId").select(
        "productId", "rank", "partnerId", "n_together", "n_orders",
        (F.col("n_together") / F.col("n_orders")).alias("share"))
