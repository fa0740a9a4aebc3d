"""The recommendation lists that consumers had when they bought something.

A document holds from its own time until the next one of the same collection, consumer and
tags. That interval is computed once per document; a purchase then joins the documents of
its consumer and tags and keeps the one that held. Purchases are never sorted by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from basketrank.functions.rating import is_deletion
from basketrank.functions.timestamps import document_time
from basketrank.operators.ratings import filter_valid
from basketrank.schema import FAMILIES, SEGMENT_TAGS

#: Document times are local, one hour ahead of UTC.
LOCAL_OFFSET_MS = 3_600_000


def purchases(events: DataFrame) -> DataFrame:
    """Valid events with a time that are no deletions: seq, consumerId, productId, bought_at, tags."""
    tags = [F.col(FAMILIES[tag][0]).cast(FAMILIES[tag][1]).alias(tag) for tag in SEGMENT_TAGS]
    return filter_valid(events).where(~is_deletion() & F.col("eventDateBlock.epochMilli").isNotNull()).select(
        "seq", F.col("baseConsumer.consumerId").alias("consumerId"), "productId",
        F.col("eventDateBlock.epochMilli").alias("bought_at"), *tags)


def made_at(offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """A document's time in UTC epoch milliseconds; null if its text cannot be read."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MILLISECOND", epoch, document_time()) - offset_ms


def lists_at_purchase(bought: DataFrame, docs: DataFrame) -> DataFrame:
    """Per purchase and collection: the place of the product on the list that the consumer had.

    A document applies if the consumer is the same, each tag that it has equals that of the
    purchase, and it was made at or before it. The latest one per collection counts: its
    time is ``made_at`` and ``place`` the product's first position, null if it is not
    listed. Of equally late documents the best place counts. Purchases without a document
    in a collection have no row for it.
    """
    timed = docs.select("collection", "consumerId", *SEGMENT_TAGS, made_at().alias("made_at"),
                        F.transform("recommendations", lambda e: e["productId"]).alias("_listed"))
    timed = timed.where(F.col("made_at").isNotNull() & F.col("consumerId").isNotNull()).distinct()
    later = Window.partitionBy("collection", "consumerId", *SEGMENT_TAGS).orderBy("made_at").rangeBetween(
        1, Window.unboundedFollowing)
    has = [F.col(tag).isNotNull() for tag in SEGMENT_TAGS]
    timed = timed.withColumn("_until", F.min("made_at").over(later)).withColumn("_has", F.array(*has))
    # Which tags documents have: three tags allow eight cases, usually one per collection.
    cases = [r[0] for r in timed.select("_has").distinct().collect()]
    if not cases:
        cases = [[False] * len(SEGMENT_TAGS)]
    wanted = F.explode(F.array(*(F.array(*map(F.lit, case)) for case in cases)))
    asked = bought.withColumn("_has", wanted)
    same = [F.col("p.consumerId") == F.col("d.consumerId"), F.col("p._has") == F.col("d._has")]
    for i, tag in enumerate(SEGMENT_TAGS):
        same.append(F.when(F.col("p._has")[i], F.col(f"p.{tag}")).eqNullSafe(F.col(f"d.{tag}")))
    held = (F.col("d.made_at") <= F.col("p.bought_at")) & (
        F.col("d._until").isNull() | (F.col("p.bought_at") < F.col("d._until")))
    found = asked.alias("p").join(timed.alias("d"), [*same, held]).select(
        "p.seq", "d.collection", "p.consumerId", "p.productId", "d.made_at",
        F.nullif(F.coalesce(F.array_position("d._listed", F.col("p.productId")), F.lit(0)), F.lit(0)).alias("_place"))
    best = F.max(F.struct("made_at", (-F.col("_place")).alias("_place"))).alias("_best")
    return found.groupBy("seq", "collection", "consumerId", "productId").agg(best).select(
        "seq", "collection", "consumerId", "productId", "_best.made_at",
        (-F.col("_best._place")).cast("int").alias("place"))
